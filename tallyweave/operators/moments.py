"""Count, mean and population variance, as summaries that can be merged without the raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from tallyweave.functions.aggregates import moments
from tallyweave.functions.draws import DEFAULT_SEED, is_sampled
from tallyweave.functions.numbers import finite_or_null
from tallyweave.operators.ranking import quantize_score
from tallyweave.plans.joins import LookupTable


def summarize(
    df: DataFrame, value_col: str, by: Sequence[str] = (), missing: str | None = None
) -> DataFrame:
    """Compute `n`, `mean` and `variance` of non-null values per group. `missing` names an optional null count."""
    null_counts = [count_if(isnull(value_col)).alias(missing)] if missing else []
    return df.groupBy(*by).agg(*moments(value_col), *null_counts)


def merge_summaries(
    summaries: DataFrame, by: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Merge the summaries of each group, in any order, and sum the columns in `totals`.

    The variance is null if any non-empty summary has a null variance.

    The between-summary variance is a weighted variance of the means, but Spark's numerically stable variance takes no
    weights. Each count is therefore decomposed into powers of two. Means under the same power have equal weight, and
    a group's powers (at most 63) are then merged around their common mean. Large squared values are never subtracted,
    which avoids catastrophic cancellation.
    """
    exploded = summaries.withColumn(
        "_power", F.expr("explode(sequence(-1, length(bin(coalesce(n, 0))) - 1))")
    )
    # The sentinel power -1 contains every summary exactly once and is used for the additive aggregates.
    sum_exprs = {name: F.sum(name) for name in ("n", *totals)} | {
        "_total": F.expr("sum(n * mean)"),
        "_within": F.expr("if(count(variance) = count(mean), sum(n * variance), NULL)"),
    }
    power_stats = F.expr(
        "struct(count(*) * pow(2, _power) AS weight, avg(mean) AS centre, var_pop(mean) AS spread)"
    )
    per_power = (
        exploded.where("_power < 0 OR getbit(n, greatest(_power, 0)) = 1")
        .groupBy(*by, "_power")
        .agg(
            power_stats.alias("_part"),
            *(expr.alias(name) for name, expr in sum_exprs.items()),
        )
    )
    per_group = per_power.groupBy(*by).agg(
        F.expr("collect_list(_part) FILTER (WHERE _power >= 0) AS _parts"),
        *(F.max(when(col("_power") < 0, col(name))).alias(name) for name in sum_exprs),
    )
    between = "aggregate(_parts, 0D, (sum, part) -> sum + part.weight * (part.spread + pow(part.centre - mean, 2)))"
    return per_group.withColumn("mean", try_divide("_total", "n")).select(
        *by,
        F.expr("coalesce(n, 0) AS n"),
        "mean",
        F.expr(f"try_divide(_within + {between}, n) AS variance"),
        *totals,
    )


def merge_by_level(
    summaries: DataFrame,
    levels: Mapping[str, Sequence[str]],
    name: str = "level",
    totals: Sequence[str] = (),
) -> DataFrame:
    """Merge summaries over several grouping sets in one pass. `levels` maps each level's label to its columns."""
    columns = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )

    def null_unless_grouped(column: str) -> Column:
        return when(
            col(name).isin(
                *(label for label, level in levels.items() if column in level)
            ),
            col(column),
        )

    exploded = summaries.withColumn(name, explode(lit(list(levels))))
    keyed = exploded.withColumns(
        {column: null_unless_grouped(column) for column in columns}
    )
    return merge_summaries(keyed, [name, *columns], totals).select(
        name, *columns, *totals, "n", "mean", "variance"
    )


def compute_cumulative_summaries(
    summaries: DataFrame,
    by: Sequence[str],
    period_col: str,
    own_count: str = "period_n",
) -> DataFrame:
    """Merge each period's summary with all earlier ones in its group. The window processes one row per period.

    A period's contribution to the between-period variance depends on the difference between its mean and the
    cumulative mean of all earlier periods (Chan, Golub and LeVeque, 1983).
    """
    window = Window.partitionBy(*by).orderBy(period_col)
    count = F.sum("n").over(window)
    running = summaries.withColumns(
        {"_n": count, "_mean": try_divide(F.expr("sum(n * mean)").over(window), count)}
    )
    delta = col("mean") - lag("_mean").over(window)
    increments = running.withColumn(
        "_between", delta * delta * F.expr("n * try_divide(_n - n, _n)")
    )
    sum_squares = F.expr("sum(n * variance + coalesce(_between, 0))").over(window)
    variance = when(
        F.count("variance").over(window) == F.count("mean").over(window),
        try_divide(sum_squares, "_n"),
    )
    merged = increments.select(*by, period_col, "n", "_n", "_mean", variance)
    return merged.toDF(*by, period_col, own_count, "n", "mean", "variance")


def find_outliers(
    df: DataFrame, value_col: str, by: Sequence[str], z_threshold: float = 3.0
) -> DataFrame:
    """Return rows more than `z_threshold` standard deviations from their group's mean, with their `z_score`."""
    group_stats = df.groupBy(*by).agg(
        F.count("*").alias("_rows"),
        avg(value_col).alias("_mean"),
        # Skip constant groups: rounding error can give them a nonzero standard deviation and meaningless z-scores.
        when(F.min(value_col) < F.max(value_col), stddev_pop(value_col)).alias(
            "_deviation"
        ),
    )
    z_score = try_divide(col(value_col) - col("_mean"), "_deviation")
    scored = (
        LookupTable(group_stats, by, weight="_rows")
        .join(df)
        .select(*df.columns, z_score.alias("z_score"))
    )
    return scored.where(
        quantize_score(F.abs("z_score")) > quantize_score(lit(z_threshold))
    )


def summarize_positions(df: DataFrame, array_col: str, width: int) -> DataFrame:
    """Compute the moments of the finite values, and `n_missing`, for each array `position` below `width`."""
    entries = df.select(posexplode(array_col).alias("position", "value")).withColumn(
        "value", finite_or_null("value")
    )
    summaries = summarize(entries, "value", ["position"], missing="n_missing")
    positions = df.sparkSession.range(width, numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    all_positions = positions.join(summaries, "position", "left").fillna(
        0, ["n", "n_missing"]
    )
    return all_positions.select("position", "n", "n_missing", "mean", "variance")


def estimate_mean(
    df: DataFrame,
    value_col: str,
    key: str,
    fraction: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute `n_sampled`, `mean_estimate` and its `std_error` from a deterministic sample on the unique `key`."""
    summary = summarize(df.where(is_sampled(key, fraction, seed)), value_col)
    return summary.selectExpr(
        "n AS n_sampled",
        "mean AS mean_estimate",
        "sqrt(try_divide(variance, n)) AS std_error",
    )
