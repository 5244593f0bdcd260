"""Quality rules with cutoffs calibrated to bound the false rejection rate (the fraction of good documents rejected).

Implements risk control by hypothesis testing (Angelopoulos et al. 2021). One third of the labeled texts is used to fit
a candidate cutoff for each rule. The candidates are scaled together over a grid of steps, and the remaining two thirds
(the holdout) are used for an exact binomial test of each step in each stratum. The steps are nested, which allows
fixed-sequence testing; a Bonferroni correction is applied across strata. Only DataFrame functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    col,
    desc,
    exp,
    explode,
    expr,
    inline,
    isnotnull,
    lead,
    lit,
    log,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyweave.llm.quality_signals import RULES, fails_base_rules, measure, rule_score
from tallyweave.plans.generators import with_column_once
from tallyweave.plans.joins import LookupTable
from tallyweave.plans.workspace import checkpoint

# Step s multiplies every candidate cutoff by 2^(s / _STEPS_PER_DOUBLING).
_STEPS_PER_DOUBLING = 8
_FIRST_STEP, _LAST_STEP = -8, 40
_SHARE_BINS = 200
# Cost of rejecting a good document relative to accepting a bad one, used when selecting cutoffs.
_REJECTION_COST = 4
# A rule is used if it removes at least this many bad texts net of that cost, regardless of its recall.
_MIN_GAIN = 2


@dataclass(frozen=True)
class QualityGate:
    """Calibrated quality filter: a candidate cutoff per rule, plus the certified per-stratum and pooled steps."""

    stratum: str
    proposals: dict[str, float]
    steps: LookupTable
    pooled_step: int | None

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        stratum: str = "lang",
        max_false_rejection: float = 0.05,
        confidence: float = 0.95,
    ) -> "QualityGate":
        """Calibrate on all documents (`doc_id`, `text`, stratum) that have a label (`doc_id`, `quality`; 1 is good).

        With probability `confidence`, jointly across strata, the cutoffs reject at most `max_false_rejection` of the
        good texts that pass the base rules. The certified step with the lowest weighted error count is selected.

        Labels containing a null are ignored. Texts are deduplicated within each stratum and count as good if any of
        their labels is good. Null is treated as its own stratum.
        """
        doc_labels = (
            labels.dropna(subset=["doc_id", "quality"])
            .groupBy("doc_id")
            .agg(expr("max(quality > 0) AS good"))
        )
        texts = docs.select("doc_id", "text", col(stratum).alias("_stratum"))
        labeled = checkpoint(
            with_column_once(
                LookupTable(doc_labels, ["doc_id"]).join(texts),
                "counts",
                measure(col("text")),
            )
            .where(~fails_base_rules(col("counts")))
            .groupBy("_stratum", xxhash64("text").alias("digest"), "counts")
            .agg(F.max("good").alias("good"))
        )
        is_train = pmod("digest", lit(3)) == 0
        cutoffs = _propose_cutoffs(labeled.where(is_train))
        holdout = labeled.where(~is_train).withColumn(
            "needed", _tightest_passing_step(col("counts"), cutoffs)
        )
        steps = _certify_steps(holdout, max_false_rejection, 1 - confidence)
        pooled = steps.where("pooled").first()
        stratum_steps = LookupTable(
            steps.where("NOT pooled").select(
                "_stratum", struct("step").alias("_tested")
            ),
            ["_stratum"],
        )
        return cls(stratum, cutoffs, stratum_steps, pooled and pooled.step)

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the `counts` (see `measure`), `base_failed`, `kept` and `guarantee` columns.

        `guarantee` is `stratum` if the stratum has enough labels to be tested separately. Other strata fall back to
        the cutoffs certified across all strata (`pooled`). If there are none, only the base rules apply (`none`).

        Each row is evaluated independently on its full text, regardless of its ID. Null and empty texts fail the base
        rules, and a score equal to its cutoff passes. Empty input produces empty output.
        """
        joined = self.steps.join(
            docs.drop("_tested").withColumn("_stratum", col(self.stratum)), "left"
        )
        is_tested = isnotnull("_tested")
        counts = col("counts")
        step = when(is_tested, col("_tested.step")).otherwise(lit(self.pooled_step))
        result_columns = {
            "base_failed": fails_base_rules(counts),
            "kept": ~fails_base_rules(counts)
            & coalesce(
                _tightest_passing_step(counts, self.proposals) <= step, lit(True)
            ),
            "guarantee": when(is_tested, "stratum").otherwise(
                "none" if self.pooled_step is None else "pooled"
            ),
        }
        with_counts = with_column_once(joined, "counts", measure(col("text")))
        return with_counts.withColumns(result_columns).drop("_stratum", "_tested")


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF, P(X <= `successes`). Terms are computed in log space to avoid underflow."""

    def add_term(state: Column, count: Column) -> Column:
        ratio = (trials - count) / (count + 1) * (probability / (1 - probability))
        log_term, total = state["term"], state["sum"]
        return struct(
            (log_term + log(ratio)).alias("term"), (total + exp(log_term)).alias("sum")
        )

    initial_state = struct(
        (trials * math.log1p(-probability)).alias("term"), lit(0.0).alias("sum")
    )
    return aggregate(sequence(lit(0), successes), initial_state, add_term)["sum"]


def _propose_cutoffs(labeled: DataFrame) -> dict[str, float]:
    """Fit each rule independently and return the midpoint of its best cutoff range. Omit rules below `_MIN_GAIN`."""
    bins = [
        struct(lit(rule), ceil(rule_score(col("counts"), rule) * _SHARE_BINS))
        for rule in RULES
    ]
    rule_window = Window.partitionBy("rule").orderBy(desc("bin"))
    best_cutoffs = (
        labeled.select("good", inline(array(*bins)).alias("rule", "bin"))
        .groupBy("rule", "bin")
        .agg(expr(f"sum(if(good, -{_REJECTION_COST}, 1)) AS gain"))
        .withColumn("gain", F.sum("gain").over(rule_window))
        .withColumn(
            "cutoff",
            (col("bin") - 1 + lead("bin").over(rule_window)) / (2 * _SHARE_BINS),
        )
        .groupBy("rule")
        .agg(expr("max(struct(gain, cutoff)) FILTER (WHERE cutoff > 0) AS best"))
        .where(col("best.gain") >= _MIN_GAIN)
    )
    return dict(sorted(best_cutoffs.select("rule", "best.cutoff").collect()))


def _tightest_passing_step(counts: Column, cutoffs: dict[str, float]) -> Column:
    """Return the strictest step at which a text passes every rule."""
    min_ratio = lit(2 ** (_FIRST_STEP / _STEPS_PER_DOUBLING))
    max_ratio = array_max(
        array(
            min_ratio,
            *(rule_score(counts, rule) / cutoff for rule, cutoff in cutoffs.items()),
        )
    )
    return ceil(log2(max_ratio) * _STEPS_PER_DOUBLING)


def _certify_steps(holdout: DataFrame, risk: float, alpha: float) -> DataFrame:
    """Return the best certified `step` (or null) for each stratum large enough to test, and for all strata `pooled`."""
    error_counts = checkpoint(
        holdout.groupBy("_stratum", "needed", "good")
        .count()
        .withColumn("step", explode(sequence(lit(_FIRST_STEP), lit(_LAST_STEP))))
        .groupingSets([["step", "_stratum"], ["step"]], "step", "_stratum")
        .agg(
            expr("grouping(_stratum) = 1 AS pooled"),
            expr("sum(if(good, count, 0)) AS trials"),
            expr("sum(if(good AND needed > step, count, 0)) AS lost"),
            expr("sum(if(NOT good AND needed <= step, count, 0)) AS missed"),
        )
    )
    min_p_value = F.pow(lit(1 - risk), "trials")
    num_tests = error_counts.where((col("step") == 0) & (min_p_value <= alpha)).count()
    adjusted_alpha = alpha / max(num_tests, 1)
    p_value = when(
        col("lost") < risk * col("trials"),
        binomial_tail(col("lost"), col("trials"), risk),
    )
    sort_key = struct(
        _REJECTION_COST * col("lost") + col("missed"), F.abs("step"), col("step")
    )
    return (
        error_counts.where(min_p_value <= adjusted_alpha)
        .groupBy("pooled", "_stratum")
        .agg(F.min(when(p_value <= adjusted_alpha, sort_key))["step"].alias("step"))
    )
