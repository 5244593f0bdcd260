import math
from datetime import datetime
from fractions import Fraction
from statistics import fmean, pvariance

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tallyweave.functions.draws import is_sampled
from tallyweave.jobs import prices
from tallyweave.operators.moments import (
    merge_summaries,
    find_outliers,
    compute_cumulative_summaries,
    summarize,
)
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.queries import prices_sql
from tallyweave.queries.prices import sampled_price_mean
from tallyweave.sources.lines import read_lines
from tallyweave.sources.numeric import parse_numbers, parse_summaries
from tests.compare import assert_same_rows, data_folder, run_sql, to_tuples

SUMMARY_SCHEMA = "n bigint, mean double, variance double"
PRICE_LINE_SCHEMA = "line_id bigint, file_name string, feed_id bigint, arrived_at timestamp_ntz, line string"


@pytest.fixture
def price_files(tmp_path):
    folder = tmp_path / "prices"
    folder.mkdir()
    # The invalid price lines are synthetic test data.
    for name, content in {
        "a": "1\n2\n",
        "b": "3\n\n4\n",
        "c": "5\n$9\n6\n",
        "d": "none\n",
    }.items():
        (folder / name).write_text(content)
    return str(folder)


def read_output_lines(folder):
    return [
        line for part in folder.glob("part-*") for line in part.read_text().splitlines()
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(-1000, 1000)), min_size=1),
    st.sampled_from([0.0, 1e9]),
)
def test_merge_is_accurate_for_any_chunking_or_offset(spark, chunked_values, offset):
    rows = [(chunk, value + offset) for chunk, value in chunked_values]
    values = [value for _, value in rows]
    merged_df = merge_summaries(
        summarize(
            create_small_dataframe(spark, rows, "chunk int, value double"),
            "value",
            ["chunk"],
        )
    )
    assert_same_rows(
        merged_df, [(len(values), fmean(values), pvariance(values))], tolerance=1e-6
    )


def test_merging_skewed_chunks_preserves_small_variance(spark):
    summaries = [
        (3 * 10**11, 48000.01, 1e-4),
        (10**11, 48000.05, 1e-4),
        (1, 48000.02, 0.0),
        (0, None, None),
    ]
    assert_same_rows(
        merge_summaries(create_small_dataframe(spark, summaries, SUMMARY_SCHEMA)),
        [(4 * 10**11 + 1, 48000.02, 4e-4)],
    )


@pytest.mark.parametrize("order", [1, -1])
def test_merging_single_outlier_with_large_chunk_is_numerically_stable(spark, order):
    summaries = [(1, 0.0, 0.0), (999_999_999_999, 48000.01, 0.0001)][::order]
    mean = sum(n * Fraction(chunk_mean) for n, chunk_mean, _ in summaries) / 10**12
    variance = (
        sum(
            n * (Fraction(chunk_variance) + (Fraction(chunk_mean) - mean) ** 2)
            for n, chunk_mean, chunk_variance in summaries
        )
        / 10**12
    )
    summaries_df = create_small_dataframe(
        spark,
        [(*summary, day) for day, summary in enumerate(summaries)],
        f"{SUMMARY_SCHEMA}, day int",
    )
    cumulative_df = (
        compute_cumulative_summaries(summaries_df, [], "day")
        .where("day = 1")
        .select("n", "mean", "variance")
    )
    for merged_df in (merge_summaries(summaries_df), cumulative_df):
        assert_same_rows(
            merged_df, [(10**12, float(mean), float(variance))], tolerance=1e-12
        )


def test_null_variance_propagates_only_to_merged_variance(spark):
    assert_same_rows(
        merge_summaries(
            create_small_dataframe(
                spark, [(1, 2.0, 0.0), (3, 6.0, None)], SUMMARY_SCHEMA
            )
        ),
        [(4, 5.0, None)],
    )
    assert_same_rows(
        merge_summaries(create_small_dataframe(spark, [], SUMMARY_SCHEMA)),
        [(0, None, None)],
    )


def test_z_score_of_exactly_three_is_not_an_outlier(spark, any_size):
    rows = (
        [(1, 0.1)] * 9
        + [(1, 0.7)]
        + [(None, 0.0)] * 16
        + [(None, 1.0)]
        + [(2, 0.1)] * 50
    )
    assert_same_rows(
        find_outliers(
            create_small_dataframe(spark, rows, "feed int, price double"),
            "price",
            ["feed"],
        ),
        [(None, 1.0, 4.0)],
    )


def test_mean_and_variance_are_written_as_one_line(spark, price_files, tmp_path):
    assert_same_rows(
        prices.mean_price(spark, price_files, f"{tmp_path}/mean", strict=False),
        [(6, 3.5, 3)],
    )
    assert read_output_lines(tmp_path / "mean") == ["3.5"]
    assert_same_rows(
        prices.price_variance(spark, price_files, f"{tmp_path}/variance", strict=False),
        [(6, 35 / 12, 3)],
    )


def test_strict_mode_error_identifies_malformed_line(spark, price_files, tmp_path):
    assert_same_rows(
        prices.mean_price(spark, f"{price_files}/a", f"{tmp_path}/clean"), [(2, 1.5, 0)]
    )
    with pytest.raises(PySparkException, match=r"/c: '\$9' is not a number"):
        prices.mean_price(spark, f"{price_files}/c", f"{tmp_path}/dirty")
    assert not (tmp_path / "dirty").exists()


def test_import_quarantines_invalid_lines_with_line_numbers(
    spark, price_files, tmp_path
):
    prices.import_prices(spark, price_files, f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/outcome=quarantined").select(
        "line_no", "line", "status"
    )
    assert_same_rows(
        quarantine_df,
        [(2, "", "blank"), (2, "$9", "malformed"), (1, "none", "malformed")],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/outcome=accepted").selectExpr("sum(price)"),
        [(21.0,)],
    )


def test_per_file_summaries_merge_to_overall_statistics(spark, price_files, tmp_path):
    prices.summarize_price_files(spark, price_files, f"{tmp_path}/out")
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "2 1.5 0.25",
        "2 3.5 0.25",
        "2 5.5 0.25",
    ]
    assert_same_rows(
        merge_summaries(parse_summaries(read_lines(spark, f"{tmp_path}/out"))),
        [(6, 3.5, 35 / 12)],
    )


def test_feed_statistics_resume_idempotently(spark, tmp_path):
    history_df = create_small_dataframe(
        spark,
        [(1, None, "2 1.5 0.25")] * 2,
        "chunk_id int, feed_id bigint, line string",
    )
    days = [datetime(2024, 1, day) for day in (1, 2, 3)]
    rows = [
        (1, "a", None, days[0], "3"),
        (2, "b", None, days[1], "4"),
        (3, "c", 7, days[2], "9"),
    ]
    lines_df = create_small_dataframe(spark, rows, PRICE_LINE_SCHEMA)
    for run_cutoffs in ([days[0]], [days[0], days[2], days[1], days[2]]):
        statistics = prices.FeedStatistics(spark, str(tmp_path))
        statistics.store_history(history_df)
        for cutoff in run_cutoffs:
            statistics.merge_arrivals(lines_df, cutoff)
    assert_same_rows(statistics.read(), [(None, 4, 2, 2.5, 1.25), (7, 1, 1, 9.0, 0.0)])


def test_incremental_update_with_late_data_matches_full_recompute(spark, tmp_path):
    days = [datetime(2024, 1, day) for day in (1, 2, 3)]
    initial_rows = [(5, "a", 1, days[0], "1"), (6, "c", 1, days[2], "3")]
    late_rows = [(1, "b", 1, days[1], "100"), (2, "d", 2, days[2], "7")]
    late_rows += [(9, "c", 1, days[2], "4"), (3, "e", 3, days[0], "x")]
    paths = [f"{tmp_path}/{name}" for name in ("history", "lines", "out")]
    create_small_dataframe(
        spark, [], "chunk_id int, feed_id bigint, line string"
    ).write.parquet(f"{tmp_path}/history")
    for rows, batch_count in [(initial_rows, 2), (late_rows, 1), ([], 3)]:
        create_small_dataframe(spark, rows, PRICE_LINE_SCHEMA).write.mode(
            "append"
        ).parquet(f"{tmp_path}/lines")
        statistics_df = prices.update_feed_statistics(spark, *paths, batch_count)
    assert_same_rows(
        statistics_df,
        [(1, 4, 4, 27.0, float(pvariance([1, 3, 100, 4]))), (2, 1, 1, 7.0, 0.0)],
    )


def test_sampled_mean_is_within_error_bounds(spark):
    folder = data_folder("sf0.01")
    [(n, mean, variance)] = to_tuples(
        run_sql(
            f"WITH {prices_sql.PRICES} SELECT {prices_sql.MOMENTS} FROM prices", folder
        )
    )
    sample_size, estimate, standard_error = sampled_price_mean(spark, folder).first()
    assert abs(sample_size - 0.05 * n) <= 5 * math.sqrt(0.0475 * n)
    assert abs(estimate - mean) <= 6 * math.sqrt(variance / sample_size)

    sample_df = spark.read.parquet(f"{folder}/price_lines.parquet").where(
        is_sampled("line_id")
    )
    values = [
        price
        for (price,) in parse_numbers(sample_df, "price")
        .select("price")
        .dropna()
        .collect()
    ]
    expected = [len(values), fmean(values), math.sqrt(pvariance(values) / len(values))]
    assert [sample_size, estimate, standard_error] == pytest.approx(expected)
