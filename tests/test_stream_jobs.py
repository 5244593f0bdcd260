"""Check that each scheduled streaming job, run incrementally over two batches, matches a single full-table pass."""

import pyarrow.parquet as pq
import pytest

from tallyweave.jobs import streams
from tallyweave.queries import prices_sql, reviews_sql, vectors_sql
from tests.compare import assert_same_rows, data_folder, run_sql, to_tuples
from tests.linear_model import run_gradient_descent, predict, extract_valid_examples


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.fixture
def follow(spark, folder, tmp_path):
    def run_incrementally(job, table_name, *args):
        table = pq.read_table(f"{folder}/{table_name}.parquet")
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch_id, batch in enumerate(
            [table[: len(table) // 2], table[len(table) // 2 :]]
        ):
            pq.write_table(batch, landing_dir / f"{batch_id}.parquet")
            result_df = job(spark, str(landing_dir), f"{tmp_path}/job", *args)
        return result_df

    return run_incrementally


@pytest.fixture
def expect(folder):
    return lambda sql: to_tuples(run_sql(sql, folder))


@pytest.fixture(scope="module")
def observations(folder):
    return pq.read_table(f"{folder}/observations.parquet").to_pylist()


def test_feed_stats_match_batch_query(follow, expect):
    sql = f"WITH {prices_sql.PRICES} SELECT feed_id, {prices_sql.MOMENTS}, count(*) - n FROM prices GROUP BY feed_id"
    assert_same_rows(follow(streams.follow_feeds, "price_lines"), expect(sql))


def test_daily_feed_counts_match_batch_query(follow, expect):
    sql = f"""WITH {prices_sql.PRICES} SELECT feed_id, CAST(priced_at AS DATE), count(*) FROM prices
        WHERE price IS NOT NULL AND priced_at IS NOT NULL GROUP BY ALL"""
    daily_df = follow(streams.follow_feed_days, "price_lines")
    assert_same_rows(
        daily_df.selectExpr("feed_id", "price_date", "n + n_late"), expect(sql)
    )


def test_top_tags_match_batch_query(follow, expect):
    sql = """SELECT tag, count(*) AS n FROM (SELECT unnest(string_split(tags_lastfm, ';')) AS tag FROM artists)
        WHERE tag <> '' GROUP BY tag ORDER BY n DESC, tag LIMIT 10"""
    assert_same_rows(follow(streams.follow_tags, "artists").drop("place"), expect(sql))


def test_vocabulary_matches_batch_query(follow, expect):
    assert_same_rows(
        follow(streams.follow_vocabulary, "reviews"), expect(reviews_sql.TOP_VOCABULARY)
    )


def test_review_scores_match_batch_query(spark, follow, expect, folder, tmp_path):
    reviews_df = spark.read.parquet(f"{folder}/reviews.parquet")
    reviews_df.selectExpr(
        "review_id", "review", "date '2024-01-01' AS posted_at"
    ).write.parquet(f"{tmp_path}/history")
    scores_df = follow(
        streams.follow_review_scores, "reviews", f"{tmp_path}/history", "2024-02-01"
    )
    assert_same_rows(scores_df, expect(reviews_sql.TFIDF_SCORES))


def test_predictions_match_batch_scoring(follow, expect, folder, observations):
    _, bias, weights = max(
        expect(
            "SELECT model_id, bias, weights FROM linear_models WHERE len(weights) = 10"
        )
    )
    rows, features, _ = extract_valid_examples(
        [row | {"label": 0.0} for row in observations], "row_id"
    )
    predictions_df = follow(
        streams.follow_predictions,
        "observations",
        f"{folder}/linear_models.parquet",
        10,
    )
    expected = zip(
        [row["row_id"] for row in rows],
        predict([bias, *weights], features),
        strict=True,
    )
    assert_same_rows(predictions_df.drop("label"), expected)


def test_incremental_model_matches_batch_fit(follow, observations):
    _, features, labels = extract_valid_examples(observations, "row_id")
    assert_same_rows(
        follow(streams.follow_model, "observations", 10).drop("n"),
        enumerate(run_gradient_descent(features, labels)),
    )


def test_drift_model_warm_starts_from_previous_batch(follow, observations):
    midpoint = len(observations) // 2
    first_model = run_gradient_descent(
        *extract_valid_examples(observations[:midpoint], "row_id")[1:], steps=100
    )
    second_model = run_gradient_descent(
        *extract_valid_examples(observations[midpoint:], "row_id")[1:],
        steps=100,
        start=first_model,
    )
    history_df = follow(streams.follow_drift, "observations", 10).select(
        "batch", "bias", "weights"
    )
    assert_same_rows(
        history_df,
        [(0, first_model[0], first_model[1:]), (1, second_model[0], second_model[1:])],
    )


def test_lsh_pairs_match_batch_query(follow, expect, folder):
    matches_df = follow(
        streams.follow_matches, "review_vectors", f"{folder}/probe_vectors.parquet", 128
    )
    assert_same_rows(
        matches_df, [row[:3] for row in expect(vectors_sql.LSH_MATCH_AUDIT)]
    )
