"""Streaming job tests. Each job is stopped after every batch and replays its last stored batch on restart."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from tallyweave.operators.regression.fitting import GradientDescent
from tallyweave.operators.vectors.hyperplanes import Hyperplanes
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.streaming import prices, regression, reviews, tags, vectors
from tallyweave.streaming.job import read_parquet_stream
from tests.compare import assert_same_rows
from tests.linear_model import run_gradient_descent, compute_rmse

OBSERVATION_SCHEMA = "row_id bigint, features array<double>, label double"
REVIEW_SCHEMA = "review_id bigint, review string"


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batches(create_job, schema, *batches):
        for rows in batches:
            create_small_dataframe(spark, rows, schema).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/landing")
            result = create_job(
                read_parquet_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/job"
            ).catch_up()
            delete_last_commit(tmp_path / "job" / "progress" / "commits")
        return result

    return run_batches


def delete_last_commit(commits_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the batch output was written."""
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_track_feeds_aggregates_statistics_across_batches(deliver):
    batches = [(None, "1"), (2, "x")], [(None, "3"), (None, "")]
    result = deliver(prices.track_feeds, "feed_id bigint, line string", *batches)
    assert_same_rows(result, [(None, 2, 2.0, 1.0, 1), (2, 0, None, None, 1)])


def test_running_job_picks_up_new_files(spark, tmp_path):
    def write_batch(line):
        batch_df = create_small_dataframe(
            spark, [(1, line)], "feed_id bigint, line string"
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/landing")

    write_batch("1")
    job = prices.track_feeds(
        read_parquet_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/job"
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        write_batch("3")
        # Wait twice: the first call can return after a directory listing that began before the file was written.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [(1, 2, 2.0, 1.0, 0)])


def test_lateness_uses_per_row_event_and_arrival_times(deliver):
    noon = datetime(2024, 1, 15, 12)
    day = timedelta(days=1)
    result = deliver(
        prices.track_feed_days,
        "feed_id bigint, priced_at timestamp_ntz, arrived_at timestamp_ntz, line string",
        [(1, noon + 30 * day, noon + 40 * day, "9"), (1, noon, noon + day, "1")],
        [(1, None, noon, "9"), (2, noon, noon, "x")],
        [(1, noon, noon, "3"), (1, noon, noon + day + timedelta(microseconds=1), "9")],
    )
    assert_same_rows(
        result,
        [
            (1, noon.date(), 2, 1, 2.0, 1.0),
            (1, (noon + 30 * day).date(), 0, 1, None, None),
        ],
    )


def test_batch_rewrites_only_affected_date_partitions(deliver):
    schema = (
        "feed_id bigint, priced_at timestamp_ntz, arrived_at timestamp_ntz, line string"
    )
    rows = [
        (1, datetime(2024, 1, day), datetime(2024, 1, day), "1") for day in (1, 2, 3)
    ]
    old_files = set(deliver(prices.track_feed_days, schema, rows).inputFiles())
    result = deliver(prices.track_feed_days, schema, rows[:1])
    assert (
        len(old_files),
        len(set(result.inputFiles()) - old_files),
        len(old_files - set(result.inputFiles())),
    ) == (3, 1, 1)
    assert_same_rows(
        result.selectExpr("day(price_date)", "n"), [(1, 2), (2, 1), (3, 1)]
    )


def test_top_tags_retain_tag_missing_from_latest_batch(deliver):
    batches = [(["rock", "rock", "rock", "pop"],)], [(["jazz", "jazz"],)]
    result = deliver(
        lambda stream, job_dir: tags.track_top_tags(stream, job_dir, k=2),
        "tags array<string>",
        *batches,
    )
    assert_same_rows(result, [(1, "rock", 3), (2, "jazz", 2)])


def test_tag_entering_top_k_includes_earlier_counts(deliver):
    batches = [(["rock", "rock", "pop"],)], [(["pop"],), (["pop"],), (None,)]
    result = deliver(
        lambda stream, job_dir: tags.track_top_tags(stream, job_dir, k=1),
        "tags array<string>",
        *batches,
    )
    assert_same_rows(result, [(1, "pop", 3)])


def test_track_vocabulary_deduplicates_reviews(deliver):
    batches = [(1, "a a b"), (1, "a a b"), (2, None)], [(1, "a a b"), (3, "A")]
    result = deliver(reviews.track_vocabulary, REVIEW_SCHEMA, *batches)
    assert_same_rows(result, [("a", 2, math.log(4 / 3)), ("b", 1, math.log(2))])


def test_reviews_are_scored_once_with_initial_vocabulary(spark, deliver):
    histories = iter([[(1, "a"), (2, "")], [(1, "b"), (2, "")]])

    def create_job(stream, job_dir):
        return reviews.score_reviews(
            stream,
            create_small_dataframe(spark, next(histories), REVIEW_SCHEMA),
            job_dir,
        )

    result = deliver(
        create_job, REVIEW_SCHEMA, [(5, "a a b")], [(5, "a a b"), (6, "b a")]
    )
    assert_same_rows(result, [(5, "a", 2 * math.log(3 / 2)), (6, "a", math.log(3 / 2))])


def test_predictions_are_appended_exactly_once(spark, deliver):
    models = create_small_dataframe(
        spark,
        [(1, [2.0], 1.0), (2, [], 0.0)],
        "model_id bigint, weights array<double>, bias double",
    )
    batches = [(1, [1.0], 4.0), (2, None, 4.0)], [(3, [2.0], math.nan)]
    result = deliver(
        lambda stream, job_dir: regression.score_rows(stream, models, job_dir, 1),
        OBSERVATION_SCHEMA,
        *batches,
    )
    assert_same_rows(result, [(1, 3.0, 4.0), (3, 5.0, None)])


def test_refitted_model_matches_training_from_scratch(deliver):
    batches = [(1, None, 1.0)], [(2, [1.0], 2.0)], [(3, [1.0], None)], [(4, [2.0], 4.0)]
    result = deliver(
        lambda stream, job_dir: regression.refit_model(
            stream, job_dir, 1, GradientDescent(2, 0.1)
        ),
        OBSERVATION_SCHEMA,
        *batches,
    )
    assert_same_rows(result, [(0, 0.78, 2), (1, 1.32, 2)])


def test_online_model_adapts_to_concept_drift(deliver):
    features = np.array([[-1.0], [0.0], [2.0]])
    label_batches = [2 * features[:, 0], -3 * features[:, 0]]
    batches = [
        [(0, row, label) for row, label in zip(features, labels, strict=True)]
        for labels in label_batches
    ]
    optimizer = GradientDescent(20, 0.1)
    result = deliver(
        lambda stream, job_dir: regression.train_online(stream, job_dir, 1, optimizer),
        OBSERVATION_SCHEMA,
        *batches,
    )

    model, expected = [0.0, 0.0], []
    for batch_id, labels in enumerate(label_batches):
        rmse_before = compute_rmse(model, features, labels)
        model = run_gradient_descent(features, labels, 20, 0.1, start=model)
        expected.append(
            (
                batch_id,
                3,
                rmse_before,
                compute_rmse(model, features, labels),
                model[1:],
                model[0],
            )
        )
    assert_same_rows(result, expected)
    assert model[1] == pytest.approx(-3, abs=0.05)


def test_matches_are_appended_exactly_once(spark, deliver):
    probes = create_small_dataframe(
        spark,
        [(7, [1.0, 0.0]), (8, [0.0, 0.0])],
        "probe_id bigint, features array<float>",
    )

    def create_job(stream, job_dir):
        return vectors.match_probes(
            stream, probes, job_dir, Hyperplanes.draw(2, 5), 0.7
        )

    batches = [(1, [2.0, 0.0]), (2, [0.0, 1.0])], [(3, [4.0, 3.0]), (4, [])]
    result = deliver(create_job, "vec_id bigint, features array<float>", *batches)
    assert_same_rows(result, [(1, 7, 0.0), (3, 7, 0.2)])
