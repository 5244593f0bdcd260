import csv
import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tallyweave.functions.text import tokenize_ascii
from tallyweave.jobs import ratings
from tallyweave.operators.text.hashed_tfidf import HashedTfIdf
from tallyweave.operators.text.neighbors import estimate_labels
from tallyweave.operators.text.rating_model import RatingModel
from tallyweave.operators.vectors.hyperplanes import Hyperplanes
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.queries import reviews, reviews_sql
from tests.compare import assert_same_rows, data_folder, run_sql, to_tuples
from tests.linear_model import run_gradient_descent
from tests.text_model import bucket_counts, is_train, load_reviews, word_counts


def load_rated_reviews(data_dir):
    return {
        key: row
        for key, row in load_reviews(data_dir).items()
        if None not in (row["review"], row["rating"])
    }


def error_ratio_to_baseline(predictions_df, data_dir):
    """Return the RMSE on rated reviews divided by the RMSE of predicting the mean training rating."""
    mean = np.mean(
        [
            row["rating"]
            for key, row in load_rated_reviews(data_dir).items()
            if is_train(key)
        ]
    )
    y_true, y_pred = np.array(
        to_tuples(predictions_df.select("rating", "prediction").dropna())
    ).T
    return np.linalg.norm(y_true - y_pred) / np.linalg.norm(y_true - mean)


def make_labelled_documents(spark, rows):
    return create_small_dataframe(
        spark, rows, "id int, text string, label int"
    ).withColumn("words", tokenize_ascii("text"))


def test_word_weights_match_numpy_gradient_descent(spark, tables):
    vocabulary = to_tuples(run_sql(reviews_sql.TOP_VOCABULARY, tables))
    rated_reviews = [
        row for row in load_reviews(tables).values() if row["rating"] is not None
    ]
    counts = [word_counts(row["review"]) for row in rated_reviews]
    features = np.array(
        [[tf[word] * idf for word, _, idf in vocabulary] for tf in counts]
    )
    features /= np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1e-300)
    coefficients = run_gradient_descent(
        features, np.array([row["rating"] for row in rated_reviews]), rate=0.1
    )
    terms = ["(bias)", *(word for word, _, _ in vocabulary)]
    assert_same_rows(
        reviews.rating_word_weights(spark, tables),
        zip(terms, coefficients, strict=True),
    )


def test_hashed_model_beats_mean_baseline_and_reports_rmse(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    predictions_df = ratings.train_rating_model(
        spark, f"{data_dir}/reviews.parquet", str(tmp_path)
    )
    holdout_rows = [
        (key, row["rating"])
        for key, row in load_rated_reviews(data_dir).items()
        if not is_train(key)
    ]
    assert_same_rows(predictions_df.drop("prediction"), holdout_rows)
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["rmse"] / report["rmse_of_mean"] == pytest.approx(
        error_ratio_to_baseline(predictions_df, data_dir)
    )
    assert error_ratio_to_baseline(predictions_df, data_dir) < 0.7

    model = json.loads((tmp_path / "model.json").read_text())
    example = predictions_df.first()
    counts = bucket_counts(load_rated_reviews(data_dir)[example.review_id]["review"])
    vector = np.array([counts[bucket] * idf for bucket, idf in enumerate(model["idf"])])
    assert vector @ model["weights"] / np.linalg.norm(vector) + model[
        "bias"
    ] == pytest.approx(example.prediction)


def test_holdout_ratings_do_not_leak_into_hashed_model(spark, tmp_path):
    def train_and_predict(holdout_rating):
        samples = [("bad", 1), ("good", 5), ("", 3)] * 20
        rows = [
            (key, text, rating if is_train(key) else holdout_rating)
            for key, (text, rating) in enumerate(samples)
        ]
        path = f"{tmp_path}/{holdout_rating}.parquet"
        create_small_dataframe(
            spark, rows, "review_id bigint, review string, rating int"
        ).write.parquet(path)
        return ratings.train_rating_model(
            spark, path, f"{tmp_path}/out{holdout_rating}", buckets=16
        ).drop("rating")

    assert_same_rows(train_and_predict(0), to_tuples(train_and_predict(10)))


def test_missing_rating_estimates_beat_mean_baseline(spark):
    data_dir = data_folder("sf0.01")
    estimates_df = reviews.missing_rating_estimates(spark, data_dir)
    ratings_by_id = {
        key: row["rating"]
        for key, row in load_reviews(data_dir).items()
        if row["review"] is not None
    }
    expected = [
        (key, rating)
        for key, rating in ratings_by_id.items()
        if rating is None or not is_train(key)
    ]
    assert_same_rows(estimates_df.select("review_id", "rating"), expected)
    assert error_ratio_to_baseline(estimates_df, data_dir) < 0.6


def test_estimate_labels_returns_cosine_weighted_mean(spark):
    train_df = make_labelled_documents(
        spark,
        [
            (1, "great", 5),
            (2, "great calm", 4),
            (3, "awful", 1),
            (4, "awful", 1),
            (5, "", 3),
        ],
    )
    test_df = make_labelled_documents(
        spark, [(6, "great", 0), (7, "Great!", None), (8, "unheard", 2)]
    )
    cosine = math.log(2) / math.hypot(math.log(2), math.log(3))
    weighted_mean = (5 + 4 * cosine) / (1 + cosine)
    expected = [(6, 0, 2, weighted_mean), (7, None, 2, weighted_mean), (8, 2, 0, 2.8)]
    assert_same_rows(estimate_labels(train_df, test_df, "id", "label"), expected)


def test_estimate_labels_matches_identical_texts_with_large_vocabulary(spark, any_size):
    rows = [
        (doc_id, f"own{doc_id} word{doc_id} stay", doc_id % 5 + 1)
        for doc_id in range(1000)
    ]
    test_df = make_labelled_documents(
        spark, [(doc_id, text, None) for doc_id, text, _ in rows]
    )
    expected = [(doc_id, None, 1, float(label)) for doc_id, _, label in rows]
    assert_same_rows(
        estimate_labels(make_labelled_documents(spark, rows), test_df, "id", "label"),
        expected,
    )


def test_loaded_tfidf_pipeline_applies_fitted_idf_to_new_data(spark, tmp_path):
    train_df, test_df = (
        create_small_dataframe(spark, rows, "counts string")
        for rows in ([("a b",), ("A",)], [("b B c",), (None,)])
    )
    stage = HashedTfIdf(inputCol="counts").setOutputCol("vector").setNumFeatures(1000)
    Pipeline(stages=[stage]).fit(train_df).save(f"{tmp_path}/pipeline")
    for text, vector in (
        PipelineModel.load(f"{tmp_path}/pipeline").transform(test_df).collect()
    ):
        idf = {bucket: math.log(3 / 2) for bucket in bucket_counts("b")}
        expected = {
            bucket: tf * idf.get(bucket, math.log(3))
            for bucket, tf in bucket_counts(text or "").items()
        }
        assert dict(zip(vector.indices, vector.values, strict=True)) == pytest.approx(
            expected
        )


def test_loaded_model_matches_fitted_model_on_csv_input(spark, tmp_path):
    rows = [
        (key, text, rating)
        for key, (text, rating) in enumerate([("bad room", 1), ("good room", 5)] * 20)
    ]
    train_df = create_small_dataframe(
        spark, rows, "review_id bigint, review string, rating int"
    )
    train_df.write.parquet(f"{tmp_path}/train.parquet")
    (tmp_path / "new.csv").write_text(
        'Review,Rating\n"good, good",\nbad,2\n,3\n"cut off\nroom,\n'
    )
    ratings.publish_rating_model(
        spark, f"{tmp_path}/train.parquet", f"{tmp_path}/model", buckets=64
    )
    actual_df = ratings.rate_reviews(
        spark, f"{tmp_path}/model", f"{tmp_path}/new.csv", f"{tmp_path}/rated"
    )
    texts_df = create_small_dataframe(
        spark, [("good, good",), ("bad",), ("room",)], "review string"
    )
    expected_df = RatingModel.fit(train_df, "review", "rating", 64).rate(
        texts_df, "review"
    )
    assert_same_rows(
        actual_df.select("norm", "prediction"), to_tuples(expected_df.drop("review"))
    )
    with pytest.raises(TypeError, match="not a hashed"):
        RatingModel.from_document({"kind": "another"})


def test_new_review_rating_job_computes_correct_norms_and_beats_mean_baseline(spark):
    data_dir = data_folder("sf0.01")
    train_rows = load_rated_reviews(data_dir).values()
    doc_freq = Counter(
        bucket for row in train_rows for bucket in bucket_counts(row["review"])
    )
    new_reviews = {
        key: (text, rating)
        for key, text, rating in to_tuples(
            run_sql(reviews_sql.REVIEW_RECORDS, data_dir)
        )
        if text
    }

    def compute_tfidf_norm(text):
        counts = bucket_counts(text).items()
        return math.hypot(
            *(
                tf * math.log((len(train_rows) + 1) / (doc_freq[bucket] + 1))
                for bucket, tf in counts
            )
        )

    actual_df = reviews.new_review_rating_job(spark, data_dir)
    assert_same_rows(
        actual_df.drop("prediction"),
        [(key, compute_tfidf_norm(text)) for key, (text, _) in new_reviews.items()],
    )
    y_true, y_pred = np.array(
        [
            (new_reviews[key][1], pred)
            for key, _, pred in to_tuples(actual_df)
            if new_reviews[key][1] is not None
        ]
    ).T
    assert np.linalg.norm(y_true - y_pred) < 0.7 * np.linalg.norm(
        y_true - np.mean([row["rating"] for row in train_rows])
    )


def test_estimate_labels_falls_back_to_mean_without_informative_terms(spark):
    estimates_df = estimate_labels(
        make_labelled_documents(spark, [(1, "fine", 4)]),
        make_labelled_documents(spark, [(2, "fine", None)]),
        "id",
        "label",
    )
    assert_same_rows(estimates_df, [(2, None, 0, 4.0)])


def test_neighbor_grid_search_matches_brute_force_on_csv_input(spark, tmp_path):
    rated_reviews = load_rated_reviews(data_folder("sf0.001")).values()
    rows = [
        (" ".join(row["review"].split()) or "-", row["rating"]) for row in rated_reviews
    ]
    with open(tmp_path / "reviews.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("Review", "Rating"), *rows])
    results_df = ratings.search_neighbor_settings(
        spark, f"{tmp_path}/reviews.csv", f"{tmp_path}/out", fraction=1.0
    )

    train_mask = np.array([is_train(i) for i in range(len(rows))])
    counts = np.array(
        [
            [tf[bucket] for bucket in range(1000)]
            for tf in (bucket_counts(text) for text, _ in rows)
        ]
    )
    vectors = counts * np.log(
        (train_mask.sum() + 1) / (np.count_nonzero(counts[train_mask], axis=0) + 1)
    )
    signatures = vectors @ Hyperplanes.draw(1000, 5).normals.T >= 0
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([label for _, label in rows])
    cosines = unit_vectors[~train_mask] @ unit_vectors[train_mask].T
    for row in results_df.collect():
        has_collision = (signatures[~train_mask, None] == signatures[None, train_mask])[
            ..., : row.num_tables
        ].any(axis=2)
        weights = cosines * (has_collision & (1 - cosines < row.threshold))
        has_neighbors = weights.any(axis=1)
        errors = (
            weights[has_neighbors]
            @ labels[train_mask]
            / weights[has_neighbors].sum(axis=1)
            - labels[~train_mask][has_neighbors]
        )
        expected = [
            len(has_neighbors),
            has_neighbors.sum(),
            np.count_nonzero(weights) / has_neighbors.sum(),
            np.sqrt(np.mean(errors**2)),
        ]
        assert [
            row.n_test,
            row.n_predicted,
            row.avg_neighbors,
            row.rmse,
        ] == pytest.approx(expected)
    report = json.loads((tmp_path / "out" / "report.json").read_text())
    assert report["best"]["rmse"] == min(
        setting["rmse"] for setting in report["settings"]
    )


def test_sampled_grid_search_beats_mean_baseline(spark):
    data_dir = data_folder("sf0.1")
    results = reviews.rating_search_job(spark, data_dir).collect()
    assert Counter(row.is_best for row in results) == {True: 1, False: 3}
    assert max(row.rmse for row in results) < np.std(
        [row["rating"] for row in load_rated_reviews(data_dir).values()]
    )
