import json
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyweave.jobs import regression as jobs
from tallyweave.operators.regression import summary as summary_module
from tallyweave.operators.regression.fitting import GradientDescent, least_squares
from tallyweave.operators.regression.model import DivergenceError
from tallyweave.operators.regression.summary import Summary, summarize
from tallyweave.operators.regression.validation import grid_search
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.queries import regression, regression_sql
from tests.compare import assert_same_rows, data_folder, run_sql, to_tuples
from tests.linear_model import (
    run_gradient_descent,
    compute_rmse,
    predict,
    extract_valid_examples,
)

EXAMPLE_SCHEMA = "features array<double>, label double"


@pytest.fixture
def observations(tables):
    return extract_valid_examples(
        pq.read_table(f"{tables}/observations.parquet").to_pylist(), "row_id"
    )


@pytest.mark.parametrize("widest_summarized", [0, 1])
def test_two_gradient_steps_match_hand_computed_coefficients(spark, widest_summarized):
    df = create_small_dataframe(spark, [([1.0], 2.0), ([2.0], 4.0)], EXAMPLE_SCHEMA)
    for shrink, expected in [(False, [0.78, 1.32]), (True, [0.78, 0.82])]:
        model = GradientDescent(2, 0.1, shrink).fit_rows(df, 1, widest_summarized)
        assert model.coefficients == pytest.approx(expected)
    assert GradientDescent(2).fit_rows(df.limit(0), 1, widest_summarized) is None
    with pytest.raises(DivergenceError):
        GradientDescent(3, 1e200).fit_rows(df, 1, widest_summarized)


def test_fitted_coefficients_match_numpy(spark, tables, observations):
    _, features, labels = observations
    assert_same_rows(
        regression.linreg_fit(spark, tables),
        enumerate(run_gradient_descent(features, labels)),
    )
    assert_same_rows(
        regression.linreg_fit_shrink(spark, tables),
        enumerate(run_gradient_descent(features, labels, shrink=True)),
    )
    ols_solution = np.linalg.lstsq(
        np.column_stack([np.ones(len(labels)), features]), labels
    )[0].tolist()
    expected = [
        (term, value, compute_rmse(ols_solution, features, labels))
        for term, value in enumerate(ols_solution)
    ]
    assert_same_rows(regression.linreg_fit_to_convergence(spark, tables), expected)


def test_least_squares_handles_extreme_scales_offsets_and_collinear_features(spark):
    x, y, z = np.random.default_rng(0).normal(size=(3, 200))
    features = np.column_stack([x * 1e-9, y * 1e9, z + 1e6, np.full(200, 0.1), y * 1e9])
    summary = summarize(
        create_small_dataframe(
            spark, zip(features, x + 2 * y + 3 * z, strict=True), EXAMPLE_SCHEMA
        ),
        5,
    )
    model = least_squares(summary)
    assert model.coefficients == pytest.approx(
        [-3e6, 1e9, 1e-9, 3, 0, 1e-9], rel=1e-6, abs=0
    )
    assert summary.rmse(model) < 1e-8


def test_constant_feature_keeps_zero_weight_after_many_merges():
    x, noise = np.random.default_rng(0).normal(size=(2, 1000))
    raw_summary = Summary(
        1000, np.column_stack([np.ones(1000), np.full(1000, 0.1), x, 2 * x + noise])
    )
    partial_summary = merged_summary = Summary.merge([raw_summary])
    for _ in range(50_000):
        merged_summary = Summary.merge([merged_summary, partial_summary])
    assert least_squares(merged_summary).coefficients == pytest.approx(
        least_squares(partial_summary).coefficients
    )
    assert least_squares(merged_summary).weights[0] == 0


def test_fits_one_model_per_site(spark, tables, observations, any_size, monkeypatch):
    monkeypatch.setattr(
        summary_module, "_MOST_HELD_GROUPS", 2 if any_size == "large" else 1000
    )
    rows, features, labels = observations
    expected = []
    for site_id in {row["site_id"] for row in rows}:
        mask = [row["site_id"] == site_id for row in rows]
        model = run_gradient_descent(features[mask], labels[mask])
        expected.append(
            (
                site_id,
                sum(mask),
                model[1:],
                model[0],
                compute_rmse(model, features[mask], labels[mask]),
            )
        )
    assert_same_rows(regression.linreg_per_site(spark, tables), expected)


def test_diverging_site_does_not_affect_other_sites(spark):
    rows = [("calm", [1.0], 2.0), ("wild", [1e4], 2.0), ("still", [1e4], 0.0)]
    models_df = GradientDescent().fit_groups(
        create_small_dataframe(spark, rows, f"site string, {EXAMPLE_SCHEMA}"),
        1,
        ["site"],
    )
    assert_same_rows(
        models_df,
        [
            ("calm", 1, [1.0], 1.0, 0.0),
            ("wild", 1, None, None, None),
            ("still", 1, [0.0], 0.0, 0.0),
        ],
    )


def test_grid_search_evaluates_on_last_20_percent_of_rows(spark, tables, observations):
    _, features, labels = observations
    train_size = len(labels) * 4 // 5
    train = (features[:train_size], labels[:train_size])
    test = (features[train_size:], labels[train_size:])
    models = {
        (rate, steps): run_gradient_descent(*train, steps, rate)
        for rate, steps in product((0.001, 0.01, 0.1), (101, 1001))
    }
    best_params = min(models, key=lambda params: compute_rmse(models[params], *test))
    expected = [
        (
            *params,
            compute_rmse(model, *train),
            compute_rmse(model, *test),
            params == best_params,
        )
        for params, model in models.items()
    ]
    assert_same_rows(regression.linreg_rate_search(spark, tables), expected)


def test_grid_search_never_selects_diverged_model(spark):
    df = create_small_dataframe(
        spark, [(key, [1.0], 2.0) for key in range(5)], f"key int, {EXAMPLE_SCHEMA}"
    )
    results_df = grid_search(df, 1, "key", rates=[0.1, 50.0], steps=[1001])
    assert_same_rows(
        results_df, [(0.1, 1001, 0.0, 0.0, True), (50.0, 1001, None, None, False)]
    )


def test_cross_validation_excludes_test_fold_from_training(spark, tables, observations):
    _, features, labels = observations
    expected = []
    for fold in range(5):
        in_fold = 5 * np.arange(len(labels)) // len(labels) == fold
        model = run_gradient_descent(features[~in_fold], labels[~in_fold])
        expected.append(
            (
                fold,
                sum(~in_fold),
                sum(in_fold),
                compute_rmse(model, features[in_fold], labels[in_fold]),
            )
        )
    assert_same_rows(regression.linreg_cross_validation(spark, tables), expected)


def test_resumed_training_matches_uninterrupted_training(spark, tables, observations):
    _, features, labels = observations
    models = {
        step: run_gradient_descent(features, labels, step)
        for step in [*range(0, 1001, 100), 1001]
    }
    expected = [
        (step, model[1:], model[0], compute_rmse(model, features, labels))
        for step, model in models.items()
    ]
    assert_same_rows(regression.linreg_resumed_training(spark, tables), expected)


def test_ignores_partially_written_checkpoint(spark, tmp_path):
    input_path = f"{data_folder('sf0.001')}/observations.parquet"
    jobs.train_resumably(spark, input_path, f"{tmp_path}/stopped", 10, steps=200)
    # Simulate an interrupted checkpoint write.
    (tmp_path / "stopped" / "_draft_cut_off").write_text('{"step": 300, "weights": [1')
    resumed_df = jobs.train_resumably(
        spark, input_path, f"{tmp_path}/stopped", 10, steps=450
    )
    assert_same_rows(
        resumed_df,
        to_tuples(
            jobs.train_resumably(
                spark, input_path, f"{tmp_path}/unbroken", 10, steps=450
            )
        ),
    )


def test_rejects_checkpoint_from_different_run(spark, tmp_path):
    input_path = f"{data_folder('sf0.001')}/observations.parquet"
    checkpoint_dir = f"{tmp_path}/progress"
    jobs.train_resumably(spark, input_path, checkpoint_dir, 10, steps=100)
    spark.read.parquet(input_path).selectExpr(
        "features", "-label AS label"
    ).write.parquet(f"{tmp_path}/negated")
    larger_input_path = f"{data_folder('sf0.01')}/observations.parquet"
    for path, rate in [
        (input_path, 0.02),
        (larger_input_path, 0.01),
        (f"{tmp_path}/negated", 0.01),
    ]:
        with pytest.raises(ValueError, match="holds the progress of"):
            jobs.train_resumably(spark, path, checkpoint_dir, 10, rate=rate)


def test_published_model_predictions_match_fitted_model(spark, tables, observations):
    rows, features, labels = observations
    [(latest_model_id,)] = to_tuples(
        run_sql("SELECT max(model_id) FROM linear_models", tables)
    )
    scored_by_id = {
        row.row_id: row
        for row in regression.linreg_publish_job(spark, tables).collect()
    }
    assert {row.model_id for row in scored_by_id.values()} == {latest_model_id + 1}
    assert sorted(scored_by_id) == [
        key
        for (key,) in to_tuples(
            run_sql("SELECT row_id FROM observations ORDER BY 1", tables)
        )
    ]
    expected = predict(run_gradient_descent(features, labels), features)
    assert [scored_by_id[row["row_id"]].prediction for row in rows] == pytest.approx(
        expected
    )


def test_publish_model_creates_table_and_never_saves_diverged_model(spark, tmp_path):
    input_path = f"{data_folder('sf0.001')}/observations.parquet"
    models_path = f"{tmp_path}/models"
    published_rows = [
        jobs.publish_model(spark, input_path, models_path, 10, steps).first()
        for steps in (1, 2)
    ]
    with pytest.raises(DivergenceError):
        jobs.publish_model(spark, input_path, models_path, 10, rate=100.0)
    assert [row.model_id for row in published_rows] == [1, 2]
    assert_same_rows(spark.read.parquet(models_path), published_rows)


def test_holdout_job_matches_numpy(spark, tables):
    rows, features, labels = extract_valid_examples(
        run_sql(regression_sql.FEATURE_TARGET_PAIRS, tables).to_pylist(), "row_no"
    )
    train_size = len(rows) * 4 // 5
    model = run_gradient_descent(features[:train_size], labels[:train_size])
    rmse = compute_rmse(model, features[train_size:], labels[train_size:])
    expected = [
        (row["row_no"], row["label"], predict(model, np.array(row["features"])), rmse)
        for row in rows[train_size:]
    ]
    assert_same_rows(regression.linreg_holdout_job(spark, tables), expected)


@pytest.fixture
def files(tmp_path):
    (tmp_path / "x.csv").write_text("".join(f"{i % 3},{i % 2}\n" for i in range(10)))
    (tmp_path / "y.csv").write_text(
        "".join(f"{2 * (i % 3) - i % 2 + 1:e}\n" for i in range(10))
    )
    return f"{tmp_path}/y.csv", f"{tmp_path}/x.csv"


def test_holdout_job_writes_predictions_and_report(spark, files, tmp_path):
    jobs.train_with_holdout(spark, *files, f"{tmp_path}/out", rate=0.1)
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/out/predictions", header=True, inferSchema=True),
        [(8, 5.0), (9, 0.0)],
    )
    report = json.loads((tmp_path / "out" / "report.json").read_text())
    assert (report["rows"], report["columns"]) == (10, 2)
    assert [*report["model"]["weights"], report["model"]["bias"]] == pytest.approx(
        [2, -1, 1]
    )


def test_mismatched_input_files_are_reported_and_fail_in_strict_mode(
    spark, files, tmp_path
):
    (tmp_path / "y.csv").write_text("1\nNA\n3\n")
    jobs.pair_files(spark, *files, f"{tmp_path}/pairs")
    report = json.loads((tmp_path / "pairs" / "report.json").read_text())
    assert (
        report["bad_feature_lines"],
        report["bad_target_lines"],
        report["lengths_differ"],
    ) == (0, 1, True)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/pairs/pairs")
        .select("row_no", "bad_target_line")
        .dropna(),
        [(1, "NA")],
    )
    with pytest.raises(ValueError, match="not clean"):
        jobs.train_with_holdout(spark, *files, f"{tmp_path}/out")
