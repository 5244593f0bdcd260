"""Jobs that join feature and target files, train linear models and write their predictions."""

from dataclasses import asdict, replace
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyweave.operators.ordering import ordered_split
from tallyweave.operators.regression.fitting import GradientDescent
from tallyweave.operators.regression.model import (
    LinearModel,
    score_with_latest_model,
    filter_valid_rows,
)
from tallyweave.operators.regression.summary import summarize, collect_group_summaries
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.workspace import generate_folder_path
from tallyweave.sources.lines import read_lines
from tallyweave.sources.notes import JsonStore, resolve_hadoop_path, write_report
from tallyweave.sources.numeric import pair_by_position, infer_width
from tallyweave.sources.tables import write_csv, write_table

_MODEL_SCHEMA = "model_id bigint, weights array<double>, bias double"
_CURVE_SCHEMA = "step int, weights array<double>, bias double, rmse double"


def pair_files(
    spark: SparkSession,
    target_path: str,
    feature_path: str,
    output_folder: str,
    width: int | None = None,
) -> DataFrame:
    """Join a feature file and a target file by line position into the `pairs` table, and report malformed lines.

    The report counts the malformed lines, and the table retains their raw text in the corresponding rows. `width` is
    the number of features per line and defaults to the most common field count.
    """
    joined_df, _ = _read_pairs(spark, target_path, feature_path, width)
    pairs = write_table(joined_df, f"{output_folder}/pairs")
    write_report(spark, output_folder, _compute_pair_stats(pairs))
    return pairs.select("row_no", "features", "label")


def train_with_holdout(
    spark: SparkSession,
    target_path: str,
    feature_path: str,
    output_folder: str,
    steps: int = 1001,
    rate: float = 0.01,
    shrink: bool = False,
    strict: bool = True,
    width: int | None = None,
) -> DataFrame:
    """Fit a linear model on the first 80% of the feature/target pairs and write `predictions` for the rest as CSV.

    Returns `row_no`, `label`, `prediction` and the holdout `rmse`; the report adds the dataset shape and the model.
    Malformed lines or mismatched line counts fail the job if `strict` is set; otherwise the affected pairs are skipped.
    """
    joined_df, width = _read_pairs(spark, target_path, feature_path, width)
    pairs = write_table(joined_df, generate_folder_path(spark, "pairs"))
    report = _compute_pair_stats(pairs)
    if strict and (
        report["bad_feature_lines"]
        or report["bad_target_lines"]
        or report["lengths_differ"]
    ):
        raise ValueError(f"the feature and target files are not clean: {report}")

    examples = ordered_split(
        pairs.where("features IS NOT NULL AND label IS NOT NULL"), "row_no"
    )
    summaries = collect_group_summaries(examples, width, "split")
    model = (
        GradientDescent(steps, rate, shrink).fit(summaries["train"])
        if "train" in summaries
        else None
    )
    test_rmse = model and summaries["test"].rmse(model)

    prediction = (model or LinearModel.zero(width)).predict().alias("prediction")
    predictions = examples.where("split = 'test'" if model else "false").select(
        "row_no", "label", prediction
    )
    write_csv(predictions.drop("label"), f"{output_folder}/predictions")
    row_count = sum(summary.n for summary in summaries.values())
    training_report = {
        "rows": row_count,
        "columns": width,
        "model": model and asdict(model),
        "rmse": test_rmse,
    }
    write_report(spark, output_folder, report | training_report)
    return predictions.withColumn("rmse", lit(test_rmse).cast("double"))


def publish_model(
    spark: SparkSession,
    table_path: str,
    models_folder: str,
    width: int,
    steps: int = 1001,
    rate: float = 0.01,
) -> DataFrame:
    """Fit a linear model on a Parquet table and append it as the latest version to the model table used for scoring.

    Returns the new `model_id`, `weights` and `bias`. The model table is created if needed; older models are unchanged.
    Nothing is appended if there are no valid rows. If training diverges, the job fails before writing anything.
    """
    model = GradientDescent(steps, rate).fit_rows(
        filter_valid_rows(spark.read.parquet(table_path), width), width
    )
    if model is None:
        return create_small_dataframe(spark, [], _MODEL_SCHEMA)
    fs, hadoop_path = resolve_hadoop_path(spark, models_folder)
    latest_id = None
    if fs.exists(hadoop_path):
        latest_id = (
            spark.read.schema(_MODEL_SCHEMA)
            .parquet(models_folder)
            .agg(F.max("model_id"))
            .first()[0]
        )
    model_df = create_small_dataframe(
        spark, [((latest_id or 0) + 1, model.weights, model.bias)], _MODEL_SCHEMA
    )
    model_df.write.mode("append").parquet(models_folder)
    return model_df


def train_resumably(
    spark: SparkSession,
    table_path: str,
    progress_folder: str,
    width: int,
    steps: int = 1001,
    rate: float = 0.01,
    save_every: int = 100,
) -> DataFrame:
    """Train on a Parquet table up to step `steps`, resuming from the last complete checkpoint in `progress_folder`.

    Returns the loss curve: `step`, `weights`, `bias` and `rmse` at every checkpoint, including those of earlier runs.
    Raises ValueError if the checkpoint was created with a different learning rate, feature count or training set.
    """
    summary = summarize(filter_valid_rows(spark.read.parquet(table_path), width), width)
    if summary is None:
        return create_small_dataframe(spark, [], _CURVE_SCHEMA)
    optimizer = GradientDescent(steps, rate)
    checkpoint_store = JsonStore(spark, progress_folder)
    history = [checkpoint_store.read(name) for name in checkpoint_store.names()]
    run_config = {"rate": rate, "width": width, "rows": summary.n}

    def save_checkpoint(step: int, model: LinearModel) -> None:
        state = {
            "step": step,
            "weights": model.weights,
            "bias": model.bias,
            "rmse": summary.rmse(model),
            "run": run_config,
        }
        checkpoint_store.write(f"step-{step:010d}", state)
        history.append(state)

    def load_model(state: dict) -> LinearModel:
        return LinearModel(tuple(state["weights"]), state["bias"])

    if not history:
        save_checkpoint(0, LinearModel.zero(width))
    if history[-1].get("run") != run_config:
        raise ValueError(
            f"{progress_folder} holds the progress of {history[-1].get('run')}, not of {run_config}"
        )
    if abs(summary.rmse(load_model(history[-1])) - history[-1]["rmse"]) > 1e-6 * max(
        history[0]["rmse"], history[-1]["rmse"]
    ):
        raise ValueError(f"{progress_folder} holds the progress of a run on other rows")
    while (latest := history[-1])["step"] < steps:
        n_steps = min(save_every - latest["step"] % save_every, steps - latest["step"])
        save_checkpoint(
            latest["step"] + n_steps,
            replace(optimizer, steps=n_steps).fit(summary, load_model(latest)),
        )
    return create_small_dataframe(
        spark,
        map(itemgetter("step", "weights", "bias", "rmse"), history),
        _CURVE_SCHEMA,
    )


def predict_table(
    spark: SparkSession,
    table_path: str,
    models_path: str,
    output_folder: str,
    width: int,
) -> DataFrame:
    """Score a Parquet table with the latest model that has `width` weights; write `row_id` and `prediction` as CSV."""
    scored_df = score_with_latest_model(
        spark.read.parquet(table_path), spark.read.parquet(models_path), width
    )
    write_csv(scored_df.select("row_id", "prediction"), output_folder)
    return scored_df.select("row_id", "model_id", "prediction")


def _read_pairs(
    spark: SparkSession, target_path: str, feature_path: str, width: int | None
) -> tuple[DataFrame, int]:
    feature_lines = read_lines(spark, feature_path)
    width = width or infer_width(feature_lines)
    return pair_by_position(feature_lines, read_lines(spark, target_path), width), width


def _compute_pair_stats(pairs: DataFrame) -> dict[str, int | bool]:
    counts = pairs.selectExpr(
        "count(features) + count(bad_feature_line) AS feature_lines",
        "count(label) + count(bad_target_line) AS target_lines",
        "count(bad_feature_line) AS bad_feature_lines",
        "count(bad_target_line) AS bad_target_lines",
    )
    return (
        counts.withColumn("lengths_differ", expr("feature_lines != target_lines"))
        .collect()[0]
        .asDict()
    )
