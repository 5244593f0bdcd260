"""Scoring and training linear models on a stream of `row_id`, `features` and `label`."""

from pyspark.sql import DataFrame

from tallyweave.functions.numbers import finite_or_null
from tallyweave.operators.regression.fitting import GradientDescent
from tallyweave.operators.regression.model import (
    LinearModel,
    score_with_latest_model,
    filter_valid_rows,
)
from tallyweave.operators.regression.summary import SUMMARY_SCHEMA, Summary, summarize
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.sources.batched import AppendTable, SnapshotTable
from tallyweave.streaming.job import StreamJob, stream_to_files, stream_to_table

_HISTORY_SCHEMA = "batch int, n bigint, rmse_before double, rmse_after double, weights array<double>, bias double"


def score_rows(
    stream: DataFrame, models: DataFrame, folder: str, width: int
) -> StreamJob:
    """Append `row_id`, `prediction` and `label` for every row that the latest valid model can score."""
    scored = score_with_latest_model(stream, models, width).where(
        "prediction IS NOT NULL"
    )
    return stream_to_files(
        scored.select("row_id", "prediction", finite_or_null("label").alias("label")),
        folder,
    )


def refit_model(
    stream: DataFrame, folder: str, width: int, optimizer: GradientDescent
) -> StreamJob:
    """Maintain a model equivalent to a full refit on all valid rows seen so far.

    The result has `term` (0 is the bias), `coefficient` and `n`. Only sufficient statistics are stored with the model,
    so the cost per batch does not grow with the stream's history.
    """

    def write_batch(table: SnapshotTable, batch: DataFrame, label: str) -> None:
        stored_summaries = (
            [Summary.from_row(row, width) for row in table.read().collect()]
            if table.exists()
            else []
        )
        summaries = [
            partial
            for partial in (*stored_summaries, summarize(batch, width))
            if partial is not None
        ]
        state = []
        if summaries:
            summary = Summary.merge(summaries)
            state = [
                (summary.n, summary.factor.ravel(), optimizer.fit(summary).coefficients)
            ]
        table.replace(
            create_small_dataframe(
                batch.sparkSession,
                state,
                f"{SUMMARY_SCHEMA}, coefficients array<double>",
            ),
            label,
        )

    job = stream_to_table(
        filter_valid_rows(stream, width), folder, SnapshotTable, write_batch
    )
    terms_expr = "posexplode(coefficients) AS (term, coefficient)"
    return StreamJob(job.writer, lambda: job.result().selectExpr(terms_expr, "n"))


def train_online(
    stream: DataFrame, folder: str, width: int, optimizer: GradientDescent
) -> StreamJob:
    """Adapt to drift by running `optimizer` on each new batch only, warm-starting from the current model.

    The result has one row per `batch`: its valid row count `n`, the updated model, and the batch RMSE before and after
    the update. `rmse_before` is measured on unseen rows, so an increase signals drift.
    """

    def write_batch(history: AppendTable, batch: DataFrame, label: str) -> None:
        previous = history.read_last().first() if history.exists() else None
        model = (
            LinearModel(tuple(previous.weights), previous.bias)
            if previous
            else LinearModel.zero(width)
        )
        n, rmse_before, rmse_after = 0, None, None
        if summary := summarize(batch, width):
            n, rmse_before = summary.n, summary.rmse(model)
            model = optimizer.fit(summary, model)
            rmse_after = summary.rmse(model)
        entry = (
            previous.batch + 1 if previous else 0,
            n,
            rmse_before,
            rmse_after,
            model.weights,
            model.bias,
        )
        history.append(
            create_small_dataframe(batch.sparkSession, [entry], _HISTORY_SCHEMA), label
        )

    return stream_to_table(
        filter_valid_rows(stream, width), folder, AppendTable, write_batch
    )
