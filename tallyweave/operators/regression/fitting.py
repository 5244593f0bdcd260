"""Gradient descent and least squares, for one model or one per group."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweave.operators.regression.model import LinearModel
from tallyweave.operators.regression.summary import (
    Summary,
    batch_rmse,
    summarize,
    summarize_groups,
)
from tallyweave.plans.batches import to_list_array, to_matrix, vector_values
from tallyweave.plans.workspace import checkpoint


@dataclass(frozen=True)
class GradientDescent:
    """Full-batch gradient descent on mean squared error, with no feature scaling, regularization or early stopping.

    With `shrink`, each step also divides the previous weights by the number of rows. That acts as a very strong
    ridge penalty and produces a model that predicts nearly the mean.
    """

    steps: int = 1001
    rate: float = 0.01
    shrink: bool = False

    def __post_init__(self) -> None:
        if self.steps < 0 or not self.rate > 0:
            raise ValueError("steps must not be negative and the rate must be positive")

    def fit(
        self, summary: Summary, initial_model: LinearModel | None = None
    ) -> LinearModel:
        """Fit a model starting from `initial_model` or zeros. Raises `DivergenceError` if the result is not finite."""
        return self.attempt(summary, initial_model).require_finite()

    def attempt(
        self, summary: Summary, initial_model: LinearModel | None = None
    ) -> LinearModel:
        """Like `fit`, but return the model even if it diverged."""
        initial = np.array(
            [(initial_model or LinearModel.zero(summary.width)).coefficients]
        )
        [fitted] = _run_gradient_descent(
            summary.factor[None], np.array([summary.n]), initial, **asdict(self)
        )
        return LinearModel.from_coefficients(fitted)

    def fit_rows(
        self, df: DataFrame, width: int, max_summary_width: int = 512
    ) -> LinearModel | None:
        """Fit a model on already validated rows, or return None if there are none.

        Summary size is quadratic in `width`, so above `max_summary_width` this falls back to one data pass per step.
        """
        if width > max_summary_width:
            return self._fit_by_passes(df, width)
        summary = summarize(df, width)
        return None if summary is None else self.fit(summary)

    def fit_groups(self, df: DataFrame, width: int, by: Sequence[str]) -> DataFrame:
        """Fit a model per group of valid rows. Returns `n`, plus `weights`, `bias` and `rmse` (null if diverged)."""
        result_schema = StructType.fromDDL(
            "n bigint, weights array<double>, bias double, rmse double"
        )
        schema = StructType([*df.select(*by).schema, *result_schema])
        return summarize_groups(df, width, by).mapInArrow(
            partial(_fit_summaries, width=width, **asdict(self)), schema
        )

    def _fit_by_passes(self, df: DataFrame, width: int) -> LinearModel | None:
        examples = checkpoint(
            df.select(vector_values(df, "features").alias("features"), "label")
        )
        count = examples.count()
        if not count:
            return None
        [shrinkage] = _shrinkage_factors(np.array([count]), width, self.shrink)
        model = LinearModel.zero(width)
        for _ in range(self.steps):
            with np.errstate(over="ignore", invalid="ignore"):
                update = 2 * self.rate * _sum_gradients(examples, model) / count
                model = LinearModel.from_coefficients(
                    shrinkage * model.coefficients - update
                ).require_finite()
        return model


def least_squares(summary: Summary) -> LinearModel:
    """Fit an ordinary least squares model, regardless of feature scale. Constant features get weight 0."""
    r_factor = np.linalg.qr(summary.factor, mode="r")
    # The intercept column comes first, so the first row holds the means and the others the centered problem.
    means = r_factor[0] / r_factor[0, 0]
    features = r_factor[1:, 1:-1]
    labels = r_factor[1:, -1]
    scales = np.linalg.norm(features, axis=0)
    # Relative variation below this tolerance is rounding error from summarizing this many rows.
    tolerance = 1e-13 + 1e-14 * np.sqrt(summary.n)
    non_constant = scales > tolerance * np.linalg.norm(r_factor[:, 1:-1], axis=0)
    weights = np.zeros(summary.width)
    if non_constant.any():
        scaled_weights = np.linalg.lstsq(
            features[:, non_constant] / scales[non_constant], labels, rcond=tolerance
        )[0]
        weights[non_constant] = scaled_weights / scales[non_constant]
    return LinearModel.from_coefficients(
        [means[-1] - means[1:-1] @ weights, *weights]
    ).require_finite()


def _run_gradient_descent(
    factors: np.ndarray,
    counts: np.ndarray,
    coefficients: np.ndarray,
    steps: int,
    rate: float,
    shrink: bool,
) -> np.ndarray:
    """Run all gradient descent steps for a batch of summaries at once.

    Every step applies the same linear map to [coefficients, -1], so the whole run is a single matrix power.
    """
    size = factors.shape[2]
    state = np.column_stack([coefficients, -np.ones(len(counts))])[:, :, None]
    step_matrix = np.tile(np.eye(size), (len(counts), 1, 1))
    with np.errstate(over="ignore", invalid="ignore"):
        step_matrix[:, :-1] *= _shrinkage_factors(counts, size - 2, shrink)[:, :, None]
        step_matrix[:, :-1] -= (
            factors.transpose(0, 2, 1)[:, :-1]
            @ factors
            * (2 * rate / counts)[:, None, None]
        )
        # Return a fixed point unchanged, even if the matrix power would overflow.
        is_fixed_point = (step_matrix @ state == state).all(axis=1, keepdims=True)
        return np.where(
            is_fixed_point, state, np.linalg.matrix_power(step_matrix, steps) @ state
        )[:, :-1, 0]


def _shrinkage_factors(counts: np.ndarray, width: int, shrink: bool) -> np.ndarray:
    """Return, per summary, the multipliers that each step applies to the previous bias and weights."""
    shrinkage = np.ones((len(counts), width + 1))
    if shrink:
        shrinkage[:, 1:] /= counts[:, None]
    return shrinkage


def _fit_summaries(
    summaries: Iterator[pa.RecordBatch],
    width: int,
    steps: int,
    rate: float,
    shrink: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in summaries:
        factors = _pad_and_stack_factors(batch["factor"], width + 2)
        counts = batch["n"].to_numpy()
        coefficients = _run_gradient_descent(
            factors, counts, np.zeros((batch.num_rows, width + 1)), steps, rate, shrink
        )
        rmse = batch_rmse(factors, counts, coefficients)
        diverged = ~(np.isfinite(rmse) & np.isfinite(coefficients).all(axis=1))
        yield (
            batch.drop_columns(["factor"])
            .append_column("weights", to_list_array(coefficients[:, 1:], diverged))
            .append_column("bias", pa.array(coefficients[:, 0], mask=diverged))
            .append_column("rmse", pa.array(rmse, mask=diverged))
        )


def _pad_and_stack_factors(factors: pa.Array, size: int) -> np.ndarray:
    """Zero-pad each factor to `size` rows and stack them into one array."""
    padded = np.zeros((len(factors), size * size))
    padded[np.arange(size * size) < factors.value_lengths().to_numpy()[:, None]] = (
        factors.flatten().to_numpy()
    )
    return padded.reshape(-1, size, size)


def _sum_gradients(examples: DataFrame, model: LinearModel) -> np.ndarray:
    """Return the sum of the residuals, followed by their sum weighted by each feature."""
    weights = np.array(model.weights)
    bias = model.bias

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(weights) + 1)
        for batch in batches:
            features = to_matrix(batch["features"], len(weights))
            residuals = features @ weights + bias - batch["label"].to_numpy()
            totals += np.r_[residuals.sum(), residuals @ features]
        yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})

    totals = (
        examples.mapInArrow(sum_partition, "slot bigint, total double")
        .groupBy("slot")
        .agg(F.sum("total"))
    )
    return np.array([total for _, total in sorted(totals.collect())])
