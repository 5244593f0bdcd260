"""Cross-validation and grid search for evaluating gradient descent on held-out data."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from tallyweave.operators.ordering import ordered_folds, ordered_split
from tallyweave.operators.regression.fitting import GradientDescent
from tallyweave.operators.regression.summary import Summary, collect_group_summaries
from tallyweave.plans.batches import create_small_dataframe

# Hyperparameter settings that converge to the same model differ in RMSE only by rounding error.
_TIE_TOLERANCE = 1e-13


def cross_validate(
    df: DataFrame, width: int, key: str, optimizer: GradientDescent, n_folds: int = 5
) -> DataFrame:
    """Split valid rows into consecutive folds by `key`, and score each fold with a model fitted on the others.

    Returns one row per fold with non-empty train and test sets: `fold`, `n_train`, `n_test` and `rmse`.
    """
    summaries = collect_group_summaries(ordered_folds(df, key, n_folds), width, "fold")

    def score_fold(fold: int) -> tuple[int, int, int, float]:
        train = Summary.merge(
            summary for other, summary in summaries.items() if other != fold
        )
        test = summaries[fold]
        return fold, train.n, test.n, test.rmse(optimizer.fit(train))

    scores = map(score_fold, sorted(summaries)) if len(summaries) > 1 else []
    return create_small_dataframe(
        df.sparkSession, scores, "fold int, n_train bigint, n_test bigint, rmse double"
    )


def grid_search(
    df: DataFrame,
    width: int,
    key: str,
    rates: Sequence[float],
    steps: Sequence[int],
    train_fraction: float = 0.8,
) -> DataFrame:
    """Evaluate every combination of learning rate and step count on an ordered train/test split of valid rows.

    Returns one row per combination: `rate`, `n_steps`, `train_rmse` and `test_rmse` (null if it diverged), and
    `is_best`, which marks the lowest test error. Ties are broken by lower rate, then by fewer steps.
    """
    summaries = collect_group_summaries(
        ordered_split(df, key, train_fraction), width, "split"
    )
    errors = {}
    if len(summaries) == 2:
        for rate, n_steps in product(rates, steps):
            model = GradientDescent(n_steps, rate).attempt(summaries["train"])
            errors[rate, n_steps] = [
                _finite_or_none(summaries[split].rmse(model))
                for split in ("train", "test")
            ]
    scores = {
        params: test_rmse
        for params, (_, test_rmse) in errors.items()
        if test_rmse is not None
    }
    tied_best = (
        params
        for params, rmse in scores.items()
        if math.isclose(rmse, min(scores.values()), rel_tol=_TIE_TOLERANCE)
    )
    best_params = min(tied_best, default=None)
    return create_small_dataframe(
        df.sparkSession,
        [
            (*params, *split_errors, params == best_params)
            for params, split_errors in errors.items()
        ],
        "rate double, n_steps int, train_rmse double, test_rmse double, is_best boolean",
    )


def _finite_or_none(value: float) -> float | None:
    return value if math.isfinite(value) else None
