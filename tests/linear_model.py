"""NumPy reference implementation of full-batch gradient descent, used to verify Spark's results."""

import numpy as np


def run_gradient_descent(
    features, labels, steps=1001, rate=0.01, shrink=False, start=None
):
    """Fit a linear model and return the bias followed by the weights."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    coefficients = (
        np.zeros(design_matrix.shape[1]) if start is None else np.array(start)
    )
    for _ in range(steps):
        update = (
            2
            * rate
            * (design_matrix @ coefficients - labels)
            @ design_matrix
            / len(labels)
        )
        if shrink:
            coefficients[1:] /= len(labels)
        coefficients -= update
    return coefficients.tolist()


def predict(coefficients, features):
    return features @ coefficients[1:] + coefficients[0]


def compute_rmse(coefficients, features, labels):
    return float(np.sqrt(np.mean((predict(coefficients, features) - labels) ** 2)))


def extract_valid_examples(rows, key):
    """Return the valid rows sorted by `key`, along with their features and labels as arrays."""

    def is_valid(row):
        values = [*(row["features"] or []), row["label"]]
        return len(values) == 11 and None not in values and np.isfinite(values).all()

    examples = sorted(filter(is_valid, rows), key=lambda row: row[key])
    return (
        examples,
        np.array([row["features"] for row in examples]),
        np.array([row["label"] for row in examples]),
    )
