"""Unoptimised NumPy reference implementations of the model fits. A model is an array of ``[intercept, *weights]``."""

from collections.abc import Sequence

import numpy as np

FEATURES = ("avg_sentiment", "max_sentiment", "min_sentiment")


def to_matrix(rows: list[dict], columns: Sequence[str] = FEATURES) -> np.ndarray:
    """Convert the selected columns of the rows to a float matrix."""
    return np.array(
        [[row[column] for column in columns] for row in rows], dtype=float
    ).reshape(len(rows), len(columns))


def extract_features_and_labels(
    windows: list[dict], label_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and labels of the windows with a non-null average sentiment."""
    valid_windows = [
        window for window in windows if window["avg_sentiment"] is not None
    ]
    return to_matrix(valid_windows), to_matrix(valid_windows, [label_col])[:, 0]


def get_model_params(row: dict) -> np.ndarray:
    """Extract the intercept and coefficients from a result row."""
    return to_matrix([row], ["intercept", "coef_avg", "coef_max", "coef_min"])[0]


def predict(model: np.ndarray, x: np.ndarray) -> np.ndarray:
    return model[0] + x @ model[1:]


def rmse(actual: np.ndarray, predicted: np.ndarray | float) -> float:
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def objective(
    model: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    reg_param: float = 0.3,
    l1_ratio: float = 0.8,
) -> float:
    """Return half the mean squared error plus the elastic-net penalty on standardised weights."""
    scaled_weights = model[1:] * x.std(axis=0)
    l2_penalty = (
        reg_param * (1 - l1_ratio) * (scaled_weights**2).sum() / (2 * (y.std() or 1))
    )
    return (
        rmse(y, predict(model, x)) ** 2 / 2
        + reg_param * l1_ratio * np.abs(scaled_weights).sum()
        + l2_penalty
    )


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, reg_param: float = 0.3, l1_ratio: float = 0.8
) -> np.ndarray:
    """Fit the model that minimises ``objective`` using coordinate descent."""
    x_std = np.where(x.std(axis=0) > 1e-12, x.std(axis=0), np.inf)
    x_scaled = (x - x.mean(axis=0)) / x_std
    weights = np.zeros(x.shape[1])
    for _ in range(20_000 if y.std() else 0):
        prev_weights = weights.copy()
        for j in range(len(weights)):
            rho = (
                x_scaled[:, j] @ (y - y.mean() - x_scaled @ weights) / len(y)
                + weights[j]
            )
            soft_thresholded = np.sign(rho) * max(abs(rho) - reg_param * l1_ratio, 0)
            weights[j] = soft_thresholded / (1 + reg_param * (1 - l1_ratio) / y.std())
        if np.abs(weights - prev_weights).max() < 1e-12:
            break
    return np.array([y.mean() - x.mean(axis=0) @ (weights / x_std), *(weights / x_std)])


def assert_optimal(
    model: np.ndarray, x: np.ndarray, y: np.ndarray, reg_param: float = 0.3
) -> None:
    """Assert that the model's objective is within 0.01% of the minimum."""
    min_objective = objective(fit_elastic_net(x, y, reg_param), x, y, reg_param)
    assert objective(model, x, y, reg_param) <= min_objective * 1.0001 + 1e-12


def recover_model_from_predictions(x: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Recover the linear model by least squares, asserting that it reproduces all the predictions."""
    model = np.linalg.lstsq(
        np.column_stack([np.ones(len(x)), x]), predicted, rcond=None
    )[0]
    assert np.allclose(
        predict(model, x), predicted, atol=1e-8
    ), "the predictions come from more than one model"
    return model


def poisson_deviance(model: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    mean = np.exp(predict(model, x))
    return float(np.mean(2 * (y * np.log(np.maximum(y, 1) / mean) - y + mean)))


def poisson(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit a Poisson regression using Newton's method with a line search."""
    design, model = np.column_stack([np.ones(len(x)), x]), np.array(
        [np.log(y.mean()), 0, 0, 0]
    )
    for _ in range(60):
        mean = np.exp(design @ model)
        step = np.linalg.pinv(design.T * mean @ design) @ design.T @ (y - mean)
        candidates = [model, *(model + step / 2**halvings for halvings in range(20))]
        with np.errstate(all="ignore"):
            model = candidates[
                np.nanargmin(
                    [poisson_deviance(candidate, x, y) for candidate in candidates]
                )
            ]
    return model
