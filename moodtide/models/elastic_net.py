"""Exact elastic-net solver for a small number of features, based on Gram matrices. Runs inside Spark tasks."""

import sys
from itertools import product

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Variance below this fraction of the mean square is treated as rounding error in a constant column.
_EPSILON = 1e-12


def solve_elastic_nets(
    gram: np.ndarray, strength: np.ndarray, l1_ratio: np.ndarray
) -> np.ndarray:
    """Return one row of (objective, intercept, weights...) for each Gram matrix of (1, features..., label).

    The objective matches ``pyspark.ml``'s ``LinearRegression``; constant features or labels get zero weights.
    With the sign of each weight fixed (0 for an inactive feature), the objective is quadratic and is minimized by
    solving a linear system. Every sign pattern is enumerated, so the best candidate is the exact optimum.
    """
    means = gram[:, 0, 1:] / gram[:, :1, 0]
    second_moments = gram[:, 1:, 1:] / gram[:, :1, :1]
    covariance = second_moments - means[:, :, None] * means[:, None, :]
    variance = covariance.diagonal(axis1=1, axis2=2)
    variance = np.where(
        variance > _EPSILON * second_moments.diagonal(axis1=1, axis2=2), variance, 0.0
    )
    scale = np.divide(
        1, np.sqrt(variance), out=np.zeros_like(variance), where=variance > 0
    )

    correlation = covariance * scale[:, :, None] * scale[:, None, :]
    identity = np.eye(means.shape[1] - 1)
    ridge = strength * (1 - l1_ratio) * scale[:, -1]
    lasso = (strength * l1_ratio)[:, None]
    hessian = correlation[:, :-1, :-1] + ridge[:, None, None] * identity
    target = correlation[:, :-1, -1] * np.sqrt(variance[:, -1:])

    best_weights = np.zeros_like(target)
    best_gain = np.zeros(len(target))
    for signs in np.array(list(product((0, 1, -1), repeat=len(identity)))):
        active = (signs != 0) & (scale[:, :-1] > 0)
        system = np.where(active[:, :, None] & active[:, None, :], hessian, identity)
        weights = active * np.einsum(
            "gij,gj->gi", np.linalg.pinv(system), active * (target - lasso * signs)
        )
        half_fit = np.einsum("gij,gj->gi", hessian, weights) / 2
        gain = (weights * (target - half_fit) - lasso * np.abs(weights)).sum(axis=1)
        best_weights = np.where((gain > best_gain)[:, None], weights, best_weights)
        best_gain = np.maximum(gain, best_gain)

    weights = best_weights * scale[:, :-1] + 0.0
    intercept = means[:, -1] - (weights * means[:, :-1]).sum(axis=1)
    return np.column_stack([variance[:, -1] / 2 - best_gain, intercept, weights])
