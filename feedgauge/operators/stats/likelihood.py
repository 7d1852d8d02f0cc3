"""Distributed maximum likelihood estimation for models with few parameters.

A model is a column expression for the per-row log-likelihood. Each pass is a single Spark
aggregation that sums it at a batch of trial points, and only those sums are collected to the
driver. A batch holds several step sizes for every search, each with a finite-difference stencil
for the gradient and Hessian, so a Newton step and its line search share one pass.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEP_SIZES = np.array([2.0, 1.0, 0.3, 0.05])
_MAX_STEP_SIZE = 2.0
_MAX_PASSES = 200


@dataclass(frozen=True)
class LikelihoodModel:
    """A per-row log-likelihood and the parameter bounds within which to maximize its sum.

    The expression reads the array column `c`, which `coefficients` computes from the parameters
    once per trial point. Parameters should be on a scale where a step of 1 is large, such as logits.
    `spacing` is the finite-difference step size. A search converges when its expected gain is below
    `tolerance`, relative to the log-likelihood.
    """

    log_likelihood: Column
    coefficients: Callable[..., Sequence[float]]
    lower: Sequence[float]
    upper: Sequence[float]
    spacing: float = 1e-3
    tolerance: float = 1e-8


@dataclass(frozen=True)
class FitResult:
    """Fitted parameters and their log-likelihood."""

    theta: np.ndarray
    log_likelihood: float


def compute_log_likelihoods(
    df: DataFrame, group: str, model: LikelihoodModel, points: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute each group's total log-likelihood at each of its trial points in one pass."""
    coefficients = {
        key: [model.coefficients(*point) for point in batch]
        for key, batch in points.items()
    }
    trials = F.from_json(
        F.lit(json.dumps(coefficients)), "map<string, array<array<double>>>"
    )
    group_trials = F.posexplode(trials[F.expr(f"string({group})")]).alias("trial", "c")
    sums = (
        df.select("*", group_trials)
        .groupBy(group, "trial")
        .agg(F.sum(model.log_likelihood))
    )
    values = {key: np.zeros(len(batch)) for key, batch in points.items()}
    for key, trial, value in sums.collect():
        values[key][trial] = value
    return values


def maximize_likelihood(
    df: DataFrame, group: str, model: LikelihoodModel, grids: Mapping[int, np.ndarray]
) -> dict[int, FitResult]:
    """Fit the model to each group of `df`, which should be materialized.

    Each group's grid has shape (searches, candidates, parameters). Every search starts from its
    best candidate, and the fit with the highest log-likelihood is returned.
    """
    if not grids:
        return {}
    flat_grids = {key: grid.reshape(-1, grid.shape[-1]) for key, grid in grids.items()}
    searches = {}
    for key, values in compute_log_likelihoods(df, group, model, flat_grids).items():
        best_indices = values.reshape(grids[key].shape[:2]).argmax(axis=1)
        searches[key] = [
            _NewtonSearch(model, grid[i]) for grid, i in zip(grids[key], best_indices)
        ]

    for _ in range(_MAX_PASSES):
        active = {
            key: [s for s in group_searches if not s.done]
            for key, group_searches in searches.items()
        }
        batches = {
            key: [s.points() for s in group_searches]
            for key, group_searches in active.items()
            if group_searches
        }
        if not batches:
            return {
                key: max(
                    (s.best for s in group_searches), key=lambda fit: fit.log_likelihood
                )
                for key, group_searches in searches.items()
            }
        trial_points = {key: np.concatenate(batch) for key, batch in batches.items()}
        for key, values in compute_log_likelihoods(
            df, group, model, trial_points
        ).items():
            end_offsets = np.cumsum([len(points) for points in batches[key]])
            for search, search_values in zip(
                active[key], np.split(values, end_offsets[:-1])
            ):
                search.advance(search_values)
    raise RuntimeError(f"the likelihood was still rising after {_MAX_PASSES} passes")


class _NewtonSearch:
    """A Newton search: `points` returns the points to evaluate and `advance` takes their values."""

    def __init__(self, model: LikelihoodModel, start: np.ndarray) -> None:
        self.best = FitResult(start, -np.inf)
        self.done = False
        self._model = model
        self._proposals = start[None, :]
        self._step = np.zeros_like(start)
        self._gain = np.inf
        self._pairs = list(combinations(range(len(start)), 2))
        basis = np.eye(len(start))
        directions = np.vstack([basis, *(basis[i] + basis[j] for i, j in self._pairs)])
        self._stencil = model.spacing * np.vstack(
            [np.zeros_like(start), directions, -directions]
        )

    def points(self) -> np.ndarray:
        return np.concatenate(self._proposals[:, None, :] + self._stencil)

    def advance(self, values: np.ndarray) -> None:
        stencil_values = values.reshape(len(self._proposals), -1)
        best_index = stencil_values[:, 0].argmax()
        if stencil_values[best_index, 0] > self.best.log_likelihood:
            self.best = FitResult(
                self._proposals[best_index], float(stencil_values[best_index, 0])
            )
            self._step, self._gain = self._newton_step(
                *self._derivatives(stencil_values[best_index])
            )
        else:
            self._step, self._gain = self._step / 100, self._gain / 100
        self.done = self._gain <= self._model.tolerance * max(
            abs(self.best.log_likelihood), 0.01
        )
        candidates = self.best.theta + np.outer(_STEP_SIZES, self._step)
        self._proposals = np.clip(candidates, self._model.lower, self._model.upper)

    def _derivatives(self, stencil_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_params = len(self._step)
        spacing = self._model.spacing
        forward, backward = np.split(stencil_values[1:], 2)
        curvature = (forward + backward - 2 * stencil_values[0]) / spacing**2
        hessian = np.diag(curvature[:num_params])
        for (i, j), pair_curvature in zip(self._pairs, curvature[num_params:]):
            hessian[i, j] = hessian[j, i] = (
                pair_curvature - curvature[i] - curvature[j]
            ) / 2
        return (forward - backward)[:num_params] / (2 * spacing), hessian

    def _newton_step(
        self, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return an ascent step and its expected gain, even where the objective is not concave."""
        theta = self.best.theta
        is_free = np.where(
            gradient > 0, theta < self._model.upper, theta > self._model.lower
        )
        eigenvalues, eigenvectors = np.linalg.eigh(hessian[np.ix_(is_free, is_free)])
        eigenbasis_step = (
            eigenvectors.T @ gradient[is_free] / np.maximum(np.abs(eigenvalues), 1e-12)
        )
        step = np.zeros_like(theta)
        step[is_free] = eigenvectors @ np.clip(
            eigenbasis_step, -_MAX_STEP_SIZE, _MAX_STEP_SIZE
        )
        return step, float(gradient @ step)
