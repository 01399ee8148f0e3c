"""Level-two models fitted from a few aggregates.

Both the blend and the ridge stack need only second moments of the
prediction columns, so one or two aggregates over the stack table bring a
handful of numbers to the driver, where a 5x5 or 6x6 system is solved.
Rows never leave the executors.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import clip


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def residual_gram(df: DataFrame, models: Sequence[str], label: str) -> tuple[np.ndarray, int]:
    """G[i][j] = mean((p_i - y) * (p_j - y)) over rows, and the row count."""
    k = len(models)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    res = [F.col(m) - F.col(label) for m in models]
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.avg(res[i] * res[j]).alias(f"g{i}_{j}") for i, j in pairs]).first()
    g = np.zeros((k, k))
    for i, j in pairs:
        g[i, j] = g[j, i] = row[f"g{i}_{j}"] if row[f"g{i}_{j}"] is not None else np.nan
    return g, row["n"]


def simplex_least_squares(g: np.ndarray) -> np.ndarray:
    """Minimise w' G w subject to w >= 0 and sum(w) = 1 (G positive
    semi-definite) exactly: the optimum is the equality-constrained optimum
    on its support, so every support is solved and the best feasible
    answer is kept."""
    k = g.shape[0]
    best_w, best_val = None, np.inf
    for size in range(1, k + 1):
        for support in itertools.combinations(range(k), size):
            idx = list(support)
            sub = g[np.ix_(idx, idx)]
            kkt = np.zeros((size + 1, size + 1))
            kkt[:size, :size] = 2 * sub
            kkt[:size, size] = 1
            kkt[size, :size] = 1
            rhs = np.zeros(size + 1)
            rhs[size] = 1
            sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0][:size]
            if np.any(sol < -1e-12) or abs(sol.sum() - 1) > 1e-9:
                continue
            w = np.zeros(k)
            w[idx] = np.clip(sol, 0, None)
            w /= w.sum()
            val = float(w @ g @ w)
            if val < best_val - 1e-15:
                best_w, best_val = w, val
    return best_w


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """sum of w times column; NULL when any input is NULL."""
    expr = None
    for m, w in weights.items():
        term = F.lit(float(w)) * F.col(m)
        expr = term if expr is None else expr + term
    return expr


def rmse_of(df: DataFrame, pred: Column, label: str) -> float:
    return df.agg(F.sqrt(F.avg(F.pow(pred - F.col(label), 2)))).first()[0]


def fit_blend_weights(df: DataFrame, models: Sequence[str], label: str
                      ) -> tuple[dict[str, float], float]:
    """Non-negative weights summing to one that minimise the RMSE of the
    weighted sum over rows where the label and every model are present;
    returns the weights and that RMSE."""
    fit = complete_rows(df, [label, *models])
    g, _ = residual_gram(fit, models, label)
    w = simplex_least_squares(g)
    weights = dict(zip(models, map(float, w)))
    return weights, rmse_of(fit, weighted_sum(weights), label)


def fit_ridge(df: DataFrame, models: Sequence[str], label: str, alpha: float = 5.0
              ) -> tuple[float, dict[str, float], float]:
    """Ridge regression with an unpenalised intercept: minimise
    sum (y - b - c.x)^2 + alpha * |c|^2 over complete rows.

    One aggregate gives the means, a second the centred cross-products
    (centring first keeps the sums well conditioned); the 5x5 system is
    solved on the driver. Returns intercept, coefficients and the in-sample
    RMSE.
    """
    fit = complete_rows(df, [label, *models])
    cols = [*models, label]
    means_row = fit.agg(*[F.avg(c).alias(c) for c in cols]).first()
    means = {c: means_row[c] for c in cols}
    cen = {c: F.col(c) - F.lit(means[c]) for c in cols}
    k = len(models)
    terms = [F.sum(cen[models[i]] * cen[models[j]]).alias(f"x{i}_{j}")
             for i in range(k) for j in range(i, k)]
    terms += [F.sum(cen[models[i]] * cen[label]).alias(f"y{i}") for i in range(k)]
    row = fit.agg(*terms).first()
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"x{i}_{j}"]
    xty = np.array([row[f"y{i}"] for i in range(k)])
    coef = np.linalg.solve(xtx + alpha * np.eye(k), xty)
    intercept = means[label] - float(sum(coef[i] * means[m] for i, m in enumerate(models)))
    coefs = dict(zip(models, map(float, coef)))
    pred = F.lit(intercept) + weighted_sum(coefs)
    return intercept, coefs, rmse_of(fit, pred, label)


def ridge_predict(intercept: float, coefs: Mapping[str, float]) -> Column:
    return F.lit(intercept) + weighted_sum(coefs)


def final_mix(ridge: Column, blend: Column, share: float = 0.6) -> Column:
    """e^(share * ridge + (1 - share) * blend) - 1, back on the sales scale."""
    return F.expm1(F.lit(share) * ridge + F.lit(1 - share) * blend)


def cap_predictions(pred: Column, cap: float) -> Column:
    """Clip to [0, cap]; NULL stays NULL."""
    return clip(pred, 0.0, cap)
