"""Approximate ranks, quantiles and distinct counts from mergeable sketches.

All three use Spark's sketch aggregates (``percentile_approx``, a
Greenwald-Khanna summary, and ``hll_sketch_agg``, HyperLogLog).
Both merge partial results, so a group of any size is summarised in
bounded memory, and a hot group costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lookup import attach

QUANTILE_ACCURACY = 10_000
RANK_GRID = 200


def approx_quantile(df: DataFrame, keys: Sequence[str], col: str, q: float, name: str,
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group, a value of ``col`` whose rank is within n / accuracy of
    q * n, and the group's count of present values."""
    return (df.where(F.col(col).isNotNull()).groupBy(*keys)
            .agg(F.percentile_approx(col, q, accuracy).alias(name),
                 F.count(F.lit(1)).alias("values")))


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str,
                    registers: int = 14) -> DataFrame:
    """Per group, the estimated number of distinct present values.

    A sketch of 2 ** ``registers`` registers starts as a short list of
    values, so small groups take little memory and are counted almost exactly.
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(col, registers)).cast("long").alias(name))


def _grid_share(points: Column, grid: int) -> Column:
    return F.greatest(points - F.lit(0.5), F.lit(0.0)) / F.lit(grid)


def approx_percentile_rank(df: DataFrame, keys: Sequence[str], col: str, name: str,
                           grid: int = RANK_GRID, accuracy: int = QUANTILE_ACCURACY
                           ) -> DataFrame:
    """Add ``name``: the average-tie percentile rank of ``col`` within its
    group, estimated from ``grid + 1`` sketch quantiles of the group.

    With L (U) the number of grid quantiles below (at or below) the value,
    the shares of rows below and at-or-below are estimated as (L - 1/2) /
    grid and (U - 1/2) / grid, and the rank is their mean plus 1 / (2n).
    The error is at most 1 / (2 * grid) plus the sketch's rank error, so
    0.0026 with the defaults. Equal values get equal ranks.
    """
    fractions = [i / grid for i in range(grid + 1)]
    sketch = (df.where(F.col(col).isNotNull()).groupBy(*keys)
              .agg(F.percentile_approx(col, fractions, accuracy).alias("_grid"),
                   F.count(F.lit(1)).alias("_n")))
    out = attach(df, sketch, list(keys))
    x = F.col(col)
    below = F.size(F.filter("_grid", lambda g: g < x))
    at_or_below = F.size(F.filter("_grid", lambda g: g <= x))
    est = ((_grid_share(below, grid) + _grid_share(at_or_below, grid)) / 2
           + F.lit(0.5) / F.col("_n"))
    bounded = F.least(F.greatest(est, F.lit(1.0) / F.col("_n")), F.lit(1.0))
    return out.withColumn(name, F.when(x.isNotNull(), bounded)).drop("_grid", "_n")
