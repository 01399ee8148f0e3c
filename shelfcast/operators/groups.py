"""Group statistics.

Every statistic is a Spark aggregate that combines map-side (partial
aggregation), so a key that holds a large share of the rows is reduced
before the shuffle. Statistics are attached to rows with
:func:`shelfcast.operators.lookup.attach` rather than with a window over
the key: a window would put each key, hot ones included, on one task.
Rows with a NULL key get no statistic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lookup import attach


def group_stats(df: DataFrame, keys: Sequence[str], stats: Mapping[str, Column]) -> DataFrame:
    """One row per key with the named aggregates."""
    return df.groupBy(*keys).agg(*[c.alias(name) for name, c in stats.items()])


def with_group_stats(df: DataFrame, keys: Sequence[str], stats: Mapping[str, Column],
                     fit: DataFrame | None = None, **attach_args) -> DataFrame:
    """Every row with the aggregates of its key (NULL for a NULL key).

    The aggregates are taken over ``fit`` when given - the same rows as
    ``df`` from an earlier, staged table, so the statistic does not
    recompute the joins ``df`` has gathered since - and over ``df``
    otherwise."""
    source = df if fit is None else fit
    table = group_stats(source.where(_keys_present(keys)), keys, stats)
    return attach(df, table, keys, **attach_args)


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_mode(df: DataFrame, keys: Sequence[str], col: str, name: str = "mode") -> DataFrame:
    """Most frequent present value per key, counted over rows; a tie goes to
    the smallest value. Keys without any present value are absent.

    Counting (key, value) pairs first keeps the work map-side; the pick is a
    ``min`` over (-count, value) structs, also map-side combinable.
    """
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n")))
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(col).alias("v"))).alias("_b"))
    return best.select(*keys, F.col("_b.v").alias(name), (-F.col("_b.neg")).alias("rows"))


def distinct_count(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact number of distinct present values of ``col`` per key.

    Distinct (key, value) pairs are formed first (map-side de-duplicated),
    then counted per key.
    """
    pairs = df.where(F.col(col).isNotNull()).select(*keys, col).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def frequency_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for every present value of each column.

    All columns are counted in one pass: each row is expanded into one
    (column, value) pair per column and the pairs are counted.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols]))
    return (df.select(pairs.alias("_p")).select("_p.*")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def rmse(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Root mean squared error over rows where both sides are present."""
    both = df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())
    return both.groupBy(*by).agg(
        F.sqrt(F.avg(F.pow(F.col(pred) - F.col(label), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("rows"))
