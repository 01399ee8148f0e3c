"""Exact ordered positions within groups, without one task per group.

Ranks, exact medians, interpolated quantiles and dense codes all need, for a
value, how many rows of its group lie below it. A window partitioned by the
group would sort each group on a single task; a group holding a third of
all rows (one hot outlet, or one of a handful of item categories) would then
run on one core. Instead:

1. rows are reduced to distinct (group, value) pairs with their row count
   (map-side combined, so repeated values cost nothing);
2. the pairs are range-partitioned on (group, value): the sampled range
   bounds cut a large group into many contiguous slices;
3. within each slice a running sum gives the rows below each value;
4. per (slice, group) totals - at most slices + groups rows - give each
   slice the rows of its group in earlier slices.

The slice table is materialised in the shared checkpoint folder before it
is read twice, so both readers see the same slicing even after a lost
executor. Its row count and bytes are measured while it is written; the
per-slice offsets and the per-value result have no more rows and no wider
rows than it, so one measurement decides whether they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import TableSize, materialize_measured
from .lookup import attach, broadcastable


def _present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def ordered_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str,
                      distinct_rows: bool = False, slices: int | None = None) -> DataFrame:
    """For each distinct (keys, order) with present order values:

    * ``_c``     rows carrying that value (1 with ``distinct_rows``),
    * ``_below`` rows of the same group with a smaller value,
    * ``_n``     rows of the group with a present value.

    Keys may be NULL; a NULL key is a group of its own.
    """
    return _measured_positions(df, keys, order, distinct_rows, slices)[0]


def _measured_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str,
                        distinct_rows: bool = False, slices: int | None = None
                        ) -> tuple[DataFrame, TableSize]:
    """:func:`ordered_positions` and the measured size of the slice table,
    which bounds the rows and row bytes of the result."""
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = df.where(_present(order)).groupBy(*keys, *order)
    counts = grouped.agg((F.lit(1) if distinct_rows else F.count(F.lit(1))).alias("_c"))
    sliced, size = materialize_measured(counts.repartitionByRange(slices, *keys, *order)
                                        .withColumn("_slice", F.spark_partition_id()),
                                        "slices")

    running = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = sliced.withColumn("_below_local", F.coalesce(F.sum("_c").over(running), F.lit(0)))

    per_slice = sliced.groupBy("_slice", *keys).agg(F.sum("_c").alias("_slice_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_slice.select(
        "_slice", *keys,
        F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_slice_rows").over(whole).alias("_n"))

    # (slice, group) pairs are at most the slice table's rows; beyond the
    # limit the offsets are staged and checked on their own.
    small = True if broadcastable(size) else None
    joined = attach(local, offsets, ["_slice", *keys], how="inner", null_safe=True,
                    small=small)
    out = joined.select(*keys, *order, "_c",
                        (F.col("_offset") + F.col("_below_local")).alias("_below"),
                        F.col("_n").cast("long").alias("_n"))
    return out, size


def percentile_rank(df: DataFrame, keys: Sequence[str], col: str, name: str,
                    fit: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the average-tie rank of ``col`` within its group divided
    by the group's present values. 10, 20, 20, 30 give .25, .625, .625, 1;
    a NULL value gives NULL and is not counted. Ranks are counted over
    ``fit`` when given (the same rows, from an earlier staged table).
    """
    pos, size = _measured_positions(df if fit is None else fit, keys, col)
    table = pos.select(*keys, col, ((F.col("_below") + (F.col("_c") + 1) / 2.0)
                                    / F.col("_n")).alias(name))
    # One row per distinct (group, value), as in the measured slice table.
    return attach(df, table, [*keys, col], null_safe=False, small=broadcastable(size))


def _in_slot(k: Column) -> Column:
    """The distinct value whose rows cover 0-based position ``k``."""
    return (F.col("_below") <= k) & (k < F.col("_below") + F.col("_c"))


def group_quantile(df: DataFrame, keys: Sequence[str], col: str, q: float,
                   name: str) -> DataFrame:
    """Exact quantile per group, interpolated linearly between the values at
    positions floor(p) and ceil(p) with p = q * (n - 1) (0-based). q = 0.5
    is the median: 1, 2, 3, 10 give 2.5. Groups without values are absent.
    """
    keys = list(keys)
    pos = ordered_positions(df, keys, col)
    p = F.lit(q) * (F.col("_n") - 1)
    lo, hi = F.floor(p), F.ceil(p)
    picked = pos.where(_in_slot(lo) | _in_slot(hi)).groupBy(*keys).agg(
        F.max(F.when(_in_slot(lo), F.col(col))).alias("_lo"),
        F.max(F.when(_in_slot(hi), F.col(col))).alias("_hi"),
        F.first(p - lo).alias("_frac"),
        F.first("_n").alias("_n"))
    return picked.select(*keys, (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
                         .alias(name), F.col("_n").alias("values"))


def dense_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, code): for each column, the 0-based position of
    each distinct present value (as text) in ascending binary order; codes
    run without gaps. The distinct values of all columns are found in one
    pass and materialised."""
    return measured_dense_codes(df, cols)[0]


def measured_dense_codes(df: DataFrame, cols: Sequence[str]
                         ) -> tuple[DataFrame, dict[str, TableSize]]:
    """:func:`dense_codes` and the measured size of each column's distinct
    values."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols]))
    distinct = (df.select(pairs.alias("_p")).select("_p.*")
                .where(F.col("value").isNotNull()).distinct())
    values, size = materialize_measured(distinct, "values", parts=("column_name", list(cols)))
    pos = ordered_positions(values, ["column_name"], "value", distinct_rows=True)
    return pos.select("column_name", "value", F.col("_below").cast("int").alias("code")), size
