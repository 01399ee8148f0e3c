"""Attaching per-key lookup tables to a fact table.

A lookup table (one row per key) is materialised in the shared checkpoint
folder, and its exact row count and row bytes are collected while it is
written: a table with at most ``max_broadcast_rows`` rows and
``max_broadcast_bytes`` bytes is broadcast, so the fact table is not
shuffled at all; a larger one is joined by a shuffle join, where adaptive
execution splits the partitions of hot keys on the fact side. The check
costs no pass over the table beyond the write itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import TableSize, materialize_measured

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20


def broadcastable(size: TableSize, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when a measured table is within both broadcast limits."""
    return size.fits(max_rows, max_bytes)


def checked_broadcast(table: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Materialise ``table`` (measuring it on the way); broadcast-hint it
    when its size allows."""
    table, size = materialize_measured(table, "lookup")
    small = broadcastable(size, max_rows, max_bytes)
    return (F.broadcast(table) if small else table), small


def attach(df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left",
           null_safe: bool = False, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
           small: bool | None = None) -> DataFrame:
    """Join a lookup table keyed by ``on`` to ``df``; row counts never grow
    when ``table`` has one row per key.

    With ``null_safe`` a NULL key matches a NULL key, otherwise it matches
    nothing (and a left join leaves the lookup columns NULL). When the
    caller already knows the table's size class (``small``, from a
    measured table it derives from), the table is used as given - it must
    then be materialised or cheap to recompute.
    """
    if small is None:
        table, _ = checked_broadcast(table, max_broadcast_rows)
    elif small:
        table = F.broadcast(table)
    on = list(on)
    if not null_safe:
        return df.join(table, on, how)
    renamed = table.select(*[F.col(k).alias(f"_lk_{k}") for k in on],
                           *[c for c in table.columns if c not in on])
    cond = None
    for k in on:
        term = df[k].eqNullSafe(renamed[f"_lk_{k}"])
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, how).drop(*[f"_lk_{k}" for k in on])
