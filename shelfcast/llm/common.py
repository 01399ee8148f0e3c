"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


_shipped: set[str] = set()
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` after handing this package's source to the
    executors, once per application, so that they need not have it installed.

    Batches are held to 16 MB unless the session sets a bound of its own: long
    texts are several times as large once they are Python strings."""
    context = df.sparkSession.sparkContext
    if not df.sparkSession.conf.get(BATCH_BYTES, None):
        df.sparkSession.conf.set(BATCH_BYTES, "16m")
    if context.applicationId not in _shipped:
        package = Path(__file__).parents[1]
        archive = f"{tempfile.mkdtemp()}/{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as z:
            for path in package.rglob("*.py"):
                z.write(path, path.relative_to(package.parent))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)

    @wraps(function)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        # Workers are used again: what this task has freed goes back to the machine.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], list]]:
    """``df`` with all columns but the ``used`` ones renamed to numbers, so that
    none has the name of a column that a step adds, and what selects the columns of
    ``df`` from the step's result."""
    names = {c: f"column_{i}" for i, c in enumerate(df.columns) if c not in used}
    return df.withColumnsRenamed(names), lambda out: [out[names.get(c, c)].alias(c) for c in df.columns]


def batch_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """The rows of an Arrow batch as Python tuples, a thousand at a time so
    that only a part of a batch of long texts is held twice."""
    for at in range(0, batch.num_rows, 1000):
        part = batch.slice(at, 1000)
        yield from zip(*[part.column(c).to_pylist() for c in columns])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if start or (held and len(keys) and held[-1][key][0].as_py() != keys[0]):
            held.append(batch.slice(0, start))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where groups of equal neighbours begin, and the length."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, int)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable place of each of ``n`` places linked by (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def sampled(key: str, share: float, seed: int = 0):
    """Condition that holds for about ``share`` of the values of ``key``,
    always the same ones."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (a, b)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    large = (both.where("b > a").join(low, "a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (small.unionByName(low.select("a", F.col("m").alias("b")))
            .where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges`` (a, b: long).

    Returns (node, component), one row per node that has an edge to another
    node. Alternates large-star and small-star steps (Kiveris et al., 2014);
    each round is written to the shared folder, and the loop ends when a
    round changes nothing. No node's neighbours are gathered: a step is a
    minimum per node and a join.
    """
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct())
    edges, before = materialize(edges, "components"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, edges = now, materialize(_stars(edges), "components")
