"""Near-duplicate vectors by cosine, with randomised-rotation binary codes.

Vectors meet in buckets of several hash tables: the two largest coordinates
(with sign) after two random rotations. Within a bucket a vector is coded as the
signs of its coordinates after one more rotation, with the inner product of
code and vector as correction factor. Code times query over factor is an
unbiased estimate of the cosine with a known error bound (Gao and Long, 2024);
only pairs whose upper bound reaches the threshold are computed exactly, in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import attach, checked_broadcast
from ..session import materialize
from .common import connected_components, group_bounds, local_roots, map_batches, whole_groups
from .vector_search import _matrix

TABLES = 12
BUCKET_ROWS = 2048
ERRORS = 5.0      # width of the confidence bound in standard errors


def rotation(dimension: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))[0]


def buckets(x: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Bucket of each unit vector in every table, (n, tables)."""
    out = np.zeros((len(x), tables), np.int32)
    for t in range(tables):
        for half in range(2):
            y = x @ rotation(x.shape[1], 2 * t + half + 1)
            top = np.abs(y).argmax(1)
            out[:, t] = out[:, t] * 2 * x.shape[1] + 2 * top + (y[np.arange(len(x)), top] > 0)
    return out


def linked_pairs(x: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of unit vectors with cosine >= threshold."""
    d = x.shape[1]
    y = x @ rotation(d, 0)
    code = np.where(y > 0, 1.0, -1.0) / d ** 0.5
    factor = (code * y).sum(1)
    # The estimate's error grows with the part of the query that is orthogonal
    # to the coded vector, at most sqrt(1 - threshold^2) for a true pair.
    error = ERRORS * np.sqrt((1 - factor ** 2).clip(0) / max(d - 1, 1) * (1 - threshold ** 2)) / factor
    found = []
    for at in range(0, len(x), 1024):
        estimate = (y[at:at + 1024] @ code.T) / factor
        i, j = np.nonzero(estimate + error + 1e-9 >= threshold)
        i += at
        i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 1 << 16):
            a, b = i[part:part + (1 << 16)], j[part:part + (1 << 16)]
            keep = (x[a] * x[b]).sum(1) >= threshold
            found.append((a[keep], b[keep]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(c) for c in zip(*found))


def near_vectors(vectors: DataFrame, threshold: float = 0.95, tables: int = TABLES,
                 bucket_rows: int = BUCKET_ROWS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links between vectors with cosine >= ``threshold``.

    One row per row of ``vectors``: ``key``, n_links (other vectors found to be
    linked directly), component_id (smallest id reachable), kept (its own is
    the smallest). Null, empty and zero vectors and those with null or
    non-finite parts link with nothing; vectors of different length do not
    link. A table finds a pair exactly at the threshold with probability of
    about 0.36 in 64 dimensions, so twelve miss one in two hundred. Repeated rows
    count once; different vectors that share an id add up their links, and the id
    gets the smallest of their components.

    Of equal vectors only the one with the smallest id is compared, and its links
    weigh as many as it has copies, so a large group of copies costs no more than one
    vector. A bucket of more than ``bucket_rows`` rows is cut into blocks, and each
    pair of blocks is a group of its own.
    """
    usable = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
        "id is not null and size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('infinity'))"
        " and exists(v, x -> x <> 0)").select(
        "*", F.xxhash64("v").alias("k1"), F.xxhash64(F.lit(1), "v").alias("k2"))
    members = usable.select("id", "k1", "k2").distinct()
    copies, small = checked_broadcast(members.groupBy("k1", "k2").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    single = attach(usable, copies, ["k1", "k2"], small=small).where("first is null or id = first").select(
        "id", "v", F.coalesce("copies", F.lit(1)).alias("w")).distinct()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["v"].value_lengths().to_numpy(zero_copy_only=False)
            for d in np.unique(size):
                part = batch.take(pa.array(np.flatnonzero(size == d)))
                x = _matrix(part["v"])
                x = x / np.abs(x).max(1, keepdims=True)
                h = buckets(x / np.linalg.norm(x, axis=1, keepdims=True), tables)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, h.size + 1, tables, dtype=np.int32)),
                                                 pa.array(h.ravel()))
                yield pa.RecordBatch.from_arrays([part["id"], part["v"], part["w"], lists], names=["id", "v", "w", "h"])

    placed = materialize(map_batches(single, place, "id long, v array<double>, w long, h array<int>"), "vectors")
    rows = placed.select("*", F.posexplode("h").alias("t", "bucket")).withColumn(
        "bucket", F.xxhash64("t", "bucket", F.size("v")))
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count("*") / bucket_rows).cast("int").alias("blocks"),
                                       F.count("*").alias("n")).where("n > 1").drop("n")
    mine = F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")).cast("int")
    rows = (attach(rows, sizes, ["bucket"], how="inner").withColumn("block", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("place", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
            .select("place", "id", "v", "w", "h", "t", "block", (F.col("block") == F.col("other")).alias("whole")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "place"):
            ids, w, t, block, whole = (table[c].to_numpy() for c in ("id", "w", "t", "block", "whole"))
            bounds = group_bounds(table["place"].to_numpy())
            for first, end in zip(bounds[:-1], bounds[1:]):
                if end - first < 2:
                    continue
                part = table.slice(first, end - first)
                x, h = _matrix(part["v"]), _matrix(part["h"])
                x = x / np.abs(x).max(1, keepdims=True)
                a, b = linked_pairs(x / np.linalg.norm(x, axis=1, keepdims=True), threshold)
                own, copied, side = ids[first:end], w[first:end], block[first:end]
                # Each pair counts in the first table where it meets, and in one pair of blocks.
                keep = ~(h[a, :t[first]] == h[b, :t[first]]).any(1) & (own[a] != own[b])
                keep &= whole[first] | (side[a] != side[b])
                a, b = a[keep], b[keep]
                if len(a):
                    n = np.bincount(np.concatenate([a, b]), np.concatenate([copied[b], copied[a]]),
                                    end - first).astype(np.int64)
                    has = np.flatnonzero(n)
                    root = local_roots(end - first, a, b)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[has]), pa.array(n[has]), pa.array(own[root[has]])], names=["a", "n", "b"])

    links = rows.repartition("place").sortWithinPartitions("place")
    links = materialize(map_batches(links, link, "a long, n long, b long"), "links")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "first")
    members = attach(members, copies, ["k1", "k2"], small=small).select(
        "id", F.coalesce("first", "id").alias("first"), (F.coalesce("copies", F.lit(1)) - 1).alias("others"))
    found = attach(members, counts.join(groups, "first"), ["first"]).groupBy(F.col("id").alias(key)).agg(
        F.sum(F.col("others") + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.min(F.coalesce("component", "first")).alias("component"))
    component = F.coalesce("component", F.col(key))
    return vectors.select(key).join(found, key, "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col(key)).alias("kept"))
