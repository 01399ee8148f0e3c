"""Exact top-k search by inner product with ball trees.

Candidates are dealt into shards, queries into blocks, and every block meets
every shard. A shard's ball tree is searched by branch and bound: a ball whose
centre c and radius r give ``q.c + |q| r`` below the query's current k-th score
cannot hold a result. Each query starts from the k-th score that it reaches in
a small pilot set of candidates, which all shards share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import map_batches, sampled

LEAF = 64
EXACT = 1 << 53


def _matrix(column) -> np.ndarray:
    """An Arrow list column of equally long vectors as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class BallTree:
    """Balls over the rows of ``x``; leaves hold up to 64 rows."""

    def __init__(self, x: np.ndarray):
        self.x = x.astype(np.float64)
        self.order = np.arange(len(x))
        self.nodes: list[tuple] = []      # centre, radius, first, end, children
        self._grow(0, len(x))

    def _grow(self, first: int, end: int) -> int:
        rows = self.x[self.order[first:end]]
        centre = rows.mean(0)
        away = np.linalg.norm(rows - centre, axis=1)
        me, children = len(self.nodes), ()
        self.nodes.append(None)
        if end - first > LEAF and away.max() > 0:
            pole = rows[away.argmax()]
            side = rows[np.linalg.norm(rows - pole, axis=1).argmax()] - pole
            half = (end - first) // 2
            self.order[first:end] = self.order[first:end][np.argpartition(rows @ side, half)]
            children = (self._grow(first, first + half), self._grow(first + half, end))
        self.nodes[me] = (centre, away.max() * (1 + 1e-9) + 1e-6, first, end, children)
        return me


def _search(tree: BallTree, ids: np.ndarray, exact: np.ndarray, queries: np.ndarray, own: np.ndarray,
            floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (n, k) of each query's best rows at or above ``floor``;
    missing places have id index -1."""
    n = len(queries)
    q = queries.astype(np.float64)
    length = np.linalg.norm(q, axis=1)
    best = np.full((n, k), np.iinfo(np.int64).min)
    found = np.full((n, k), np.iinfo(np.int64).max)
    kth = floor.copy()
    safe = float(np.abs(q).max(initial=0)) * float(np.abs(tree.x).max(initial=0)) * q.shape[1] < EXACT

    def bound(node: int, rows: np.ndarray) -> np.ndarray:
        centre, radius = tree.nodes[node][:2]
        return (q[rows] @ centre + length[rows] * radius) * (1 + 1e-9 * 1) + 1e-3

    waiting = [(0, np.arange(n))]
    while waiting:
        node, rows = waiting.pop()
        rows = rows[np.maximum(bound(node, rows), -np.inf) >= kth[rows] - 1e-9 * np.abs(kth[rows])]
        if not len(rows):
            continue
        _, _, first, end, children = tree.nodes[node]
        if children:
            # The child with the higher bounds is searched first.
            waiting += sorted(((c, rows) for c in children), key=lambda c: bound(*c).mean())
            continue
        at = tree.order[first:end]
        scores = (np.rint(q[rows] @ tree.x[at].T).astype(np.int64) if safe else queries[rows] @ exact[at].T)
        hit = (scores >= kth[rows][:, None]) & (ids[at][None] != own[rows][:, None])
        some = hit.any(1)
        rows, scores, hit = rows[some], scores[some], hit[some]
        s = np.concatenate([best[rows], np.where(hit, scores, np.iinfo(np.int64).min)], 1)
        i = np.concatenate([found[rows], np.where(hit, ids[at][None], np.iinfo(np.int64).max)], 1)
        order = np.lexsort((i, ~s), axis=1)[:, :k]
        best[rows], found[rows] = np.take_along_axis(s, order, 1), np.take_along_axis(i, order, 1)
        kth[rows] = np.maximum(kth[rows], best[rows, -1].astype(np.float64))
    return best, found


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 20, shard_rows: int = 8192,
                       block_rows: int = 2048, pilot_rows: int = 2048, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query:
    (query_id, rank from 1, ``key``, score); ties go to the smaller id.

    ``vector`` is an array of whole numbers (array<bigint>). A candidate with
    the query's id is no result for it. Null or empty vectors and vectors that
    hold nulls take no part; vectors are compared with those of equal length
    only. A query with fewer candidates gets them all; repeated rows count as
    rows of their own.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).alias("id"), F.col(vector).alias("v")).where(
            "id is not null and size(v) > 0 and forall(v, x -> x is not null)").withColumn("d", F.size("v"))

    queries, candidates = usable(queries), usable(candidates)
    n, m = candidates.count(), queries.count()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-m // block_rows))
    # At most about pilot_rows vectors reach the driver.
    pilot: dict[int, list] = {}
    for row in candidates.where(sampled("id", min(1.0, pilot_rows / max(n, 1)), 9)).collect():
        pilot.setdefault(row["d"], []).append((row["id"], row["v"]))
    pilot = {d: (np.array([i for i, _ in rows]), np.array([v for _, v in rows])) for d, rows in pilot.items()}

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch["id"].to_numpy(), batch["d"].to_numpy()
            floor = np.full(len(ids), -np.inf)
            for d in np.unique(sizes):
                rows = np.flatnonzero(sizes == d)
                if d in pilot and len(pilot[d][0]) > k:
                    x = _matrix(batch["v"].take(pa.array(rows))).astype(np.float64) @ pilot[d][1].T.astype(np.float64)
                    x[ids[rows][:, None] == pilot[d][0][None]] = -np.inf
                    low = np.partition(x, -k, axis=1)[:, -k]
                    floor[rows] = low - np.abs(low) * 1e-12
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor)], names=[*batch.schema.names, "floor"])

    asked = map_batches(queries, start, "id long, v array<bigint>, d int, floor double")
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    given = (candidates.withColumn("floor", F.lit(None).cast("double"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int")))

    def search(group: pa.Table) -> pa.Table:
        floor = group["floor"].to_numpy()
        is_query = np.array(group["floor"].is_valid())
        x, ids = _matrix(group["v"]), group["id"].to_numpy()
        out = [np.zeros(0, np.int64)] * 3
        if is_query.any() and not is_query.all():
            cand = x[~is_query]
            best, found = _search(BallTree(cand), ids[~is_query], cand, x[is_query], ids[is_query],
                                  floor[is_query], k)
            q, place = np.nonzero(found != np.iinfo(np.int64).max)
            out = [ids[is_query][q], found[q, place], best[q, place]]
        return pa.table([pa.array(c) for c in out], names=["query_id", "id", "score"])

    found = (asked.unionByName(given).groupBy("d", "shard", "block")
             .applyInArrow(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
