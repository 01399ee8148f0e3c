"""Hard negatives for contrastive training, mined with cover trees.

For an anchor, positives are its best rows of the same label, and hard negatives
score a little below a positive though their label differs. Scores are inner
products. One more component gives all candidates the same norm, so they lie on a
sphere where a high inner product is a small angle.

Candidates are dealt to the nearest of some sampled centres, and an anchor is sent
to those cells only whose covering radius lets them hold a result. Within a cell a
cover tree goes on in the same way: each level covers its rows with smaller balls.
Nodes are searched best first, those whose bounds lie outside the wanted window of
scores are skipped, and the rows of a leaf are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .common import map_batches, sampled
from .vector_search import _matrix

LEAF = 64
SHRINK = 0.7      # radius of a level, as a share of the one above
CHILDREN = 64     # rows that need more balls than this stay together in a leaf
CENTRES = 1024
EXACT = 1 << 53
ASKED = "key long, own long, label long, v array<bigint>, same boolean, low long, high long"


def on_sphere(x: np.ndarray, norm: float) -> np.ndarray:
    """Rows with one more component that gives each the length ``norm``."""
    return np.column_stack([x, np.sqrt((norm ** 2 - (x ** 2).sum(1)).clip(0))])


def score_bounds(q: np.ndarray, centres: np.ndarray, angles: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of queries (n, d) with points of length
    ``norm`` that lie within ``angles`` of ``centres`` (m, d + 1), both (n, m)."""
    length = np.linalg.norm(q, axis=1)[:, None] * norm
    to_centre = np.arccos((q @ centres[:, :-1].T / np.maximum(length, 1e-300)).clip(-1, 1))
    slack = 1e-6 * length + 1e-6
    return (length * np.cos(np.minimum(to_centre + angles, np.pi)) - slack,
            length * np.cos(np.maximum(to_centre - angles, 0)) + slack)


class CoverTree:
    """Nodes over the rows of ``x``, each a ball around one of its rows."""

    def __init__(self, x: np.ndarray):
        self.norm = float(np.sqrt((x ** 2).sum(1).max()))
        self.points = on_sphere(x, self.norm)
        self.centres: list[int] = []
        self.angles: list[float] = []
        self.below: list[tuple[int, ...]] = []     # children
        self.rows: list[np.ndarray] = []
        self._grow(np.arange(len(x)), 0)

    def _away(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(self.points[rows] - self.points[centre], axis=1)

    def _grow(self, rows: np.ndarray, centre: int) -> int:
        me, away = len(self.rows), self._away(rows, centre)
        radius = away.max()
        self.rows.append(rows)
        self.centres.append(centre)
        self.angles.append(2 * np.arcsin(min(1.0, radius / (2 * self.norm))) if radius else 0.0)
        self.below.append(())
        if len(rows) > LEAF and radius > 0:
            centres, owner = [centre], np.zeros(len(rows), int)
            while away.max() > SHRINK * radius and len(centres) <= CHILDREN:
                centres.append(int(rows[away.argmax()]))
                new = self._away(rows, centres[-1])
                owner[new < away] = len(centres) - 1
                away = np.minimum(away, new)
            if away.max() <= SHRINK * radius:
                self.below[me] = tuple(self._grow(rows[owner == i], c) for i, c in enumerate(centres))
        return me


def search(ids: np.ndarray, labels: np.ndarray, x: np.ndarray, asked: dict[str, np.ndarray], k: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (n, k) of each query's best rows that have the same label
    (or another one), are not the query itself and score from low to high; missing
    places have the greatest id."""
    q, n = asked["v"].astype(np.float64), len(asked["own"])
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * q.shape[1] < EXACT
    tree, none = CoverTree(x.astype(np.float64)), np.iinfo(np.int64)
    best, found = np.full((n, k), none.min), np.full((n, k), none.max)
    least = asked["low"].copy()
    waiting = [(0.0, 0, np.arange(n), np.full(n, np.inf), np.full(n, -np.inf))]
    while waiting:
        _, node, rows, upper, lower = heappop(waiting)
        rows = rows[(upper >= least[rows]) & (lower <= asked["high"][rows])]
        if not len(rows):
            continue
        below = list(tree.below[node])
        if below:
            lower, upper = score_bounds(q[rows], tree.points[[tree.centres[c] for c in below]],
                                        np.array([tree.angles[c] for c in below]), tree.norm)
            for i, child in enumerate(below):
                heappush(waiting, (-float(upper[:, i].max()), child, rows, upper[:, i], lower[:, i]))
            continue
        at = tree.rows[node]
        scores = (np.rint(q[rows] @ x[at].T.astype(np.float64)).astype(np.int64) if exact
                  else asked["v"][rows] @ x[at].T)
        fits = (scores >= least[rows, None]) & (scores <= asked["high"][rows, None])
        fits &= (labels[at] == asked["label"][rows, None]) == asked["same"][rows, None]
        fits &= ids[at] != asked["own"][rows, None]
        some = fits.any(1)
        rows, scores, fits = rows[some], scores[some], fits[some]
        s = np.concatenate([best[rows], np.where(fits, scores, none.min)], 1)
        i = np.concatenate([found[rows], np.where(fits, ids[at], none.max)], 1)
        order = np.lexsort((i, ~s), axis=1)[:, :k]
        best[rows], found[rows] = np.take_along_axis(s, order, 1), np.take_along_axis(i, order, 1)
        least[rows] = np.maximum(least[rows], best[rows, -1])
    return best, found


class Cells:
    """Candidates dealt to sampled centres: the top level of the cover tree."""

    def __init__(self, candidates: DataFrame, cell_rows: int, centres: int = CENTRES):
        size = candidates.agg(F.count(F.lit(1)).alias("n"), F.max(F.expr(
            "aggregate(v, 0D, (s, x) -> s + double(x) * x)")).alias("most")).first()
        self.cell_rows = cell_rows
        # At most about as many vectors as ``centres`` reach the driver.
        wanted = min(centres, -(-size["n"] // cell_rows))
        share = min(1.0, 2 * wanted / max(size["n"], 1))
        picked = [r["v"] for r in candidates.where(sampled("id", share, 5)).select("v").collect()]
        picked = picked or [r["v"] for r in candidates.select("v").limit(1).collect()]
        self.empty = not picked
        if self.empty:
            return
        norm = self.norm = float(size["most"]) ** 0.5 * (1 + 1e-12)
        points = self.centres = on_sphere(np.unique(np.array(picked), axis=0).astype(np.float64), norm)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = on_sphere(_matrix(batch["v"]).astype(np.float64), norm)
                    cell = (x @ points.T).argmax(1)
                    away = np.linalg.norm(x - points[cell], axis=1)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)],
                                                     names=[*batch.schema.names, "cell", "away"])

        self.rows = materialize(map_batches(candidates, deal, "id long, label long, v array<bigint>, cell long, "
                                                              "away double"), "cells")
        cells = {r["cell"]: r for r in self.rows.groupBy("cell").agg(
            F.max("away").alias("away"), F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("blocks")).collect()}
        away = np.array([cells[c]["away"] if c in cells else 0.0 for c in range(len(points))])
        self.blocks = np.array([cells[c]["blocks"] if c in cells else 0 for c in range(len(points))])
        self.angles = 2 * np.arcsin((away / max(2 * norm, 1e-300)).clip(0, 1)) + 1e-9

    def best(self, asked: DataFrame, k: int, query_rows: int = 2048) -> DataFrame:
        """(key, id, score, rank from 1) of the ``k`` best rows for each query of
        ``asked`` (columns as in ASKED); ties go to the smaller id."""
        norm, centres, angles, blocks = self.norm, self.centres, self.angles, self.blocks
        parts = max(1, -(-asked.count() // query_rows))

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    low, high = part["low"].to_numpy(), part["high"].to_numpy()
                    lower, upper = score_bounds(_matrix(part["v"]).astype(np.float64), centres, angles, norm)
                    query, cell = np.nonzero((upper >= low[:, None]) & (lower <= high[:, None]) & (blocks > 0))
                    yield pa.RecordBatch.from_arrays([*part.take(pa.array(query)).columns, pa.array(cell)],
                                                     names=[*part.schema.names, "cell"])

        sizes = asked.sparkSession.createDataFrame(
            [(c, int(b)) for c, b in enumerate(blocks)], "cell long, blocks int")
        sent = (map_batches(asked, send, ASKED + ", cell long").join(F.broadcast(sizes), "cell")
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")))
        given = (self.rows.join(F.broadcast(sizes), "cell")
                 .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int"))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
                 .withColumnRenamed("id", "own").drop("away"))

        def find(group: pa.Table) -> pa.Table:
            is_query = np.array(group["key"].is_valid())
            out = [np.zeros(0, np.int64)] * 3
            if is_query.any() and not is_query.all():
                v, own, labels = _matrix(group["v"]), group["own"].to_numpy(), group["label"].to_numpy()
                queries = group.filter(pa.array(is_query))
                asked = {c: queries[c].to_numpy() for c in ("own", "label", "same", "low", "high")}
                scores, ids = search(own[~is_query], labels[~is_query], v[~is_query], {**asked, "v": v[is_query]}, k)
                q, place = np.nonzero(ids != np.iinfo(np.int64).max)
                out = [queries["key"].to_numpy()[q], ids[q, place], scores[q, place]]
            return pa.table([pa.array(c) for c in out], names=["key", "id", "score"])

        order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
        return (sent.unionByName(given, allowMissingColumns=True).groupBy("cell", "block", "part")
                .applyInArrow(find, "key long, id long, score long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def mine_negatives(anchors: DataFrame, candidates: DataFrame, positives: int = 5, negatives: int = 5,
                   percent: int = 80, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   cell_rows: int = 8192) -> DataFrame:
    """Hard negatives of each anchor and positive: (anchor_id, positive_id, rank
    from 1, negative_id, positive_score, negative_score).

    Both tables have ``key``, ``label`` (whole numbers) and ``vector``, an array
    of whole numbers (array<bigint>). An anchor's positives are the ``positives``
    other rows of its label with the highest inner product. A positive's negatives are the
    ``negatives`` best rows of other labels that score at most as much as it and at
    least ``percent`` hundredths of that; a positive with a score below zero has none.
    Ties go to the smaller key.

    Rows with a null key, label, vector or component and empty vectors take no
    part; a shorter vector counts as filled up with zeros. Keys should be unique:
    an anchor that is repeated counts once, a repeated candidate each time.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                         F.col(vector).alias("v")).where(
            "id is not null and label is not null and size(v) > 0 and forall(v, x -> x is not null)")

    candidates, anchors = usable(candidates), usable(anchors).dropDuplicates(["id"])
    width = max(df.agg(F.max(F.size("v"))).first()[0] or 0 for df in (candidates, anchors))
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    candidates, anchors = (df.withColumn("v", filled) for df in (candidates, anchors))
    cells = Cells(candidates, cell_rows)
    if cells.empty:
        return anchors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    anything = np.iinfo(np.int64)
    first = anchors.select(F.col("id").alias("key"), F.col("id").alias("own"), "label", "v", F.lit(True).alias("same"),
                           F.lit(int(anything.min)).alias("low"), F.lit(int(anything.max)).alias("high"))
    liked = materialize(cells.best(first, positives).select(
        F.col("key").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")
    # Positives with equal scores share one search.
    windows = liked.select("anchor_id", "positive_score").where("positive_score >= 0").distinct().withColumn(
        "key", F.xxhash64("anchor_id", "positive_score"))
    second = materialize(windows.join(anchors, F.col("anchor_id") == F.col("id")).select(
        "key", F.col("id").alias("own"), "label", "v", F.lit(False).alias("same"),
        F.expr(f"({percent} * positive_score + 99) div 100").alias("low"),
        F.col("positive_score").alias("high")), "windows")
    found = cells.best(second, negatives).select(
        "key", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return liked.withColumn("key", F.xxhash64("anchor_id", "positive_score")).join(found, "key").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
