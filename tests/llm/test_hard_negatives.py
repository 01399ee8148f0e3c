"""Hard negatives against scores of all pairs, on vectors made up for the tests."""

import numpy as np
import pytest

from shelfcast.llm import hard_negatives as H

SCHEMA = "vec_id long, label long, embedding array<bigint>, cell string, key string"


def clustered(n: int, seed: int, dimension: int = 8) -> np.ndarray:
    r = np.random.default_rng(seed)
    centres = r.integers(-90, 90, (6, dimension))
    x = centres[r.integers(0, 6, n)] + r.integers(-9, 9, (n, dimension))
    x[: n // 3] = x[0]                                   # a large group of equal vectors
    return x * r.choice([1, 1, 1, 3], n)[:, None]


def expected(ids, labels, x, anchors, k=5, percent=80):
    scores, out = x @ x.T, set()
    for a in anchors:
        order = sorted((i for i in range(len(x)) if i != a), key=lambda i: (-scores[a, i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            top = scores[a, p]
            hard = [i for i in order if labels[i] != labels[a] and percent * top <= 100 * scores[a, i] <= 100 * top]
            out |= {(ids[a], ids[p], rank, ids[i], top, scores[a, i]) for rank, i in enumerate(hard[:k], 1)}
    return out


@pytest.mark.parametrize("cell_rows", [8192, 50])
def test_negatives_match_brute_force(spark, cell_rows):
    x, r = clustered(600, 1), np.random.default_rng(2)
    ids, labels = r.permutation(600) * 7, r.integers(0, 4, 600)
    rows = [(int(i), int(label), v.tolist(), "c", "k") for i, label, v in zip(ids, labels, x)]
    odd = [(-1, None, [1] * 8, "c", "k"), (-2, 1, None, "c", "k"), (-3, 1, [None] * 8, "c", "k"),
           (-4, 1, [], "c", "k"), (None, 1, [1] * 8, "c", "k")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = [tuple(row) for row in H.mine_negatives(table.where("vec_id % 5 = 0"), table, cell_rows=cell_rows).collect()]
    want = expected(ids, labels, x, [i for i in range(600) if ids[i] % 5 == 0])
    assert len(got) == len(set(got)) and set(got) == want and want


def test_shorter_vectors_and_empty_tables(spark):
    rows = [(1, 0, [5, 1]), (2, 0, [4]), (3, 1, [4, -9]), (4, 1, [0, 0, 7])]
    table = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    got = H.mine_negatives(table.where("vec_id = 2"), table)
    assert [tuple(r) for r in got.collect()] == [(2, 1, 1, 3, 20, 16)]
    assert H.mine_negatives(table, table.limit(0)).count() == 0
    assert H.mine_negatives(table.limit(0), table).columns == got.columns


def test_tree_skips_nodes_outside_the_window():
    x = np.concatenate([clustered(3000, 3), -clustered(3000, 3)])
    tree = H.CoverTree(x.astype(float))
    leaves = [rows for rows, below in zip(tree.rows, tree.below) if not below]
    assert sorted(np.concatenate(leaves)) == list(range(6000))
    q = x[:50].astype(float)
    low, high = H.score_bounds(q, tree.points[tree.centres], np.array(tree.angles), tree.norm)
    scores = q @ x.T
    for node, rows in enumerate(tree.rows):
        assert (scores[:, rows] >= low[:, [node]]).all() and (scores[:, rows] <= high[:, [node]]).all()
    own = (q ** 2).sum(1)[:, None]
    reached = sum(len(rows) * ((high[:, node] >= 0.8 * own[:, 0]) & (low[:, node] <= own[:, 0])).sum()
                  for node, (rows, below) in enumerate(zip(tree.rows, tree.below)) if not below)
    assert reached < 0.5 * 50 * 6000
