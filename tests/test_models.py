"""Cross-fitting, early stopping, blending solver and the network on small
synthetic regression tables built here (a planted linear signal plus
noise), checked by properties and held-out accuracy."""

import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from shelfcast.ensemble.stacking import simplex_least_squares
from shelfcast.models.boosting import BINNED, Booster, best_round, boost, grow_forest
from shelfcast.models.presets import TUNING_SPACE, Preset
from shelfcast.models.tuning import tune


def _table(spark, n=1200, seed=3, scoring=200):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n + scoring, 3))
    y = 1.5 * x[:, 0] - 2.0 * x[:, 1] + 0.5 + rng.normal(scale=0.1, size=n + scoring)
    rows = [(i, bool(i < n), float(y[i]) if i < n else None, *map(float, x[i]))
            for i in range(n + scoring)]
    df = spark.createDataFrame(rows, "row_id long, is_train boolean, label double, "
                                     "a double, b double, c double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)


def _rmse(pdf):
    return float(np.sqrt(np.mean((pdf["prediction"] - pdf["label"]) ** 2)))


def test_best_round_patience():
    curve = [5, 4, 3, 3.5, 3.2, 3.1, 3.3, 2.9, 4, 4, 4]
    assert best_round(curve, patience=3) == 3
    assert best_round(curve, patience=5) == 8
    assert best_round([1.0], patience=1) == 1


def test_boosting_in_chunks_stops_and_keeps_the_best_round(spark):
    data = _table(spark, n=700, scoring=0)
    train, held_out = data.where("row_id % 3 > 0"), data.where("row_id % 3 = 0")
    fast = Booster(step=0.7, depth=4, min_rows=1, features=0.7, rows=0.8)
    got = boost(train, held_out, fast, seed=5, max_rounds=200, patience=4, chunk=3)
    assert got.kept <= len(got.errors) <= got.kept + 4 + 3 < 200
    assert min(got.errors) == got.errors[got.kept - 1]
    assert got.model.getNumTrees == got.kept + 1
    # The joined model makes the predictions whose errors decided.
    assert _rmse(got.model.transform(held_out).toPandas()) == pytest.approx(got.rmse)
    assert got.rmse < 0.5 * held_out.toPandas()["label"].std()
    # Chunks only set when errors are read; they change no tree.
    whole = boost(train, held_out, fast, seed=5, max_rounds=5, patience=9, chunk=5)
    assert whole.errors == pytest.approx(got.errors[:5])


def test_boosting_starts_from_the_mean(spark):
    data = _table(spark, n=100, scoring=0)
    got = boost(data, data, replace(BINNED, step=0.0), seed=1, max_rounds=1, patience=1)
    assert got.model.transform(data).toPandas()["prediction"].to_numpy() == pytest.approx(
        data.toPandas()["label"].mean())


def test_forest_parts_average_to_the_mean_of_all_trees(spark, tmp_root):
    data = _table(spark, n=400, scoring=30)
    forest = grow_forest(data.where("is_train"), trees=7, seed=3, part_trees=3, depth=6)
    *parts, _ = forest.stages
    trees = [tree for part in parts for tree in part.trees]
    assert [p.getNumTrees for p in parts] == [3, 3, 1]
    out = forest.transform(data)
    assert out.columns == [*data.columns, "prediction"]
    rows = out.collect()
    for row in rows[::40]:
        assert row["prediction"] == pytest.approx(np.mean([t.predict(row["features"]) for t in trees]))


def test_tuning_is_seeded_and_names_the_best_trial(spark):
    data = _table(spark, n=200, scoring=0)
    preset = Preset(tune_rounds=3, tune_patience=2, tune_trials=3, tune_folds=2, chunk=3)
    table, best = tune(data, preset)
    rows = table.orderBy("trial").collect()
    assert len(rows) == 3 and [r["best"] for r in rows].count(True) == 1
    top = min(rows, key=lambda r: r["cv_rmse"])
    assert top["best"] and [getattr(best, c) for c in TUNING_SPACE] == [top[c] for c in TUNING_SPACE]
    for r in rows:
        assert all(low <= r[c] <= high for c, (low, high, _) in TUNING_SPACE.items())
    assert tune(data, preset)[1] == best


def test_simplex_solver_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        a = rng.normal(size=(50, 4))
        g = a.T @ a / 50
        w = simplex_least_squares(g)
        assert (w >= 0).all() and w.sum() == pytest.approx(1)
        grid = rng.dirichlet(np.ones(4), size=20000)
        brute = np.einsum("ij,jk,ik->i", grid, g, grid).min()
        assert w @ g @ w <= brute + 1e-12
