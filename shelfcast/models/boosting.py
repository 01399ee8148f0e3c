"""Boosted trees grown in chunks, and forests grown in parts.

MLlib's own boosting can only stop at the first round that brings no gain. Here
each round fits one randomised tree to what the rounds before leave over. After
a chunk of rounds the predictions so far are written once, the held-out error of
every round of the chunk is taken in the same pass, and growing ends when
``patience`` rounds have passed without a new minimum. The rounds up to the
minimum become one ordinary ``GBTRegressionModel``: nothing is fitted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import materialize


@dataclass(frozen=True)
class Booster:
    """How each round's tree is grown. ``features`` is the share of features
    tried per split, ``rows`` the share of rows that a tree sees."""

    step: float
    depth: int
    min_rows: int = 5
    features: float = 1.0
    rows: float = 1.0
    bins: int = 32


# Slow-learning depth-5 trees on samples of rows (0.75) and columns (0.7 x 0.7).
SUBSAMPLED = Booster(step=0.007, depth=5, rows=0.75, features=0.49)
# Depth-6 trees on 128 split borders per feature.
BINNED = Booster(step=0.02, depth=6, bins=129)


@dataclass(frozen=True)
class Boosted:
    """A fitted booster: the model of the kept rounds and the held-out mean
    squared error after each round that was fitted."""

    model: GBTRegressionModel
    kept: int
    errors: list[float]

    @property
    def rmse(self) -> float:
        return float(np.sqrt(self.errors[self.kept - 1]))


def best_round(errors: Sequence[float], patience: int) -> int:
    """Number of rounds to keep: scan the held-out errors and stop once
    ``patience`` rounds pass without a new minimum."""
    best_i, best = 0, np.inf
    for i, e in enumerate(errors):
        if e < best:
            best_i, best = i, e
        elif i - best_i >= patience:
            break
    return best_i + 1


def _out_of_patience(errors: Sequence[float], patience: int) -> bool:
    return len(errors) - best_round(errors, patience) >= patience


def join_trees(spark, trees: Sequence, weights: Sequence[float]) -> GBTRegressionModel:
    """One model that adds up fitted trees, each times its weight."""
    gateway = spark.sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml.regression
    tree_array = gateway.new_array(ml.DecisionTreeRegressionModel, len(trees))
    weight_array = gateway.new_array(gateway.jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights)):
        tree_array[i], weight_array[i] = tree._java_obj, float(weight)
    return GBTRegressionModel(ml.GBTRegressionModel(f"boosted-{uuid.uuid4().hex[:12]}", tree_array, weight_array))


def boost(train: DataFrame, held_out: DataFrame, booster: Booster, seed: int, max_rounds: int, patience: int,
          chunk: int = 25, memory_mb: int = 256) -> Boosted:
    """Fit boosted trees on (label, features), keeping the round with the
    lowest error on ``held_out``. At most ``patience`` plus one chunk of rounds
    are fitted beyond the kept one."""
    def one_tree(target: str, prediction: str, round_no: int, depth: int) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol="features", labelCol=target, predictionCol=prediction, numTrees=1, bootstrap=False,
            maxDepth=depth, minInstancesPerNode=booster.min_rows, featureSubsetStrategy=f"{booster.features:.4f}",
            maxBins=booster.bins, maxMemoryInMB=memory_mb, seed=seed * 100_003 + round_no)

    def seen_by(round_no: int):
        # A hash picks the rows, so a repeated fit gets the same ones however they are stored.
        return F.pmod(F.xxhash64("key", F.lit(seed), F.lit(round_no)), F.lit(1 << 30)) < int(booster.rows * (1 << 30))

    spark = train.sparkSession
    rows = train.select("label", "features", F.lit(False).alias("held")).unionByName(
        held_out.select("label", "features", F.lit(True).alias("held")))
    # A tree without splits holds the mean, from which the first round starts.
    mean = one_tree("label", "so_far", 0, depth=0).fit(train.select("label", "features"))
    rows = materialize(mean.transform(rows).withColumn("key", F.xxhash64("label", "features")), "boosting")
    trees, errors = [mean.trees[0]], []
    while len(errors) < max_rounds and not _out_of_patience(errors, patience):
        so_far, squares = F.col("so_far"), []
        for i in range(min(chunk, max_rounds - len(errors))):
            left = rows.where(~F.col("held") & seen_by(len(trees))).withColumn("left_over", F.col("label") - so_far)
            tree = one_tree("left_over", f"tree_{i}", len(trees), booster.depth).fit(left)
            trees.append(tree.trees[0])
            rows = tree.transform(rows)
            so_far = so_far + F.lit(booster.step) * F.col(f"tree_{i}")
            squares.append(F.avg(F.when(F.col("held"), F.pow(F.col("label") - so_far, 2))).alias(f"e{i}"))
        seen = Observation(f"errors-{uuid.uuid4().hex[:8]}")
        rows = materialize(rows.observe(seen, *squares).select("label", "features", "held", "key", so_far.alias("so_far")),
                           "boosting")
        got = seen.get
        # Without held-out rows there is no error, and all rounds are kept.
        errors += [np.inf if got[f"e{i}"] is None else got[f"e{i}"] for i in range(len(squares))]
    kept = best_round(errors, patience) if np.isfinite(errors).any() else len(errors)
    model = join_trees(spark, trees[:kept + 1], [1.0] + [booster.step] * kept)
    return Boosted(model, kept, errors)


def grow_forest(train: DataFrame, trees: int, seed: int, part_trees: int = 50, depth: int = 30,
                features: float = 0.6, min_rows: int = 5, memory_mb: int = 256) -> PipelineModel:
    """Mean of ``trees`` randomised trees on (label, features), each on all
    rows. They are grown ``part_trees`` at a time, every part with a seed of its own,
    so no fit holds more than one part; parts weigh as much as they have trees."""
    sizes = [min(part_trees, trees - at) for at in range(0, trees, part_trees)]
    parts = [RandomForestRegressor(
        featuresCol="features", labelCol="label", predictionCol=f"part_{i}", numTrees=n, bootstrap=False,
        featureSubsetStrategy=f"{features:.4f}", minInstancesPerNode=min_rows, maxDepth=depth,
        maxMemoryInMB=memory_mb, seed=seed * 100_003 + i).fit(train) for i, n in enumerate(sizes)]
    names = ", ".join(f"part_{i}" for i in range(len(sizes)))
    total = " + ".join(f"{n} * part_{i}" for i, n in enumerate(sizes))
    mean = SQLTransformer(statement=f"SELECT * EXCEPT ({names}), ({total}) / {trees} AS prediction FROM __THIS__")
    return PipelineModel([*parts, mean])
