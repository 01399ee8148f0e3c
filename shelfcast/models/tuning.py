"""Seeded random search of boosted-tree settings.

Each trial draws settings from the search space with a seeded generator and is
scored by the mean held-out RMSE over k folds, each fold fitted with early
stopping. Trials and folds are independent Spark jobs and run from a pool of
driver threads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .boosting import Booster, boost
from .crossfit import with_folds
from .presets import TUNING_SPACE, Preset


def sample_trials(n: int, seed: int) -> list[Booster]:
    rng = np.random.default_rng(seed)
    trials = []
    for _ in range(n):
        t = {}
        for name, (lo, hi, log) in TUNING_SPACE.items():
            if isinstance(lo, int) and isinstance(hi, int):
                t[name] = int(rng.integers(lo, hi + 1))
            elif log:
                t[name] = float(np.exp(rng.uniform(np.log(lo), np.log(hi))))
            else:
                t[name] = float(rng.uniform(lo, hi))
        trials.append(Booster(**t))
    return trials


def tune(data: DataFrame, preset: Preset, seed: int = 42) -> tuple[DataFrame, Booster]:
    """The trial table (trial, settings, mean rounds kept, cv_rmse, best) and the
    best settings; a tie goes to the earlier trial."""
    folded = materialize(with_folds(data.where("is_train"), preset.tune_folds, seed))
    trials = sample_trials(preset.tune_trials, seed)

    def score(job: tuple[int, int]) -> tuple[int, float]:
        trial, fold = job
        got = boost(folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold), trials[trial], seed,
                    preset.tune_rounds, preset.tune_patience, preset.chunk, preset.tree_memory_mb)
        return got.kept, got.rmse

    jobs = [(i, f) for i in range(len(trials)) for f in range(preset.tune_folds)]
    with ThreadPoolExecutor(max_workers=preset.parallelism) as pool:
        scores = np.array(list(pool.map(score, jobs))).reshape(len(trials), preset.tune_folds, 2).mean(1)
    best = int(scores[:, 1].argmin())
    rows = [(i, *[float(getattr(t, c)) for c in TUNING_SPACE], float(kept), float(rmse), i == best)
            for i, (t, (kept, rmse)) in enumerate(zip(trials, scores))]
    schema = f"trial int, {', '.join(f'{c} double' for c in TUNING_SPACE)}, rounds double, cv_rmse double, best boolean"
    return data.sparkSession.createDataFrame(rows, schema), trials[best]
