"""A forecast that is fitted once, saved whole, and applied to any rows later.

Everything that a forecast needs is learnt from training rows alone and lies in
one folder: lookup tables of the features, fill values, all fold models, and the
weights and cap of the ensemble. A row's forecast depends on its own values and that
folder only, so it is the same whichever rows are scored with it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import prefix
from ..models.crossfit import Inputs, Model, cross_fit, learn_inputs
from ..models.presets import FULL, Preset
from ..models.store import FitStore, load_model
from ..models.tuning import tune
from ..operators.encoding import assign_folds
from ..session import materialize, run_dir
from ..sources import extracts as X
from ..sources.schemas import MODELS
from . import retail as R
from .ensemble import Ensemble
from .matrix import FEATURES, FeatureState, learn_features
from .modeling import NETWORK, RIDGE, base_model, stacked, with_matrix_folds

MODELS_AT_ONCE = 25   # fold models applied to the rows in one pass


def recipe_models(preset: Preset = FULL) -> Callable[[DataFrame], list[Model]]:
    """The five base models, the tuned one tuned on the training rows."""
    def make(train: DataFrame) -> list[Model]:
        tuned = tune(train, preset)[1]
        return [base_model(name, preset, tuned) for name in MODELS]
    return make


def ridge_only(train: DataFrame) -> list[Model]:
    """Ridge regression as the only base model, which fits exactly in one pass."""
    return [RIDGE]


def fit_forecast(train: DataFrame, path: str, models: Callable[[DataFrame], list[Model]] = recipe_models(),
                 seeds: Sequence[int] = tuple(R.SEEDS), folds: int = R.N_FOLDS) -> None:
    """Fit the whole forecast on clean training rows and save it at ``path``,
    a folder that does not exist yet. ``models`` gives the base models for the model
    inputs of the training rows."""
    spark = train.sparkSession
    rows = train.withColumns({"is_train": F.lit(True), "Item_Category": prefix(R.ITEM, 2)})
    state, repaired = learn_features(rows, f"{path}/features")
    features = with_matrix_folds(materialize(state.features(repaired)), folds)
    learnt = learn_inputs(features, FEATURES, scale=True)
    inputs = {False: replace(learnt, scale={}), True: learnt}
    data = {scaled: i.vectors(features) for scaled, i in inputs.items()}
    # Vectors are written once, which takes less time than making them for each fold.
    fits = {m.name: cross_fit(data[m.name == NETWORK], replace(m, one_pass=False), seeds, folds,
                              FitStore(spark, f"{path}/fits"))
            for m in models(data[False])}
    ensemble = Ensemble.fit(materialize(stacked(fits)), list(fits))
    saved = {"ensemble": asdict(ensemble), "inputs": {str(k): asdict(i) for k, i in inputs.items()},
             "models": {name: f.models for name, f in fits.items()}}
    spark.createDataFrame([(json.dumps(saved),)], "forecast string").coalesce(1).write.parquet(f"{path}/forecast")


def score(rows: DataFrame, path: str) -> DataFrame:
    """Sales forecast of clean rows from a saved forecast: (row_id,
    Item_Identifier, Outlet_Identifier, Item_Outlet_Sales), never NULL. Items,
    outlets and labels that the training rows lacked are scored like missing ones."""
    spark = rows.sparkSession
    saved = json.loads(spark.read.parquet(f"{path}/forecast").first()["forecast"])
    inputs = {scaled == "True": Inputs(**i) for scaled, i in saved["inputs"].items()}
    state = FeatureState.load(spark, f"{path}/features")
    rows = rows.withColumns({
        "is_train": F.lit(False), "Item_Category": prefix(R.ITEM, 2), "fold": F.lit(None).cast("int"),
        R.SALES: F.lit(None).cast("double")})
    features = materialize(state.features(state.repair(rows)))
    base = []
    for name, paths in saved["models"].items():
        vectors = inputs[name == NETWORK].vectors(features)
        for at in range(0, len(paths), MODELS_AT_ONCE):
            some, total = vectors, F.lit(0.0)
            for i, fitted in enumerate(paths[at:at + MODELS_AT_ONCE]):
                some = load_model(spark, fitted).transform(some).withColumnRenamed("prediction", f"model_{i}")
                total = total + F.col(f"model_{i}")
            base.append(some.select("row_id", F.lit(name).alias("model"), (total / len(paths)).alias("part")))
    predictions = reduce(DataFrame.unionByName, base).groupBy("row_id").pivot("model", list(saved["models"])).agg(
        F.sum("part"))
    sales = Ensemble(**saved["ensemble"]).sales().alias(R.SALES)
    return rows.select("row_id", R.ITEM, R.OUTLET).join(predictions.select("row_id", sales), "row_id")


def score_from_saved_models(spark: SparkSession, data_dir: str, path: str | None = None,
                            models: Callable[[DataFrame], list[Model]] = recipe_models(),
                            seeds: Sequence[int] = tuple(R.SEEDS)) -> DataFrame:
    """Fit the forecast on all training rows, save it at ``path``, and score
    the scoring rows from what was saved."""
    path = path or run_dir(spark, "forecast")
    fit_forecast(X.clean_training(spark, data_dir), path, models, seeds)
    return score(X.clean_scoring(spark, data_dir), path)


def holdout_forecast(spark: SparkSession, data_dir: str,
                     models: Callable[[DataFrame], list[Model]] = recipe_models(),
                     seeds: Sequence[int] = tuple(R.SEEDS)) -> DataFrame:
    """Forecast a fifth of the training rows from the others, to learn the
    forecast's true error: (row_id, actual, predicted). Nothing is learnt from the
    held-out rows."""
    rows = materialize(assign_folds(X.clean_training(spark, data_dir), R.N_FOLDS, R.ENCODING_SEED, name="part"))
    path = run_dir(spark, "forecast")
    fit_forecast(rows.where("part <> 0").drop("part"), path, models, seeds)
    held_out = rows.where("part = 0")
    predicted = score(held_out.drop("part", R.SALES), path).select("row_id", F.col(R.SALES).alias("predicted"))
    return held_out.select("row_id", F.col(R.SALES).alias("actual")).join(predicted, "row_id")


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`score_from_saved_models` with ridge regression as the base model.
    One seed is enough, as the fit has no random part."""
    return score_from_saved_models(spark, data_dir, models=ridge_only, seeds=[R.ENCODING_SEED])


def ridge_holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`holdout_forecast` with ridge regression as the base model."""
    return holdout_forecast(spark, data_dir, ridge_only, [R.ENCODING_SEED])
