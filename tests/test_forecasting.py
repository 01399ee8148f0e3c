"""The saved forecast on the smallest extracts, with changed and invented rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfcast.models.presets import Preset
from shelfcast.operators.encoding import assign_folds
from shelfcast.plans import forecasting
from shelfcast.plans.ensemble import label_cap
from shelfcast.sources import extracts as X

from .conftest import data_dir

# Settings that only show that every step runs.
TINY = Preset(seeds=(42,), folds=2, max_rounds=2, patience=1, chunk=2, tune_rounds=2, tune_patience=1, tune_trials=2,
              tune_folds=2, forest_trees=3, forest_part=2, forest_depth=4, network_epochs=2, network_patience=1)


def values(df, column: str) -> dict:
    return {r["row_id"]: r[column] for r in df.collect()}


def test_held_out_sales_change_no_forecast(spark, tmp_root):
    folder = data_dir("sf0.001")
    first = forecasting.ridge_holdout_forecast(spark, folder)
    changed = tempfile.mkdtemp(dir=tmp_root)
    held_out = assign_folds(X.clean_training(spark, folder).select("row_id")).where("fold = 0").select(
        "row_id", F.lit(True).alias("hidden"))
    raw = X.read_table(spark, folder, "outlet_train")
    raw.join(held_out, "row_id", "left").withColumn("Item_Outlet_Sales", F.when(
        F.col("hidden") & (F.col("Item_Outlet_Sales") >= 0), 3 * F.col("Item_Outlet_Sales") + 1).otherwise(
            F.col("Item_Outlet_Sales"))).select(raw.columns).write.parquet(f"{changed}/outlet_train.parquet")
    second = forecasting.ridge_holdout_forecast(spark, changed)
    actual, predicted = values(first, "actual"), values(first, "predicted")
    assert set(actual) == {r["row_id"] for r in held_out.collect()}
    assert values(second, "actual") == pytest.approx({i: 3 * a + 1 for i, a in actual.items()})
    assert values(second, "predicted") == pytest.approx(predicted, rel=1e-6)


def test_forecast_of_a_row_depends_on_nothing_but_the_row(spark, tmp_root):
    folder, path = data_dir("sf0.001"), f"{tempfile.mkdtemp(dir=tmp_root)}/forecast"
    train = X.clean_training(spark, folder)
    forecasting.fit_forecast(train, path, forecasting.ridge_only, seeds=[42], folds=3)
    rows = X.clean_scoring(spark, folder)
    unseen = rows.limit(5).withColumns({
        "row_id": -F.col("row_id") - 1, "Item_Identifier": F.lit("XX new"), "Outlet_Identifier": F.lit("new"),
        "Outlet_Type": F.lit("new"), "Item_Type": F.lit("new"), "Outlet_Size": F.lit("new"),
        "Item_MRP": F.lit(None).cast("double"), "Outlet_Establishment_Year": F.lit(None).cast("int")})
    rows = rows.unionByName(unseen)
    whole = values(forecasting.score(rows, path), "Item_Outlet_Sales")
    assert len(whole) == rows.count()
    cap = label_cap(train.select(F.log1p("Item_Outlet_Sales").alias("label")))[1]
    assert all(v is not None and 0 <= v <= cap for v in whole.values())
    for part in (rows.where("row_id % 7 = 3"), unseen, rows.limit(1)):
        assert values(forecasting.score(part, path), "Item_Outlet_Sales") == pytest.approx(
            {r["row_id"]: whole[r["row_id"]] for r in part.collect()}, rel=1e-9)


def test_the_five_models_are_saved_and_applied(spark, tmp_root):
    folder, path = data_dir("sf0.001"), f"{tempfile.mkdtemp(dir=tmp_root)}/forecast"
    forecasting.fit_forecast(X.clean_training(spark, folder), path, forecasting.recipe_models(TINY), TINY.seeds, 2)
    scored = forecasting.score(X.clean_scoring(spark, folder), path).toPandas()
    assert scored["row_id"].is_unique and scored["Item_Outlet_Sales"].notna().all()
    assert scored["Item_Outlet_Sales"].nunique() > 10
