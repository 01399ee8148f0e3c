"""Plan properties that matter at scale: hot groups are split, scans read
only the columns a job uses, and feature jobs run without Python."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.positions import ordered_positions
from shelfcast.plans import features, repair, target

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_group_positions_are_exact(spark):
    """Positions in a group holding a third of the rows stay exact."""
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("g"), (F.col("id") % 500).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 10007).cast("double").alias("v"))
    pos = ordered_positions(rows, ["g"], "v", slices=16)
    hot = pos.where(F.col("g") == "hot")
    assert hot.agg(F.max("_n")).first()[0] == 10000
    # The hot group's positions are exact despite the split.
    top = hot.orderBy(F.col("v").desc()).first()
    assert top["_below"] + top["_c"] == 10000


def test_hot_group_spans_slices(spark):
    """Range slicing spreads a group holding a third of the rows over
    several slices, so no single task ranks it alone."""
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("g"), (F.col("id") % 500).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 10007).cast("double").alias("v"))
    counts = rows.groupBy("g", "v").count()
    sliced = counts.repartitionByRange(16, "g", "v").withColumn("s", F.spark_partition_id())
    assert sliced.where(F.col("g") == "hot").select("s").distinct().count() > 1


@pytest.mark.parametrize("job,unread", [
    (features.outlet_price_profile, ["Item_Weight", "Item_Type", "Outlet_Size"]),
    (features.fat_label_recode, ["Item_Weight", "Item_MRP", "Outlet_Size"]),
    (repair.item_mean_weight, ["Item_MRP", "Item_Type", "Outlet_Size"]),
    (target.outlet_sales_stats, ["Item_Weight", "Item_Type", "Outlet_Size"]),
])
def test_scans_read_only_needed_columns(spark, job, unread):
    plan = _plan(job(spark, data_dir("sf0.001")))
    schemas = [part.split("ReadSchema: ")[1].split(">")[0]
               for part in plan.split("FileScan parquet")[1:] if "ReadSchema: " in part]
    assert schemas
    for schema in schemas:
        for col in unread:
            assert f"{col}:" not in schema, (col, schema)


@pytest.mark.parametrize("job", [
    features.price_percentile_in_category, features.interaction_products,
    target.oof_target_encoding, target.category_outlet_type_forecast])
def test_feature_jobs_have_no_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in plan


def test_latest_delivery_is_not_sort_aggregated(spark):
    plan = _plan(features.outlet_price_profile(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in plan
