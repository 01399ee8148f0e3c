"""Tables that a later run replaces, and the quarantine of the training table."""

import datetime
import tempfile

import pytest

from shelfcast.plans import clean, ensemble
from shelfcast.sources.schemas import TRAIN_SCHEMA
from shelfcast.sources.versions import current, publish, replace_table, replaced, table_dir

from .conftest import data_dir


def test_readers_get_the_newest_whole_version(spark, tmp_root):
    path = f"{tempfile.mkdtemp(dir=tmp_root)}/table"
    old = replace_table(spark.range(3), path)
    first = current(spark, path)

    def half(folder: str) -> None:
        spark.range(1).write.parquet(folder)
        raise KeyboardInterrupt("stopped for the test")

    with pytest.raises(KeyboardInterrupt):
        publish(spark, path, half)
    assert current(spark, path) == first and not replaced(spark, path)
    replace_table(spark.range(9), path)
    assert spark.read.parquet(current(spark, path)).count() == 9 and replaced(spark, path) == [first]
    # Who still reads the older version can finish.
    assert old.count() == 3


def test_two_runs_leave_one_table(spark):
    for job, name in [(clean.load_training_extract, "clean_training"), (clean.load_scoring_extract, "clean_scoring"),
                      (ensemble.final_forecast_file, "forecast_csv")]:
        path = table_dir(spark, data_dir("sf0.001"), name)
        rows = job(spark, data_dir("sf0.001")).count()
        first = current(spark, path)
        assert job(spark, data_dir("sf0.001")).count() == rows
        assert current(spark, path) != first and first in replaced(spark, path)
    written = spark.read.option("header", True).csv(current(spark, path))
    assert written.columns == ["Item_Identifier", "Outlet_Identifier", "Item_Outlet_Sales"] and written.count() == rows


def test_invalid_latest_deliveries_are_quarantined_with_their_reason(spark, tmp_root):
    folder, at = tempfile.mkdtemp(dir=tmp_root), datetime.datetime(2026, 1, 5)
    sales = [(1, 5.0, 0), (1, -2.0, 1), (2, None, 0), (3, float("nan"), 0), (4, -1.0, 0), (4, 0.0, 1), (5, 7.5, 0),
             (5, 7.5, 0)]
    rows = [(i, "FDA1", None, None, None, "Dairy", 9.0, "OUT1", None, None, "Tier 1", "Hypermarket", s,
             at + datetime.timedelta(days=d)) for i, s, d in sales]
    spark.createDataFrame(rows, TRAIN_SCHEMA).write.parquet(f"{folder}/outlet_train.parquet")
    table = clean.load_training_extract(spark, folder, f"{folder}/clean")
    assert {r["row_id"]: r["Item_Outlet_Sales"] for r in table.collect()} == {4: 0.0, 5: 7.5}
    assert table.schema.names == TRAIN_SCHEMA.names
    kept_out = clean.quarantined_training(spark, f"{folder}/clean")
    assert {r["row_id"]: r["reason"] for r in kept_out.collect()} == {
        1: "negative_sales", 2: "missing_sales", 3: "missing_sales"}
