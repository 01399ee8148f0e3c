"""Streaming jobs on small hand-built deliveries, stopped and restarted
midway, against the batch answers."""

import os
from datetime import datetime, timedelta

import pytest

from shelfcast.sources.schemas import SCORE_SCHEMA, TRAIN_SCHEMA
from shelfcast.sources.versions import current, replaced
from shelfcast.streaming import ingest, running_totals, scoring

T0 = datetime(2026, 1, 5)


def _train_row(row_id, outlet, sales, minutes, item="FDA01"):
    return (row_id, item, 10.0, "LF", 0.1, "Dairy", 100.0, outlet, 2000, "Small", "Tier 1",
            "Hypermarket", sales, T0 + timedelta(minutes=minutes))


def _score_row(row_id, item, outlet, minutes, weight=1.0):
    return (row_id, item, weight, "LF", 0.1, "Dairy", 100.0, outlet, 2000, "Small", "Tier 1",
            "Hypermarket", T0 + timedelta(minutes=minutes))


def _land(spark, rows, schema, landing, name, mtime):
    path = os.path.join(landing, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.rename(os.path.join(path + ".tmp", part), path + ".parquet")
    os.utime(path + ".parquet", (mtime, mtime))


# Two files per phase; the second phase repeats, corrects and invalidates
# rows of the first.
TRAIN_PHASE_1 = [
    [_train_row(1, "OUT1", 100.0, 1), _train_row(2, "OUT1", 200.0, 2),
     _train_row(2, "OUT1", 200.0, 2)],
    [_train_row(3, "OUT2", float("nan"), 3), _train_row(4, "OUT2", -5.0, 4),
     _train_row(5, "OUT2", 50.0, 5)],
]
TRAIN_PHASE_2 = [
    [_train_row(1, "OUT1", 150.0, 10), _train_row(3, "OUT2", 30.0, 11),
     _train_row(5, "OUT2", None, 12)],
    [_train_row(2, "OUT1", 999.0, 0), _train_row(6, "OUT3", 70.0, 13),
     _train_row(6, "OUT3", 70.0, 13), _train_row(7, "OUT2", 0.0, 14)],
]


def test_outlet_totals_survive_restart(spark, tmp_root):
    root = f"{tmp_root}/totals"
    landing, table, ckpt = f"{root}/landing", f"{root}/totals", f"{root}/ckpt"

    def run():
        stream = running_totals.with_category(running_totals.training_stream(spark, landing))
        ingest.run_to_completion(running_totals.start_sales_totals(
            stream, running_totals.OUTLET_GROUPS, table, ckpt))

    t = 1_700_000_000
    for i, rows in enumerate(TRAIN_PHASE_1):
        _land(spark, rows, TRAIN_SCHEMA, landing, f"a{i}", t + i)
    run()
    first = {r["Outlet_Identifier"]: (r["training_rows"], r["sum_sales"])
             for r in running_totals.outlet_sales_totals(spark, table).collect()}
    assert first == {"OUT1": (2, 300.0), "OUT2": (1, 50.0)}
    for i, rows in enumerate(TRAIN_PHASE_2):
        _land(spark, rows, TRAIN_SCHEMA, landing, f"b{i}", t + 10 + i)
    run()
    run()  # a restart with nothing new changes nothing
    got = {r["Outlet_Identifier"]: (r["training_rows"], r["sum_sales"], r["mean_sales"])
           for r in running_totals.outlet_sales_totals(spark, table).collect()}
    # Latest deliveries: 1 -> 150, 2 -> 200 (the 999 is older), 3 -> 30,
    # 4 negative, 5 missing, 6 -> 70 once, 7 -> 0.
    assert got == {"OUT1": (2, 350.0, 175.0), "OUT2": (2, 30.0, 15.0),
                   "OUT3": (1, 70.0, 70.0)}


def test_statistics_are_published_after_each_micro_batch(spark, tmp_root):
    root = f"{tmp_root}/published"
    landing, table, ckpt = f"{root}/landing", f"{root}/totals", f"{root}/ckpt"
    for i, rows in enumerate(TRAIN_PHASE_1 + TRAIN_PHASE_2):
        _land(spark, rows, TRAIN_SCHEMA, landing, f"a{i}", 1_700_000_000 + i)
    stream = running_totals.training_stream(spark, landing, max_files_per_trigger=1)
    ingest.run_to_completion(running_totals.start_sales_totals(stream, running_totals.OUTLET_GROUPS, table, ckpt))
    published = [{r["Outlet_Identifier"]: r["sum_sales"] for r in spark.read.parquet(version).collect()
                  if r["training_rows"]} for version in [*replaced(spark, table), current(spark, table)]]
    assert published == [{"OUT1": 300.0}, {"OUT1": 300.0, "OUT2": 50.0}, {"OUT1": 350.0, "OUT2": 30.0},
                         {"OUT1": 350.0, "OUT2": 30.0, "OUT3": 70.0}]


def test_scoring_ingest_writes_each_row_once(spark, tmp_root):
    root = f"{tmp_root}/ingest"
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    t = 1_700_000_000
    _land(spark, [_score_row(1, "FDA01", "OUT1", 1), _score_row(2, "NCB02", "OUT2", 2,
                                                               float("nan"))],
          SCORE_SCHEMA, landing, "a0", t)
    ingest.run_to_completion(ingest.start_scoring_ingest(spark, landing, table, ckpt))
    _land(spark, [_score_row(2, "NCB02", "OUT2", 2, float("nan")),
                  _score_row(3, "fda01 ", "OUT1", 3)], SCORE_SCHEMA, landing, "b0", t + 5)
    ingest.run_to_completion(ingest.start_scoring_ingest(spark, landing, table, ckpt))
    out = spark.read.parquet(table)
    rows = {r["row_id"]: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2]["Item_Weight"] is None
    assert rows[3]["Item_Identifier"] == "fda01 "


def test_scoring_forecast_stream_matches_batch(spark, tmp_root):
    root = f"{tmp_root}/forecast"
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    train = spark.createDataFrame(
        [_train_row(1, "OUT1", 100.0, 1), _train_row(2, "OUT1", 300.0, 2, item="DRB01")],
        TRAIN_SCHEMA)
    prior = 200.0
    encoding = scoring.category_type_encoding(train, prior)
    t = 1_700_000_000
    _land(spark, [_score_row(10, "FDX09", "OUT5", 1)], SCORE_SCHEMA, landing, "a0", t)
    ingest.run_to_completion(scoring.start_scoring_forecast(spark, landing, encoding, prior,
                                                            out, ckpt))
    _land(spark, [_score_row(10, "FDX09", "OUT5", 1), _score_row(11, "NCZ01", "OUT5", 2)],
          SCORE_SCHEMA, landing, "b0", t + 5)
    ingest.run_to_completion(scoring.start_scoring_forecast(spark, landing, encoding, prior,
                                                            out, ckpt))
    got = {r["row_id"]: r["Item_Outlet_Sales"] for r in spark.read.parquet(out).collect()}
    assert got[10] == pytest.approx((100.0 + 20 * prior) / 21)
    assert got[11] == pytest.approx(prior)
    assert len(got) == 2


def test_rows_of_a_bucket_are_updated_together(spark, tmp_root, monkeypatch):
    # Far fewer calls of the state function than rows, and the same totals.
    monkeypatch.setattr(running_totals, "BUCKETS", 3)
    calls = spark.sparkContext.accumulator(0)
    make = running_totals._changes_for_bucket

    def counted(groups):
        update = make(groups)

        def call(key, batches, state):
            calls.add(1)
            yield from update(key, batches, state)
        return call

    monkeypatch.setattr(running_totals, "_changes_for_bucket", counted)
    root = f"{tmp_root}/buckets"
    landing, table, ckpt = f"{root}/landing", f"{root}/totals", f"{root}/ckpt"

    def run():
        stream = running_totals.training_stream(spark, landing)
        ingest.run_to_completion(running_totals.start_sales_totals(stream, running_totals.OUTLET_GROUPS, table, ckpt))

    _land(spark, [_train_row(i, f"OUT{i % 2}", 10.0, 1) for i in range(300)], TRAIN_SCHEMA, landing, "a", 1_700_000_000)
    run()
    # Of the rows with even ids every second moves to the other outlet; odd ones come again, late.
    _land(spark, [_train_row(i, "OUT1", 5.0, 2) for i in range(0, 300, 4)]
          + [_train_row(i, "OUT0", 99.0, 0) for i in range(1, 300, 2)], TRAIN_SCHEMA, landing, "b", 1_700_000_010)
    run()
    got = {r["Outlet_Identifier"]: (r["training_rows"], r["sum_sales"])
           for r in running_totals.outlet_sales_totals(spark, table).collect()}
    assert got == {"OUT0": (75, 750.0), "OUT1": (225, 1875.0)}
    assert 0 < calls.value <= 6


def test_calls_of_the_state_function_stay_few(spark, tmp_root, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    make = running_totals._changes_for_bucket

    def counted(groups):
        update = make(groups)

        def call(key, batches, state):
            calls.add(1)
            yield from update(key, batches, state)
        return call

    monkeypatch.setattr(running_totals, "_changes_for_bucket", counted)
    root = f"{tmp_root}/few_calls"
    _land(spark, [_train_row(i, f"OUT{i % 2}", 10.0, 1) for i in range(3000)], TRAIN_SCHEMA, f"{root}/landing", "a",
          1_700_000_000)
    stream = running_totals.with_category(running_totals.training_stream(spark, f"{root}/landing"))
    ingest.run_to_completion(running_totals.start_sales_totals(
        stream, running_totals.CATEGORY_TYPE_GROUPS, f"{root}/totals", f"{root}/ckpt"))
    assert [(r["n"], r["sum_sales"]) for r in running_totals.smoothed_encoding_state(spark, f"{root}/totals").collect()
            ] == [(3000, 30000.0)]
    assert 0 < calls.value <= 300


def test_smoothed_encodings_follow_corrections(spark, tmp_root):
    root = f"{tmp_root}/encodings"
    landing, table, ckpt = f"{root}/landing", f"{root}/totals", f"{root}/ckpt"

    def run():
        stream = running_totals.with_category(running_totals.training_stream(spark, landing))
        ingest.run_to_completion(running_totals.start_sales_totals(
            stream, running_totals.CATEGORY_TYPE_GROUPS, table, ckpt))

    _land(spark, [_train_row(i, "OUT1", 10.0, 1) for i in range(40)], TRAIN_SCHEMA, landing, "a", 1_700_000_000)
    run()
    # A row changes its category, one loses its sales.
    _land(spark, [_train_row(0, "OUT1", 49.0, 2, item="NCB02"), _train_row(1, "OUT1", None, 2)], TRAIN_SCHEMA,
          landing, "b", 1_700_000_010)
    run()
    got = {r["Item_Category"]: (r["n"], r["sum_sales"], r["smoothed"])
           for r in running_totals.smoothed_encoding_state(spark, table).collect()}
    prior = (380 + 49) / 39
    assert got == {"FD": (38, 380.0, pytest.approx((380 + 20 * prior) / 58)),
                   "NC": (1, 49.0, pytest.approx((49 + 20 * prior) / 21))}
