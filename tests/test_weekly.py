"""Weekly delivery report on hand-made deliveries: a corrected row that
moves to a later week, an exact repeat, a negative sale, a Sunday-night load
and a week without deliveries. The rows are invented for the test."""

import datetime
import tempfile

from shelfcast.plans.clean import outlet_weekly_sales
from shelfcast.sources.schemas import TRAIN_SCHEMA

T = datetime.datetime


def _row(row_id, outlet, sales, loaded_at):
    return (row_id, "FD01", 10.0, "LF", 0.05, "Dairy", 100.0, outlet, 2000, "Small", "Tier 1",
            "Supermarket Type1", sales, loaded_at)


DELIVERIES = [
    _row(1, "O1", 100.0, T(2026, 1, 5, 10)),
    _row(2, "O1", 50.0, T(2026, 1, 7, 9)),
    _row(2, "O1", 70.0, T(2026, 1, 20, 8)),     # correction, two weeks later
    _row(3, "O1", -5.0, T(2026, 1, 6, 12)),     # a return: not a training row
    _row(4, "O2", 10.0, T(2026, 1, 11, 23, 59)),
    _row(4, "O2", 10.0, T(2026, 1, 11, 23, 59)),  # exact repeat
    _row(5, "O1", 30.0, T(2026, 1, 20, 9)),
]


def test_weekly_rows_gaps_and_corrections(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(DELIVERIES, TRAIN_SCHEMA).write.parquet(f"{folder}/outlet_train.parquet")
    got = {(r["Outlet_Identifier"], r["week_start"]): r.asDict()
           for r in outlet_weekly_sales(spark, folder).collect()}
    d = datetime.date
    assert set(got) == {("O1", d(2026, 1, 5)), ("O1", d(2026, 1, 19)), ("O2", d(2026, 1, 5))}
    first = got[("O1", d(2026, 1, 5))]
    assert (first["training_rows"], first["total_sales"], first["weeks_since_previous"]) == (
        1, 100.0, None)
    later = got[("O1", d(2026, 1, 19))]
    assert (later["training_rows"], later["total_sales"], later["mean_sales"]) == (2, 100.0, 50.0)
    assert later["weeks_since_previous"] == 2
    assert (later["first_loaded_at"], later["last_loaded_at"]) == (T(2026, 1, 20, 8),
                                                                   T(2026, 1, 20, 9))
    sunday = got[("O2", d(2026, 1, 5))]
    assert (sunday["training_rows"], sunday["total_sales"]) == (1, 10.0)
