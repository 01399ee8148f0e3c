"""The recipe's operators on eight hand-made rows that hit the edge cases:
tied prices on a band edge, a 3-3 mode tie, an outlet type without sizes,
items with no weight, single-row items, an unseen item, an unmapped label
and a price outside the bands. The rows are invented for the test; the
expected values are worked out by hand from the definitions."""

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.scalars import bin_values, prefix, recode_fat
from shelfcast.operators.encoding import label_encode, target_encode
from shelfcast.operators.positions import percentile_rank
from shelfcast.plans import retail as R
from shelfcast.plans.target import with_target_stats

SCHEMA = ("row_id long, fold int, Item_Identifier string, Item_Weight double, "
          "Item_Fat_Content string, Item_Visibility double, Item_Type string, Item_MRP double, "
          "Outlet_Identifier string, Outlet_Establishment_Year int, Outlet_Size string, "
          "Outlet_Location_Type string, Outlet_Type string, Item_Outlet_Sales double")
S1 = "Supermarket Type1"
ROWS = [
    (1, 0, "FD01", 10.0, "LF", 0.02, "Dairy", 50.0, "O1", 2003, "Small", "Tier 1", S1, 100.0),
    (2, 1, "FD01", None, "low fat", 0.0, "Dairy", 100.0, "O2", 2004, "High", "Tier 2", S1,
     300.0),
    (3, 0, "FD01", 14.0, "Low Fat", 0.06, "Dairy", 100.0, "O3", 1999, None, "Tier 3", S1,
     200.0),
    (4, 1, "DR02", None, "reg", 0.0, "Drinks", 50.0, "O1", 2003, "Small", "Tier 1", S1, 400.0),
    (5, 1, "NC03", 5.0, "Low Fat", 0.10, "Household", 300.0, "O2", 2004, "High", "Tier 2", S1,
     500.0),
    (6, None, "FD04", 8.0, "lf", 0.05, "Dairy", 301.0, "O1", 2003, "Small", "Tier 1", S1, None),
    (7, None, "NC03", None, None, 0.20, "Household", 50.25, "O4", 1985, None, "Tier 3",
     "Grocery Store", None),
    (8, None, "DR02", None, "Regular", 0.0, "Drinks", 150.0, "O2", 2004, "High", "Tier 2", S1,
     None),
]
EXPECTED = {
    # row: weight, visibility, size, fat code, price rank in outlet, band,
    #      item sales mean, item sales std, item encoding
    1: (10, 0.02, "Small", 0, 0.5, 0, 200, 100, 300),
    2: (12, 0.04, "High", 0, 1 / 3, 1, 200, 100, 286.3636),
    3: (14, 0.06, "High", 0, 1, 1, 200, 100, 300),
    4: (None, None, "Small", 2, 0.5, 0, 400, None, 300),
    5: (5, 0.10, "High", 1, 1, 5, 500, None, 300),
    6: (8, 0.05, "Small", 3, 1, None, 300, 300, 300),
    7: (5, 0.20, None, 1, 1, 1, 500, 300, 309.5238),
    8: (None, None, "High", 2, 2 / 3, 2, 400, 300, 304.7619),
}


def _approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, str) or isinstance(a, str):
        return a == b
    return abs(a - b) <= tol


def test_edge_rows(spark):
    rows = (spark.createDataFrame(ROWS, SCHEMA)
            .withColumn("is_train", F.col("Item_Outlet_Sales").isNotNull())
            .withColumn("Item_Category", prefix("Item_Identifier", 2)))
    train = rows.where("is_train")
    prior, n = R.mean_sales(train)
    assert (prior, n) == (300.0, 5)
    out = R.repaired(rows).withColumn("Item_Fat_Content", recode_fat())
    out = percentile_rank(out, ["Outlet_Identifier"], "Item_MRP", "rank")
    out = out.withColumn("band", bin_values("Item_MRP"))
    out = with_target_stats(out, train, prior)
    out = target_encode(out, {"Item_Identifier": F.col("Item_Identifier")}, R.SALES, prior)
    out = label_encode(out, ["Item_Fat_Content"])
    got = {r["row_id"]: (r["Item_Weight"], r["Item_Visibility"], r["Outlet_Size"],
                         r["Item_Fat_Content"], r["rank"], r["band"], r["Item_Sales_Mean"],
                         r["Item_Sales_Std"], r["Item_Identifier_TE"])
           for r in out.collect()}
    assert sorted(got) == list(range(1, 9))
    for row_id, want in EXPECTED.items():
        for i, (a, b) in enumerate(zip(got[row_id], want)):
            assert _approx(a, b), (row_id, i, a, b)


def test_stats_keep_training_gaps(spark):
    """A missing std stays missing on training rows and takes the mean
    sales on scoring rows."""
    rows = (spark.createDataFrame(ROWS, SCHEMA)
            .withColumn("is_train", F.col("Item_Outlet_Sales").isNotNull()))
    out = with_target_stats(rows, rows.where("is_train"), 300.0)
    got = {r["row_id"]: r["Item_Sales_Std"] for r in out.collect()}
    assert got[4] is None and got[5] is None
    assert got[8] == pytest.approx(300.0)
