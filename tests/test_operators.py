"""Operators against brute-force pandas versions on small built tables."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.functions import scalars as S
from shelfcast.operators.cleaning import column_medians
from shelfcast.operators.encoding import assign_folds, label_encode, standardize
from shelfcast.operators.groups import distinct_count, group_mode
from shelfcast.operators.positions import group_quantile, ordered_positions, percentile_rank
from shelfcast.operators.relational import align_predictions
from shelfcast.sources import extracts as X
from shelfcast.sources.corrections import merge_deliveries, version_table


def _skewed(spark, n=3000, seed=7):
    """One hot group with a third of the rows, many ties, NULL values and a
    NULL key."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else f"g{rng.randint(0, 40)}"
        if i % 97 == 0:
            g = None
        v = None if i % 53 == 0 else float(rng.choice([1, 2, 2, 3, 5, 8]) + rng.randint(0, 30))
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_percentile_rank_matches_pandas(spark):
    df = _skewed(spark)
    got = percentile_rank(df, ["g"], "v", "pct").toPandas().set_index("id")["pct"]
    pdf = df.toPandas()
    want = pdf.groupby("g", dropna=True)["v"].rank(pct=True)
    keyed = pdf["g"].notna()
    np.testing.assert_allclose(got.loc[pdf["id"][keyed]].to_numpy(dtype=float),
                               want[keyed].to_numpy(dtype=float), rtol=1e-12, equal_nan=True)


def test_positions_do_not_depend_on_slicing(spark):
    df = _skewed(spark)
    a = ordered_positions(df, ["g"], "v", slices=2).toPandas()
    b = ordered_positions(df.repartition(7), ["g"], "v", slices=13).toPandas()
    key = ["g", "v"]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.999, 1.0])
def test_group_quantile_is_interpolated(spark, q):
    df = _skewed(spark)
    got = group_quantile(df, ["g"], "v", q, "x").toPandas().set_index("g")["x"]
    pdf = df.toPandas().dropna(subset=["v"])
    want = pdf[pdf["g"].notna()].groupby("g")["v"].quantile(q, interpolation="linear")
    np.testing.assert_allclose(got.loc[want.index].to_numpy(), want.to_numpy(), rtol=1e-12)
    assert got[got.index.isna()].size == 1  # a NULL key is a group of its own


def test_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert group_quantile(df, [], "v", 0.5, "m").first()["m"] == 2.5


def test_group_mode_ties_to_smallest(spark):
    df = spark.createDataFrame(
        [("a", "Small"), ("a", "High"), ("a", "Small"), ("a", "High"), ("a", None),
         ("b", None), ("c", "Medium")], "k string, v string")
    got = {r["k"]: (r["mode"], r["rows"]) for r in group_mode(df, ["k"], "v").collect()}
    assert got == {"a": ("High", 2), "c": ("Medium", 1)}


def test_distinct_count_exact(spark):
    df = _skewed(spark)
    got = distinct_count(df, ["g"], "v", "n").toPandas()
    pdf = df.toPandas()
    want = pdf.dropna(subset=["v"]).groupby("g")["v"].nunique()
    keyed = got.dropna(subset=["g"]).set_index("g")["n"]
    assert keyed.sort_index().to_dict() == want.sort_index().to_dict()
    assert got["g"].isna().sum() == 1


def test_folds_balanced_and_stable(spark):
    df = spark.range(0, 10007).withColumnRenamed("id", "row_id")
    a = assign_folds(df, k=5, seed=42).toPandas().set_index("row_id")["fold"]
    b = assign_folds(df.repartition(13).orderBy(F.rand(3)), k=5, seed=42).toPandas().set_index(
        "row_id")["fold"]
    sizes = a.value_counts()
    assert sizes.max() - sizes.min() <= 1 and set(sizes.index) == set(range(5))
    assert (a.sort_index() == b.sort_index()).all()
    c = assign_folds(df, k=5, seed=123).toPandas().set_index("row_id")["fold"]
    assert (a.sort_index() != c.sort_index()).mean() > 0.5
    assert not (a.sort_index().to_numpy() == np.arange(len(a)) % 5).all()


def test_label_codes_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("b",)], "c string")
    got = [r["c"] for r in label_encode(df, ["c"]).orderBy("c").collect()]
    # Binary order: 'B' < 'a' < 'b' < 'nan'.
    assert sorted(got) == [0, 1, 2, 2, 3]


def test_standardize_centres_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, k double")
    out, params = standardize(df, ["x", "k"])
    vals = out.orderBy("x").collect()
    assert [r["x"] for r in vals] == [-1.0, 1.0]
    assert [r["k"] for r in vals] == [0.0, 0.0]


def test_scalar_traps(spark):
    df = spark.createDataFrame(
        [(50.0, 0.0, "LF"), (50.01, 2.0, "lf"), (300.0, None, " Low Fat"), (0.0, 4.0, "reg"),
         (301.0, 1.0, None), (None, 1.0, "Regular")], "p double, w double, f string")
    out = df.select(S.bin_values("p").alias("b"), S.ratio("p", "w").alias("r"),
                    S.map_values("f", S.FAT_LABELS).alias("m"),
                    S.clip("w", 0.5, 3.0).alias("c"), S.log_scale(F.lit(-1.0)).alias("l"),
                    S.cross_key("f", "w").alias("k")).collect()
    assert [r["b"] for r in out] == [0.0, 1.0, 5.0, None, None, None]
    assert out[0]["r"] is None and out[1]["r"] == pytest.approx(25.005)
    assert [r["m"] for r in out] == ["Low Fat", None, None, "Regular", None, "Regular"]
    assert [r["c"] for r in out] == [0.5, 2.0, None, 3.0, 1.0, 1.0]
    assert out[0]["l"] is None
    assert out[2]["k"] == " Low Fat_nan" and out[4]["k"] == "nan_1.0"


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (2.0, None)], "a double, b double")
    got = X.nan_to_null(df).collect()
    assert got[0]["a"] is None and got[1]["a"] == 2.0


def test_merge_is_idempotent(spark):
    t0 = datetime(2026, 1, 5)
    rows = [(1, 10.0, t0), (2, 20.0, t0), (2, 20.0, t0)]
    later = [(1, 11.0, t0 + timedelta(days=50)), (3, 30.0, t0 + timedelta(days=51)),
             (1, 11.0, t0 + timedelta(days=50))]
    schema = "row_id long, Item_Outlet_Sales double, loaded_at timestamp"
    base = version_table(spark.createDataFrame(rows, schema))
    batch = spark.createDataFrame(later, schema)
    once = merge_deliveries(base, batch)
    twice = merge_deliveries(once, batch)
    a = sorted(tuple(r) for r in once.collect())
    b = sorted(tuple(r) for r in twice.collect())
    assert a == b
    got = {r["row_id"]: (r["Item_Outlet_Sales"], r["versions"], r["updated"])
           for r in once.collect()}
    assert got == {1: (11.0, 2, True), 2: (20.0, 1, False), 3: (30.0, 1, False)}


def test_align_predictions(spark):
    long = spark.createDataFrame([(1, "m1", 0.5), (1, "m2", 0.7), (2, "m1", 0.1)],
                                 "row_id long, model string, prediction double")
    wide = {r["row_id"]: (r["m1"], r["m2"]) for r in
            align_predictions(long, ["m1", "m2"]).collect()}
    assert wide == {1: (0.5, 0.7), 2: (0.1, None)}
    assert not math.isnan(wide[1][0])


def test_measured_stage_counts_rows_and_row_bytes(spark):
    from shelfcast.operators.lookup import checked_broadcast
    from shelfcast.session import materialize_measured

    df = spark.createDataFrame([("a", 1), ("", 2), (None, 3), ("123456789", 4)],
                               "s string, n long")
    staged, size = materialize_measured(df)
    # Per row: one null-bitmap word and two 8-byte slots, plus the string
    # bytes rounded up to whole words: 1 -> 8, 0 -> 0, NULL -> 0, 9 -> 16.
    assert (size.rows, size.bytes) == (4, 4 * 24 + 8 + 16)
    assert sorted(staged.collect(), key=lambda r: r["n"]) == df.collect()

    _, parts = materialize_measured(df, parts=("s", ["a", "123456789", "absent"]))
    assert (parts["a"].rows, parts["a"].bytes) == (1, 32)
    assert (parts["123456789"].rows, parts["123456789"].bytes) == (1, 40)
    assert (parts["absent"].rows, parts["absent"].bytes) == (0, 0)

    assert checked_broadcast(df)[1]
    assert not checked_broadcast(df, max_rows=3)[1]
    assert not checked_broadcast(df, max_bytes=size.bytes - 1)[1]


@pytest.mark.parametrize("rows", [0, 1, 2, 7, 40_001])
def test_medians_of_many_columns(spark, rows):
    rng = np.random.default_rng(rows)
    pdf = pd.DataFrame({"even": rng.normal(size=rows), "tied": rng.integers(0, 3, rows).astype(float),
                        "gaps": np.where(rng.random(rows) < 0.6, np.nan, rng.exponential(size=rows)),
                        "same": np.full(rows, 2.5), "none": np.full(rows, np.nan)})
    table = X.nan_to_null(spark.createDataFrame(pdf, "even double, tied double, gaps double, same double, none double"))
    got = column_medians(table.repartition(5), list(pdf))
    for c in pdf:
        assert got[c] == (None if pdf[c].isna().all() else pytest.approx(pdf[c].median(), rel=1e-15)), c
