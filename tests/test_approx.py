"""Sketch-based jobs stay within their stated error of the exact jobs."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans import approx, features, target

from .conftest import data_dir


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_percentile_within_one_hundredth(spark, dataset):
    d = data_dir(dataset)
    got = approx.approx_price_percentile_in_category(spark, d).toPandas()
    exact = features.price_percentile_in_category(spark, d).toPandas()
    m = got.merge(exact, on=["row_id", "is_train"], suffixes=("", "_exact"))
    assert len(m) == len(exact) == len(got)
    both = m.dropna(subset=["MRP_Category_Percentile_exact"])
    assert m["MRP_Category_Percentile"].isna().sum() == m[
        "MRP_Category_Percentile_exact"].isna().sum()
    err = (both["MRP_Category_Percentile"] - both["MRP_Category_Percentile_exact"]).abs()
    assert err.max() <= 0.01
    assert (both["MRP_Category_Percentile"] > 0).all()
    assert (both["MRP_Category_Percentile"] <= 1).all()


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_median_rank_error(spark, dataset):
    d = data_dir(dataset)
    got = approx.approx_outlet_sales_median(spark, d).toPandas()
    rows = target.R.training(spark, d).select("Outlet_Identifier", "Item_Outlet_Sales")
    sales = rows.toPandas().groupby("Outlet_Identifier")["Item_Outlet_Sales"]
    for _, r in got.iterrows():
        values = np.sort(sales.get_group(r["Outlet_Identifier"]).to_numpy())
        n = len(values)
        assert r["training_rows"] == n
        positions = np.nonzero(values == r["approx_median"])[0] + 1
        assert len(positions) > 0
        target_pos = (n + 1) / 2
        assert np.min(np.abs(positions - target_pos)) <= 0.01 * n + 1


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_spread_within_five_percent(spark, dataset):
    d = data_dir(dataset)
    got = approx.approx_item_outlet_spread(spark, d).toPandas()
    exact = features.item_outlet_spread(spark, d).toPandas()
    m = got.merge(exact, on="Item_Identifier")
    assert len(m) == len(exact)
    tol = np.maximum(np.round(0.05 * m["Item_Outlet_Spread"]), 0)
    assert ((m["approx_spread"] - m["Item_Outlet_Spread"]).abs() <= tol).all()
    assert (m["approx_spread"] >= 1).all()


def test_approx_label_quantile_rank(spark):
    d = data_dir("sf0.01")
    r = approx.approx_label_quantile(spark, d).first()
    labels = pd.read_parquet(f"{d}/oof_preds.parquet")["label"].astype("float64").dropna()
    values = np.sort(labels.to_numpy())
    n = len(values)
    assert r["rows"] == n
    positions = np.nonzero(values == r["approx_q"])[0] + 1
    assert np.min(np.abs(positions - 0.999 * n)) <= 0.001 * n + 1
    assert r["cap"] == pytest.approx(1.05 * np.expm1(r["approx_q"]))
