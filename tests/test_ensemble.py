"""Blend weights, ridge stack and the final forecast against NumPy versions
computed from the same parquet tables."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans import ensemble
from shelfcast.sources.schemas import MODELS

from .conftest import data_dir
from .helpers import duck


def _stack(name, dataset):
    df = pd.read_parquet(f"{data_dir(dataset)}/{name}.parquet")
    for c in df.columns:
        if c != "row_id":
            df[c] = df[c].astype("float64")
    return df


def _fit_rows(dataset):
    oof = _stack("oof_preds", dataset)
    return oof.dropna(subset=["label", *MODELS])


def _projected_gradient_blend(p, y, iters=20000):
    """Reference solution: projected gradient descent on the simplex."""
    g = (p - y[:, None]).T @ (p - y[:, None]) / len(y)
    w = np.full(p.shape[1], 1 / p.shape[1])
    step = 0.5 / np.linalg.eigvalsh(g).max()
    for _ in range(iters):
        v = w - step * 2 * g @ w
        u = np.sort(v)[::-1]
        css = np.cumsum(u)
        rho = np.nonzero(u * np.arange(1, len(u) + 1) > (css - 1))[0][-1]
        w = np.maximum(v - (css[rho] - 1) / (rho + 1), 0)
    return w, float(np.sqrt(w @ g @ w))


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_blend_weights_are_optimal(spark, dataset):
    got = ensemble.blend_weights(spark, data_dir(dataset)).toPandas().set_index("model")
    fit = _fit_rows(dataset)
    p, y = fit[MODELS].to_numpy(), fit["label"].to_numpy()
    w = got.loc[MODELS, "weight"].to_numpy()
    assert (w >= 0).all() and abs(w.sum() - 1) < 1e-9
    rmse = float(np.sqrt(np.mean((p @ w - y) ** 2)))
    assert got["blend_rmse"].nunique() == 1
    assert rmse == pytest.approx(got["blend_rmse"].iloc[0], rel=1e-9)
    singles = np.sqrt(((p - y[:, None]) ** 2).mean(axis=0))
    assert rmse <= singles.min() + 1e-12
    _, ref = _projected_gradient_blend(p, y)
    assert rmse <= ref + 1e-9


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_ridge_stack_matches_closed_form(spark, dataset):
    got = ensemble.ridge_stack(spark, data_dir(dataset)).toPandas().set_index("term")
    fit = _fit_rows(dataset)
    x = np.column_stack([np.ones(len(fit)), fit[MODELS].to_numpy()])
    y = fit["label"].to_numpy()
    penalty = np.diag([0.0] + [5.0] * len(MODELS))
    beta = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    terms = ["intercept", *MODELS]
    np.testing.assert_allclose(got.loc[terms, "coefficient"].to_numpy(), beta, rtol=1e-7,
                               atol=1e-9)
    rmse = np.sqrt(np.mean((x @ beta - y) ** 2))
    assert got["in_sample_rmse"].iloc[0] == pytest.approx(rmse, rel=1e-9)


def test_weighted_blend_with_equal_weights_is_the_mean(spark):
    d = data_dir("odd")
    w = {m: 1 / len(MODELS) for m in MODELS}
    got = ensemble.weighted_blend(spark, d, weights=w).toPandas().set_index("row_id")
    preds = _stack("score_preds", "odd").set_index("row_id")
    want = preds[MODELS].mean(axis=1, skipna=False)
    np.testing.assert_allclose(got.loc[want.index, "blend"].to_numpy(), want.to_numpy(),
                               rtol=1e-12, equal_nan=True)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_final_forecast_matches_numpy(spark, dataset):
    d = data_dir(dataset)
    table = ensemble.final_forecast_file(spark, d).toPandas().set_index("row_id")
    weights = ensemble.blend_weights(spark, d).toPandas().set_index("model")["weight"]
    ridge = ensemble.ridge_stack(spark, d).toPandas().set_index("term")["coefficient"]
    oof = _stack("oof_preds", dataset)
    y = oof["label"].dropna().to_numpy()
    cap = 1.05 * np.expm1(np.percentile(y, 99.9))
    preds = _stack("score_preds", dataset).set_index("row_id")
    p = preds[MODELS].to_numpy()
    r = ridge["intercept"] + p @ ridge[MODELS].to_numpy()
    b = p @ weights[MODELS].to_numpy()
    f = np.clip(np.expm1(0.6 * r + 0.4 * b), 0, cap)
    want = pd.Series(f, index=preds.index)
    score_ids = pd.read_parquet(f"{d}/outlet_score.parquet")["row_id"].unique()
    assert len(table) == len(score_ids)
    common = table.index.intersection(want.index)
    np.testing.assert_allclose(table.loc[common, "Item_Outlet_Sales"].to_numpy(),
                               want.loc[common].to_numpy(), rtol=1e-9, equal_nan=True)
    vals = table["Item_Outlet_Sales"].dropna()
    assert vals.min() >= 0 and vals.max() <= cap * (1 + 1e-12)
    summary = ensemble.prediction_summary(spark, d).first()
    assert summary["predicted"] == len(vals)
    assert summary["missing"] == len(table) - len(vals)
    assert summary["max_pred"] == pytest.approx(vals.max())


def test_outlet_sales_outlook_counts_every_row_once(spark):
    """Known sales and row counts against SQL; forecasts against the forecast."""
    folder = data_dir("sf0.001")
    got = ensemble.outlet_sales_outlook(spark, folder).toPandas()
    known = duck("""
        WITH t AS (SELECT * FROM outlet_train
                   QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1)
        SELECT Outlet_Identifier AS o, substr(Item_Identifier, 1, 2) AS c, count(*) AS n,
               count(*) FILTER (Item_Outlet_Sales >= 0 AND Item_Outlet_Sales <> 9999999
                                AND NOT isnan(Item_Outlet_Sales)) AS known_rows
        FROM t GROUP BY 1, 2""", folder)
    forecast = ensemble.forecast(spark, folder).toPandas()
    grand = got[got["Outlet_Identifier"].isna()].iloc[0]
    assert grand[["known_rows", "forecast_rows", "unknown_rows"]].sum() == known["n"].sum() + len(forecast)
    assert grand["known_rows"] == known["known_rows"].sum()
    assert grand["forecast_sales"] == pytest.approx(forecast["Item_Outlet_Sales"].sum())
    parts = got.dropna(subset=["Outlet_Identifier", "Item_Category"])
    whole = got[got["Outlet_Identifier"].notna() & got["Item_Category"].isna()]
    assert parts["total_sales"].sum() == pytest.approx(whole["total_sales"].sum())
    merged = parts.merge(known, left_on=["Outlet_Identifier", "Item_Category"], right_on=["o", "c"])
    assert (merged["known_rows_x"] == merged["known_rows_y"]).all()


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_cross_fit_stack_fits_each_fold_on_the_others(spark, dataset):
    got = ensemble.cross_fit_stack(spark, data_dir(dataset)).toPandas().set_index("row_id")
    rows = _fit_rows(dataset).set_index("row_id").loc[got.index]
    sizes = got["fold"].value_counts()
    assert len(got) == len(_fit_rows(dataset)) and sizes.max() - sizes.min() <= 1
    p, y = rows[MODELS].to_numpy(), rows["label"].to_numpy()
    for fold in range(5):
        here = (got["fold"] == fold).to_numpy()
        x, t = p[~here], y[~here]
        c = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + 5 * np.eye(5),
                            (x - x.mean(0)).T @ (t - t.mean()))
        ridge = t.mean() + (p[here] - x.mean(0)) @ c
        np.testing.assert_allclose(got["ridge"][here], ridge, rtol=1e-7)
        w, _ = _projected_gradient_blend(x, t)
        np.testing.assert_allclose(got["blend"][here], p[here] @ w, atol=1e-3)
    np.testing.assert_allclose(got["mix"], 0.6 * got["ridge"] + 0.4 * got["blend"])


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_forecast_error_by_segment_adds_up(spark, dataset):
    got = ensemble.forecast_error_by_segment(spark, data_dir(dataset)).toPandas()
    train = duck("""SELECT row_id, Outlet_Size, Item_Outlet_Sales AS sales FROM outlet_train
                    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1""",
                 data_dir(dataset))
    both = train[train["sales"] >= 0].merge(_fit_rows(dataset), on="row_id")
    totals = got.groupby("segment")[["rows", "actual_sales", "predicted_sales"]].sum()
    assert len(totals) == 6
    assert (totals["rows"] == len(both)).all()
    np.testing.assert_allclose(totals["actual_sales"], both["sales"].sum())
    np.testing.assert_allclose(totals["predicted_sales"], totals["predicted_sales"].iloc[0])
    sizes = got[got["segment"] == "Outlet_Size"]
    want = both.groupby("Outlet_Size", dropna=False)["sales"].sum()
    np.testing.assert_allclose(sorted(sizes["actual_sales"]), sorted(want))
