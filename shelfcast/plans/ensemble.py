"""Jobs over the prediction stacks of the five base models: scores, blend
weights, ridge stack, cap, the final forecast file and coverage checks."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ensemble.stacking import (cap_predictions, complete_rows, final_mix, fit_blend_weights,
                                 fit_ridge, ridge_predict, weighted_sum)
from ..functions.scalars import prefix
from ..operators.encoding import assign_folds
from ..operators.positions import group_quantile
from ..session import materialize
from ..sources import extracts as X
from ..sources.schemas import MODELS
from ..sources.versions import replace_csv, table_dir
from .sql_common import CLEAN_ROWS_CTE, NAN_TO_NULL

log = logging.getLogger(__name__)

CAP_QUANTILE = 0.999
CAP_SLACK = 1.05
RIDGE_ALPHA = 5.0
RIDGE_SHARE = 0.6


def stack(spark: SparkSession, data_dir: str, name: str = "oof_preds") -> DataFrame:
    """A prediction stack with floats widened to double and NaN as NULL."""
    df = X.read_table(spark, data_dir, name)
    df = df.select([F.col(c).cast("double").alias(c) if c != "row_id" else F.col(c)
                    for c in df.columns])
    return X.nan_to_null(df)


def oof_rmse_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each model's out-of-fold predictions against the log label.
    All five are scored in one pass over (model, prediction) pairs."""
    oof = stack(spark, data_dir)
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("pred"))
                                for m in MODELS]))
    long = oof.select("label", pairs.alias("_p")).select("label", "_p.*")
    return (long.where(F.col("label").isNotNull() & F.col("pred").isNotNull())
            .groupBy("model").agg(
                F.sqrt(F.avg(F.pow(F.col("pred") - F.col("label"), 2))).alias("rmse"),
                F.count(F.lit(1)).alias("rows")))


def _stack_sql(table: str, cols: list[str]) -> str:
    return ", ".join(["row_id"] + [
        f"CAST({NAN_TO_NULL.format(c=c)} AS DOUBLE) AS {c}" for c in cols]) + f" FROM {table}"


OOF_RMSE_BY_MODEL_SQL = "WITH o AS (SELECT " + _stack_sql("oof_preds", ["label", *MODELS]) + ")\n" + \
    "\nUNION ALL ".join(
        f"SELECT '{m}' AS model, sqrt(avg(({m} - label) * ({m} - label))) AS rmse, "
        f"count(*) AS rows FROM o WHERE label IS NOT NULL AND {m} IS NOT NULL"
        for m in MODELS)


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative weights summing to one that minimise the out-of-fold RMSE
    of the weighted sum, with that RMSE."""
    weights, blend_rmse = fit_blend_weights(stack(spark, data_dir), MODELS, "label")
    return spark.createDataFrame(
        [(m, weights[m], blend_rmse) for m in MODELS],
        "model string, weight double, blend_rmse double")


def weighted_blend(spark: SparkSession, data_dir: str,
                   weights: dict[str, float] | None = None) -> DataFrame:
    """Scoring predictions combined with blend weights (fitted on the
    out-of-fold stack unless given)."""
    if weights is None:
        weights, _ = fit_blend_weights(stack(spark, data_dir), MODELS, "label")
    preds = stack(spark, data_dir, "score_preds")
    return preds.select("row_id", weighted_sum(weights).alias("blend"))


def ridge_stack(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Level-two ridge regression of the log label on the five models."""
    b, coefs, rmse = fit_ridge(stack(spark, data_dir), MODELS, "label", alpha)
    rows = [("intercept", b, rmse)] + [(m, coefs[m], rmse) for m in MODELS]
    return spark.createDataFrame(rows, "term string, coefficient double, in_sample_rmse double")


def label_cap(oof: DataFrame, q: float = CAP_QUANTILE, slack: float = CAP_SLACK
              ) -> tuple[float, float, int]:
    """Exact interpolated quantile of the log label and the sales cap."""
    row = group_quantile(oof.where(F.col("label").isNotNull()), [], "label", q, "q").first()
    q_label = row["q"]
    return q_label, slack * math.expm1(q_label), row["values"]


def label_quantile_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 99.9th percentile of the training log label and the cap from it."""
    q_label, cap, n = label_cap(stack(spark, data_dir))
    return spark.createDataFrame([(q_label, cap, n)], "q_label double, cap double, rows bigint")


LABEL_QUANTILE_CAP_SQL = "WITH o AS (SELECT " + _stack_sql("oof_preds", ["label"]) + """)
SELECT quantile_cont(label, 0.999) AS q_label,
       1.05 * (exp(quantile_cont(label, 0.999)) - 1) AS cap, count(*) AS rows
FROM o WHERE label IS NOT NULL"""


@dataclass(frozen=True)
class Ensemble:
    """Fitted level two: blend weights, the ridge stack and the sales cap."""

    weights: dict[str, float]
    intercept: float
    coefficients: dict[str, float]
    cap: float

    @classmethod
    def fit(cls, oof: DataFrame, models: Sequence[str] = tuple(MODELS)) -> Ensemble:
        """From out-of-fold predictions: ``label`` and a column per model."""
        weights, _ = fit_blend_weights(oof, models, "label")
        intercept, coefficients, _ = fit_ridge(oof, models, "label")
        return cls(weights, intercept, coefficients, label_cap(oof)[1])

    def sales(self) -> Column:
        """60% ridge + 40% blend on the log scale, back to sales and clipped to
        [0, cap]; NULL where a model's prediction is."""
        return cap_predictions(final_mix(ridge_predict(self.intercept, self.coefficients),
                                         weighted_sum(self.weights), RIDGE_SHARE), self.cap)


def forecast_table(oof: DataFrame, preds: DataFrame, score_rows: DataFrame,
                   models: Sequence[str] = tuple(MODELS)) -> DataFrame:
    """Final sales prediction per scoring row, NULL without a complete
    prediction row. ``oof`` carries ``label`` and the model columns, ``preds``
    the model columns of scoring rows."""
    mixed = preds.select("row_id", Ensemble.fit(oof, models).sales().alias("Item_Outlet_Sales"))
    return score_rows.select("row_id", "Item_Identifier", "Outlet_Identifier").join(
        mixed, "row_id", "left")


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final forecast from the stored prediction stacks."""
    oof = materialize(stack(spark, data_dir))
    return forecast_table(oof, stack(spark, data_dir, "score_preds"),
                          X.clean_scoring(spark, data_dir))


def final_forecast_file(spark: SparkSession, data_dir: str, path: str | None = None
                        ) -> DataFrame:
    """Write the headered prediction CSV (item, outlet, sales) in place of that of
    an earlier run, and return the prediction table with row ids."""
    table = materialize(forecast(spark, data_dir))
    replace_csv(table.select("Item_Identifier", "Outlet_Identifier", "Item_Outlet_Sales"),
                path or table_dir(spark, data_dir, "forecast_csv"))
    return table


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean final prediction, with counts."""
    pred = F.col("Item_Outlet_Sales")
    return forecast(spark, data_dir).agg(
        F.min(pred).alias("min_pred"), F.max(pred).alias("max_pred"),
        F.avg(pred).alias("mean_pred"), F.count(pred).alias("predicted"),
        F.count_if(pred.isNull()).alias("missing"))


PLACEHOLDER_SALES = 9999999


def outlet_sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known and forecast sales per outlet and item category, with a total per
    outlet (category NULL) and a grand total (both NULL).

    Every training and scoring row counts once: as known (usable training
    sales), as forecast (a scoring row with a prediction) or as unknown.
    """
    sales = F.col("Item_Outlet_Sales")
    usable = X.valid_sales() & (sales != PLACEHOLDER_SALES)
    known = X.training_latest(spark, data_dir).select(
        "Item_Identifier", "Outlet_Identifier", F.when(usable, sales).alias("known"),
        F.lit(None).cast("double").alias("forecast"))
    predicted = forecast(spark, data_dir).select(
        "Item_Identifier", "Outlet_Identifier", F.lit(None).cast("double").alias("known"),
        sales.cast("double").alias("forecast"))
    rows = known.unionByName(predicted).withColumn("Item_Category", prefix("Item_Identifier", 2))
    totals = rows.rollup("Outlet_Identifier", "Item_Category").agg(
        F.count("known").alias("known_rows"), F.count("forecast").alias("forecast_rows"),
        F.count_if(F.col("known").isNull() & F.col("forecast").isNull()).alias("unknown_rows"),
        F.coalesce(F.sum("known"), F.lit(0.0)).alias("known_sales"),
        F.coalesce(F.sum("forecast"), F.lit(0.0)).alias("forecast_sales"))
    return totals.withColumn("total_sales", F.col("known_sales") + F.col("forecast_sales"))


def cross_fit_stack(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Blend, ridge stack and their mix of every complete training prediction
    (log scale), each from weights fitted on the other folds: what the
    ensemble is worth on rows that it has not seen. Logs the three RMSEs."""
    rows = materialize(assign_folds(complete_rows(stack(spark, data_dir), ["label", *MODELS]),
                                    k, seed))
    blend = ridge = F.lit(None).cast("double")
    for fold in range(k):
        others, here = rows.where(F.col("fold") != fold), F.col("fold") == fold
        weights, _ = fit_blend_weights(others, MODELS, "label")
        b, coefs, _ = fit_ridge(others, MODELS, "label", RIDGE_ALPHA)
        blend = F.when(here, weighted_sum(weights)).otherwise(blend)
        ridge = F.when(here, ridge_predict(b, coefs)).otherwise(ridge)
    out = rows.select("row_id", "fold", "label", blend.alias("blend"), ridge.alias("ridge")).withColumn(
        "mix", RIDGE_SHARE * F.col("ridge") + (1 - RIDGE_SHARE) * F.col("blend"))
    errors = out.agg(*[F.sqrt(F.avg(F.pow(F.col(c) - F.col("label"), 2))).alias(c)
                       for c in ("blend", "ridge", "mix")]).first()
    log.info("RMSE on unseen folds: %s", errors.asDict())
    return out


SEGMENTS = ["Item_Category", "Item_Type", "Outlet_Identifier", "Outlet_Size",
            "Outlet_Location_Type", "Outlet_Type"]


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log error and total actual and predicted sales of the ensemble's
    out-of-fold predictions, per value of each item and outlet segment."""
    oof = stack(spark, data_dir)
    weights, _ = fit_blend_weights(oof, MODELS, "label")
    b, coefs, _ = fit_ridge(oof, MODELS, "label", RIDGE_ALPHA)
    _, cap, _ = label_cap(oof)
    mix = F.lit(RIDGE_SHARE) * ridge_predict(b, coefs) + F.lit(1 - RIDGE_SHARE) * weighted_sum(weights)
    scored = complete_rows(oof, ["label", *MODELS]).select("row_id", "label", mix.alias("mix"))
    train = X.clean_training(spark, data_dir).withColumn("Item_Category", prefix("Item_Identifier", 2))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("segment"), F.col(c).alias("value"))
                                for c in SEGMENTS]))
    long = train.select("row_id", "Item_Outlet_Sales", *SEGMENTS).join(scored, "row_id").select(
        "label", "mix", "Item_Outlet_Sales", cells.alias("_c"))
    return long.groupBy("_c.segment", "_c.value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("mix") - F.col("label"), 2))).alias("rmse"),
        F.sum("Item_Outlet_Sales").alias("actual_sales"),
        F.sum(cap_predictions(F.expm1("mix"), cap)).alias("predicted_sales"))


COVERAGE_CHECKS = ["train_without_oof", "oof_without_train", "label_mismatch",
                   "score_without_preds", "preds_without_score", "incomplete_preds"]


def stack_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the prediction stacks cover exactly the clean rows, and do stacked
    labels match ln(1 + sales)? One full outer join per stack on row_id."""
    train = X.clean_training(spark, data_dir).select(
        "row_id", F.log1p("Item_Outlet_Sales").alias("_L"), F.lit(True).alias("_t"))
    oof = stack(spark, data_dir)
    score = X.clean_scoring(spark, data_dir).select("row_id", F.lit(True).alias("_t"))
    preds = stack(spark, data_dir, "score_preds")
    any_null = F.lit(False)
    for m in MODELS:
        any_null = any_null | F.col(m).isNull()
    o = oof.select("row_id", "label", any_null.alias("_gap"), F.lit(True).alias("_o"))
    p = preds.select("row_id", any_null.alias("_gap"), F.lit(True).alias("_o"))
    tj = train.join(o, "row_id", "full_outer")
    sj = score.join(p, "row_id", "full_outer")
    mismatch = (F.abs(F.col("label") - F.col("_L"))
                > F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.col("_L"))))
    t_counts = tj.agg(
        F.count_if(F.col("_t") & F.col("_o").isNull()).alias("train_without_oof"),
        F.count_if(F.col("_o") & F.col("_t").isNull()).alias("oof_without_train"),
        F.count_if(F.col("_t") & F.col("_o") & mismatch).alias("label_mismatch"),
        F.count_if(F.col("_gap")).alias("incomplete_preds"))
    s_counts = sj.agg(
        F.count_if(F.col("_t") & F.col("_o").isNull()).alias("score_without_preds"),
        F.count_if(F.col("_o") & F.col("_t").isNull()).alias("preds_without_score"),
        F.count_if(F.col("_gap")).alias("incomplete_preds"))
    long = _unpivot(t_counts).unionByName(_unpivot(s_counts))
    return long.groupBy("check").agg(F.sum("rows").cast("long").alias("rows"))


def _unpivot(counts: DataFrame) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows"))
                                for c in counts.columns]))
    return counts.select(cells.alias("_u")).select("_u.*")


STACK_COVERAGE_CHECK_SQL = CLEAN_ROWS_CTE + """
, o AS (SELECT """ + _stack_sql("oof_preds", ["label", *MODELS]) + """)
, p AS (SELECT """ + _stack_sql("score_preds", MODELS) + """)
, t AS (SELECT row_id, ln(1 + Item_Outlet_Sales) AS L FROM train_rows)
SELECT 'train_without_oof' AS "check",
       (SELECT count(*) FROM t WHERE row_id NOT IN (SELECT row_id FROM o)) AS rows
UNION ALL SELECT 'oof_without_train',
       (SELECT count(*) FROM o WHERE row_id NOT IN (SELECT row_id FROM t))
UNION ALL SELECT 'label_mismatch',
       (SELECT count(*) FROM t JOIN o USING (row_id)
        WHERE abs(o.label - t.L) > 1e-6 * greatest(1.0, abs(t.L)))
UNION ALL SELECT 'score_without_preds',
       (SELECT count(*) FROM score_rows WHERE row_id NOT IN (SELECT row_id FROM p))
UNION ALL SELECT 'preds_without_score',
       (SELECT count(*) FROM p WHERE row_id NOT IN (SELECT row_id FROM score_rows))
UNION ALL SELECT 'incomplete_preds',
       (SELECT count(*) FROM o WHERE """ + " OR ".join(f"{m} IS NULL" for m in MODELS) + """)
       + (SELECT count(*) FROM p WHERE """ + " OR ".join(f"{m} IS NULL" for m in MODELS) + ")"
