"""Sketch-based versions of rank, median, spread and cap jobs, for groups
too large for exact answers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.approx import approx_distinct, approx_percentile_rank, approx_quantile
from . import retail as R
from .ensemble import CAP_QUANTILE, CAP_SLACK, stack


def approx_price_percentile_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List-price percentile within the item category, within 0.01."""
    rows = approx_percentile_rank(R.rows(spark, data_dir, ["Item_Category", "Item_MRP"]),
                                  ["Item_Category"], "Item_MRP", "MRP_Category_Percentile")
    return rows.select("row_id", "is_train", "MRP_Category_Percentile")


def approx_outlet_sales_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median training sales per outlet with rank error below 1%."""
    train = R.training(spark, data_dir)
    return approx_quantile(train, [R.OUTLET], R.SALES, 0.5, "approx_median").select(
        R.OUTLET, "approx_median", F.col("values").alias("training_rows"))


def approx_item_outlet_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct outlets per item (HyperLogLog with
    16,384 registers, exact in practice for items in few outlets)."""
    return approx_distinct(R.rows(spark, data_dir), [R.ITEM], R.OUTLET, "approx_spread")


def approx_label_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 99.9th percentile of the log label from a sketch, and the cap."""
    oof = stack(spark, data_dir).where(F.col("label").isNotNull())
    q = approx_quantile(oof, [], "label", CAP_QUANTILE, "approx_q")
    return q.select("approx_q", (F.lit(CAP_SLACK) * F.expm1("approx_q")).alias("cap"),
                    F.col("values").alias("rows"))


def cap_from(q_label: float) -> float:
    return CAP_SLACK * math.expm1(q_label)
