"""Missing-value repair jobs: item means, outlet size modes, median fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import impute_median
from ..operators.groups import group_mode
from . import retail as R
from .sql_common import CLEAN_ROWS_CTE


def item_mean_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each item's present weights over all rows (the fill lookup)."""
    return R.rows(spark, data_dir).groupBy(R.ITEM).agg(
        F.avg("Item_Weight").alias("mean_weight"), F.count("Item_Weight").alias("weights"))


ITEM_MEAN_WEIGHT_SQL = CLEAN_ROWS_CTE + """
SELECT Item_Identifier, avg(Item_Weight) AS mean_weight, count(Item_Weight) AS weights
FROM all_rows GROUP BY Item_Identifier"""


def item_weight_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's weight, a missing one filled from its item's mean weight."""
    return R.repair_item_means(R.rows(spark, data_dir)).select(
        "row_id", "is_train", "Item_Weight")


_ITEM_MEANS_CTE = """
, _v AS (
  SELECT *, CASE WHEN Item_Visibility = 0 THEN NULL ELSE Item_Visibility END AS _v0
  FROM all_rows
), _im AS (
  SELECT Item_Identifier, avg(Item_Weight) AS item_mean_weight,
         avg(_v0) AS item_mean_visibility FROM _v GROUP BY Item_Identifier
), repaired AS (
  SELECT _v.* EXCLUDE (Item_Weight, Item_Visibility, _v0),
         coalesce(Item_Weight, item_mean_weight) AS Item_Weight,
         coalesce(_v0, item_mean_visibility) AS Item_Visibility,
         item_mean_weight, item_mean_visibility
  FROM _v LEFT JOIN _im USING (Item_Identifier)
)"""

ITEM_WEIGHT_IMPUTATION_SQL = CLEAN_ROWS_CTE + _ITEM_MEANS_CTE + """
SELECT row_id, is_train, Item_Weight FROM repaired"""


def visibility_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero visibility counts as missing; gaps take the item's mean visibility."""
    return R.repair_item_means(R.rows(spark, data_dir)).select(
        "row_id", "is_train", "Item_Visibility", "item_mean_visibility")


VISIBILITY_IMPUTATION_SQL = CLEAN_ROWS_CTE + _ITEM_MEANS_CTE + """
SELECT row_id, is_train, Item_Visibility, item_mean_visibility FROM repaired"""


def outlet_size_mode_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common outlet size per outlet type, counted over rows."""
    return group_mode(R.rows(spark, data_dir), ["Outlet_Type"], "Outlet_Size",
                      name="mode_size")


OUTLET_SIZE_MODE_BY_TYPE_SQL = CLEAN_ROWS_CTE + """
, _c AS (
  SELECT Outlet_Type, Outlet_Size, count(*) AS n FROM all_rows
  WHERE Outlet_Size IS NOT NULL GROUP BY Outlet_Type, Outlet_Size
)
SELECT Outlet_Type, Outlet_Size AS mode_size, n AS rows FROM (
  SELECT *, row_number() OVER (PARTITION BY Outlet_Type ORDER BY n DESC, Outlet_Size) AS _rn
  FROM _c) WHERE _rn = 1"""


def outlet_size_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's outlet size, a missing one filled from its outlet type."""
    return R.repair_outlet_size(R.rows(spark, data_dir)).select(
        "row_id", "is_train", "Outlet_Size")


_SIZE_MODE_CTE = """
, _sc AS (
  SELECT Outlet_Type, Outlet_Size, count(*) AS n FROM all_rows
  WHERE Outlet_Size IS NOT NULL GROUP BY Outlet_Type, Outlet_Size
), _mode AS (
  SELECT Outlet_Type, Outlet_Size AS mode_size FROM (
    SELECT *, row_number() OVER (PARTITION BY Outlet_Type ORDER BY n DESC, Outlet_Size) AS _rn
    FROM _sc) WHERE _rn = 1
)"""

OUTLET_SIZE_IMPUTATION_SQL = CLEAN_ROWS_CTE + _SIZE_MODE_CTE + """
SELECT row_id, is_train, coalesce(Outlet_Size, mode_size) AS Outlet_Size
FROM all_rows LEFT JOIN _mode USING (Outlet_Type)"""

MEDIAN_FILLED = ["Item_Weight", "Item_Visibility", "Item_MRP"]


def median_fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and visibility after item-mean repair, and price, with gaps
    filled by exact medians learned on training rows."""
    base = R.repair_item_means(R.rows(spark, data_dir, [R.ITEM, *MEDIAN_FILLED]))
    filled, _ = impute_median(base, MEDIAN_FILLED, fit_rows=F.col("is_train"))
    return filled.select("row_id", "is_train", *MEDIAN_FILLED)


_MEDIAN_CTE = """
, _med AS (
  SELECT median(Item_Weight) AS _mw, median(Item_Visibility) AS _mv, median(Item_MRP) AS _mm
  FROM repaired WHERE is_train
), median_filled AS (
  SELECT row_id, is_train, coalesce(Item_Weight, _mw) AS Item_Weight,
         coalesce(Item_Visibility, _mv) AS Item_Visibility, coalesce(Item_MRP, _mm) AS Item_MRP
  FROM repaired, _med
)"""

MEDIAN_FILL_NUMERIC_SQL = CLEAN_ROWS_CTE + _ITEM_MEANS_CTE + _MEDIAN_CTE + """
SELECT * FROM median_filled"""
