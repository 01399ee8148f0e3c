"""Derived row features: labels, ages, bands, ratios, group profiles,
ranks, label codes, interactions and standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import (GROCERY, NEW_OUTLET_YEARS, bin_values, cross_key, indicator,
                                 log_scale, ratio, recode_fat, years_since)
from ..operators.cleaning import fill_scoring_rows, impute_median
from ..operators.encoding import label_encode, standardize
from ..operators.groups import distinct_count, frequency_table, group_stats, with_group_stats
from ..operators.lookup import attach
from ..operators.positions import percentile_rank
from . import retail as R
from .repair import _ITEM_MEANS_CTE, _MEDIAN_CTE, _SIZE_MODE_CTE, MEDIAN_FILLED
from .sql_common import CLEAN_ROWS_CTE
from .target import _TARGET_STATS_CTE, PAIR_KEYS

_FAT_SQL = """CASE WHEN substr(Item_Identifier, 1, 2) = 'NC' THEN 'Non-Edible'
       WHEN Item_Fat_Content IN ('Low Fat', 'low fat', 'LF') THEN 'Low Fat'
       WHEN Item_Fat_Content IN ('Regular', 'reg') THEN 'Regular' END"""


def fat_label_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two fat labels from the raw spellings; non-consumables are Non-Edible."""
    rows = R.rows(spark, data_dir)
    return rows.select("row_id", "is_train", "Item_Category",
                       recode_fat().alias("Item_Fat_Content"))


FAT_LABEL_RECODE_SQL = CLEAN_ROWS_CTE + f"""
SELECT row_id, is_train, substr(Item_Identifier, 1, 2) AS Item_Category,
       {_FAT_SQL} AS Item_Fat_Content
FROM all_rows"""


def outlet_age_columns() -> dict:
    age = years_since("Outlet_Establishment_Year")
    return {"Outlet_Age": age.cast("int"),
            "Is_New_Outlet": indicator(age < NEW_OUTLET_YEARS),
            "Is_Grocery": indicator(F.col("Outlet_Type") == F.lit(GROCERY))}


def item_category_and_outlet_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item category, outlet age as of 2013, new-outlet and grocery flags."""
    rows = R.rows(spark, data_dir).withColumns(outlet_age_columns())
    return rows.select("row_id", "is_train", "Item_Category", "Outlet_Age", "Is_New_Outlet",
                       "Is_Grocery")


ITEM_CATEGORY_AND_OUTLET_AGE_SQL = CLEAN_ROWS_CTE + """
SELECT row_id, is_train, substr(Item_Identifier, 1, 2) AS Item_Category,
       CAST(2013 - Outlet_Establishment_Year AS INTEGER) AS Outlet_Age,
       CASE WHEN 2013 - Outlet_Establishment_Year < 10 THEN 1 ELSE 0 END AS Is_New_Outlet,
       CASE WHEN Outlet_Type = 'Grocery Store' THEN 1 ELSE 0 END AS Is_Grocery
FROM all_rows"""


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed 50-unit price band, 0 to 5."""
    return R.rows(spark, data_dir).select("row_id", "is_train",
                                          bin_values("Item_MRP").alias("MRP_Cluster"))


PRICE_BAND_SQL = CLEAN_ROWS_CTE + """
SELECT row_id, is_train,
       CASE WHEN Item_MRP > 0 AND Item_MRP <= 300 THEN CAST(ceil(Item_MRP / 50) - 1 AS DOUBLE)
       END AS MRP_Cluster
FROM all_rows"""


def price_log_and_per_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + price) and price per unit of imputed weight."""
    rows = R.repair_item_means(R.rows(spark, data_dir))
    return rows.select("row_id", "is_train", log_scale("Item_MRP").alias("Item_MRP_log"),
                       ratio("Item_MRP", "Item_Weight").alias("Price_Per_Weight"))


PRICE_LOG_AND_PER_WEIGHT_SQL = CLEAN_ROWS_CTE + _ITEM_MEANS_CTE + """
SELECT row_id, is_train,
       CASE WHEN Item_MRP > -1 THEN ln(1 + Item_MRP) END AS Item_MRP_log,
       CASE WHEN Item_Weight <> 0 THEN Item_MRP / Item_Weight END AS Price_Per_Weight
FROM repaired"""


def cross_key_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six item-by-outlet pair keys, a missing part spelled ``nan``."""
    rows = R.rows(spark, data_dir).withColumn("Item_Fat_Content", recode_fat())
    return rows.select("row_id", "is_train",
                       *[cross_key(a, b).alias(label) for a, b, label in PAIR_KEYS])


CROSS_KEY_LABELS_SQL = CLEAN_ROWS_CTE + f"""
, _r AS (
  SELECT *, substr(Item_Identifier, 1, 2) AS Item_Category, {_FAT_SQL} AS _fat FROM all_rows
)
SELECT row_id, is_train,
  coalesce(Item_Identifier, 'nan') || '_' || coalesce(Outlet_Identifier, 'nan') AS item_outlet,
  coalesce(Item_Identifier, 'nan') || '_' || coalesce(Outlet_Type, 'nan') AS item_type_outlet,
  coalesce(Item_Category, 'nan') || '_' || coalesce(Outlet_Identifier, 'nan') AS category_outlet,
  coalesce(Item_Category, 'nan') || '_' || coalesce(Outlet_Type, 'nan') AS category_outlet_type,
  coalesce(Item_Type, 'nan') || '_' || coalesce(Outlet_Type, 'nan') AS type_outlet_type,
  coalesce(_fat, 'nan') || '_' || coalesce(Outlet_Type, 'nan') AS fat_outlet_type
FROM _r"""


def with_visibility_features(df: DataFrame) -> DataFrame:
    """Visibility against the item's and the outlet's mean visibility (rows
    already repaired by item means)."""
    out = with_group_stats(df, [R.OUTLET],
                           {"Outlet_Mean_Visibility": F.avg("Item_Visibility")})
    return out.withColumns({
        "Item_Visibility_MeanRatio": ratio("Item_Visibility", "item_mean_visibility"),
        "Visibility_vs_Outlet": ratio("Item_Visibility", "Outlet_Mean_Visibility")})


def outlet_visibility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed visibility relative to item and outlet means."""
    rows = with_visibility_features(R.repair_item_means(
        R.rows(spark, data_dir, [R.ITEM, R.OUTLET, "Item_Weight", "Item_Visibility"])))
    return rows.select("row_id", "is_train", "Item_Visibility_MeanRatio",
                       "Outlet_Mean_Visibility", "Visibility_vs_Outlet")


OUTLET_VISIBILITY_FEATURES_SQL = CLEAN_ROWS_CTE + _ITEM_MEANS_CTE + """
, _ov AS (
  SELECT Outlet_Identifier, avg(Item_Visibility) AS Outlet_Mean_Visibility
  FROM repaired GROUP BY Outlet_Identifier
)
SELECT row_id, is_train,
  CASE WHEN item_mean_visibility <> 0 THEN Item_Visibility / item_mean_visibility END
    AS Item_Visibility_MeanRatio,
  Outlet_Mean_Visibility,
  CASE WHEN Outlet_Mean_Visibility <> 0 THEN Item_Visibility / Outlet_Mean_Visibility END
    AS Visibility_vs_Outlet
FROM repaired LEFT JOIN _ov USING (Outlet_Identifier)"""

def outlet_profile_stats() -> dict:
    return {"Outlet_Item_Count": F.count(R.ITEM), "Outlet_Mean_MRP": F.avg("Item_MRP"),
            "Outlet_MRP_Std": F.stddev_samp("Item_MRP")}


def outlet_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet: item rows carried, mean list price and its sample std."""
    return group_stats(R.rows(spark, data_dir), [R.OUTLET], outlet_profile_stats())


OUTLET_PRICE_PROFILE_SQL = CLEAN_ROWS_CTE + """
SELECT Outlet_Identifier, count(Item_Identifier) AS Outlet_Item_Count,
       avg(Item_MRP) AS Outlet_Mean_MRP, stddev_samp(Item_MRP) AS Outlet_MRP_Std
FROM all_rows GROUP BY Outlet_Identifier"""


def with_category_price(df: DataFrame) -> DataFrame:
    out = with_group_stats(df, ["Item_Category"], {"Category_Mean_MRP": F.avg("Item_MRP")})
    return out.withColumn("Item_MRP_vs_Category", ratio("Item_MRP", "Category_Mean_MRP"))


def category_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price against the mean list price of the item category."""
    rows = with_category_price(R.rows(spark, data_dir, ["Item_Category", "Item_MRP"]))
    return rows.select("row_id", "is_train", "Item_Category", "Category_Mean_MRP",
                       "Item_MRP_vs_Category")


CATEGORY_PRICE_RATIO_SQL = CLEAN_ROWS_CTE + """
, _r AS (SELECT *, substr(Item_Identifier, 1, 2) AS Item_Category FROM all_rows)
, _c AS (SELECT Item_Category, avg(Item_MRP) AS Category_Mean_MRP FROM _r GROUP BY 1)
SELECT row_id, is_train, Item_Category, Category_Mean_MRP,
       CASE WHEN Category_Mean_MRP <> 0 THEN Item_MRP / Category_Mean_MRP END
         AS Item_MRP_vs_Category
FROM _r LEFT JOIN _c USING (Item_Category)"""


def item_outlet_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct outlets carrying each item."""
    rows = R.rows(spark, data_dir)
    spread = distinct_count(rows, [R.ITEM], R.OUTLET, "Item_Outlet_Spread")
    items = rows.select(R.ITEM).distinct()
    return items.join(spread, [R.ITEM], "left").select(
        R.ITEM, F.coalesce("Item_Outlet_Spread", F.lit(0)).cast("long").alias(
            "Item_Outlet_Spread"))


ITEM_OUTLET_SPREAD_SQL = CLEAN_ROWS_CTE + """
SELECT Item_Identifier, count(DISTINCT Outlet_Identifier) AS Item_Outlet_Spread
FROM all_rows GROUP BY Item_Identifier"""

FREQUENCY_COLUMNS = ["Item_Type", "Outlet_Identifier", "Item_Category", "Item_Identifier"]


def frequency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of item type, outlet, item category and item."""
    return frequency_table(R.rows(spark, data_dir), FREQUENCY_COLUMNS)


FREQUENCY_COUNTS_SQL = CLEAN_ROWS_CTE + """
, _r AS (SELECT *, substr(Item_Identifier, 1, 2) AS Item_Category FROM all_rows)
SELECT 'Item_Type' AS column_name, Item_Type AS value, count(*) AS rows FROM _r
  WHERE Item_Type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'Outlet_Identifier', Outlet_Identifier, count(*) FROM _r
  WHERE Outlet_Identifier IS NOT NULL GROUP BY 2
UNION ALL SELECT 'Item_Category', Item_Category, count(*) FROM _r
  WHERE Item_Category IS NOT NULL GROUP BY 2
UNION ALL SELECT 'Item_Identifier', Item_Identifier, count(*) FROM _r
  WHERE Item_Identifier IS NOT NULL GROUP BY 2"""


def price_percentile_in_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-tie percentile rank of the list price within the outlet."""
    rows = percentile_rank(R.rows(spark, data_dir, [R.OUTLET, "Item_MRP"]), [R.OUTLET], "Item_MRP",
                           "MRP_Outlet_Percentile")
    return rows.select("row_id", "is_train", "MRP_Outlet_Percentile")


def _percentile_sql(group: str, name: str) -> str:
    return CLEAN_ROWS_CTE + f"""
, _g AS (
  SELECT row_id, is_train, {group} AS g, Item_MRP AS x FROM all_rows
), _r AS (
  SELECT row_id, is_train,
         (rank() OVER (PARTITION BY g ORDER BY x)
          + (count(*) OVER (PARTITION BY g, x) - 1) / 2.0)
         / count(*) OVER (PARTITION BY g) AS pct
  FROM _g WHERE x IS NOT NULL
)
SELECT a.row_id, a.is_train, _r.pct AS {name}
FROM all_rows a LEFT JOIN _r ON a.row_id = _r.row_id AND a.is_train = _r.is_train"""


PRICE_PERCENTILE_IN_OUTLET_SQL = _percentile_sql("Outlet_Identifier", "MRP_Outlet_Percentile")


def price_percentile_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-tie percentile rank of the list price within the category."""
    rows = percentile_rank(R.rows(spark, data_dir, ["Item_Category", "Item_MRP"]), ["Item_Category"],
                           "Item_MRP", "MRP_Category_Percentile")
    return rows.select("row_id", "is_train", "MRP_Category_Percentile")


PRICE_PERCENTILE_IN_CATEGORY_SQL = _percentile_sql("substr(Item_Identifier, 1, 2)",
                                                   "MRP_Category_Percentile")

CODED_COLUMNS = ["Item_Fat_Content", "Item_Type", "Outlet_Identifier", "Outlet_Size",
                 "Outlet_Location_Type", "Outlet_Type", "Item_Category"]


def coded(df: DataFrame) -> DataFrame:
    """Rows (with category, recoded fat label and repaired outlet size) with
    the seven categorical columns replaced by their codes."""
    return label_encode(df, CODED_COLUMNS)


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of seven categorical columns, in sorted value order."""
    rows = R.rows(spark, data_dir, CODED_COLUMNS).withColumn("Item_Fat_Content", recode_fat())
    rows = R.repair_outlet_size(rows)
    return coded(rows).select("row_id", "is_train", *CODED_COLUMNS)


_CODES_CTE = f"""
, _lc AS (
  SELECT a.row_id, a.is_train,
    coalesce({_FAT_SQL}, 'nan') AS Item_Fat_Content,
    coalesce(Item_Type, 'nan') AS Item_Type,
    coalesce(Outlet_Identifier, 'nan') AS Outlet_Identifier,
    coalesce(coalesce(Outlet_Size, mode_size), 'nan') AS Outlet_Size,
    coalesce(Outlet_Location_Type, 'nan') AS Outlet_Location_Type,
    coalesce(Outlet_Type, 'nan') AS Outlet_Type,
    coalesce(substr(Item_Identifier, 1, 2), 'nan') AS Item_Category
  FROM all_rows a LEFT JOIN _mode USING (Outlet_Type)
), codes AS (
  SELECT row_id, is_train,
  {", ".join(f"CAST(dense_rank() OVER (ORDER BY {c}) - 1 AS INTEGER) AS {c}"
             for c in CODED_COLUMNS)}
  FROM _lc
)"""

LABEL_CODES_SQL = CLEAN_ROWS_CTE + _SIZE_MODE_CTE + _CODES_CTE + """
SELECT * FROM codes"""

INTERACTIONS = {
    "MRP_x_OutletType": ("Item_MRP", "Outlet_Type"),
    "MRP_x_Visibility": ("Item_MRP", "Item_Visibility"),
    "Age_x_Visibility": ("Outlet_Age", "Item_Visibility"),
    "MRP_x_OutletAge": ("Item_MRP", "Outlet_Age"),
    "Weight_x_Visibility": ("Item_Weight", "Item_Visibility"),
    "Fat_x_MRP": ("Item_Fat_Content", "Item_MRP"),
    "OutletType_x_Age": ("Outlet_Type", "Outlet_Age"),
    "MRP_x_OutletMeanSales": ("Item_MRP", "Outlet_Sales_Mean"),
}


def interactions(df: DataFrame) -> DataFrame:
    """The eight products; code-by-age stays an integer."""
    out = {}
    for name, (a, b) in INTERACTIONS.items():
        prod = F.col(a) * F.col(b)
        out[name] = prod.cast("long") if name == "OutletType_x_Age" else prod.cast("double")
    return df.withColumns(out)


def interaction_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of price, visibility, weight, outlet age, label codes and
    outlet mean sales."""
    rows, prior = R.rows_with_prior(spark, data_dir, [
        R.ITEM, R.OUTLET, "Item_Category", "Item_Fat_Content", "Item_MRP", "Item_Visibility",
        "Item_Weight", "Outlet_Establishment_Year", "Outlet_Type"])
    means = group_stats(rows.where("is_train"), [R.OUTLET], {"Outlet_Sales_Mean": F.avg(R.SALES)})
    rows = rows.withColumn("Item_Fat_Content", recode_fat()).withColumns(outlet_age_columns())
    rows = attach(R.repair_item_means(rows), means, [R.OUTLET])
    rows = fill_scoring_rows(rows, ["Outlet_Sales_Mean"], prior)
    rows = interactions(label_encode(rows, ["Item_Fat_Content", "Outlet_Type"]))
    return rows.select("row_id", "is_train", *INTERACTIONS)


INTERACTION_PRODUCTS_SQL = (CLEAN_ROWS_CTE + _ITEM_MEANS_CTE + _SIZE_MODE_CTE + _CODES_CTE
                            + _TARGET_STATS_CTE + """
SELECT r.row_id, r.is_train,
  r.Item_MRP * c.Outlet_Type AS MRP_x_OutletType,
  r.Item_MRP * r.Item_Visibility AS MRP_x_Visibility,
  (2013 - r.Outlet_Establishment_Year) * r.Item_Visibility AS Age_x_Visibility,
  r.Item_MRP * (2013 - r.Outlet_Establishment_Year) AS MRP_x_OutletAge,
  r.Item_Weight * r.Item_Visibility AS Weight_x_Visibility,
  c.Item_Fat_Content * r.Item_MRP AS Fat_x_MRP,
  CAST(c.Outlet_Type * (2013 - r.Outlet_Establishment_Year) AS BIGINT) AS OutletType_x_Age,
  r.Item_MRP * t.Outlet_Sales_Mean AS MRP_x_OutletMeanSales
FROM repaired r JOIN codes c ON r.row_id = c.row_id AND r.is_train = c.is_train
JOIN target_stats t ON r.row_id = t.row_id AND r.is_train = t.is_train""")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled weight, visibility and price as z-scores from training
    means and population standard deviations."""
    base = R.repair_item_means(R.rows(spark, data_dir, [R.ITEM, *MEDIAN_FILLED]))
    filled, _ = impute_median(base, MEDIAN_FILLED, fit_rows=F.col("is_train"))
    scaled, _ = standardize(filled, MEDIAN_FILLED, fit_rows=F.col("is_train"))
    return scaled.select("row_id", "is_train", *MEDIAN_FILLED)


STANDARDIZE_FEATURES_SQL = CLEAN_ROWS_CTE + _ITEM_MEANS_CTE + _MEDIAN_CTE + """
, _s AS (
  SELECT avg(Item_Weight) AS mw, stddev_pop(Item_Weight) AS sw,
         avg(Item_Visibility) AS mv, stddev_pop(Item_Visibility) AS sv,
         avg(Item_MRP) AS mm, stddev_pop(Item_MRP) AS sm
  FROM median_filled WHERE is_train
)
SELECT row_id, is_train,
  CASE WHEN sw = 0 THEN Item_Weight - mw ELSE (Item_Weight - mw) / sw END AS Item_Weight,
  CASE WHEN sv = 0 THEN Item_Visibility - mv ELSE (Item_Visibility - mv) / sv END
    AS Item_Visibility,
  CASE WHEN sm = 0 THEN Item_MRP - mm ELSE (Item_MRP - mm) / sm END AS Item_MRP
FROM median_filled, _s"""
