"""Loading, correcting and auditing the sales extracts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalars import FAT_LABELS, map_values
from ..session import materialize
from ..sources import extracts as X
from ..sources.corrections import merge_deliveries, version_table
from ..sources.csv_files import read_csv
from ..sources.schemas import ITEM_COLUMNS, ROW_COLUMNS, SCORE_SCHEMA, TARGET, TRAIN_SCHEMA
from ..sources.versions import current, replace_table, table_dir
from .sql_common import CLEAN_ROWS_CTE

FEATURE_COUNT = 56

TRAIN_OUTPUT = ROW_COLUMNS + [TARGET, "loaded_at"]
SCORE_OUTPUT = ROW_COLUMNS + ["loaded_at"]


def load_training_extract(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the clean training table with its quarantine; return the table.

    The extract is read with its declared schema, NaN becomes NULL, each
    row_id keeps its latest delivery, and latest deliveries with missing or
    negative sales go to the quarantine with their reason. One write makes both,
    in folders by ``reason``, and replaces what an earlier run left at ``path``
    (by default one place per data folder).
    """
    path = path or table_dir(spark, data_dir, "clean_training")
    rows = X.training_latest(spark, data_dir).select(*TRAIN_OUTPUT, X.quarantine_reason().alias("reason"))
    return replace_table(rows, path, partition_by="reason").where("reason IS NULL").drop("reason")


def quarantined_training(spark: SparkSession, path: str) -> DataFrame:
    """The latest deliveries that :func:`load_training_extract` kept out of the
    table at ``path``, with their ``reason``."""
    return spark.read.parquet(current(spark, path)).where("reason IS NOT NULL")


LOAD_TRAINING_EXTRACT_SQL = CLEAN_ROWS_CTE + """
SELECT row_id, Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type,
       Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size,
       Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales, loaded_at
FROM train_rows"""


def load_scoring_extract(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the clean scoring table (one row per row_id) in place of that of an
    earlier run; return it."""
    return replace_table(X.clean_scoring(spark, data_dir).select(*SCORE_OUTPUT),
                         path or table_dir(spark, data_dir, "clean_scoring"))


LOAD_SCORING_EXTRACT_SQL = CLEAN_ROWS_CTE + """
SELECT row_id, Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type,
       Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size,
       Outlet_Location_Type, Outlet_Type, loaded_at
FROM score_rows"""


def load_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training and scoring rows from the extracts as they are
    delivered: ``outlet_train.csv`` and ``outlet_score.csv`` in ``data_dir``,
    each a headered CSV file or a folder of them."""
    train = X.latest_rows(read_csv(spark, f"{data_dir}/outlet_train.csv", TRAIN_SCHEMA))
    score = X.latest_rows(read_csv(spark, f"{data_dir}/outlet_score.csv", SCORE_SCHEMA))
    rows = X.stack_rows(train.where(X.valid_sales()), score)
    return rows.select("row_id", "is_train", *ITEM_COLUMNS, TARGET, "loaded_at")


CORRECTIONS_CUTOFF = datetime(2026, 2, 15, tzinfo=timezone.utc)


def merge_training_corrections(spark: SparkSession, data_dir: str,
                               cutoff: datetime = CORRECTIONS_CUTOFF,
                               path: str | None = None) -> DataFrame:
    """Build the base table from deliveries before ``cutoff``, upsert the
    later deliveries into it by row_id (newest wins) and report per row_id
    the kept sales, its delivery time, the number of distinct deliveries and
    whether the later batch replaced an earlier delivery.
    """
    path = path or table_dir(spark, data_dir, "training_corrections")
    deliveries = X.nan_to_null(X.read_table(spark, data_dir, "outlet_train"))
    before = deliveries.where(F.col("loaded_at") < F.lit(cutoff))
    after = deliveries.where(F.col("loaded_at") >= F.lit(cutoff))
    base = materialize(version_table(before), "base")
    merged = replace_table(merge_deliveries(base, after), path)
    return merged.select("row_id", TARGET, "loaded_at",
                         "versions", "updated")


MERGE_TRAINING_CORRECTIONS_SQL = """
WITH d AS (
  SELECT row_id, CASE WHEN lower(CAST(Item_Outlet_Sales AS VARCHAR)) = 'nan' THEN NULL
         ELSE Item_Outlet_Sales END AS Item_Outlet_Sales, loaded_at FROM outlet_train
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC)
                 AS _rn FROM d) WHERE _rn = 1
), agg AS (
  SELECT row_id, CAST(count(DISTINCT loaded_at) AS INTEGER) AS versions,
         bool_or(loaded_at < TIMESTAMPTZ '2026-02-15 00:00:00+00') AS had_before
  FROM d GROUP BY row_id
)
SELECT l.row_id, l.Item_Outlet_Sales, l.loaded_at, a.versions,
       (a.had_before AND l.loaded_at >= TIMESTAMPTZ '2026-02-15 00:00:00+00') AS updated
FROM latest l JOIN agg a USING (row_id)"""


def combine_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training and scoring rows in one table with ``is_train``."""
    rows = X.all_rows(spark, data_dir)
    return rows.select("row_id", "is_train", *ROW_COLUMNS[1:], TARGET)


COMBINE_TRAIN_AND_SCORE_SQL = CLEAN_ROWS_CTE + """
SELECT row_id, is_train, Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility,
       Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size,
       Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales
FROM all_rows"""


QUALITY_RULES = ["repeated_delivery", "superseded_delivery", "missing_sales", "negative_sales",
                 "unknown_fat_label", "price_outside_bins", "missing_weight",
                 "missing_visibility"]


def training_row_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training extract's data-quality problems per rule.

    Delivery-level counts come from one aggregate per (row_id, loaded_at)
    and one per row_id; row-level rules are judged on each row_id's latest
    delivery. All eight rules are always reported.
    """
    raw = X.nan_to_null(X.read_table(spark, data_dir, "outlet_train"))
    others = [c for c in raw.columns if c not in ("row_id", "loaded_at")]
    versions = raw.groupBy("row_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.any_value(F.struct(*others)).alias("_r"))
    per_row = versions.groupBy("row_id").agg(
        F.sum("_copies").alias("_lines"), F.count(F.lit(1)).alias("_versions"),
        F.max_by("_r", "loaded_at").alias("_r")).select("_lines", "_versions", "_r.*")
    sales, mrp = F.col(TARGET), F.col("Item_MRP")
    vis = F.col("Item_Visibility")
    counts = per_row.agg(
        (F.sum("_lines") - F.sum("_versions")).alias("repeated_delivery"),
        (F.sum("_versions") - F.count(F.lit(1))).alias("superseded_delivery"),
        F.count_if(sales.isNull()).alias("missing_sales"),
        F.count_if(sales < 0).alias("negative_sales"),
        F.count_if(map_values("Item_Fat_Content", FAT_LABELS).isNull()).alias(
            "unknown_fat_label"),
        F.count_if(mrp.isNull() | (mrp <= 0) | (mrp > 300)).alias("price_outside_bins"),
        F.count_if(F.col("Item_Weight").isNull()).alias("missing_weight"),
        F.count_if(vis.isNull() | (vis == 0)).alias("missing_visibility"))
    unpivot = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("rows"))
        for r in QUALITY_RULES]))
    return counts.select(unpivot.alias("_u")).select("_u.*")


TRAINING_ROW_QUALITY_REPORT_SQL = CLEAN_ROWS_CTE + """
, lines AS (
  SELECT count(*) AS n_lines FROM outlet_train
), pairs AS (
  SELECT count(*) AS n_pairs FROM (SELECT DISTINCT row_id, loaded_at FROM outlet_train)
), latest AS (
  SELECT count(*) AS n_ids,
    count(*) FILTER (WHERE Item_Outlet_Sales IS NULL) AS missing_sales,
    count(*) FILTER (WHERE Item_Outlet_Sales < 0) AS negative_sales,
    count(*) FILTER (WHERE Item_Fat_Content IS NULL OR Item_Fat_Content NOT IN
                     ('Low Fat', 'low fat', 'LF', 'Regular', 'reg')) AS unknown_fat_label,
    count(*) FILTER (WHERE Item_MRP IS NULL OR Item_MRP <= 0 OR Item_MRP > 300)
      AS price_outside_bins,
    count(*) FILTER (WHERE Item_Weight IS NULL) AS missing_weight,
    count(*) FILTER (WHERE Item_Visibility IS NULL OR Item_Visibility = 0)
      AS missing_visibility
  FROM train_latest
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'repeated_delivery' AS rule, n_lines - n_pairs AS rows FROM lines, pairs
  UNION ALL SELECT 'superseded_delivery', n_pairs - n_ids FROM pairs, latest
  UNION ALL SELECT 'missing_sales', missing_sales FROM latest
  UNION ALL SELECT 'negative_sales', negative_sales FROM latest
  UNION ALL SELECT 'unknown_fat_label', unknown_fat_label FROM latest
  UNION ALL SELECT 'price_outside_bins', price_outside_bins FROM latest
  UNION ALL SELECT 'missing_weight', missing_weight FROM latest
  UNION ALL SELECT 'missing_visibility', missing_visibility FROM latest)"""


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, scoring rows and the feature count of the model matrix."""
    rows = X.all_rows(spark, data_dir)
    return rows.agg(F.count_if("is_train").alias("training_rows"),
                    F.count_if(~F.col("is_train")).alias("scoring_rows")).select(
        "training_rows", "scoring_rows", F.lit(FEATURE_COUNT).cast("int").alias("features"))


DATASET_SHAPE_SQL = CLEAN_ROWS_CTE + """
SELECT count(*) FILTER (WHERE is_train) AS training_rows,
       count(*) FILTER (WHERE NOT is_train) AS scoring_rows,
       CAST(56 AS INTEGER) AS features
FROM all_rows"""


def fat_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw fat-label spelling, its row count and the label it maps to."""
    rows = X.all_rows(spark, data_dir)
    return (rows.groupBy(F.col("Item_Fat_Content").alias("raw_label"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_label", map_values("raw_label", FAT_LABELS).alias("mapped_label"),
                    "rows"))


FAT_LABEL_AUDIT_SQL = CLEAN_ROWS_CTE + """
SELECT Item_Fat_Content AS raw_label,
       CASE WHEN Item_Fat_Content IN ('Low Fat', 'low fat', 'LF') THEN 'Low Fat'
            WHEN Item_Fat_Content IN ('Regular', 'reg') THEN 'Regular' END AS mapped_label,
       count(*) AS rows
FROM all_rows GROUP BY Item_Fat_Content"""


OUTLET_ATTRIBUTES = {"years": "Outlet_Establishment_Year", "sizes": "Outlet_Size",
                     "location_types": "Outlet_Location_Type", "outlet_types": "Outlet_Type"}


def outlet_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets whose repeated attributes disagree across rows, with the number
    of distinct values (NULL counted as one) of each attribute."""
    rows = X.all_rows(spark, data_dir)
    attrs = list(OUTLET_ATTRIBUTES.values())
    # Distinct attribute combinations per outlet first (a handful per outlet,
    # combined map-side), then distinct values per attribute over those.
    combos = rows.groupBy("Outlet_Identifier", *attrs).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [(F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("int").alias(n)
            for n, c in OUTLET_ATTRIBUTES.items()]
    stats = combos.groupBy("Outlet_Identifier").agg(*aggs, F.sum("_n").alias("rows"))
    conflict = None
    for n in OUTLET_ATTRIBUTES:
        conflict = (F.col(n) > 1) if conflict is None else conflict | (F.col(n) > 1)
    return stats.where(conflict)


OUTLET_ATTRIBUTE_CONFLICTS_SQL = CLEAN_ROWS_CTE + """
SELECT * FROM (
  SELECT Outlet_Identifier,
    CAST(count(DISTINCT Outlet_Establishment_Year)
         + max(CASE WHEN Outlet_Establishment_Year IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS years,
    CAST(count(DISTINCT Outlet_Size)
         + max(CASE WHEN Outlet_Size IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS sizes,
    CAST(count(DISTINCT Outlet_Location_Type)
         + max(CASE WHEN Outlet_Location_Type IS NULL THEN 1 ELSE 0 END) AS INTEGER)
         AS location_types,
    CAST(count(DISTINCT Outlet_Type)
         + max(CASE WHEN Outlet_Type IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS outlet_types,
    count(*) AS rows
  FROM all_rows GROUP BY Outlet_Identifier)
WHERE years > 1 OR sizes > 1 OR location_types > 1 OR outlet_types > 1"""


def rows_missing_item_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose item weight is missing before imputation."""
    rows = X.all_rows(spark, data_dir)
    return rows.where(F.col("Item_Weight").isNull()).select(
        "row_id", "is_train", "Item_Identifier", "Outlet_Identifier")


ROWS_MISSING_ITEM_WEIGHT_SQL = CLEAN_ROWS_CTE + """
SELECT row_id, is_train, Item_Identifier, Outlet_Identifier
FROM all_rows WHERE Item_Weight IS NULL"""


def outlet_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training rows per outlet and delivery week (Monday-start weeks
    of ``loaded_at``, UTC): rows, total and mean sales, the first and last
    delivery time, and the weeks since the outlet's previous week with
    deliveries (NULL for its first week). A gap above 1 shows a week in
    which the outlet delivered nothing; late loads show as rows counted in a
    later week.

    The (outlet, week) aggregate combines map-side, so the hot outlet is
    reduced before the shuffle; the gap window then runs over that small
    table, one row per outlet and week.
    """
    # Days since 1970-01-01, a Thursday, in UTC whatever the session's time zone.
    day = F.floor(F.unix_seconds("loaded_at") / 86400)
    week = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int")).alias("week_start")
    weekly = X.clean_training(spark, data_dir).groupBy("Outlet_Identifier", week).agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.sum(TARGET).alias("total_sales"),
        F.avg(TARGET).alias("mean_sales"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    previous = F.lag("week_start").over(
        Window.partitionBy("Outlet_Identifier").orderBy("week_start"))
    return weekly.withColumn("weeks_since_previous",
                             (F.datediff("week_start", previous) / 7).cast("int"))


OUTLET_WEEKLY_SALES_SQL = CLEAN_ROWS_CTE + """
, weekly AS (
  SELECT Outlet_Identifier, CAST(date_trunc('week', loaded_at) AS DATE) AS week_start,
         count(*) AS training_rows, sum(Item_Outlet_Sales) AS total_sales,
         avg(Item_Outlet_Sales) AS mean_sales, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at
  FROM train_rows GROUP BY 1, 2
)
SELECT *, CAST(date_diff('day', lag(week_start) OVER (PARTITION BY Outlet_Identifier
                                                      ORDER BY week_start), week_start) // 7
               AS INTEGER) AS weeks_since_previous
FROM weekly"""
