"""Training-sales statistics and target encodings.

Statistics use training rows only, the row's own sales included (so they
carry the label into the features, and cross-validated scores on them are
optimistic). Encodings of training rows use the other folds only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import cross_key, recode_fat
from ..operators.cleaning import fill_scoring_rows
from ..operators.encoding import assign_folds, smoothed_means, target_encode
from ..operators.groups import group_stats
from ..operators.lookup import attach
from ..operators.positions import group_quantile
from . import retail as R
from .sql_common import CLEAN_ROWS_CTE

SINGLE_KEYS = ["Item_Type", "Outlet_Identifier", "Item_Category", "Outlet_Type",
               "Outlet_Location_Type", "Item_Identifier"]
# Pair keys: (first column, second column, cross_key_labels column name).
PAIR_KEYS = [
    ("Item_Identifier", "Outlet_Identifier", "item_outlet"),
    ("Item_Identifier", "Outlet_Type", "item_type_outlet"),
    ("Item_Category", "Outlet_Identifier", "category_outlet"),
    ("Item_Category", "Outlet_Type", "category_outlet_type"),
    ("Item_Type", "Outlet_Type", "type_outlet_type"),
    ("Item_Fat_Content", "Outlet_Type", "fat_outlet_type"),
]
STAT_COLUMNS = ["Outlet_Sales_Mean", "Outlet_Sales_Std", "Outlet_Sales_Median",
                "Item_Sales_Mean", "Item_Sales_Std"]

_FOLDS_CTE = """
, folds AS (
  SELECT row_id, CAST((row_number() OVER (ORDER BY _h % 65536, _h, row_id) - 1) % 5 AS INTEGER)
         AS fold
  FROM (SELECT row_id, CAST('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 15)
                            AS BIGINT) AS _h FROM train_rows)
), prior AS (
  SELECT avg(Item_Outlet_Sales) AS p FROM train_rows
)"""


def global_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training sales and the number of training rows."""
    return R.training(spark, data_dir).agg(F.avg(R.SALES).alias("mean_sales"),
                                           F.count(F.lit(1)).alias("training_rows"))


GLOBAL_MEAN_SALES_SQL = CLEAN_ROWS_CTE + """
SELECT avg(Item_Outlet_Sales) AS mean_sales, count(*) AS training_rows FROM train_rows"""


def outlet_stats(train: DataFrame) -> DataFrame:
    """Per outlet: mean, sample std, exact median and count of sales."""
    basic = group_stats(train, [R.OUTLET], {
        "Outlet_Sales_Mean": F.avg(R.SALES), "Outlet_Sales_Std": F.stddev_samp(R.SALES),
        "training_rows": F.count(F.lit(1))})
    median = group_quantile(train, [R.OUTLET], R.SALES, 0.5, "Outlet_Sales_Median").drop(
        "values")
    # Both sides have one row per outlet; the result is staged by its user.
    return basic.join(median, [R.OUTLET], "left")


def item_stats(train: DataFrame) -> DataFrame:
    return group_stats(train, [R.ITEM], {
        "Item_Sales_Mean": F.avg(R.SALES), "Item_Sales_Std": F.stddev_samp(R.SALES),
        "training_rows": F.count(F.lit(1))})


def outlet_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sales per outlet: mean, sample std, exact median, rows."""
    return outlet_stats(R.training(spark, data_dir)).select(
        R.OUTLET, "Outlet_Sales_Mean", "Outlet_Sales_Std", "Outlet_Sales_Median",
        "training_rows")


OUTLET_SALES_STATS_SQL = CLEAN_ROWS_CTE + """
SELECT Outlet_Identifier, avg(Item_Outlet_Sales) AS Outlet_Sales_Mean,
       stddev_samp(Item_Outlet_Sales) AS Outlet_Sales_Std,
       median(Item_Outlet_Sales) AS Outlet_Sales_Median, count(*) AS training_rows
FROM train_rows GROUP BY Outlet_Identifier"""


def item_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sales per item: mean, sample std, rows."""
    return item_stats(R.training(spark, data_dir))


ITEM_SALES_STATS_SQL = CLEAN_ROWS_CTE + """
SELECT Item_Identifier, avg(Item_Outlet_Sales) AS Item_Sales_Mean,
       stddev_samp(Item_Outlet_Sales) AS Item_Sales_Std, count(*) AS training_rows
FROM train_rows GROUP BY Item_Identifier"""


def with_target_stats(rows: DataFrame, train: DataFrame, prior: float) -> DataFrame:
    """Attach outlet and item sales statistics; on scoring rows a missing
    statistic takes the mean training sales, on training rows it stays."""
    out = attach(rows, outlet_stats(train).drop("training_rows"), [R.OUTLET])
    out = attach(out, item_stats(train).drop("training_rows"), [R.ITEM])
    return fill_scoring_rows(out, STAT_COLUMNS, prior)


def target_stats_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its outlet's and item's training sales statistics."""
    rows, prior = R.rows_with_prior(spark, data_dir, [R.ITEM, R.OUTLET])
    train = rows.where("is_train")
    return with_target_stats(rows, train, prior).select("row_id", "is_train", *STAT_COLUMNS)


_TARGET_STATS_CTE = """
, _os AS (
  SELECT Outlet_Identifier, avg(Item_Outlet_Sales) AS Outlet_Sales_Mean,
         stddev_samp(Item_Outlet_Sales) AS Outlet_Sales_Std,
         median(Item_Outlet_Sales) AS Outlet_Sales_Median
  FROM train_rows GROUP BY Outlet_Identifier
), _is AS (
  SELECT Item_Identifier, avg(Item_Outlet_Sales) AS Item_Sales_Mean,
         stddev_samp(Item_Outlet_Sales) AS Item_Sales_Std
  FROM train_rows GROUP BY Item_Identifier
), _gm AS (
  SELECT avg(Item_Outlet_Sales) AS _g FROM train_rows
), target_stats AS (
  SELECT a.row_id, a.is_train,
    CASE WHEN a.is_train THEN Outlet_Sales_Mean ELSE coalesce(Outlet_Sales_Mean, _g) END
      AS Outlet_Sales_Mean,
    CASE WHEN a.is_train THEN Outlet_Sales_Std ELSE coalesce(Outlet_Sales_Std, _g) END
      AS Outlet_Sales_Std,
    CASE WHEN a.is_train THEN Outlet_Sales_Median ELSE coalesce(Outlet_Sales_Median, _g) END
      AS Outlet_Sales_Median,
    CASE WHEN a.is_train THEN Item_Sales_Mean ELSE coalesce(Item_Sales_Mean, _g) END
      AS Item_Sales_Mean,
    CASE WHEN a.is_train THEN Item_Sales_Std ELSE coalesce(Item_Sales_Std, _g) END
      AS Item_Sales_Std
  FROM all_rows a LEFT JOIN _os USING (Outlet_Identifier)
  LEFT JOIN _is USING (Item_Identifier), _gm
)"""

TARGET_STATS_FEATURES_SQL = CLEAN_ROWS_CTE + _TARGET_STATS_CTE + """
SELECT * FROM target_stats"""


def training_folds(train: DataFrame, k: int = R.N_FOLDS, seed: int = R.ENCODING_SEED
                   ) -> DataFrame:
    return assign_folds(train, k=k, seed=seed)


def assign_folds_job(spark: SparkSession, data_dir: str, k: int = R.N_FOLDS,
                     seed: int = R.ENCODING_SEED) -> DataFrame:
    """A reproducible, shuffled, balanced fold for every training row."""
    return training_folds(R.training(spark, data_dir).select("row_id"), k, seed)


ASSIGN_FOLDS_SQL = CLEAN_ROWS_CTE + _FOLDS_CTE + """
SELECT row_id, fold FROM folds"""


def smoothed_key_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed mean training sales per item type, shrunk to the mean."""
    train, prior = R.staged_with_prior(
        R.training(spark, data_dir).withColumn("is_train", F.lit(True)), ["Item_Type"])
    return smoothed_means(train.where(F.col("Item_Type").isNotNull()), ["Item_Type"], R.SALES,
                          prior, R.SMOOTHING)


SMOOTHED_KEY_MEANS_SQL = CLEAN_ROWS_CTE + """
, _p AS (SELECT avg(Item_Outlet_Sales) AS p FROM train_rows)
SELECT Item_Type, count(*) AS n, avg(Item_Outlet_Sales) AS mean_sales,
       (sum(Item_Outlet_Sales) + 20 * any_value(p)) / (count(*) + 20) AS smoothed
FROM train_rows, _p WHERE Item_Type IS NOT NULL GROUP BY Item_Type"""


def with_training_folds(rows: DataFrame) -> DataFrame:
    """Training rows with their fold (seed 42, k = 5), scoring rows with NULL."""
    train = training_folds(rows.where("is_train"))
    score = rows.where(~F.col("is_train")).withColumn("fold", F.lit(None).cast("int"))
    return train.unionByName(score)


def encoded_rows(rows: DataFrame, keys: dict, prior: float) -> DataFrame:
    """Rows with training folds and the named encodings."""
    return target_encode(with_training_folds(rows), keys, R.SALES, prior, R.SMOOTHING)


def _single_keys() -> dict:
    return {k: F.col(k) for k in SINGLE_KEYS}


def oof_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows encoded from the other folds on six keys."""
    train, prior = R.staged_with_prior(
        R.training(spark, data_dir).withColumn("is_train", F.lit(True)), SINGLE_KEYS)
    out = encoded_rows(train, _single_keys(), prior)
    return out.select("row_id", "fold", *[f"{k}_TE" for k in SINGLE_KEYS])


def scoring_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows encoded from all training rows on six keys."""
    rows, prior = R.rows_with_prior(spark, data_dir, SINGLE_KEYS)
    # Scoring rows read the all-folds totals, so any fold serves training rows.
    rows = rows.withColumn("fold", F.when(F.col("is_train"), F.lit(0)))
    out = target_encode(rows, _single_keys(), R.SALES, prior, R.SMOOTHING)
    return out.where(~F.col("is_train")).select(
        "row_id", *[f"{k}_TE" for k in SINGLE_KEYS])


def _encoding_sql(key_exprs: list[tuple[str, str]], source: str) -> str:
    parts = []
    selects = []
    joins = []
    for i, (name, col) in enumerate(key_exprs):
        parts.append(f"""
, _f{i} AS (
  SELECT {col} AS v, fold, sum(Item_Outlet_Sales) AS s, count(*) AS n
  FROM {source} WHERE is_train AND {col} IS NOT NULL GROUP BY 1, 2
), _t{i} AS (
  SELECT v, sum(s) AS s, sum(n) AS n FROM _f{i} GROUP BY v
)""")
        selects.append(
            f"coalesce(CASE WHEN r.is_train THEN (_t{i}.s - _f{i}.s + 20 * p) / "
            f"(_t{i}.n - _f{i}.n + 20) ELSE (_t{i}.s + 20 * p) / (_t{i}.n + 20) END, p) "
            f"AS {name}")
        joins.append(f"LEFT JOIN _t{i} ON _t{i}.v = r.{col} "
                     f"LEFT JOIN _f{i} ON _f{i}.v = r.{col} AND _f{i}.fold = r.fold")
    return "".join(parts) + f"""
, encoded AS (
  SELECT r.row_id, r.is_train, r.fold, {', '.join(selects)}
  FROM {source} r {' '.join(joins)}, prior
)"""


_TRAIN_FOLDED_CTE = """
, train_folded AS (
  SELECT t.*, substr(Item_Identifier, 1, 2) AS Item_Category, true AS is_train, f.fold
  FROM train_rows t JOIN folds f USING (row_id)
), rows_folded AS (
  SELECT * FROM train_folded
  UNION ALL BY NAME
  SELECT s.* EXCLUDE (loaded_at), substr(Item_Identifier, 1, 2) AS Item_Category,
         false AS is_train, CAST(NULL AS INTEGER) AS fold,
         CAST(NULL AS DOUBLE) AS Item_Outlet_Sales
  FROM score_rows s
)"""

OOF_TARGET_ENCODING_SQL = (CLEAN_ROWS_CTE + _FOLDS_CTE + _TRAIN_FOLDED_CTE + _encoding_sql(
    [(f"{k}_TE", k) for k in SINGLE_KEYS], "train_folded") + """
SELECT row_id, fold, """ + ", ".join(f"{k}_TE" for k in SINGLE_KEYS) + " FROM encoded")

SCORING_TARGET_ENCODING_SQL = (CLEAN_ROWS_CTE + _FOLDS_CTE + _TRAIN_FOLDED_CTE + _encoding_sql(
    [(f"{k}_TE", k) for k in SINGLE_KEYS], "rows_folded") + """
SELECT row_id, """ + ", ".join(f"{k}_TE" for k in SINGLE_KEYS)
    + " FROM encoded WHERE NOT is_train")


def pair_name(a: str, b: str) -> str:
    return f"{a}_x_{b}"


def pair_key_columns(df: DataFrame) -> DataFrame:
    """The six pair keys (``a_b``, a missing part spelled ``nan``) of rows
    that carry ``Item_Category``; the fat label is recoded first."""
    df = df.withColumn("Item_Fat_Content", recode_fat())
    return df.withColumns({label: cross_key(a, b) for a, b, label in PAIR_KEYS})


def cross_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six pair keys encoded: other folds for training rows, all training
    rows for scoring rows."""
    rows, prior = R.rows_with_prior(spark, data_dir, [
        R.ITEM, R.OUTLET, "Item_Category", "Item_Fat_Content", "Item_Type", "Outlet_Type"])
    rows = pair_key_columns(rows)
    keys = {pair_name(a, b): F.col(label) for a, b, label in PAIR_KEYS}
    out = encoded_rows(rows, keys, prior)
    return out.select("row_id", "is_train", "fold", *[f"{k}_TE" for k in keys])


_PAIR_KEYS_SQL_CTE = """
, paired AS (
  SELECT *,
    coalesce(Item_Identifier, 'nan') || '_' || coalesce(Outlet_Identifier, 'nan') AS item_outlet,
    coalesce(Item_Identifier, 'nan') || '_' || coalesce(Outlet_Type, 'nan') AS item_type_outlet,
    coalesce(Item_Category, 'nan') || '_' || coalesce(Outlet_Identifier, 'nan')
      AS category_outlet,
    coalesce(Item_Category, 'nan') || '_' || coalesce(Outlet_Type, 'nan')
      AS category_outlet_type,
    coalesce(Item_Type, 'nan') || '_' || coalesce(Outlet_Type, 'nan') AS type_outlet_type,
    coalesce(CASE WHEN Item_Category = 'NC' THEN 'Non-Edible'
                  WHEN Item_Fat_Content IN ('Low Fat', 'low fat', 'LF') THEN 'Low Fat'
                  WHEN Item_Fat_Content IN ('Regular', 'reg') THEN 'Regular' END, 'nan')
      || '_' || coalesce(Outlet_Type, 'nan') AS fat_outlet_type
  FROM rows_folded
)"""

CROSS_TARGET_ENCODING_SQL = (
    CLEAN_ROWS_CTE + _FOLDS_CTE + _TRAIN_FOLDED_CTE + _PAIR_KEYS_SQL_CTE
    + _encoding_sql([(f"{pair_name(a, b)}_TE", label) for a, b, label in PAIR_KEYS], "paired")
    + """
SELECT row_id, is_train, fold, """
    + ", ".join(f"{pair_name(a, b)}_TE" for a, b, _ in PAIR_KEYS) + " FROM encoded")


def encoding_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the twelve encoding keys, scoring rows whose value occurs
    among training rows. Scoring values are counted before the join, so a
    hot value is one row of the join."""
    rows = pair_key_columns(R.rows(spark, data_dir))
    names = SINGLE_KEYS + [label for _, _, label in PAIR_KEYS]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("key_name"), F.col(n).cast("string").alias("value"))
        for n in names]))
    exploded = rows.select("is_train", pairs.alias("_p")).select("is_train", "_p.*")
    seen = (exploded.where(F.col("is_train") & F.col("value").isNotNull())
            .select("key_name", "value").distinct().withColumn("_seen", F.lit(True)))
    scored = (exploded.where(~F.col("is_train")).groupBy("key_name", "value")
              .agg(F.count(F.lit(1)).alias("_rows")))
    joined = scored.join(seen, ["key_name", "value"], "left")
    return joined.groupBy("key_name").agg(
        F.sum("_rows").alias("scoring_rows"),
        F.coalesce(F.sum(F.when(F.col("_seen"), F.col("_rows"))), F.lit(0)).cast("long")
        .alias("covered_rows"))


def _coverage_sql() -> str:
    names = SINGLE_KEYS + [label for _, _, label in PAIR_KEYS]
    unions = "\n  UNION ALL ".join(
        f"SELECT '{n}' AS key_name, is_train, CAST({n} AS VARCHAR) AS value FROM paired"
        for n in names)
    return f"""
, ex AS (
  {unions}
), seen AS (
  SELECT DISTINCT key_name, value FROM ex WHERE is_train AND value IS NOT NULL
)
SELECT e.key_name, count(*) AS scoring_rows, count(s.value) AS covered_rows
FROM ex e LEFT JOIN seen s ON e.key_name = s.key_name AND e.value = s.value
WHERE NOT e.is_train GROUP BY e.key_name"""


ENCODING_COVERAGE_REPORT_SQL = (CLEAN_ROWS_CTE + _FOLDS_CTE + _TRAIN_FOLDED_CTE
                                + _PAIR_KEYS_SQL_CTE + _coverage_sql())


def unseen_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring items that never occur among training rows."""
    rows = R.rows(spark, data_dir)
    train_items = rows.where("is_train").select(R.ITEM).distinct()
    score = rows.where(~F.col("is_train"))
    pairs = score.groupBy(R.ITEM, R.OUTLET).agg(F.count(F.lit(1)).alias("_n"))
    per_item = pairs.groupBy(R.ITEM).agg(F.sum("_n").alias("scoring_rows"),
                                         F.count(R.OUTLET).alias("outlets"))
    return per_item.join(train_items, [R.ITEM], "left_anti")


UNSEEN_ITEM_REPORT_SQL = CLEAN_ROWS_CTE + """
SELECT Item_Identifier, count(*) AS scoring_rows, count(DISTINCT Outlet_Identifier) AS outlets
FROM score_rows
WHERE Item_Identifier NOT IN (SELECT Item_Identifier FROM train_rows)
GROUP BY Item_Identifier"""


def category_outlet_type_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring row's sales predicted as the smoothed mean training sales
    of its item category in its type of outlet (the mean for unseen pairs)."""
    rows, prior = R.rows_with_prior(spark, data_dir, [
        R.ITEM, R.OUTLET, "Item_Category", "Outlet_Type"])
    train = rows.where("is_train")
    keys = ["Item_Category", "Outlet_Type"]
    table = smoothed_means(train, keys, R.SALES, prior, R.SMOOTHING).select(
        *keys, F.col("smoothed").alias("_pred"))
    score = rows.where(~F.col("is_train"))
    return attach(score, table, keys).select(
        "row_id", R.ITEM, R.OUTLET, F.coalesce("_pred", F.lit(prior)).alias(R.SALES))


CATEGORY_OUTLET_TYPE_FORECAST_SQL = CLEAN_ROWS_CTE + """
, _p AS (SELECT avg(Item_Outlet_Sales) AS p FROM train_rows)
, _t AS (
  SELECT substr(Item_Identifier, 1, 2) AS c, Outlet_Type AS o,
         sum(Item_Outlet_Sales) AS s, count(*) AS n
  FROM train_rows GROUP BY 1, 2
)
SELECT row_id, Item_Identifier, Outlet_Identifier,
       coalesce((s + 20 * p) / (n + 20), p) AS Item_Outlet_Sales
FROM score_rows LEFT JOIN _t ON _t.c = substr(Item_Identifier, 1, 2) AND _t.o = Outlet_Type, _p"""
