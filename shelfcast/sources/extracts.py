"""Loading the training and scoring extracts into clean row tables.

Deliveries arrive more than once: exact repeats, and corrections of a
``row_id`` with a later ``loaded_at``. A clean table keeps one row per
``row_id``: its latest delivery, the first row of its row_id ordered by
``loaded_at`` descending. Written as a window with ``row_number() = 1``,
Catalyst prunes the columns a job does not use (a job that needs three
columns reads three, plus the key, time and sales) and applies the limit
per row_id before the shuffle. Row ids are near unique, so the shuffle is
balanced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import (KEY, LOADED_AT, OOF_SCHEMA, SCORE_PREDS_SCHEMA, SCORE_SCHEMA, TARGET,
                      TRAIN_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with a declared schema."""
    schema = schema or {
        "outlet_train": TRAIN_SCHEMA, "outlet_score": SCORE_SCHEMA,
        "oof_preds": OOF_SCHEMA, "score_preds": SCORE_PREDS_SCHEMA}[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column.

    Aggregates then skip the value as a missing one, and comparisons such as
    ``sales >= 0`` treat it as unknown (NaN sorts above every number).
    """
    floats = {f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floats:
        return df
    return df.withColumns({
        c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in floats})


def latest_delivery(df: DataFrame, key: str = KEY, order: str = LOADED_AT) -> DataFrame:
    """One row per ``key``: the delivery with the greatest ``order`` value.

    Deliveries that tie on (key, order) are copies, so any one of them is the
    answer.
    """
    newest = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (df.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).drop("_rank"))


def latest_rows(deliveries: DataFrame) -> DataFrame:
    """Latest delivery per row_id of raw deliveries, NaN normalised."""
    return latest_delivery(nan_to_null(deliveries))


def valid_sales(col: str = TARGET) -> Column:
    """A usable training target: a number >= 0 (NULL and NaN are not)."""
    return F.col(col).isNotNull() & (F.col(col) >= 0)


def training_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery per training row_id, NaN normalised, unfiltered."""
    return latest_rows(read_table(spark, data_dir, "outlet_train"))


def clean_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: each row_id's latest delivery with sales >= 0."""
    return training_latest(spark, data_dir).where(valid_sales())


def quarantine_reason() -> Column:
    return (F.when(F.col(TARGET).isNull(), F.lit("missing_sales"))
            .when(F.col(TARGET) < 0, F.lit("negative_sales")))


def clean_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows: one per row_id (repeated deliveries are identical)."""
    return latest_rows(read_table(spark, data_dir, "outlet_score"))


def stack_rows(train: DataFrame, score: DataFrame, target: str = TARGET) -> DataFrame:
    """Training and scoring rows in one table, with an ``is_train`` flag.

    Columns are matched by name; the scoring rows get a NULL target.
    """
    train = train.withColumn("is_train", F.lit(True))
    score = score.withColumn("is_train", F.lit(False))
    if target not in score.columns:
        score = score.withColumn(target, F.lit(None).cast(T.DoubleType()))
    return train.unionByName(score, allowMissingColumns=True)


def all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training and scoring rows stacked, the input of feature jobs."""
    return stack_rows(clean_training(spark, data_dir), clean_scoring(spark, data_dir))
