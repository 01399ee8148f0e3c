"""Scoring rows as they arrive against a batch-built encoding table.

The encoding table (one row per item category and outlet type) is built
from the clean training table in batch and joined to the stream; its size
is checked before it is broadcast. Each scoring row_id is written once
(``dropDuplicates`` on the stream) to an exactly-once parquet sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.scalars import prefix
from ..operators.encoding import smoothed_means
from ..operators.lookup import checked_broadcast
from .ingest import scoring_stream

KEYS = ["Item_Category", "Outlet_Type"]


def category_type_encoding(train: DataFrame, prior: float, m: float = 20) -> DataFrame:
    """Smoothed mean training sales per (item category, outlet type)."""
    train = train.withColumn("Item_Category", prefix("Item_Identifier", 2))
    return smoothed_means(train, KEYS, "Item_Outlet_Sales", prior, m).select(
        *KEYS, F.col("smoothed").alias("_pred"))


def scored_stream(spark: SparkSession, landing_dir: str, encoding: DataFrame, prior: float
                  ) -> DataFrame:
    table, small = checked_broadcast(encoding)
    stream = scoring_stream(spark, landing_dir).withColumn(
        "Item_Category", prefix("Item_Identifier", 2))
    return stream.join(table, KEYS, "left").select(
        "row_id", "Item_Identifier", "Outlet_Identifier",
        F.coalesce("_pred", F.lit(prior)).alias("Item_Outlet_Sales"))


def start_scoring_forecast(spark: SparkSession, landing_dir: str, encoding: DataFrame,
                           prior: float, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start (or resume) writing one prediction per scoring row_id."""
    return (scored_stream(spark, landing_dir, encoding, prior).writeStream.format("parquet")
            .outputMode("append").option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
