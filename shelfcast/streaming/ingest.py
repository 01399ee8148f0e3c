"""Streaming ingestion of the scoring extract into the clean scoring table.

Files landing in a folder are read with the declared schema. A row_id is
written once: ``dropDuplicates`` keeps the row ids already seen in the
state store, so a repeat in a later micro-batch, or a file re-read after a
restart, adds nothing. The parquet file sink and the checkpoint make the
output exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.extracts import nan_to_null
from ..sources.schemas import SCORE_SCHEMA


def scoring_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """The landing folder as a stream of clean scoring rows, one per row_id."""
    reader = spark.readStream.schema(SCORE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing_dir)
    return nan_to_null(raw).dropDuplicates(["row_id"])


def start_scoring_ingest(spark: SparkSession, landing_dir: str, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) appending new scoring rows
    to the parquet table at ``table_dir``; processes what has landed and
    stops."""
    return (scoring_stream(spark, landing_dir, max_files_per_trigger)
            .writeStream.format("parquet").outputMode("append")
            .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
