"""Upserting later deliveries of training rows into the clean table.

The table keeps, per row_id, the newest delivery, the number of distinct
deliveries it has absorbed (``versions``) and whether a later batch
replaced an earlier delivery (``updated``). A merge only takes deliveries
newer than the stored one, so merging the same batch again changes
nothing. Both sides are keyed by unique row_ids: the joins shuffle evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .extracts import latest_delivery


def _versions(deliveries: DataFrame) -> DataFrame:
    """Distinct deliveries: one row per (row_id, loaded_at)."""
    others = [c for c in deliveries.columns if c not in ("row_id", "loaded_at")]
    return (deliveries.groupBy("row_id", "loaded_at")
            .agg(F.any_value(F.struct(*others)).alias("_r"))
            .select("row_id", "loaded_at", "_r.*"))


def version_table(deliveries: DataFrame) -> DataFrame:
    """A fresh table from a batch of deliveries."""
    versions = _versions(deliveries)
    latest = latest_delivery(versions)
    counts = versions.groupBy("row_id").agg(F.count(F.lit(1)).cast("int").alias("versions"))
    return latest.join(counts, "row_id").withColumn("updated", F.lit(False))


def merge_deliveries(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``table`` by row_id; the newest delivery wins."""
    data_cols = [c for c in table.columns if c not in ("row_id", "versions", "updated")]
    stored = table.select("row_id", F.col("loaded_at").alias("_stored_at"))
    newer = (_versions(batch).join(stored, "row_id", "left")
             .where(F.col("_stored_at").isNull() | (F.col("loaded_at") > F.col("_stored_at")))
             .drop("_stored_at"))
    incoming = newer.groupBy("row_id").agg(
        F.max_by(F.struct(*[c for c in data_cols]), "loaded_at").alias("_new"),
        F.count(F.lit(1)).cast("int").alias("_added"))
    t = table.alias("t")
    b = incoming.alias("b")
    joined = t.join(b, F.col("t.row_id") == F.col("b.row_id"), "full_outer")
    has_new = F.col("b.row_id").isNotNull()
    had_old = F.col("t.row_id").isNotNull()
    cols = [F.coalesce(F.col("t.row_id"), F.col("b.row_id")).alias("row_id")]
    cols += [F.when(has_new, F.col(f"b._new.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
             for c in data_cols]
    cols += [(F.coalesce(F.col("t.versions"), F.lit(0)) + F.coalesce(F.col("b._added"), F.lit(0)))
             .cast("int").alias("versions"),
             (F.coalesce(F.col("t.updated"), F.lit(False)) | (has_new & had_old)).alias("updated")]
    return joined.select(*cols)
