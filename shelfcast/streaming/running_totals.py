"""Running sales totals per group from a stream of training deliveries in
which later deliveries correct earlier ones.

State is kept per row_id: the row's latest delivery so far and the group it
counted toward. When a newer delivery arrives, change records retract the old
contribution and add the new one; older or repeated deliveries emit nothing, and a
delivery with missing or negative sales contributes nothing. The row_ids are dealt
over a fixed number of buckets by hash, and the rows of a bucket are stored and
updated together (``applyInPandasWithState``), as a call per row would take most of
the time. After each micro-batch its change records are added to the totals of
the batch before and published as the totals of this batch, so readers always see
whole statistics, and a batch that is repeated after a stop counts once. A group's
state never has to hold its rows (a hot outlet costs no more than a small one).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import ship_by_value
from ..sources.extracts import nan_to_null
from ..sources.schemas import TRAIN_SCHEMA
from ..sources.versions import current, publish

ship_by_value(sys.modules[__name__])

# A call of the state function takes some 25 ms whatever its rows, so buckets are few
# and large: with 100 million rows one has about 400,000, around ten MB. A stream's
# checkpoint holds its buckets. Their number was 2048 when the key was a long: as an
# int, Spark refuses such a checkpoint instead of counting its rows twice.
BUCKETS = 256
STATE_TASKS = 32
NO_ID = -1 << 63      # rows without a row_id count as one row


def _change_schema(groups: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(g, T.StringType()) for g in groups]
                        + [T.StructField("d_rows", T.LongType()),
                           T.StructField("d_sales", T.DoubleType())])


def _pack(rows: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pandas(rows, preserve_index=False)
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _changes_for_bucket(groups: Sequence[str]):
    """The state function of a bucket of row_ids (pandas batches in, change
    records out)."""
    groups = list(groups)
    kept = ["row_id", "loaded_us", "sales", *groups]

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState):
        rows = pd.concat(list(batches), ignore_index=True)[kept]
        known = 0
        if state.exists:
            old = pa.ipc.open_stream(bytes(state.get[0])).read_pandas()
            known = len(old)
            rows = pd.concat([old, rows], ignore_index=True)
        # Of deliveries with the same time the first stays, so a repeat changes nothing.
        order = np.lexsort((-rows["loaded_us"].to_numpy(), rows["row_id"].to_numpy()))
        ids = rows["row_id"].to_numpy()[order]
        latest = np.zeros(len(rows), bool)
        latest[order[np.concatenate(([True], ids[1:] != ids[:-1]))]] = True
        before = np.arange(len(rows)) < known
        if (latest == before).all():
            return
        state.update((_pack(rows[latest]),))
        changed = rows[(latest != before) & rows["sales"].notna().to_numpy()]
        if len(changed):
            sign = np.where(changed.index < known, -1, 1)
            changes = changed[groups].assign(d_rows=sign, d_sales=sign * changed["sales"])
            # Handing rows back takes longer than all else: one per group is enough.
            yield changes.groupby(groups, dropna=False, sort=False, as_index=False).sum()

    return update


def training_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    reader = spark.readStream.schema(TRAIN_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing_dir)
    return nan_to_null(raw)


def sales_changes(deliveries: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Changes (group, d_rows, d_sales), summed per bucket of row_ids, from a stream
    of deliveries that carries the group columns."""
    sales = F.col("Item_Outlet_Sales")
    slim = deliveries.select(
        F.pmod(F.xxhash64("row_id"), F.lit(BUCKETS)).cast("int").alias("bucket"),
        F.coalesce("row_id", F.lit(NO_ID)).alias("row_id"), F.unix_micros("loaded_at").alias("loaded_us"),
        F.when(sales >= 0, sales).alias("sales"), *[F.col(g).cast("string").alias(g) for g in groups])
    return slim.groupBy("bucket").applyInPandasWithState(
        _changes_for_bucket(groups), _change_schema(groups), "latest binary", "append", GroupStateTimeout.NoTimeout)


def start_sales_totals(deliveries: DataFrame, groups: Sequence[str], table: str, checkpoint_dir: str,
                       tasks: int = STATE_TASKS) -> StreamingQuery:
    """Start (or resume) keeping the totals (groups, training_rows, sum_sales) at
    ``table``, one published version per micro-batch.

    The state is dealt over ``tasks`` tasks, or ``spark.sql.shuffle.partitions`` if
    that is less: each starts Python and commits its part in every micro-batch. A
    resumed stream keeps the number it began with."""
    def add(changes: DataFrame, batch: int) -> None:
        spark = changes.sparkSession
        rows = changes.withColumnsRenamed({"d_rows": "training_rows", "d_sales": "sum_sales"})
        if batch:
            rows = rows.unionByName(spark.read.parquet(current(spark, table, before=batch)))
        sums = rows.groupBy(*groups).agg(F.sum("training_rows").alias("training_rows"),
                                         F.sum("sum_sales").alias("sum_sales"))
        publish(spark, table, lambda folder: sums.write.parquet(folder), number=batch)

    writer = (sales_changes(deliveries, groups).writeStream.foreachBatch(add).outputMode("append")
              .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True))
    # A stream takes the session's settings as they are when it starts.
    conf, setting = deliveries.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(setting)
    conf.set(setting, min(int(before), tasks))
    try:
        return writer.start()
    finally:
        conf.set(setting, before)


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals per group. Groups whose rows all moved away or were
    invalidated are absent."""
    return spark.read.parquet(current(spark, table)).where(F.col("training_rows") > 0)


OUTLET_GROUPS = ["Outlet_Identifier"]
CATEGORY_TYPE_GROUPS = ["Item_Category", "Outlet_Type"]


def with_category(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("Item_Category", F.substring("Item_Identifier", 1, 2))


def outlet_sales_totals(spark: SparkSession, table: str) -> DataFrame:
    """Per outlet: training rows, sales sum and mean of the latest valid
    deliveries streamed so far."""
    return totals(spark, table).withColumn(
        "mean_sales", F.col("sum_sales") / F.col("training_rows"))


def smoothed_encoding_state(spark: SparkSession, table: str, m: float = 20) -> DataFrame:
    """Per (item category, outlet type): rows, sales sum and the smoothed
    encoding (sum + m * prior) / (n + m), with the prior taken over all
    groups' current totals."""
    t = totals(spark, table)
    overall = t.agg((F.sum("sum_sales") / F.sum("training_rows")).alias("p")).first()
    prior = overall["p"] if overall is not None else None
    return t.select(*CATEGORY_TYPE_GROUPS, F.col("training_rows").alias("n"), "sum_sales",
                    ((F.col("sum_sales") + F.lit(m) * F.lit(prior))
                     / (F.col("training_rows") + F.lit(m))).alias("smoothed"))
