"""Session helpers: a sensible local session and the shared working folder.

Jobs that cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage on a
cluster (HDFS, object store), never a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Session settings the jobs are designed for: adaptive execution re-plans
# joins from runtime sizes, splits skewed join partitions and merges small
# shuffle partitions toward the advisory size; scans split files at 256 MB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keeps what streams remember on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The RDD checkpoint folder is kept in step with it so that
    ``DataFrame.checkpoint()`` writes there too. A local-mode session
    without the setting gets a fresh folder of its own; a cluster session
    without it is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session may use a fresh local folder of its own.
        configured = tempfile.mkdtemp(prefix="shelfcast-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/shelfcast/{name}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module) -> None:
    """Send ``module``'s functions to Python workers by value, so executors
    need not have the package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a parquet table in a fresh folder under the shared
    folder and read it back, cutting its lineage.

    Used before a table is read by several later stages: a lost executor
    then recomputes from the written table rather than from the sources,
    and later scans of it get column pruning, filter pushdown and real size
    statistics.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class TableSize:
    """Rows of a staged table and the bytes its rows take in Spark's binary
    row format (what a broadcast hash relation holds)."""

    rows: int
    bytes: int

    def fits(self, max_rows: int, max_bytes: int) -> bool:
        return self.rows <= max_rows and self.bytes <= max_bytes


def _var_bytes(dtype: T.DataType) -> int | None:
    """None for a type whose length is measured per value; an estimate of
    the variable part for nested types."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return None
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return 128
    return 0


def row_bytes(schema: T.StructType) -> Column:
    """Bytes of one row in the binary row format: a null bitmap word per 64
    fields, one 8-byte slot per field, and the value bytes of strings and
    binaries rounded up to whole words."""
    fields = schema.fields
    fixed = 8 * ((len(fields) + 63) // 64) + 8 * len(fields)
    total = F.lit(fixed + sum(_var_bytes(f.dataType) or 0 for f in fields)).cast("long")
    for f in fields:
        if _var_bytes(f.dataType) is None:
            length = F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
            total = total + F.ceil(length / 8).cast("long") * 8
    return total


def materialize_measured(df: DataFrame, name: str = "stage",
                         parts: tuple[str, list[str]] | None = None, path: str | None = None
                         ) -> tuple[DataFrame, TableSize | dict[str, TableSize]]:
    """:func:`materialize` that also returns the table's exact row count and
    row bytes, collected while the table is written: no second pass over
    it. The observation runs in the write's result tasks, whose metric
    updates Spark applies once per partition, so retried tasks after a lost
    executor do not count rows twice.

    With ``parts = (column, values)`` the size of each part of the table
    (rows where ``column`` equals a value) is returned instead, as a dict.
    ``path`` names the folder to write when the table is to be kept.
    """
    spark = df.sparkSession
    path = path or run_dir(spark, name)
    seen = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    width = row_bytes(df.schema)
    metrics = [F.count(F.lit(1)).alias("_rows"),
               F.coalesce(F.sum(width), F.lit(0)).alias("_bytes")]
    if parts:
        column, values = parts
        for i, v in enumerate(values):
            hit = F.col(column) == F.lit(v)
            metrics += [F.count_if(hit).alias(f"_rows_{i}"),
                        F.coalesce(F.sum(F.when(hit, width)), F.lit(0)).alias(f"_bytes_{i}")]
    df.observe(seen, *metrics).write.parquet(path)
    got = seen.get
    if parts:
        size = {v: TableSize(int(got[f"_rows_{i}"]), int(got[f"_bytes_{i}"]))
                for i, v in enumerate(parts[1])}
    else:
        size = TableSize(int(got["_rows"]), int(got["_bytes"]))
    return spark.read.schema(df.schema).parquet(path), size
