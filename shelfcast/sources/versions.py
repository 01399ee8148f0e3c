"""Tables and files that a later run replaces as a whole.

Such a table is a folder with one sub-folder per version. A run writes its version
first and then one small record that makes it the current one, so readers get the
old table or the new one, never half of either, and a run that fails changes
nothing. Nothing is deleted here: jobs may still be reading an older version, and
``replaced`` names those that the owner of the storage can remove.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

RECORD = "number long, version string"


def table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps the table ``name`` made from the data folder: the same
    place in every run."""
    return f"{shared_dir(spark)}/shelfcast/tables/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}/{name}"


def publish(spark: SparkSession, path: str, write: Callable[[str], None], number: int | None = None) -> str:
    """Let ``write`` make a new version of the table at ``path`` in the folder it
    is given, then make that version the current one; returns its folder. The version
    with the greatest ``number`` is current, by default the time."""
    version = f"{path}/version-{uuid.uuid4().hex}"
    write(version)
    spark.createDataFrame([(time.time_ns() if number is None else number, version)], RECORD).coalesce(1).write.parquet(
        f"{path}/versions/{uuid.uuid4().hex}")
    return version


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD).parquet(f"{path}/versions/*")


def current(spark: SparkSession, path: str, before: int | None = None) -> str:
    """The folder of the current version, or of the one that was current before
    the version with the number ``before``."""
    versions = _versions(spark, path)
    if before is not None:
        versions = versions.where(F.col("number") < before)
    return versions.orderBy(F.desc("number"), "version").first()["version"]


def replaced(spark: SparkSession, path: str) -> list[str]:
    """Folders of the versions that a newer one has replaced, oldest first."""
    return [r["version"] for r in _versions(spark, path).orderBy("number", F.desc("version")).collect()][:-1]


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as the current version of the parquet table at ``path`` and
    return the written table."""
    spark = df.sparkSession

    def write(folder: str) -> None:
        (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(folder)

    return spark.read.schema(df.schema).parquet(publish(spark, path, write))


def replace_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headered CSV files, the current version of those at
    ``path``, and return their folder."""
    return publish(df.sparkSession, path, lambda folder: df.write.option("header", True).csv(folder))
