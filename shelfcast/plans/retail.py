"""Steps of the retail recipe shared by several jobs.

Column names of the sales extracts appear only in ``plans``; the operators
they call are generic.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import prefix
from ..operators.cleaning import impute_group_mode, sentinel_to_null
from ..operators.lookup import attach
from ..session import materialize
from ..sources import extracts as X

ITEM = "Item_Identifier"
OUTLET = "Outlet_Identifier"
SALES = "Item_Outlet_Sales"
SMOOTHING = 20
SEEDS = [42, 123, 999]
N_FOLDS = 5
ENCODING_SEED = 42


def rows(spark: SparkSession, data_dir: str, stage: Sequence[str] | None = None) -> DataFrame:
    """All clean rows (training and scoring) with ``Item_Category``.

    With ``stage``, row id, training flag and the columns it names are
    materialised once, for jobs that read them in several places.
    """
    out = X.all_rows(spark, data_dir).withColumn("Item_Category", prefix(ITEM, 2))
    return out if stage is None else materialize(out.select("row_id", "is_train", *stage))


def staged_with_prior(df: DataFrame, columns: Sequence[str] | None = None
                      ) -> tuple[DataFrame, float]:
    """``df`` materialised, and the mean sales of its training rows (the
    prior of every encoding), the mean taken while the rows are written.
    Only row id, training flag, sales and ``columns`` (default: all) are
    written."""
    if columns is not None:
        df = df.select("row_id", "is_train", SALES, *columns)
    seen = Observation(f"prior-{uuid.uuid4().hex[:8]}")
    staged = materialize(df.observe(seen, F.avg(F.when(F.col("is_train"), F.col(SALES)))
                                    .alias("prior")))
    return staged, seen.get["prior"]


def rows_with_prior(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
                    ) -> tuple[DataFrame, float]:
    """The materialised clean rows and the mean training sales."""
    return staged_with_prior(rows(spark, data_dir), columns)


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.clean_training(spark, data_dir).withColumn("Item_Category", prefix(ITEM, 2))


def mean_sales(train: DataFrame) -> tuple[float, int]:
    """Mean training sales (the prior of every encoding) and the row count."""
    row = train.agg(F.avg(SALES).alias("m"), F.count(F.lit(1)).alias("n")).first()
    return row["m"], row["n"]


def repair_item_means(df: DataFrame) -> DataFrame:
    """Fill weight and visibility from the item's mean over all rows.

    Visibility 0 counts as missing before the mean is taken. Both means come
    from one aggregate per item and are kept as ``item_mean_weight`` and
    ``item_mean_visibility``.
    """
    df = df.withColumn("Item_Visibility", sentinel_to_null("Item_Visibility"))
    means = df.groupBy(ITEM).agg(F.avg("Item_Weight").alias("item_mean_weight"),
                                 F.avg("Item_Visibility").alias("item_mean_visibility"))
    out = attach(df, means, [ITEM])
    return out.withColumns({
        "Item_Weight": F.coalesce("Item_Weight", "item_mean_weight"),
        "Item_Visibility": F.coalesce("Item_Visibility", "item_mean_visibility")})


def repair_outlet_size(df: DataFrame) -> DataFrame:
    """Fill outlet size with the most common size of the outlet type."""
    return impute_group_mode(df, ["Outlet_Type"], "Outlet_Size")


def repaired(df: DataFrame) -> DataFrame:
    return repair_outlet_size(repair_item_means(df))
