"""Aligning long predictions into columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_predictions(long: DataFrame, models: Sequence[str], key: Sequence[str] = ("row_id",),
                      model_col: str = "model", pred_col: str = "prediction") -> DataFrame:
    """One column per model from (key..., model, prediction) rows: a single
    shuffle on the key, with the model list given so no extra pass is needed
    to find the pivot values."""
    return (long.groupBy(*key).pivot(model_col, list(models))
            .agg(F.first(pred_col, ignorenulls=True)))
