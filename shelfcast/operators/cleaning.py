"""Missing-value repair."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..session import materialize
from .groups import group_mode
from .lookup import attach
from .positions import group_quantile

SKETCH = 10_000       # a median sketch is off by at most one in so many rows


def sentinel_to_null(col: str | Column, value: float = 0) -> Column:
    """Treat ``value`` as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(value), c)


def impute_group_mode(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Fill ``col`` with the most frequent value of its key group (counted
    over rows; ties to the smallest value)."""
    modes = group_mode(df, keys, col, name="_mode").drop("rows")
    return (attach(df, modes, keys)
            .withColumn(col, F.coalesce(F.col(col), F.col("_mode"))).drop("_mode"))


def fill_scoring_rows(df: DataFrame, cols: Sequence[str], value: float | Column,
                      flag: str = "is_train") -> DataFrame:
    """Fill gaps in ``cols`` on scoring rows only; training rows keep them."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.withColumns({
        c: F.when(~F.col(flag), F.coalesce(F.col(c), v)).otherwise(F.col(c)) for c in cols})


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians of many columns in two passes; None without any value.

    A sketch of each column first gives two values around the median that have
    about 0.06% of the rows between them. Only those rows' values are then
    counted and put in order; of the others it is enough to know how many are smaller.
    """
    near = [0.5 - 2 / SKETCH, 0.5 + 2 / SKETCH]
    x = {c: F.col(c).cast("double") for c in cols}
    sketch = df.agg(*[F.count(x[c]).alias(f"n_{c}") for c in cols],
                    *[F.percentile_approx(x[c], near, SKETCH).alias(f"r_{c}") for c in cols]).first()
    known = [c for c in cols if sketch[f"n_{c}"]]
    if not known:
        return dict.fromkeys(cols)
    low, high = ({c: sketch[f"r_{c}"][side] for c in known} for side in (0, 1))
    seen = Observation(f"below-{uuid.uuid4().hex[:8]}")
    inside = F.explode(F.array_compact(F.array(*[
        F.when(x[c].between(low[c], high[c]), F.struct(F.lit(c).alias("name"), x[c].alias("value"))) for c in known])))
    values = (df.observe(seen, *[F.count_if(x[c] < low[c]).alias(c) for c in known])
              .select(inside.alias("v")).groupBy("v.name", "v.value").agg(F.count(F.lit(1)).alias("n")))
    upto = Window.partitionBy("name").orderBy("value")
    counted = materialize(values.withColumn("upto", F.sum("n").over(upto)), "medians")
    below = seen.get
    out = dict.fromkeys(cols)
    # 0-based places of the one or two middle values among those inside.
    places = {c: [(sketch[f"n_{c}"] - 1 + side) // 2 - below[c] for side in (0, 1)] for c in known}
    middle = F.lit(False)
    for c in known:
        for place in places[c]:
            middle |= (F.col("name") == c) & (F.col("upto") - F.col("n") <= place) & (F.col("upto") > place)
    rows = counted.where(middle).collect()
    for c in known:
        found = [r["value"] for place in places[c] for r in rows
                 if r["name"] == c and r["upto"] - r["n"] <= place < r["upto"]]
        # Should the sketch have missed the middle, the column is ordered in full.
        out[c] = sum(found) / 2 if len(found) == 2 else group_quantile(
            df.select(x[c].alias("value")), [], "value", 0.5, "median").first()["median"]
    return out


def impute_median(df: DataFrame, cols: Sequence[str], fit_rows: Column | None = None
                  ) -> tuple[DataFrame, dict[str, float | None]]:
    """Learn exact medians on ``fit_rows`` (all rows by default) and fill gaps
    in every row."""
    fit = df if fit_rows is None else df.where(fit_rows)
    medians = column_medians(fit, cols)
    filled = df.withColumns({
        c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in cols})
    return filled, medians
