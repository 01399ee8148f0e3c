"""Encodings: folds, smoothed target means, out-of-fold target encoding,
label codes and standardisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import TableSize, materialize, row_bytes
from .lookup import DEFAULT_MAX_BROADCAST_BYTES, DEFAULT_MAX_BROADCAST_ROWS, attach
from .positions import measured_dense_codes

FOLD_BUCKETS = 1 << 16


def fold_hash(seed: int, key: str = "row_id") -> Column:
    """A 60-bit hash of ``'<seed>:<key>'`` (the first 15 hex digits of its
    MD5), reproducible in any engine with MD5."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, key: str = "row_id",
                 name: str = "fold") -> DataFrame:
    """Add a fold in 0..k-1 to every row of ``df`` (unique ``key``).

    Rows are put in a shuffled order - by hash bucket, then hash, then key -
    and the fold is the row's position modulo k, so fold sizes differ by at
    most one. The order depends only on the seed and the set of keys.
    Positions are found without a global sort: a row's position is the
    number of rows in earlier buckets (a table of at most 65,536 counts)
    plus its rank inside its own bucket (a window over ~1/65,536 of the
    rows).
    """
    h = fold_hash(seed, key)
    hashed = df.withColumns({"_h": h, "_b": F.pmod(h, F.lit(FOLD_BUCKETS))})
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    # At most FOLD_BUCKETS rows by construction: one running sum in one task
    # and a broadcast are safe at any data size.
    offsets = counts.select(
        "_b", F.coalesce(F.sum("_bn").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    in_bucket = Window.partitionBy("_b").orderBy("_h", key)
    ranked = attach(hashed, offsets, ["_b"], small=True)
    pos = F.col("_off") + F.row_number().over(in_bucket) - 1
    return ranked.withColumn(name, F.pmod(pos, F.lit(k)).cast("int")).drop("_h", "_b", "_off")


def smoothed_means(df: DataFrame, keys: Sequence[str], target: str, prior: float,
                   m: float = 20) -> DataFrame:
    """Per key: n, mean target and (n * mean + m * prior) / (n + m)."""
    return (df.where(F.col(target).isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("mean_sales"),
                 F.sum(target).alias("_s"))
            .withColumn("smoothed", (F.col("_s") + F.lit(m * prior)) / (F.col("n") + F.lit(m)))
            .drop("_s"))


ALL_TRAINING = -1


def _smooth(total: Column, count: Column, prior: float, m: float) -> Column:
    return (total + F.lit(m * prior)) / (count + F.lit(m))


def target_encode(rows: DataFrame, keys: Mapping[str, Column], target: str, prior: float,
                  m: float = 20, fold: str = "fold", flag: str = "is_train",
                  suffix: str = "_TE", fit: DataFrame | None = None) -> DataFrame:
    """Add ``<name><suffix>`` for each named key expression.

    Training rows (``flag`` true) are encoded from training rows of the
    other folds, scoring rows from all training rows: with S, N the target
    sum and count, the value is (S + m * prior) / (N + m), the prior for an
    unseen or NULL key.

    Sums per (key, fold) for all keys come from one aggregate over an
    exploded (key name, value) pair per row; a row's own fold is removed by
    subtraction, ``(S - s) / (N - n)``, so there is no loop over folds. Each
    key's lookup table is then joined on (value, fold) with a size check.
    The sums are taken over the training rows of ``fit`` when given (the
    same rows, key columns, folds and target as ``rows``, from an earlier
    staged table).
    """
    names = list(keys)
    key_columns = {f"_k_{n}": keys[n].cast("string") for n in names}
    keyed = rows.withColumns(key_columns)
    learn = keyed if fit is None else fit.withColumns(key_columns)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("_enc"), F.col(f"_k_{n}").alias("_val")) for n in names]))
    train = learn.where(F.col(flag)).select(pairs.alias("_p"), fold, target)
    by_fold = (train.select("_p.*", fold, target).where(F.col("_val").isNotNull())
               .groupBy("_enc", "_val", fold)
               .agg(F.sum(target).alias("_s"), F.count(F.lit(1)).alias("_n")))
    by_fold = materialize(by_fold)
    totals = by_fold.groupBy("_enc", "_val").agg(F.sum("_s").alias("_tot_s"),
                                                 F.sum("_n").alias("_tot_n"))
    other_folds = by_fold.join(totals, ["_enc", "_val"]).select(
        "_enc", "_val", F.col(fold).alias("_fk"),
        _smooth(F.col("_tot_s") - F.col("_s"), F.col("_tot_n") - F.col("_n"), prior, m).alias("_te"))
    every_fold = totals.select("_enc", "_val", F.lit(ALL_TRAINING).alias("_fk"),
                               _smooth(F.col("_tot_s"), F.col("_tot_n"), prior, m).alias("_te"))
    table = materialize(other_folds.unionByName(every_fold), "encodings")
    # Rows and row bytes of each key's part, from one small aggregate.
    size = {r["_enc"]: TableSize(r["rows"], r["bytes"]) for r in table.groupBy("_enc").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(table.schema)).alias("bytes")).collect()}
    out = keyed.withColumn("_fk", F.when(F.col(flag), F.col(fold)).otherwise(
        F.lit(ALL_TRAINING)))
    for n in names:
        lookup = table.where(F.col("_enc") == n).select(
            F.col("_val").alias(f"_k_{n}"), "_fk", F.col("_te").alias(f"{n}{suffix}"))
        small = size.get(n, TableSize(0, 0)).fits(DEFAULT_MAX_BROADCAST_ROWS,
                                                   DEFAULT_MAX_BROADCAST_BYTES)
        out = attach(out, lookup, [f"_k_{n}", "_fk"], small=small)
        out = out.withColumn(f"{n}{suffix}", F.coalesce(F.col(f"{n}{suffix}"), F.lit(prior)))
    return out.drop("_fk", *[f"_k_{n}" for n in names])


def label_encode(df: DataFrame, cols: Sequence[str], missing: str = "nan",
                 fit: DataFrame | None = None) -> DataFrame:
    """Replace each column by its code: the 0-based position of the value
    among the column's distinct values in binary string order, a missing
    value taking the label ``missing``. The distinct values come from
    ``fit`` when given (the same rows and columns, from an earlier staged
    table)."""
    labels = {c: F.coalesce(F.col(c).cast("string"), F.lit(missing)) for c in cols}
    out = df.withColumns(labels)
    codes, size = measured_dense_codes(out if fit is None else fit.withColumns(labels), cols)
    for c in cols:
        lookup = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("code").alias("_code"))
        # The lookup has the measured rows of the column's values and no
        # wider rows (the code replaces the column name).
        small = size[c].fits(DEFAULT_MAX_BROADCAST_ROWS, DEFAULT_MAX_BROADCAST_BYTES)
        out = attach(out, lookup, [c], small=small).withColumn(c, F.col("_code")).drop("_code")
    return out


def standardize(df: DataFrame, cols: Sequence[str], fit_rows: Column | None = None
                ) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """z = (x - mean) / sd with mean and population sd of ``fit_rows``; a
    constant column (sd 0) is only centred. Returns the table and the
    (mean, sd) of each column."""
    fit = df if fit_rows is None else df.where(fit_rows)
    row = fit.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    params = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
    out = {}
    for c, (mean, sd) in params.items():
        centred = F.col(c) - F.lit(mean)
        out[c] = centred / F.lit(sd) if sd else centred
    return df.withColumns(out), params
