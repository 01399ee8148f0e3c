"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is its
source's repetition rate: the source's share of the wanted mix over its
share of the data. The number is drawn by inverting the Poisson
distribution at a uniform number hashed from the seed and the document, so
a rerun, a retried task or another partitioning gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import attach
from .common import aside

# A mean above this is drawn as a sum of independent draws with smaller
# means, whose distribution tables stay short and exact in doubles.
MAX_MEAN = 32.0
TABLE_LENGTH = 128


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def _poisson_table(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("c"),
                     F.array(F.exp(-mean)).alias("t"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.struct(p.alias("p"), (s["c"] + p).alias("c"),
                        F.concat(s["t"], F.array(s["c"] + p)).alias("t"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLE_LENGTH)), start, step, lambda s: s["t"])


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None,
                     exponent: float = 0.7, epochs: float = 1.0, source: str = "source",
                     text: str = "text") -> DataFrame:
    """Mean repetitions per source: (source, docs, size, rate).

    ``weights`` gives the wanted share of each source (any scale; a source
    that is missing gets none). Without it a source's share is its size to
    the power ``exponent``: 1 keeps the natural mix, 0 gives equal shares.
    The mix has ``epochs`` times the size of the data. Size is UTF-8 bytes
    plus one per document, so empty documents count too.
    """
    sizes = docs.groupBy(source).agg(
        F.count("*").alias("docs"),
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("_want", F.pow("size", F.lit(exponent)))
    else:
        want = F.lit(0.0)
        for name, share in weights.items():
            want = F.when(F.col(source).eqNullSafe(F.lit(name)), F.lit(float(share))).otherwise(want)
        sizes = sizes.withColumn("_want", want)
    total = sizes.agg(F.sum("size").alias("_all"), F.sum("_want").alias("_wants"))
    # One row of totals joins the one row per source.
    rate = F.when(F.col("_wants") > 0,
                  F.lit(epochs) * F.col("_want") / F.col("_wants") * F.col("_all") / F.col("size"))
    return (sizes.join(F.broadcast(total))
            .select(source, "docs", "size", F.coalesce(rate, F.lit(0.0)).alias("rate")))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                exponent: float = 0.7, epochs: float = 1.0, seed: int = 17, key: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """Repeat every document by its source's rate and shuffle the copies.

    Returns the columns of ``docs`` plus ``copy_no`` (from 1) and
    ``mix_key``, the random key by which the copies are spread over the
    partitions and sorted within them; a column of ``docs`` with one of these
    names is replaced. A null source is a source of its own, a null text an
    empty document, and equal rows get equal numbers of copies. An empty table
    gives an empty mix.
    """
    docs, own = aside(docs.drop("copy_no", "mix_key"), key, source, text)
    rates = repetition_rates(docs, weights, exponent, epochs, source, text)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_MEAN)).cast("int")
    rates = rates.select(source, draws.alias("_draws"),
                         _poisson_table(F.col("rate") / draws).alias("_table"))
    identity = [F.lit(seed), F.col(key), F.xxhash64(text)]
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("_draws")), F.lit(0),
        lambda n, i: n + F.size(F.filter("_table", lambda c: c <= _uniform(*identity, i))))
    mixed = (attach(docs, rates, [source], null_safe=True)
             .withColumn("_copies", copies).where("_copies > 0")
             .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
             .withColumn("mix_key", F.xxhash64(*identity, F.lit("order"), F.col("copy_no"))))
    return (mixed.select(*own(mixed), "copy_no", "mix_key")
            .repartition("mix_key").sortWithinPartitions("mix_key"))
