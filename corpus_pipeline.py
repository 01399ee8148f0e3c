"""From raw documents to packed training windows.

Each stage takes (spark, docs, folder) and returns what the next one reads: the
documents it keeps, with the columns they came with. ``run`` writes every
stage's result to the shared folder and reads it again, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import language, mixing, packing, repeated_text, shingle_join
from shelfcast.llm.common import aside
from shelfcast.llm.jobs import vocabulary_path
from shelfcast.session import materialize

PASSAGE_BYTES = 51 * 5  # over 50 words of four letters and a space


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in none of the languages of the collection: without
    letters, or unlike every language's model."""
    model = language.train_language_model(docs)
    rows, own = aside(docs, "doc_id", "text")
    found = language.label_languages(rows, model, keep=tuple(c for c in rows.columns if c != "doc_id"))
    return found.where("not rejected").select(own(found))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.
    Different texts that share an id are documents of their own. Rows without an
    id are in no group and stay."""
    known, own = aside(docs.where("doc_id is not null"), "doc_id", "text")
    rows = known.withColumn("_row", F.xxhash64(*known.columns))
    groups = shingle_join.similar_documents(rows, key="_row").select("_row", "component_id").distinct()
    kept = (rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id")
            .agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row"))
    first = rows.join(kept, "_row").dropDuplicates(["_row"])
    return first.select(own(first)).unionByName(docs.where("doc_id is null"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of over 50 words, that is strings of ``PASSAGE_BYTES`` bytes,
    that occur more than once. Characters cut in half at a seam go. A null text becomes an empty one, and an empty text
    stays; of repeated rows each loses the passage."""
    rows, own = aside(docs, "doc_id", "text", "n_chars")
    left = repeated_text.remove_repeats(rows, length=PASSAGE_BYTES)
    text = F.when(F.col("n_removed") > 0, F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
                  ).otherwise(F.col("kept").cast("string"))
    left = left.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(own(left))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that large sources weigh less, and shuffle them. Rows
    with a null or empty text and rows without a source are mixed like others."""
    rows, own = aside(docs, "doc_id", "source", "text")
    mixed = mixing.mix_sources(rows, exponent=0.7, epochs=1.0)
    return mixed.select(own(mixed))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, with token ids, placed in training windows. A null
    or empty text is one end token."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("mix", mix_to_weights),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
