"""Jobs over the text tables of a data folder; each takes (spark, folder)
and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import archives, language, mixing, near_vectors, packing, quality, repeated_text, shingle_join, vector_search

VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of the documents with source shares smoothed by the power
    0.7, repeated and shuffled."""
    return mixing.mix_sources(_table(spark, folder, "documents"), exponent=0.7, epochs=1.0)


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training
    windows, with a checksum of its token ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), vocabulary_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = language.train_language_model(docs.where(_fold("doc_id", 4) != 2))
    return language.label_languages(docs, model).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"),
        F.coalesce("language", F.lit("und")).alias("lang_pred"), "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of two
    thirds of them."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train_quality_model(docs, labels.where(_fold("doc_id", 3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest vectors of every twentieth one, by the inner product of
    the components times 64, rounded down."""
    vectors = _table(spark, folder, "embeddings").where(
        "embedding is not null and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))")
    whole = vectors.select("vec_id", F.expr("transform(embedding, x -> floor(64 * double(x)))").alias("embedding"))
    return vector_search.top_inner_products(whole.where("vec_id % 20 = 0"), whole, k=20)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more, and which of each group stays."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"), threshold=0.95)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back through the index."""
    place, index = archives.archive_pages(_table(spark, folder, "pages"))
    return archives.read_archives(index, place).drop("payload", "url")


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur
    more than once."""
    left = repeated_text.remove_repeats(_table(spark, folder, "documents"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word
    shingles."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))
