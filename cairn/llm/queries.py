"""Queries over a folder of corpus tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.decontaminate import contaminated_documents
from cairn.llm.filter_audit import TEXT_FILTERS, filter_interactions, text_filter_failures
from cairn.llm.html_text import page_texts
from cairn.llm.language import identify_language, language_samples
from cairn.llm.nearest import best_inner_products
from cairn.llm.packing import packed_sequences
from cairn.llm.repeated_bytes import remove_repeated_bytes
from cairn.llm.repeated_words import remove_repeated_words
from cairn.llm.sharding import balanced_shards
from cairn.llm.simhash import near_duplicate_groups
from cairn.llm.token_alignment import aligned_tokens, with_link_counts
from cairn.llm.vector_forest import near_duplicate_vectors
from cairn.sources.tables import read_table

HELD_OUT = "pmod(crc32(cast(coalesce(cast(doc_id as string), '') as binary)), 4) = 2"


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document left after removing strings of 400 bytes that repeat."""
    docs = read_table(spark, folder, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    result = remove_repeated_bytes(docs, ["doc_id", "n_bytes"])
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans",
                         F.sha2("kept_bytes", 256).alias("kept_sha256"))


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document left after removing sequences of 35 words that repeat."""
    result = remove_repeated_words(read_table(spark, folder, "documents"), ["doc_id"])
    spaced = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return result.select("doc_id", "n_words", "n_removed",
                         F.sha2(spaced.cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes, equal texts together."""
    return balanced_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.expr(HELD_OUT))
    samples = language_samples(docs.where(~F.col("held_out")), "doc_id")
    return identify_language(docs, samples, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", F.coalesce("language", F.lit("und")).alias("lang_pred"),
        F.col("lead").alias("score"), "rejected")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the passage's place."""
    return contaminated_documents(read_table(spark, folder, "documents"),
                                  read_table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 1024 tokens."""
    pieces = packed_sequences(read_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
        "step_group")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, in whole numbers."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(
            ~F.isnan(x) & (F.abs(x) < float("inf")),
            F.floor(x.cast("double") * 256).cast("double"))).alias("vector"))
    return best_inner_products(vectors, F.col("vec_id") % 50 == 0)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_texts(read_table(spark, folder, "pages"), ["page_id", "url"]).select(
        "page_id", "url", F.col("main_text").alias("text"),
        F.length("main_text").cast("long").alias("n_chars"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, per source of documents."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = text_filter_failures(read_table(spark, folder, "documents")).join(
        labels, "doc_id", "left")
    return filter_interactions(rows, TEXT_FILTERS, ["good", "toxic"])


def token_alignment(spark: SparkSession, folder: str,
                    tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers group and link in every document.

    ``tokenizers`` is the folder of both vocabularies, by default the one that the environment
    variable TOKENIZER_DIR names.
    """
    where = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(
        read_table(spark, folder, "documents"), ["doc_id"],
        os.path.join(where, "byte_bpe_50k.tiktoken"), os.path.join(where, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
