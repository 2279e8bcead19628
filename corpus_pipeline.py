"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the documents table
and ``folder`` holds the other tables, and works on all that the stage before it kept. All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.decontaminate import without_contaminated
from cairn.llm.language import identify_language, language_samples
from cairn.llm.packing import packed_sequences
from cairn.llm.repeated_words import remove_repeated_words
from cairn.llm.repeats import stored
from cairn.llm.simhash import near_duplicate_groups
from cairn.sources.tables import read_table


def _whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows as one column, next to the columns a stage works on.

    So nothing that a stage adds can clash with a column of the documents.
    """
    return docs.select(F.struct("*").alias("document"), *columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; the others, such as ones without letters, go."""
    samples = language_samples(docs, "doc_id")
    told = identify_language(_whole_rows(docs, "text"), samples, ["document"])
    return told.where("NOT rejected").select("document.*")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Of rows that are equal in id and text one stays.
    """
    first = near_duplicate_groups(docs).where(
        F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("first_id")).distinct()
    rows = _whole_rows(docs, "doc_id").withColumn("copy", F.xxhash64("document.text"))
    return (rows.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
            .dropDuplicates(["doc_id", "copy"]).select("document.*"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 35 words that repeat; ones that lose all words go."""
    left = remove_repeated_words(_whole_rows(docs, "text"), ["document"]).where(
        "n_removed < n_words OR n_removed = 0")
    size = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return left.select(F.col("document").withField("text", F.col("kept_text"))
                       .withField("n_chars", size).alias("document")).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents in training sequences of up to 1024 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_near_duplicate),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents table; each result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
