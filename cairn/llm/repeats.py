"""Spark side of the search for repeated windows, shared by byte and word passages.

A row of a text table is known by two hashes of its id and text, so null and repeated ids
need no special case: copies of a row share their hashes and, being copies, their result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import new_run_folder

ROW = ["row_a", "row_b"]
RUN_SCHEMA = ("gram long, whole long, row_a long, row_b int, anchor int, first int, "
              "windows int")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back, cutting its lineage."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keyed_texts(docs: DataFrame, text: str, keep: list[Column]) -> DataFrame:
    """The rows of ``docs`` as (row_a, row_b, body, then ``keep`` as one struct)."""
    kept = F.struct(*keep)
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.xxhash64(kept, body).alias("row_a"), F.hash(body).alias("row_b"),
                       body.cast("binary").alias("body"), kept.alias("kept"))


def repeating(rows: DataFrame, keys: list[str], weight: str = "1") -> DataFrame:
    """The rows whose keys occur more than once, each row counted ``weight`` times."""
    again = rows.groupBy(*keys).agg(F.sum(F.expr(weight)).alias("places")).where("places > 1")
    return rows.join(again, keys, "left_semi")


def compared_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All runs, and those whose text has to be compared to find the repeated windows.

    Of every stretch of text around a gram that occurs more than once, two occurrences are
    returned (``twin`` 0 and 1), or the only one. What holds for these holds for all copies of
    the stretch. ``alone`` tells that no other stretch has the gram, and ``link`` is the same
    for stretches whose two occurrences lie in the same texts at the same distance.
    """
    runs = stored(runs, "runs")
    place = F.struct(*ROW, "anchor", "first", "windows")
    stretches = stored(runs.groupBy("gram", "whole").agg(
        F.count("*").alias("copies"), F.min(place).alias("one"), F.max(place).alias("other")),
        "stretches")
    shared = stretches.groupBy("gram").agg(
        F.sum("copies").alias("places"), (F.count("*") == 1).alias("alone")).where("places > 1")
    twins = F.when(F.col("copies") > 1, F.array("one", "other")).otherwise(F.array("one"))
    link = F.xxhash64(*[f"{end}.{key}" for end in ("one", "other") for key in ROW],
                      F.col("other.first") - F.col("one.first"))
    return runs, stretches.join(shared, "gram").select(
        "gram", "whole", "alone", link.alias("link"),
        F.posexplode(twins).alias("twin", "place")).select(
        "gram", "whole", "alone", "link", "twin", "place.*")


def with_runs(texts: DataFrame, runs: DataFrame, fields: list[str], how: str) -> DataFrame:
    """Texts joined with the distinct runs of their own (at most one entry per position).

    Copies of a row share one list, however many there are.
    """
    lists = runs.groupBy(*ROW).agg(F.collect_set(F.struct(*fields)).alias("runs"))
    return texts.join(lists, ROW, how)
