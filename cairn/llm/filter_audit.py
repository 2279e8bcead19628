"""Audit filters that are applied one after another: what each removes in every order.

A row leaves at the first filter of an order that it fails. With a matrix that holds 0 where a
kind of row fails a filter and infinity elsewhere, and one that holds every filter's place in
every order, that step is their product in which minimum replaces the sum and sum the
product. Rows that fail the same filters leave at the same steps, so Spark counts rows per
set of failed filters, and the product needs one line per set, however many rows there are.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.repeats import stored

NEVER = np.iinfo(np.int32).max // 2
CAPITALS = bytes(range(65, 91))
SIGNS = b"#$%&*|"
TEXT_FILTERS = "ABCDE"


def removal_steps(failed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The place at which each kind of row leaves in each order, ``NEVER`` or more if none.

    ``failed`` is true where a kind (row) fails a filter (column); ``places`` holds the place
    of every filter (column) in every order (row). The result has kinds by orders.
    """
    costs = np.where(failed, 0, NEVER)
    return (costs[:, None, :] + places[None, :, :]).min(axis=2)


def _audit(names: str, marks: list[str]):
    size = len(names)
    orders = np.array(list(permutations(range(size))))
    places = np.argsort(orders, axis=1)
    failed = (np.arange(1 << size)[:, None] >> np.arange(size) & 1).astype(bool)
    steps = removal_steps(failed, places)
    left = np.flatnonzero(steps < NEVER)
    cell = (np.arange(len(orders)) * size + steps).ravel()[left]
    labels = pa.array(np.repeat(["".join(names[f] for f in order) for order in orders], size))
    numbers = pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)))

    def removed(weights):
        """Weighted rows that leave per order and step."""
        found = np.zeros(orders.size, np.int64)
        np.add.at(found, cell, np.repeat(weights, len(orders))[left])
        return found.reshape(orders.shape)

    def audit(batches):
        for batch in batches:
            for part, kinds in zip(batch["part"], batch["kinds"].to_pylist()):
                counts = np.zeros((1 + len(marks), 1 << size), np.int64)
                for kind in kinds:
                    counts[:, kind["failed"]] = [kind[c] for c in ("rows", *marks)]
                gone = removed(counts[0])
                fails = counts[0] @ failed
                alone = counts[0][1 << np.arange(size)]
                shares = np.array([gone[orders == f].sum() for f in range(size)])
                columns = [counts[0].sum() - gone.cumsum(axis=1), gone, fails[orders] - gone,
                           alone[orders], *map(removed, counts[1:]), shares[orders]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * orders.size, pa.string()), labels, numbers,
                     *(pa.array(c.ravel()) for c in columns)],
                    names=["part", "filter_order", "step", "kept", "removed", "redundant",
                           "unique_fails", *(f"{m}_lost" for m in marks), "shapley"])
    return audit


def filter_interactions(rows: DataFrame, names: str, marks: list[str]) -> DataFrame:
    """What every filter does at every step of every order, per part of the rows.

    ``rows`` has the columns ``part`` (string), ``failed`` (int: bit i is set when the row
    fails filter ``names[i]``) and one boolean column per name in ``marks``. Returns, for each
    part, order and step (from 1): rows ``kept`` after the step, ``removed`` by it, ``redundant``
    (they fail its filter but left earlier), ``unique_fails`` (they fail only its filter), for
    each mark the marked rows removed (``<mark>_lost``), and ``shapley``, all rows that the
    step's filter removes, summed over all orders. Null parts count as the empty part. A null
    mark counts as false. No rows give no parts. Each task holds the counts of one part.
    """
    part = F.coalesce("part", F.lit("")).alias("part")
    counts = rows.groupBy(part, "failed").agg(
        F.count("*").alias("rows"),
        *[F.count(F.when(F.col(m), 1)).alias(m) for m in marks])
    kinds = counts.groupBy("part").agg(
        F.collect_list(F.struct("failed", "rows", *marks)).alias("kinds"))
    lost = "".join(f"{m}_lost long, " for m in marks)
    return kinds.mapInArrow(
        _audit(names, marks), "part string, filter_order string, step int, kept long, "
        f"removed long, redundant long, unique_fails long, {lost}shapley long")


def _check_texts(min_words: int, min_distinct: int, max_capitals: int):
    def check(batches):
        for batch in batches:
            bodies = batch["body"].cast(pa.binary()).to_pylist()
            points = pc.utf8_length(batch["body"]).to_pylist()
            failed, keys = [], []
            for body, length in zip(bodies, points):
                words = body.split()
                capitals = len(body) - len(body.translate(None, CAPITALS))
                failed.append((len(words) < min_words)
                              | (100 * len(set(words)) < min_distinct * len(words)) << 1
                              | (100 * capitals > max_capitals * length) << 2
                              | (len(body.translate(None, SIGNS)) < len(body)) << 3)
                keys.append(blake2b(body, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(failed, pa.int32()),
                 pa.array(keys, pa.binary())], names=["doc_id", "part", "failed", "text_key"])
    return check


def text_filter_failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         part: str = "source", min_words: int = 200, min_distinct: int = 50,
                         max_capitals: int = 2) -> DataFrame:
    """Which of five filters each text fails: (doc_id, part, failed), one row per row.

    Bit 0: fewer than ``min_words`` words. Bit 1: under ``min_distinct`` percent distinct
    words. Bit 2: over ``max_capitals`` percent of the characters are A to Z. Bit 3: any of
    ``#$%&*|``. Bit 4: the same text has a smaller id elsewhere. Words are separated by ASCII
    white space. Null texts count as empty; rows with a null id are no copies and make none;
    rows with equal id and text are not copies of each other.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(part).cast("string").alias("part"),
        F.coalesce(text, F.lit("")).alias("body")).mapInArrow(
            _check_texts(min_words, min_distinct, max_capitals),
            f"doc_id {kind}, part string, failed int, text_key binary"), "text-checks")
    # Only first ids are joined, by text and id, so many copies never meet under one key.
    first = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn(
        "first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["text_key", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))
