"""Groups of near-duplicate texts by SimHash fingerprints and pigeonring filtering.

A fingerprint is read as a ring of five segments. If two differ in at most four bits, the
ring has a place from which every chain of 1, 2, .. 5 segments stays within its share of the
four bits (0, 1, 2, 3 and 4). So two such fingerprints agree in one segment and differ in at
most one bit of the next, which is what they are brought together by; longer chains prune
the candidates before the whole distance counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import component_roots
from cairn.llm.repeats import stored

SEED = 42
STEP = 1 << 14


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    body = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(body[a:b], SEED) for a, b in spans), ">u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, STEP):
        ones += np.unpackbits(hashes[at:at + STEP].view(np.uint8).reshape(-1, 8),
                              axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def _fingerprints(shingle: int):
    def compute(batches):
        for batch in batches:
            prints = np.fromiter((fingerprint(t, shingle)
                                  for t in batch["body"].to_pylist()), np.uint64,
                                 batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(prints.view(np.int64))],
                names=["doc_id", "print"])
    return compute


def segments(bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``bits + 1`` nearly equal segments of 64 bits."""
    edges = [64 * i // (bits + 1) for i in range(bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _ring_keys(bits: int):
    """Keys under which fingerprints within ``bits`` bits meet.

    For each place of the ring: the segment there, the next one as it is, and the next one
    with each of its bits flipped. With no bits to spare a fingerprint only meets itself.
    """
    parts = segments(bits)

    def deal(batches):
        for batch in batches:
            prints = batch["print"].to_numpy().view(np.uint64)
            for place, (low, width) in enumerate(parts):
                after, following = parts[(place + 1) % len(parts)]
                here = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
                there = (prints >> np.uint64(after)) & np.uint64((1 << following) - 1)
                flips = [0] + ([1 << i for i in range(following)] if bits > 1 else [])
                for flip in flips:
                    keys = ((np.uint64(place) << np.uint64(56))
                            | (here << np.uint64(following)) | (there ^ np.uint64(flip)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), batch["print"]],
                        names=["key", "print"])
    return deal


def _within(prints: np.ndarray, one: np.uint64, place: int, bits: int,
            parts: list[tuple[int, int]]) -> np.ndarray:
    """Positions of ``prints`` whose chain from ``place`` on stays within its budgets."""
    live = np.arange(len(prints))
    apart = prints ^ one
    spent = np.zeros(len(prints), np.uint8)
    for length in range(1, len(parts) + 1):
        low, width = parts[(place + length - 1) % len(parts)]
        spent = spent + np.bitwise_count(apart & np.uint64(((1 << width) - 1) << low))
        kept = spent * len(parts) <= length * bits
        live, apart, spent = live[kept], apart[kept], spent[kept]
    return live


def linked(prints: np.ndarray, place: int, bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one key into their groups, one less per group.

    A search spreads from one fingerprint over all that are near it, then near those; each
    found one leaves the rest, so no pair inside a group is listed.
    """
    parts, links = segments(bits), []
    rest = np.unique(prints)
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = _within(rest, one, place, bits, parts)
            if len(near):
                found = rest[near]
                links += [(int(one), int(x)) for x in found]
                frontier += list(found)
                rest = np.delete(rest, near)
    return links


def _search(bits: int):
    def search(batches):
        held_keys, held_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                held_keys = np.concatenate((held_keys, batch["key"].to_numpy()))
                held_prints = np.concatenate(
                    (held_prints, batch["print"].to_numpy().view(np.uint64)))
                done = int(np.searchsorted(held_keys, held_keys[-1])) if len(held_keys) else 0
            else:
                done = len(held_keys)
            keys, prints = held_keys[:done], held_prints[:done]
            held_keys, held_prints = held_keys[done:], held_prints[done:]
            first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
            size = np.diff(first, append=len(keys))
            links = []
            for at, n in zip(first[size > 1].tolist(), size[size > 1].tolist()):
                links += linked(prints[at:at + n], int(keys[at]) >> 56, bits)
            if links:
                pairs = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return search


def _with_end(batches):
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 4, bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Two documents are linked when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest id that links lead to. ``fingerprint`` is a long that
    holds the 64 bits. Null and empty texts have fingerprint 0 and link like any other;
    null ids stay null and never name a group that has another id; repeated rows come back
    as often as they are there. Equal fingerprints are compared once, so groups of copies
    cost nothing.
    """
    rows = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body")).mapInArrow(
            _fingerprints(shingle),
            f"doc_id {docs.schema[doc_id].dataType.simpleString()}, print long"),
        "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("least_id"))
    keyed = prints.select("print").mapInArrow(_ring_keys(bits), "key long, print long")
    links = (keyed.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_search(bits), "a long, b long"))
    roots = component_roots(links, "a", "b")
    placed = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root"))
    named = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = placed.join(named, "root").select("print", "component_id")
    return rows.join(groups, "print").select(
        "doc_id", F.col("print").alias("fingerprint"), "component_id")
