"""Remove word passages that occur more than once, found by level-wise doubling.

Grams of about a quarter of the window are counted first. Only where one repeats is it
extended to twice its length and counted again, and only repeats of that length are
extended to the whole window. A search ends at the first length at which nothing repeats.
Of equal stretches of text one is extended; it counts for all and its result holds for all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.repeats import (ROW, RUN_SCHEMA, keyed_texts, repeating, stored, with_runs)
from cairn.llm.windows import (covered, doubled, joined, owned_runs, row_groups,
                               whole_windows)
from cairn.llm.words import WordHasher, parted

SCAN_BYTES = 1 << 17


def _lengths(width: int) -> tuple[int, int]:
    """The two lengths below ``width``; each is at least half of the next."""
    half = -(-width // 2)
    return -(-half // 2), half


def _grams(hashes: np.ndarray, length: int, target: int) -> np.ndarray:
    while length < target and len(hashes):
        longer = min(2 * length, target)
        hashes, length = doubled(hashes, length, longer), longer
    return hashes


def _find_runs(width: int):
    quarter, _ = _lengths(width)

    def find(batches):
        hasher = WordHasher()
        for batch in batches:
            keys = [batch[k].to_numpy() for k in ROW]
            parts = []
            for low, part, rows in parted(batch["body"], row_groups, SCAN_BYTES):
                starts, _, hashes = hasher(part)
                edges = np.searchsorted(starts, rows)
                valid = whole_windows(edges[:-1], edges[1:], width, len(hashes))
                grams = _grams(hashes, 1, quarter)
                anchor, first, count = owned_runs(grams, width - quarter + 1, valid)
                if not len(first):
                    continue
                view = hashes.data
                whole = np.fromiter(
                    (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in
                     zip(first.tolist(), (first + count + width - 1).tolist())),
                    np.uint64, len(first))
                row = np.searchsorted(edges, first, side="right") - 1
                inside = edges[row]
                parts.append((grams[anchor].view(np.int64), whole.view(np.int64),
                              keys[0][low + row], keys[1][low + row],
                              (anchor - inside).astype(np.int32),
                              (first - inside).astype(np.int32), count.astype(np.int32)))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*parts)],
                    names=["gram", "whole", *ROW, "anchor", "first", "windows"])
    return find


def _extend(width: int):
    """Double the repeated grams of each text, to the right where the window allows it.

    Equal windows hold their anchor in the same place, so they extend to the same side.
    """
    quarter, half = _lengths(width)

    def extend(batches):
        hasher = WordHasher()
        for batch in batches:
            rows = []
            for body, runs in zip(batch["body"].to_pylist(), batch["runs"].to_pylist()):
                _, _, hashes = hasher(np.frombuffer(body, np.uint8))
                halves = _grams(hashes, 1, half)
                windows = _grams(halves, half, width).view(np.int64)
                for run in runs:
                    anchor, start = run["anchor"], run["first"]
                    stop = start + run["windows"]
                    turn = anchor + half - width
                    for low, high, at in ((max(start, turn), stop, anchor),
                                          (start, min(stop, turn), anchor + quarter - half)):
                        if low < high:
                            side = np.uint64(at == anchor)
                            key = joined(halves[at:at + 1], side).view(np.int64)[0]
                            rows.append((key, run["gram"], run["whole"], run["copies"],
                                         low - start, high - low, windows[low:high]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(),
                        pa.list_(pa.int64())))],
                    names=["half", "gram", "whole", "copies", "low", "windows", "hashes"])
    return extend


def _repeated_windows(halves: DataFrame) -> DataFrame:
    """Repeated windows of each stretch (gram, whole), as ranges (low, windows) inside it.

    Where all occurrences of a doubled gram lie in equal stretches, their windows are equal
    too. Elsewhere the gram is extended to every window around it, and these are counted.
    """
    groups = halves.groupBy("half").agg(
        F.sum("copies").alias("places"), F.count("*").alias("stretches")).where("places > 1")
    equal = halves.join(groups.where("stretches = 1"), "half", "left_semi")
    windows = halves.join(groups.where("stretches > 1"), "half", "left_semi").select(
        "half", "gram", "whole", "copies", "low", F.posexplode("hashes").alias("step", "hash"))
    extended = repeating(windows, ["half", "hash"], "copies")
    return equal.select("gram", "whole", "low", "windows").unionByName(extended.select(
        "gram", "whole", (F.col("low") + F.col("step")).alias("low"), F.lit(1).alias("windows")))


def _in_all_copies(runs: DataFrame, found: DataFrame) -> DataFrame:
    """The windows ``found`` in a stretch, at every run that has this stretch.

    A stretch has fewer windows than a window has words, so its list is short.
    """
    steps = F.flatten(F.collect_list(F.expr("sequence(low, low + windows - 1)")))
    spans = found.groupBy("gram", "whole").agg(F.array_sort(steps).alias("steps")).select(
        "gram", "whole",
        F.filter("steps", lambda s: ~F.array_contains("steps", s - 1)).alias("low"),
        F.filter("steps", lambda s: ~F.array_contains("steps", s + 1)).alias("high"))
    return runs.join(spans, ["gram", "whole"]).select(
        *ROW, "first", F.explode(F.arrays_zip("low", "high")).alias("span")).select(
        *ROW, (F.col("first") + F.col("span.low")).alias("first"),
        (F.col("span.high") - F.col("span.low") + 1).alias("windows"))


def _remove(width: int):
    def remove(batches):
        hasher = WordHasher()
        for batch in batches:
            words, removed, kept = [], [], []
            for body, runs in zip(batch["body"].to_pylist(), batch["runs"].to_pylist()):
                starts, ends, _ = hasher(np.frombuffer(body, np.uint8))
                words.append(len(starts))
                removed.append(0)
                if runs:
                    gone, back = covered(np.array([r["first"] for r in runs]),
                                         np.array([r["windows"] for r in runs]),
                                         width, len(starts))
                    removed[-1] = int((back - gone).sum())
                    low = [0, *back.tolist()]
                    high = [*gone.tolist(), len(starts)]
                    body = b" ".join(body[starts[a]:ends[b - 1]]
                                     for a, b in zip(low, high) if a < b)
                kept.append(body)
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                names=["kept", "kept_text", "n_words", "n_removed"])
    return remove


def remove_repeated_words(docs: DataFrame, keep: list[str], text: str = "text",
                          width: int = 35) -> DataFrame:
    """``docs`` without words that lie in a sequence of ``width`` words which starts twice.

    Returns the columns named in ``keep``, ``kept_text``, ``n_words`` and ``n_removed``.
    Words are compared as they are written. Texts that lose nothing come back unchanged;
    elsewhere a removed passage leaves one space. Every occurrence is removed, the first
    included, judged on the input. One row comes back per input row: null texts count as
    empty, texts below ``width`` words stay whole, and repeated rows are copies of each
    other. Columns not named in ``keep`` are ignored.
    """
    texts = keyed_texts(docs, text, [F.col(c) for c in keep])
    bodies = texts.select(*ROW, "body")
    runs = stored(repeating(bodies.mapInArrow(_find_runs(width), RUN_SCHEMA), ["gram"]),
                  "repeated-grams")
    stretches = runs.groupBy("gram", "whole").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*ROW, "anchor", "first", "windows")).alias("one")).select(
        "gram", "whole", "copies", "one.*")
    halves = stored(
        with_runs(bodies.dropDuplicates(ROW), stretches,
                  ["gram", "whole", "copies", "anchor", "first", "windows"], "inner").mapInArrow(
            _extend(width), "half long, gram long, whole long, copies long, low int, "
            "windows int, hashes array<long>"), "doubled-grams")
    found = _in_all_copies(runs, _repeated_windows(halves))
    result = with_runs(texts, found, ["first", "windows"], "left")
    kept = texts.schema["kept"].dataType.simpleString()
    return result.mapInArrow(
        _remove(width), f"kept {kept}, kept_text string, n_words long, n_removed long"
    ).select("kept.*", "kept_text", "n_words", "n_removed")
