"""Remove long byte passages that occur more than once in a corpus.

A position is repeated when the ``width`` bytes from it on also start anywhere else, in
another text or in the same one. Runs of windows are brought together by anchors
(``windows``). Two occurrences of every stretch around a shared anchor are cut out of their
texts and dealt to shards by the bytes all their windows share. Each shard finds its repeats
from a suffix array built by induced sorting and its permuted common prefixes, and what it
finds holds for all copies of the stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.repeats import ROW, RUN_SCHEMA, compared_runs, keyed_texts, with_runs
from cairn.llm.suffix_array import common_prefixes, suffix_array
from cairn.llm.windows import (covered, doubled, mixed, owned_runs, row_groups,
                               whole_windows)
from cairn.llm.words import byte_views

SCAN_BYTES = 1 << 17
SHARD_BYTES = 4 << 20
CHAIN = 1 << 12
PART = pa.struct({"gram": pa.int64(), "whole": pa.int64(), "offset": pa.int32(),
                  "windows": pa.int32()})


def byte_grams(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from every position on; ``length`` is 8 * 2^k."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    hashes, at = mixed(words.astype(np.uint64)), 8
    while at < length:
        hashes, at = doubled(hashes, at, 2 * at), 2 * at
    return hashes


def _gram_length(width: int) -> int:
    """Bytes of an anchor: the longest power of two up to a quarter of the window."""
    if width < 32:
        raise ValueError("passages below 32 bytes are not supported")
    return 1 << ((width // 4).bit_length() - 1)


def _find_runs(width: int):
    gram = _gram_length(width)

    def find(batches):
        for batch in batches:
            offsets, data = byte_views(batch["body"])
            keys = [batch[k].to_numpy() for k in ROW]
            parts = []
            for low, high in row_groups(offsets, SCAN_BYTES):
                base = offsets[low]
                part = np.ascontiguousarray(data[base:offsets[high]])
                starts, ends = offsets[low:high] - base, offsets[low + 1:high + 1] - base
                grams = byte_grams(part, gram)
                valid = whole_windows(starts, ends, width, len(part))
                anchor, first, count = owned_runs(grams, width - gram + 1, valid)
                if not len(first):
                    continue
                view = part.data
                whole = np.fromiter(
                    (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in
                     zip(first.tolist(), (first + count + width - 1).tolist())),
                    np.uint64, len(first))
                row = np.searchsorted(starts, first, side="right") - 1
                inside = starts[row]
                parts.append((grams[anchor].view(np.int64), whole.view(np.int64),
                              keys[0][low + row], keys[1][low + row],
                              (anchor - inside).astype(np.int32),
                              (first - inside).astype(np.int32), count.astype(np.int32)))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*parts)],
                    names=["gram", "whole", *ROW, "anchor", "first", "windows"])
    return find


def _chains(runs: list[dict]) -> list[list[dict]]:
    """Neighbouring runs of one text whose other occurrences are neighbours in the same way.

    Both texts form the same chains. A chain ends after ``CHAIN`` windows.
    """
    chains = []
    for run in sorted(runs, key=lambda r: (r["link"], r["twin"], r["first"])):
        last = chains[-1][-1] if chains else None
        if (last and (last["link"], last["twin"]) == (run["link"], run["twin"])
                and last["first"] + last["windows"] == run["first"]
                and run["first"] - chains[-1][0]["first"] < CHAIN):
            chains[-1].append(run)
        else:
            chains.append([run])
    return chains


def _cut_pieces(width: int):
    """Cut runs out of their texts, in two halves by the anchor's place in the window.

    All windows of a half share a core of over half a window at a fixed distance from the
    anchor, so equal windows have equal cores, and the core's hash decides the shard.
    Stretches that share their anchors only with their own copies are cut out in chains.
    ``parts`` of a piece are its windows as (gram, whole, offset in the stretch, windows).
    """
    gram = _gram_length(width)
    middle = (width - gram + 1) // 2

    def cut(batches):
        for batch in batches:
            rows = []
            for body, runs in zip(batch["body"].to_pylist(), batch["runs"].to_pylist()):
                for chain in _chains([r for r in runs if r["alone"]]):
                    head, last = chain[0], chain[-1]
                    rows.append((head["link"] ^ head["whole"], head["twin"],
                                 [(r["gram"], r["whole"], 0, r["windows"]) for r in chain],
                                 body[head["first"]:last["first"] + last["windows"] + width - 1]))
                for run in runs:
                    if run["alone"]:
                        continue
                    anchor, start = run["anchor"], run["first"]
                    stop, turn = start + run["windows"], run["anchor"] - middle + 1
                    for low, high, core in (
                            (max(start, turn), stop, body[anchor:turn + width]),
                            (start, min(stop, turn), body[turn - 1:anchor + gram])):
                        if low < high:
                            rows.append((xxhash.xxh3_64_intdigest(core) - (1 << 63), run["twin"],
                                         [(run["gram"], run["whole"], low - start, high - low)],
                                         body[low:high + width - 1]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.list_(PART), pa.binary()))],
                    names=["core", "twin", "parts", "piece"])
    return cut


def repeated_starts(pieces: list[bytes], windows: np.ndarray, width: int) -> np.ndarray:
    """True for each window of the pieces, in order, whose bytes occur in another window.

    Piece ``i`` has ``windows[i]`` window starts and ``width - 1`` bytes after the last.
    """
    joined = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.uint16) + 2
    ends = np.cumsum([len(p) + 1 for p in pieces])
    joined[ends - 1] = 1
    joined[-1] = 0
    order = suffix_array(joined)
    before, shared = common_prefixes(joined, order)
    again = np.zeros(len(joined), bool)
    # A common prefix that runs into a separator is shorter than a window by then, because
    # only window starts have ``width`` bytes before the next separator.
    left = np.repeat(ends - 1, np.diff(ends, prepend=0)) - np.arange(ends[-1])
    pairs = np.flatnonzero((np.minimum(shared[:ends[-1]], left) >= width))
    again[pairs] = True
    again[before[pairs]] = True
    starts = ends - 1 - (windows + width - 1)
    places = np.repeat(starts - np.cumsum(windows) + windows, windows) + np.arange(
        windows.sum())
    return again[places]


def _search_shard(width: int):
    """Find repeated windows among pieces that arrive sorted by core."""
    def solve(pieces):
        texts = [p["piece"] for p in pieces]
        again = repeated_starts(texts, np.array([len(t) - width + 1 for t in texts]), width)
        at = 0
        for gram, whole, offset, count in (p.values() for ps in pieces for p in ps["parts"]):
            edges = np.flatnonzero(np.diff(again[at:at + count], prepend=False,
                                           append=False)).tolist()
            for low, high in zip(edges[::2], edges[1::2]):
                yield gram, whole, offset + low, high - low
            at += count

    def search(batches):
        chosen, size, core, group = [], 0, None, {}
        for batch in batches:
            found = []
            for piece in batch.to_pylist():
                if piece["core"] != core:
                    if len(group) > 1:  # a core that occurs once holds no repeat
                        chosen += group.values()
                        size += sum(len(p["piece"]) for p in group.values())
                    core, group = piece["core"], {}
                    if size >= SHARD_BYTES:
                        found += solve(chosen)
                        chosen, size = [], 0
                # rows equal in all columns send the same pieces again
                group.setdefault((piece["twin"], *piece["parts"][0].values()), piece)
            if found:
                yield _spans(found)
        if len(group) > 1:
            chosen += group.values()
        found = list(solve(chosen)) if chosen else []
        if found:
            yield _spans(found)
    return search


def _spans(rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(
            zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
        names=["gram", "whole", "offset", "again"])


def _remove(width: int):
    def remove(batches):
        for batch in batches:
            kept, removed, spans = [], [], []
            for body, runs in zip(batch["body"].to_pylist(), batch["runs"].to_pylist()):
                if runs:
                    starts, ends = covered(np.array([r["first"] for r in runs]),
                                           np.array([r["windows"] for r in runs]),
                                           width, len(body))
                    removed.append(int((ends - starts).sum()))
                    spans.append(len(starts))
                    edges = [0, *np.stack((starts, ends), 1).ravel().tolist(), len(body)]
                    body = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))
                else:
                    removed.append(0)
                    spans.append(0)
                kept.append(body)
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64())],
                names=["kept", "kept_bytes", "n_removed", "n_spans"])
    return remove


def remove_repeated_bytes(docs: DataFrame, keep: list[str], text: str = "text",
                          width: int = 400) -> DataFrame:
    """``docs`` without bytes that lie in a ``width``-byte string which starts twice.

    Returns the columns named in ``keep``, ``kept_bytes`` (the remaining UTF-8 bytes, which
    may begin or end inside a character), ``n_removed`` and ``n_spans`` (maximal removed
    runs). Every occurrence is removed, the first included; occurrences may overlap and are
    judged on the input. One row comes back per input row: null texts count as empty,
    texts shorter than ``width`` stay whole, repeated rows are copies of each other, and
    columns not named in ``keep`` are ignored.
    """
    texts = keyed_texts(docs, text, [F.col(c) for c in keep])
    runs = texts.select(*ROW, "body").mapInArrow(_find_runs(width), RUN_SCHEMA)
    runs, compared = compared_runs(runs)
    shards = (with_runs(texts, compared, ["gram", "whole", "alone", "link", "twin", "anchor",
                                          "first", "windows"], "inner")
              .mapInArrow(_cut_pieces(width), "core long, twin int, parts array<struct<gram:long, "
                          "whole:long, offset:int, windows:int>>, piece binary")
              .repartition("core").sortWithinPartitions("core"))
    found = shards.mapInArrow(_search_shard(width),
                              "gram long, whole long, offset int, again int").distinct()
    repeated = runs.join(found, ["gram", "whole"]).select(
        *ROW, (F.col("first") + F.col("offset")).alias("first"), F.col("again").alias("windows"))
    result = with_runs(texts, repeated, ["first", "windows"], "left")
    kept = texts.schema["kept"].dataType.simpleString()
    return result.mapInArrow(
        _remove(width), f"kept {kept}, kept_bytes binary, n_removed long, n_spans long"
    ).select("kept.*", "kept_bytes", "n_removed", "n_spans")
