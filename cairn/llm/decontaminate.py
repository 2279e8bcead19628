"""Find benchmark passages in training text, tolerating substituted words.

A spaced seed looks at some words of a short span and ignores the others. Two texts that
agree at the seed's words share its hash even if ignored words differ. Every place of every
document is hashed with each seed and looked up among the benchmark's hashes; around each
hit the item is laid along the document and the longest stretch in which enough words agree
is measured. The seeds below hit every such stretch of 13 words or more, and every shorter
item that is there as a whole, with up to a fifth of the words substituted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.windows import mixed, row_groups
from cairn.llm.words import WordHasher, parted

SEEDS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 7, 8), (0, 1, 4, 9, 11, 12))
# Seeds for items of fewer than 13 words; below five words all must agree.
SHORT_SEEDS = {
    1: ((0,),), 2: ((0, 1),), 3: ((0, 1, 2),), 4: ((0, 1, 2, 3),),
    5: ((0, 1, 2), (0, 1, 3)),
    **dict.fromkeys((6, 7), ((0, 1, 2, 3), (0, 1, 3, 4))),
    **dict.fromkeys(range(8, 13), ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7)))}
SCAN_BYTES = 1 << 18
TABLE_BITS = 22
HITS_AT_ONCE = 1 << 20
_STEP = np.uint64(0xD6E8FEB86659FD93)


def seed_hashes(words: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Hash of the seed's words at every place where its span fits."""
    places = max(0, len(words) - seed[-1])
    hashes = words[:places].copy()
    for offset in seed[1:]:
        hashes *= _STEP
        hashes += words[offset:offset + places]
    return mixed(hashes)


class ItemBlock:
    """A bounded part of the benchmark, indexed by the seeds' hashes."""

    def __init__(self, items: list[tuple[object, str]]):
        hasher = WordHasher(folded=True)
        words = [hasher(np.frombuffer(text.encode(), np.uint8))[2] for _, text in items]
        self.ids = [item for item, _ in items]
        self.ends = np.cumsum([len(w) for w in words])
        self.starts = self.ends - [len(w) for w in words]
        self.words = np.concatenate(words)
        self.index = []
        users: dict[tuple[int, ...], np.ndarray] = {}
        for number, own in enumerate(words):
            for seed in SHORT_SEEDS.get(len(own), SEEDS):
                users.setdefault(seed, np.zeros(len(words), bool))[number] = True
        for seed, uses in users.items():
            keys = seed_hashes(self.words, seed)
            place = np.arange(len(keys))
            item = np.searchsorted(self.ends, place, side="right")
            inside = (place + seed[-1] < self.ends[item]) & uses[item]
            keys, place = keys[inside], place[inside]
            order = np.argsort(keys)
            table = np.zeros(1 << TABLE_BITS, bool)
            table[keys >> np.uint64(64 - TABLE_BITS)] = True
            self.index.append((seed, table, keys[order], place[order]))

    def hits(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """(place of the item's first word, item, place of the hit) where some seed agrees.

        ``firsts`` marks the first word of every text. Of hits that follow each other word by
        word only the first is listed, and few are held at once, so texts that repeat one word
        or phrase take no more memory than others.
        """
        found = []
        for seed, table, keys, places in self.index:
            here = seed_hashes(words, seed)
            maybe = np.flatnonzero(table[here >> np.uint64(64 - TABLE_BITS)])
            low = np.searchsorted(keys, here[maybe], side="left")
            count = np.searchsorted(keys, here[maybe], side="right") - low
            maybe, low, count = maybe[count > 0], low[count > 0], count[count > 0]
            by_place = np.zeros(len(self.words), np.uint64)
            by_place[places] = keys
            before = np.concatenate(([0], np.cumsum(count)))
            at = 0
            while at < len(maybe):
                end = int(np.searchsorted(before[:-1], before[at] + HITS_AT_ONCE))
                end = max(at + 1, end)
                own, size = slice(at, end), count[at:end]
                step = np.arange(size.sum()) - np.repeat(before[own] - before[at], size)
                theirs = places[np.repeat(low[own], size) + step]
                item = np.searchsorted(self.ends, theirs, side="right")
                ours = np.repeat(maybe[own], size)
                follows = (~firsts[ours] & (theirs > self.starts[item])
                           & (here[ours - 1] == by_place[theirs - 1]))
                ours, theirs, item = ours[~follows], theirs[~follows], item[~follows]
                found.append(np.stack((ours - (theirs - self.starts[item]), item, ours), 1))
                at = end
        return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def longest_stretch(equal: np.ndarray, similarity: float) -> tuple[int, int]:
    """(start, end) of the longest stretch of which at least ``similarity`` is true."""
    score = np.concatenate(([0.0], np.cumsum(equal - similarity))) + 1e-9 * np.arange(
        len(equal) + 1)
    lows = np.minimum.accumulate(score)
    highs = np.maximum.accumulate(score[::-1])[::-1]
    best, start = (0, 0), 0
    for end in range(len(score)):
        while start < end and lows[start] > highs[end]:
            start += 1
        if lows[start] <= highs[end] and end - start > best[1] - best[0]:
            best = (start, end)
    return best


def _overlaps(block: ItemBlock, column: pa.Array, min_words: int, similarity: float):
    """(row, item, first word, words, equal words) of verified overlaps, one per item."""
    hasher = WordHasher(folded=True)
    for low, part, rows in parted(column, row_groups, SCAN_BYTES):
        starts, _, words = hasher(part)
        edges = np.searchsorted(starts, rows)
        firsts = np.zeros(len(words) + 1, bool)
        firsts[edges] = True
        hits = block.hits(words, firsts)
        if not len(hits):
            continue
        row = np.searchsorted(edges, hits[:, 2], side="right") - 1
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for r, at, item in np.unique(np.stack((row, hits[:, 0], hits[:, 1]), 1),
                                     axis=0)[::-1].tolist():
            size = int(block.ends[item] - block.starts[item])
            if best.get((r, item), (0, 0))[1] == size:
                continue  # the whole item is there, and no earlier place can be better
            first, last = max(at, int(edges[r])), min(at + size, int(edges[r + 1]))
            theirs = int(block.starts[item]) + first - at
            equal = words[first:last] == block.words[theirs:theirs + last - first]
            start, end = longest_stretch(equal, similarity)
            if end - start >= min(min_words, size):
                new = (end - start, int(equal[start:end].sum()), first + start - int(edges[r]))
                best[r, item] = max(best.get((r, item), new), new)
        for (r, item), (length, same, first) in best.items():
            yield low + r, item, first, length, same


def item_blocks(benchmark: DataFrame, item_id: str, text: str,
                characters: int = 1 << 23) -> Iterator[ItemBlock]:
    """The whole benchmark in blocks of about ``characters`` characters."""
    rows, size = [], 0
    for row in benchmark.where(F.length(text) > 0).select(item_id, text).toLocalIterator():
        rows.append((row[0], row[1]))
        size += len(row[1])
        if size >= characters:
            yield ItemBlock(rows)
            rows, size = [], 0
    if rows:
        yield ItemBlock(rows)


def _check(min_words: int, similarity: float) -> None:
    if min_words < 13 or not 0.8 <= similarity <= 1:
        raise ValueError("the seeds need min_words of 13 or more and a similarity from 0.8 to 1")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                           text: str = "text", item_id: str = "item_id",
                           item_text: str = "text", min_words: int = 13,
                           similarity: float = 0.8) -> DataFrame:
    """Overlaps between documents and benchmark items: one row per document row and item.

    An overlap is a stretch of at least ``min_words`` words, or the whole item if that is
    shorter, in which the share ``similarity`` of words agrees place by place. Returns the
    two ids, ``first_word`` (in the document, from 0), ``n_words`` and ``n_equal``. Words are
    compared in lower case without punctuation. Null and empty texts overlap with nothing.
    Items of a few words are found as well, wherever they occur. The seeds find every overlap
    only for a ``similarity`` of 0.8 or more and 13 ``min_words`` or more; other values are
    refused. The benchmark is a query set: blocks of bounded size are each held against all
    documents.
    """
    _check(min_words, similarity)
    kinds = (docs.schema[doc_id].dataType.simpleString(),
             benchmark.schema[item_id].dataType.simpleString())
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word int, n_words int, n_equal int"
    rows = docs.select(F.col(doc_id).alias("doc_id"),
                       F.coalesce(text, F.lit("")).cast("binary").alias("body"))
    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark, item_id, item_text):
        def find(batches, block=block):
            for batch in batches:
                found = list(_overlaps(block, batch["body"], min_words, similarity))
                if found:
                    row, item, first, length, same = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(row)),
                         pa.array([block.ids[i] for i in item]),
                         *(pa.array(x, pa.int32()) for x in (first, length, same))],
                        names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])
        result = result.unionByName(rows.mapInArrow(find, schema))
    return result


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         item_id: str = "item_id", item_text: str = "text",
                         min_words: int = 13, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns kept, that overlap with no benchmark item."""
    _check(min_words, similarity)
    for block in item_blocks(benchmark, item_id, item_text):
        def keep(batches, block=block):
            for batch in batches:
                body = batch[text].fill_null("").cast(pa.binary())
                clean = np.ones(batch.num_rows, bool)
                clean[[x[0] for x in _overlaps(block, body, min_words, similarity)]] = False
                yield batch.filter(pa.array(clean))
        docs = docs.mapInArrow(keep, docs.schema)
    return docs
