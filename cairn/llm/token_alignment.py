"""Align the tokens of two tokenizers on the bytes they cover.

All tokens of both are sorted by their first byte. A running maximum of their last bytes shows
where a token starts at or after everything before it: there both tokenizers have a boundary,
and one group of tokens ends. Within a group every pair that overlaps is a link.

Neither tokenizer here joins a space to the characters in front of it, so a text falls apart
before single words, and each distinct word is tokenized and aligned once per task.
"""

from __future__ import annotations

import base64
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.packing import SPLIT
from cairn.llm.repeats import stored

SECOND_BITS = 32
FREQUENT_LINKS = 1 << 17
BATCH_BYTES = 1 << 19
BATCH_LINKS = 1 << 18
PIECE_LINKS = 128
KNOWN_WORDS = 1 << 16
WORDS_AT_ONCE = 500
_WORD_START = re.compile(r"(?<=\S) ")
_AFTER_SPACE = re.compile(r"\s ")


def coalesced(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray,
              ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group of every A and B token, and the A and B positions of every overlapping pair.

    Tokens are half-open intervals, in ascending order on each side. Groups are numbered from
    0; one ends where a token starts at or after the end of all tokens before it.
    """
    starts, ends = np.concatenate((starts_a, starts_b)), np.concatenate((ends_a, ends_b))
    side = np.arange(len(starts)) >= len(starts_a)
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    low = np.searchsorted(ends_b, starts_a, side="right")
    count = np.searchsorted(starts_b, ends_a, side="left") - low
    link_a = np.repeat(np.arange(len(starts_a)), count)
    link_b = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
    return groups[:len(starts_a)], groups[len(starts_a):], link_a, link_b


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentence-piece vocabulary with byte fallback."""
    return [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def split_words(text: str) -> list[str]:
    """The parts of a text between the spaces that follow a character other than white space."""
    if text[:1] == " " or _AFTER_SPACE.search(text):
        return _WORD_START.split(text)
    return text.split(" ")


class WordAligner:
    """Aligned tokens of words, each behind one space; keeps what it has seen.

    Every word has a number. ``texts`` holds its groups, each ended by a semicolon; a line of
    ``counts`` its tokens of A and of B, its groups, the place of its first link in ``links``,
    their number, and 1 if the second tokenizer does not give the word's bytes back.
    """

    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in
                  map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens,
                                       special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.space = [self.second.piece_to_id("▁")]
        self.pieces = piece_tokens(self.second)
        by_id = sorted(tokens, key=tokens.get)
        self.sizes = [np.array([len(t) for t in side]) for side in (by_id, self.pieces)]
        ids = [str(i).encode() for i in range(max(map(len, self.sizes)))]
        self.id_sizes = np.array([len(i) for i in ids])
        width = len(ids[-1]) + 1
        self.id_digits = np.frombuffer(b"".join(i.ljust(width) for i in ids),
                                       np.uint8).reshape(-1, width)
        self.clear()

    def clear(self):
        self.numbers: dict[str, int] = {}
        self.texts: list[bytes] = []
        self.counts = np.zeros((0, 6), np.int64)
        self.links = np.zeros(0, np.int64)

    def _tokens(self, words: list[str]) -> list[tuple[list[int], list[int], list[int]]]:
        """A ids, B ids and bytes per word of neighbouring words; lossy words have neither."""
        text = " ".join(words)
        # the second tokenizer adds the space itself, but not to an empty text
        second = self.second.encode(text) if text else self.space
        if b"".join(map(self.pieces.__getitem__, second)) == f" {text}".encode():
            return [(self.first.encode_ordinary(f" {text}"), second,
                     [len(w.encode()) + 1 for w in words])]
        if len(words) == 1:
            return [([], [], [0])]
        half = len(words) // 2
        return self._tokens(words[:half]) + self._tokens(words[half:])

    def _texts(self, ids: np.ndarray, groups: np.ndarray, side: np.ndarray,
               word: np.ndarray, words: int) -> list[bytes]:
        """The groups of every word, such as ``1,2|7;3|8,9;``."""
        order = np.lexsort((side, groups))
        ids, groups, side = ids[order], groups[order], side[order]
        signs = np.full(len(ids), ord(","), np.uint8)
        signs[np.diff(side, append=0) > 0] = ord("|")
        signs[np.diff(groups, append=-1) != 0] = ord(";")
        lengths = self.id_sizes[ids]
        digits = self.id_digits[ids]
        digits[np.arange(len(ids)), lengths] = signs
        text = digits[np.arange(digits.shape[1]) <= lengths[:, None]].tobytes()
        ends = np.cumsum(np.bincount(word[order], lengths + 1, words)).astype(int).tolist()
        return [text[low:high] for low, high in zip([0, *ends[:-1]], ends)]

    def learn(self, words: set[str]) -> None:
        """Tokenize and align words that have not been seen yet."""
        fresh = [w for w in words if w not in self.numbers]
        # only a text's last word can end in white space; what follows would change its tokens
        last = [w for w in fresh if not w or w[-1].isspace()]
        apart = set(last)
        fresh = [w for w in fresh if w not in apart]
        groups = [fresh[i:i + WORDS_AT_ONCE] for i in range(0, len(fresh), WORDS_AT_ONCE)]
        found = [part for group in groups + [[w] for w in last] for part in self._tokens(group)]
        if not found:
            return
        fresh += last
        a, b, sizes = (np.array([x for part in found for x in part[i]], np.int64)
                       for i in range(3))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        starts_a, starts_b = ends_a - self.sizes[0][a], ends_b - self.sizes[1][b]
        group_a, group_b, link_a, link_b = coalesced(starts_a, ends_a, starts_b, ends_b)
        word_a, word_b = (np.searchsorted(np.cumsum(sizes), starts, side="right")
                          for starts in (starts_a, starts_b))
        count = lambda word: np.bincount(word, minlength=len(fresh))
        links = count(word_a[link_a])
        self.texts += self._texts(
            np.concatenate((a, b)), np.concatenate((group_a, group_b)),
            np.repeat([0, 1], [len(a), len(b)]), np.concatenate((word_a, word_b)), len(fresh))
        self.counts = np.concatenate((self.counts, np.stack(
            (count(word_a), count(word_b), count(word_a[np.diff(group_a, prepend=-1) > 0]),
             np.cumsum(links) - links + len(self.links), links, sizes == 0), axis=1)))
        self.links = np.concatenate((self.links, a[link_a] << SECOND_BITS | b[link_b]))
        self.numbers.update(zip(fresh, range(len(self.numbers), len(self.texts))))


def _slices(batch: pa.RecordBatch, sizes: pa.Array, most: int):
    """Parts of a batch whose ``sizes`` sum to about ``most``, so that tasks hold little."""
    total = low = 0
    for at, size in enumerate(sizes.to_pylist()):
        total += size or 0
        if total >= most:
            yield batch.slice(low, at + 1 - low)
            total, low = 0, at + 1
    if low < batch.num_rows:
        yield batch.slice(low)


def _align(ranks: bytes, model: bytes):
    def align(batches):
        aligner = WordAligner(ranks, model)
        for batch in (part for whole in batches for part in _slices(
                whole, pc.binary_length(whole["body"]), BATCH_BYTES)):
            words = [split_words(text) if text else [] for text in batch["body"].to_pylist()]
            aligner.learn(set().union(*words))
            numbers = np.fromiter(map(aligner.numbers.__getitem__, chain.from_iterable(words)),
                                  np.int64)
            ends = np.cumsum([len(text) for text in words])
            used = aligner.counts[numbers]
            texts = [aligner.texts[i] for i in numbers.tolist()]
            counts, groups = [], []
            for low, high in zip([0, *ends[:-1].tolist()], ends.tolist()):
                found = used[low:high].sum(axis=0)
                if found[5]:
                    used[low:high] = found[:] = 0
                counts.append(found)
                groups.append(b"".join(texts[low:high])[:-1] if found[0] else b"")
            a, b, n_groups, _, links, _ = np.array(counts).T
            before = np.cumsum(used[:, 4]) - used[:, 4]
            places = np.repeat(used[:, 3] - before, used[:, 4]) + np.arange(links.sum())
            edges = np.concatenate(([0], np.cumsum(links))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], *map(pa.array, (a, b, n_groups, links)),
                 pa.array(groups, pa.binary()).cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(aligner.links[places]))],
                names=["kept", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
            if len(aligner.texts) > KNOWN_WORDS:
                aligner.clear()
    return align


def aligned_tokens(docs: DataFrame, keep: list[str], first: str, second: str,
                   text: str = "text") -> DataFrame:
    """Token groups and links of two tokenizers for every text, behind one added space.

    ``first`` is the path of the ranks of a byte-level BPE, ``second`` that of a sentence-piece
    BPE with byte fallback that adds the space itself. Returns the columns named
    in ``keep``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, such as
    ``1,2|7;3|8,9`` for the A and B ids of two groups; and ``links``, one number per overlapping
    pair that holds the A id above the lower 32 bits and the B id in them. Null and empty texts
    have no tokens, nor do texts whose bytes the second tokenizer does not give back.
    Special tokens inside texts are plain text.
    """
    with open(first, "rb") as lines:
        ranks = lines.read()
    with open(second, "rb") as lines:
        model = lines.read()
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("body"))
    kept = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(
        _align(ranks, model), f"kept {kept}, n_a long, n_b long, n_groups long, n_links long, "
        "groups string, links array<long>").select(
        "kept.*", "n_a", "n_b", "n_groups", "n_links", "groups", "links")


def _look_up(codes: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Sums over the links that are among the frequent ones; returns the others."""
    def look_up(batches):
        for batch in (part for whole in batches for part in _slices(
                whole, pc.list_value_length(whole["links"]), BATCH_LINKS)):
            links = batch["links"]
            edges = links.offsets.to_numpy()
            edges = edges - edges[0]
            own = links.flatten().to_numpy()
            place = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            known = codes[place] == own
            sums = []
            for values in (np.where(known, best[place], 0), np.where(known, counts[place], 0)):
                total = np.concatenate(([0], np.cumsum(values)))
                sums.append(pa.array(total[edges[1:]] - total[edges[:-1]]))
            rare = np.concatenate(([0], np.cumsum(~known)))[edges].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *sums,
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(own[~known]))],
                names=["row", "n_best", "count_sum", "rare"])
    return look_up


def link_pieces(rows: DataFrame) -> DataFrame:
    """The links of every row in lists of at most ``PIECE_LINKS``, at least one list a row.

    Spark hands rows to Python by their number, so only short rows make small batches.
    """
    last = F.greatest(F.size("links") - 1, F.lit(0))
    return rows.select("row", F.explode(F.transform(
        F.sequence(F.lit(0), last, F.lit(PIECE_LINKS)),
        lambda start: F.slice("links", start + 1, PIECE_LINKS))).alias("links"))


def with_link_counts(aligned: DataFrame, frequent: int = FREQUENT_LINKS) -> DataFrame:
    """Add how common each row's links are in the whole table.

    The count of an id pair is the number of links that hold it, over all rows of ``aligned``.
    ``n_best`` is the number of the row's links whose count is the highest among all pairs with
    their B id (ties included), ``count_sum`` the sum of the counts of all its links. The
    ``frequent`` most common pairs are looked up in each task, all others by a join, so what is
    sent to every task has a fixed size. The column ``links`` is dropped.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    second = F.col("link").bitwiseAND((1 << SECOND_BITS) - 1)
    counts = stored(
        rows.select(F.explode("links").alias("link")).groupBy("link").agg(
            F.count("*").alias("n"))
        .withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy(second)))
                    .cast("long")), "link-counts")
    top = counts.orderBy(F.desc("n"), "link").limit(frequent).toPandas().sort_values("link")
    codes, numbers, best = (top[c].to_numpy(np.int64) for c in ("link", "n", "best"))
    if not len(codes):
        codes, numbers, best = np.array([-1]), np.zeros(1, np.int64), np.zeros(1, np.int64)
    found = stored(link_pieces(rows).mapInArrow(
        _look_up(codes, numbers, best),
        "row long, n_best long, count_sum long, rare array<long>"), "link-sums")
    rare = (found.select("row", F.explode("rare").alias("link")).join(counts, "link")
            .select("row", F.col("best").alias("n_best"), F.col("n").alias("count_sum")))
    sums = found.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("links").join(sums, "row").drop("row")
