"""Pack tokenized documents into training sequences of several lengths.

Documents are routed to tiers by length: whole windows first, then what is left of each
document to the shortest tier that holds it. Tiers are packed from the longest down. A gap in
a long window is filled with the longest pieces of shorter tiers that fit, and the last gap
with part of a piece, so windows are full. Full windows of one length form step groups with
an equal number of tokens. Each task packs the documents it reads; nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
END_OF_TEXT = "<|endoftext|>"
TASK_SEQUENCES = 1 << 40


class ByteTokenizer:
    """Byte-level BPE from a file of ranks; built where it is first used."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = lines.read()

    def encoder(self):
        ranks = {base64.b64decode(token): int(rank) for token, rank in
                 map(bytes.split, self.ranks.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                  special_tokens={END_OF_TEXT: len(ranks)})
        return lambda text: coder.encode_to_numpy(
            text, allowed_special={END_OF_TEXT}, disallowed_special=())


class Packer:
    """Fills windows of ``sizes`` (ascending powers of two) from pieces of documents.

    A piece is (length, number, document, start). ``pack`` returns finished windows, each a
    list of pieces, and keeps pieces that fill no window yet for the next call.
    """

    def __init__(self, sizes: tuple[int, ...]):
        self.sizes = sizes
        self.waiting: list[tuple] = []
        self.number = 0

    def _piece(self, length, document, start):
        self.number += 1
        return length, self.number, document, start

    def add(self, document, length: int) -> list[list[tuple]]:
        """Take a document; its whole longest windows are finished at once."""
        longest = self.sizes[-1]
        whole = length // longest
        if length % longest:
            insort(self.waiting, self._piece(length % longest, document, whole * longest))
        return [[self._piece(longest, document, i * longest)] for i in range(whole)]

    def _fill(self, size: int, pieces: list[tuple]) -> list[tuple]:
        gap = size - sum(p[0] for p in pieces)
        while gap and self.waiting:
            fits = bisect_right(self.waiting, (gap, float("inf"))) - 1
            if fits >= 0:
                piece = self.waiting.pop(fits)
            else:
                length, _, document, start = self.waiting.pop(0)
                piece = self._piece(gap, document, start)
                insort(self.waiting, self._piece(length - gap, document, start + gap))
            pieces.append(piece)
            gap -= piece[0]
        return pieces

    def pack(self, last: bool = False) -> list[list[tuple]]:
        done = []
        total = sum(p[0] for p in self.waiting)
        for size, shorter in zip(self.sizes[::-1], (*self.sizes[-2::-1], 0)):
            while total >= size and shorter < self.waiting[-1][0] <= size:
                done.append(self._fill(size, [self.waiting.pop()]))
                total -= size
        if last:
            while self.waiting:
                done.append(self._fill(self.sizes[-1], [self.waiting.pop()]))
        return done


def _pack(tokenizer: ByteTokenizer, sizes: tuple[int, ...], end_id: int, step_tokens: int):
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset",
             "step_group"]

    def pack(batches):
        encode, packer = tokenizer.encoder(), Packer(sizes)
        base = TaskContext.get().partitionId() * TASK_SEQUENCES
        sequence, filled = 0, dict.fromkeys((*sizes, 0), 0)
        kind = None

        def rows(windows):
            nonlocal sequence
            for pieces in windows:
                size = sum(p[0] for p in pieces)
                tier = size if size in filled else 0
                step = filled[tier] * max(tier, sizes[-1] if not tier else 0) // step_tokens
                filled[tier] += 1
                group = base + step * (len(sizes) + 1) + [*sizes, 0].index(tier)
                offset = 0
                for length, _, (doc_id, ids), start in pieces:
                    yield (doc_id, start, length, ids[start:start + length].tobytes(),
                           len(ids), base + sequence, offset, group)
                    offset += length
                sequence += 1

        def batch_of(found):
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind if name == "doc_id" else
                          pa.binary() if name == "ids" else pa.int64())
                 for name, values in zip(names, zip(*found))], names=names)

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            found, held = [], 0
            for doc_id, body in zip(batch["doc_id"].to_pylist(), batch["body"].to_pylist()):
                ids = np.append(encode(body), end_id).astype("<u4")
                found += rows(packer.add((doc_id, ids), len(ids)))
                held += len(ids)
                if held >= 1 << 20:
                    found += rows(packer.pack())
                    if found:
                        yield batch_of(found)
                    found, held = [], 0
            found += rows(packer.pack())
            if found:
                yield batch_of(found)
        found = list(rows(packer.pack(last=True)))
        if found:
            yield batch_of(found)
    return pack


def packed_sequences(docs: DataFrame, ranks_file: str | None = None, doc_id: str = "doc_id",
                     text: str = "text", sizes: tuple[int, ...] = (128, 256, 512, 1024),
                     end_id: int = 0, step_tokens: int = 1 << 14) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``sizes[-1]`` tokens.

    Every document's tokens, then ``end_id``, lie in exactly one piece each. Returns per
    piece ``doc_id``, ``start`` and ``length`` in the document, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``step_group`` (sequences of one length that make up ``step_tokens`` tokens). All
    sequences fill one of ``sizes`` exactly, except for the last one of each task, which is
    to be padded. Null and empty texts consist of ``end_id`` alone; repeated rows are packed
    as often as they are there. ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.col(doc_id).alias("doc_id"),
                       F.coalesce(text, F.lit("")).alias("body"))
    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.mapInArrow(
        _pack(ByteTokenizer(path), sizes, end_id, step_tokens),
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, step_group long")
