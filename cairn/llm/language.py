"""Tell the language of a text from how well it compresses after known text.

For each language a sample of labelled text becomes a raw-content zstandard dictionary. A
text is compressed in blocks with every dictionary; the language whose dictionary gives
the fewest bytes is chosen, and a narrow lead over the runner-up counts as a rejection.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 12
LEVEL = 6
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def folded(text: str) -> str:
    """Lower-case letters with one space between words: case and signs tell no language."""
    return _NOT_LETTERS.sub(" ", text).lower()


def language_samples(labelled: DataFrame, key: str, text: str = "text", lang: str = "lang",
                     texts: int = 150) -> dict[str, bytes]:
    """Sample text per language: the whole texts of at most ``texts`` labelled rows each.

    Rows are drawn by a hash of their ``key`` and text, so the draw does not depend on how they
    are stored; rows that are equal in both count as one. Rows with a null label or text, or
    without text, are left out.
    """
    usable = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("label"), F.xxhash64(key, text).alias("draw"), F.col(text).alias("body"))
    order = Window.partitionBy("label").orderBy("draw")
    chosen = (usable.select("label", "draw").withColumn("n", F.dense_rank().over(order))
              .where(F.col("n") <= texts).select("label", "draw").distinct())
    rows = (usable.join(F.broadcast(chosen), ["label", "draw"], "left_semi")
            .dropDuplicates(["label", "draw"]).orderBy("label", "draw").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["label"], []).append(folded(row["body"]))
    return {label: "\n".join(parts).encode() for label, parts in samples.items()}


def _classify(samples: dict[str, bytes], margin: float):
    labels = sorted(samples)

    def classify(batches):
        coders = []
        for label in labels:
            known = zstandard.ZstdCompressionDict(
                samples[label], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False,
                write_dict_id=False).compress)
        for batch in batches:
            chosen, scores = [], []
            for text in batch["body"].to_pylist():
                if not coders or not text or not any(map(str.isalpha, text)):
                    chosen.append(None)
                    scores.append(0.0)
                    continue
                body = folded(text).encode()
                sizes = [0] * len(coders)
                for at in range(0, len(body), BLOCK_BYTES):
                    block = body[at:at + BLOCK_BYTES]
                    for i, code in enumerate(coders):
                        sizes[i] += len(code(block))
                best, second = sorted(sizes)[:2] if len(sizes) > 1 else (sizes[0], len(body))
                chosen.append(labels[sizes.index(min(sizes))])
                scores.append(max(0.0, 1 - best / max(second, 1)))
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], pa.array(chosen, pa.string()),
                 pa.array(scores, pa.float64()),
                 pa.array([c is None or s < margin for c, s in zip(chosen, scores)],
                          pa.bool_())],
                names=["kept", "language", "lead", "rejected"])
    return classify


def identify_language(docs: DataFrame, samples: dict[str, bytes], keep: list[str],
                      text: str = "text", margin: float = 0.005) -> DataFrame:
    """The language of every text, judged on the whole text.

    Returns the columns named in ``keep``, ``language`` (null for null texts and texts
    without a letter), ``lead`` (0 to 1: the part by which the best compressed size lies
    below the second best) and ``rejected`` (no language, or a lead below ``margin``). Ties
    go to the label that sorts first and are rejected.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("body"))
    kept = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(
        _classify(samples, margin),
        f"kept {kept}, language string, lead double, rejected boolean"
    ).select("kept.*", "language", "lead", "rejected")
