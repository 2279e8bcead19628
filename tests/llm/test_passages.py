"""Repeated passages, suffix arrays and benchmark overlaps against plain versions.

All texts are made up for the tests.
"""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from cairn.llm.decontaminate import (SEEDS, SHORT_SEEDS, contaminated_documents,
                                     without_contaminated)
from cairn.llm.repeated_bytes import remove_repeated_bytes
from cairn.llm.repeated_words import remove_repeated_words
from cairn.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, kept int, runs string"


def texts(seed):
    """Random texts that share passages, with nulls, empty, long, equal and clashing rows."""
    rng = random.Random(seed)
    words = ["a", "bé", "the", "of", "xyz", "sum", "ö", "tree", "no"]
    make = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [make(rng.randint(30, 90)) for _ in range(4)]
    rows = [None, "", " \n\t ", "short", "x" * 900, "ab " * 700]
    for _ in range(30):
        parts = [make(rng.randint(0, 60)) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(shared))
        rows.append(rng.choice(["  ", "\n"]).join(" ".join(p) for p in parts))
    rows += rows[6:9]
    numbered = [(i, t, 1, "r") for i, t in enumerate(rows)]
    return numbered + [numbered[7], (None, rows[8], None, None)]


def covered(symbols, count, width):
    gone = [False] * len(symbols)
    for at in range(len(symbols) - width + 1):
        if count[tuple(symbols[at:at + width])] > 1:
            gone[at:at + width] = [True] * width
    return gone


def windows(rows, width):
    return Counter(tuple(r[i:i + width]) for r in rows for i in range(len(r) - width + 1))


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes(spark, seed):
    rows = texts(seed)
    bodies = [list((r[1] or "").encode()) for r in rows]
    count = windows(bodies, 100)
    want = Counter()
    for row, body in zip(rows, bodies):
        gone = covered(body, count, 100)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[row[0], bytes(b for b, g in zip(body, gone) if not g), sum(gone), spans] += 1
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), ["doc_id"], width=100)
    assert Counter((r[0], bytes(r[1]), r[2], r[3]) for r in got.collect()) == want


def test_repeated_bytes_of_long_copies(spark):
    rng = random.Random(8)
    long = "".join(rng.choices("abcdefgh ", k=15000))
    rows = [long, "start " + long, long[:7000] + "!" + long[7000:], long[3000:9000], long]
    got = remove_repeated_bytes(spark.createDataFrame(
        [(i % 4, t) for i, t in enumerate(rows)], "doc_id long, text string"), ["doc_id"])
    left = sorted((r[0], bytes(r[1]), r[2]) for r in got.collect())
    assert left == [(0, b"", 15000), (0, b"", 15000), (1, b"start ", 15000),
                    (2, b"!", 15000), (3, b"", 6000)]


@pytest.mark.parametrize("width", [11, 35])
def test_repeated_words(spark, width):
    rows = texts(3)
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    count = windows(words, width)
    want = Counter()
    for row, own in zip(rows, words):
        gone = covered(own, count, width)
        want[row[0], " ".join(w for w, g in zip(own, gone) if not g), len(own),
             sum(gone)] += 1
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA), ["doc_id"], width=width)
    assert Counter((r[0], " ".join(r[1].split()), r[2], r[3]) for r in got.collect()) == want


def test_passages_of_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(none, ["doc_id"]).count() == 0
    assert remove_repeated_words(none, ["doc_id"]).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = random.Random(5)
    for _ in range(400):
        text = [rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 60))] + [0]
        order = suffix_array(np.array(text))
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == want
        before, shared = common_prefixes(np.array(text), order)
        for a, b in zip(want, want[1:]):
            same = next(n for n in range(len(text)) if text[a + n] != text[b + n])
            assert (before[b], shared[b]) == (a, same)


def test_seeds_hit_two_substitutions_in_thirteen_words():
    for first in range(13):
        for second in range(13):
            assert any(not {first, second} & {at + o for o in seed}
                       for seed in SEEDS for at in range(13 - seed[-1]))


@pytest.mark.parametrize("length", range(1, 22))
def test_seeds_hit_every_allowed_substitution(length):
    masks = [{at + o for o in seed} for seed in SHORT_SEEDS.get(length, SEEDS)
             for at in range(length - seed[-1])]
    for gone in itertools.combinations(range(length), length // 5):
        assert any(mask.isdisjoint(gone) for mask in masks)


def test_overlaps_with_short_items(spark):
    sizes = [1, 2, 4, 5, 6, 7, 8, 10, 12, 15]
    items = {n: [f"item{n}x{i}" for i in range(n)] for n in sizes}
    docs, want = [], []
    for n, words in items.items():
        for gone in itertools.combinations(range(1, n - 1), n // 5):
            text = ["other" if i in gone else word for i, word in enumerate(words)]
            want.append((len(docs), n, 2, n, n - len(gone)))
            docs.append((len(docs), " ".join(["some", "text", *text, "more"])))
    got = contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()],
                              "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == want


def test_benchmark_overlaps(spark):
    item = [f"word{i}" for i in range(20)]
    altered = [w if i not in (3, 11) else "other" for i, w in enumerate(item)]
    other = [f"plain{i}" for i in range(40)]
    docs = [(1, " ".join(other[:9] + item + other[9:])), (2, " ".join(altered).upper()),
            (3, " ".join(item[:9] + other)), (4, ", ".join(other + item[2:15])), (5, None),
            (6, ""), (7, " ".join(other)), (1, " ".join(item)), (None, " ".join(item))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, ""), (13, "plain1")],
                                  "item_id long, text string")
    got = Counter(tuple(r) for r in contaminated_documents(docs, items).collect())
    # 13 equal words among the last 15: the longest stretch that is similar enough
    assert got == Counter([(1, 10, 9, 20, 20), (2, 10, 0, 20, 18), (4, 10, 38, 15, 13),
                           (1, 10, 0, 20, 20), (None, 10, 0, 20, 20),
                           (1, 13, 1, 1, 1), (3, 13, 10, 1, 1), (4, 13, 1, 1, 1),
                           (7, 13, 1, 1, 1)])
    assert [r[0] for r in without_contaminated(docs, items).collect()] == [5, 6]
    longer = items.where("item_id < 13")
    assert sorted(r[0] for r in without_contaminated(docs, longer).collect()) == [3, 5, 6, 7]
    assert contaminated_documents(docs, items.limit(0)).count() == 0
    assert contaminated_documents(docs.limit(0), items).count() == 0
