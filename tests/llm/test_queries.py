"""The training-data queries and pipeline stages on made-up tables with awkward rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cairn.llm import queries

LANGUAGES = {"aa": "bcdfgh", "bb": "klmnpq"}
KIND = ("doc_id long, text string, lang string, source string, n_chars int, copy int, "
        "language string, rejected string, n_words string, n_removed int, kept_text string, "
        "document string, body string, kept string, label string, draw int")


def rows():
    rng = random.Random(8)
    word = lambda lang: "".join(rng.choice(LANGUAGES[lang]) + rng.choice("aeiou")
                                for _ in range(rng.randint(1, 4)))
    found = []
    for i in range(160):
        lang = "ab"[i % 2] * 2
        found.append([" ".join(word(lang) for _ in range(rng.randint(5, 120))), lang])
    found += [[None, "aa"], ["", "bb"], ["123 --", None], ["ba " * 30_000, None],
              [found[3][0], None], ["<|endoftext|> ba be", "aa"]]
    passage = " ".join(word("aa") for _ in range(60))
    found += [[f"{word('aa')} {passage} {word('aa')}", "aa"] for _ in range(3)]
    return [(i, text, lang, "s", len(text or ""), i, "x", "y", "z", i, "k", "d", "b", "e", "l", i)
            for i, (text, lang) in enumerate(found)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows(), KIND)
    docs.repartition(4, "doc_id").write.parquet(f"{path}/documents.parquet")
    leak = rows()[10][1].split()[:4]
    spark.createDataFrame([(1, " ".join(rows()[12][1].split()[:20])), (2, "ba " * 500),
                           (3, None), (4, " ".join(["zz", *leak]))],
                          "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(120)]
    vectors += [(150, [-0.001] * 6), (200, [float("nan")] * 6), (250, [1.5, -0.5]),
                (251, [0.25, 0.25]), (252, None), (253, [1.0, None])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(
        f"{path}/embeddings.parquet")
    return path, vectors


def test_nearest_vectors(spark, folder):
    path, vectors = folder
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors
             if v and all(x is not None and x == x for x in v)}
    want = []
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i)
                        for i, v in whole.items() if i != query and len(v) == len(whole[query]))
        want += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, queries.nearest_vectors(spark, path).collect())) == sorted(want)


def test_training_sequences(spark, folder):
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r[0]: first.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows()}
    covered, sequences = defaultdict(int), defaultdict(list)
    for r in queries.training_sequences(spark, folder[0]).collect():
        own = np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert zlib.crc32(own.tobytes()) == r["ids_crc32"]
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        covered[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert covered == {doc: len(own) for doc, own in ids.items()}
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)]).tolist()
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_document_shards(spark, folder):
    found = queries.document_shards(spark, folder[0]).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows()}
    shards, homes = defaultdict(list), defaultdict(set)
    for r in found:
        assert r["size"] == len(texts[r["doc_id"]]) + 16 and r["law"] == "bytes"
        assert r["text_crc32"] == zlib.crc32(texts[r["doc_id"]])
        shards[r["shard"]].append((r["slot"], r["size"]))
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert len(found) == len(texts) and all(len(s) == 1 for s in homes.values())
    assert all(sorted(slot for slot, _ in own) == list(range(len(own))) for own in shards.values())
    # one text is larger than an even shard; it has a shard of its own, the others are even
    loads = sorted(sum(size for _, size in own) for own in shards.values())
    assert len(loads) == 40 and loads[-1] == 90_016 and len(shards) == 40
    assert loads[-2] - loads[0] <= max(len(t) + 16 for t in texts.values() if len(t) < 90_000)


def test_document_languages(spark, folder, monkeypatch):
    learned = []
    samples = queries.language_samples
    monkeypatch.setattr(queries, "language_samples",
                        lambda docs, key: learned.append(docs) or samples(docs, key))
    found = {r["doc_id"]: r for r in queries.document_languages(spark, folder[0]).collect()}
    held = {r[0] for r in rows() if zlib.crc32(str(r[0]).encode()) % 4 == 2}
    assert {i for i, r in found.items() if r["held_out"]} == held
    assert not held & {r[0] for r in learned[0].select("doc_id").collect()}
    right = [found[r[0]]["lang_pred"] == r[2] for r in rows()[:160] if r[0] in held]
    assert sum(right) > 0.95 * len(right)
    assert all(found[i]["lang_pred"] == "und" for i in (160, 161, 162))
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_removal_and_fingerprint_digests(spark, folder):
    path = folder[0]
    words = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows()}
    for r in queries.repeated_word_removal(spark, path).collect():
        own = words[r["doc_id"]]
        assert r["n_words"] == len(own)
        if not r["n_removed"]:
            assert r["kept_sha256"] == hashlib.sha256(" ".join(own).encode()).hexdigest()
    texts = {r[0]: (r[1] or "").encode() for r in rows()}
    removed = 0
    for r in queries.repeated_byte_removal(spark, path).collect():
        removed += r["n_removed"]
        assert r["n_bytes"] == len(texts[r["doc_id"]])
        if not r["n_removed"]:
            assert r["kept_sha256"] == hashlib.sha256(texts[r["doc_id"]]).hexdigest()
    assert removed > 90_000 - 1
    prints = {r["doc_id"]: r["fingerprint"] for r in
              queries.near_duplicate_documents(spark, path).collect()}
    short = xxhash.xxh64_hexdigest(b"123 --", seed=42)
    assert prints[162] == short and prints[160] == prints[161] == "0" * 16


def test_stages_with_clashing_columns_and_many_copies(spark, folder):
    path = folder[0]
    docs = spark.read.parquet(f"{path}/documents.parquet")
    copies = spark.range(10_000).join(docs.where("doc_id = 20")).drop("id")
    docs = docs.union(copies)
    known = {r[0]: r for r in rows()}
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), name)
        assert docs.schema.simpleString() == spark.createDataFrame([], KIND).schema.simpleString()
        found = docs.where("doc_id <> 20").collect()
        left[name] = {r["doc_id"] for r in found}
        for r in found:  # all columns but the text and its length are as they came
            assert tuple(r)[5:] == known[r["doc_id"]][5:] and r["n_chars"] == len(r["text"] or "")
    assert not left["language"] & {160, 161, 162} and len(left["language"]) > 150
    assert len({3, 164} & left["near_duplicates"]) == 1
    assert 12 in left["repeated_passages"] and 12 not in left["benchmark_leaks"]
    assert 163 not in left["benchmark_leaks"] and len(left["benchmark_leaks"]) > 140


def test_copies_of_one_row_are_repeats(spark):
    """Ten thousand equal rows lose the whole text, as two would."""
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.range(10_000).select(F.lit(1).alias("doc_id"), F.lit(text).alias("text"))
    found = queries.remove_repeated_words(docs, ["doc_id"]).groupBy("kept_text", "n_removed").count()
    assert list(map(tuple, found.collect())) == [("", 80, 10_000)]
