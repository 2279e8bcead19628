"""Filter audits, token alignment and near-duplicate vectors against plain versions.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cairn.llm import queries, token_alignment
from cairn.llm.vector_forest import near_duplicate_vectors


def documents():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "Über", "naïve", "12,5", "don't", "日本語", "A", "#tag", "x"])
    texts = [None, "", " ", "\n\n  \t", "▁ mark", "<|endoftext|> <s>", "a" * 3000, "BIG " * 300,
             "one " * 5000, "x \n y  z ", " lead", "ﬁ Ⅳ\u0085q\x1f r", "🙂 ok", "a  b"]
    texts += [" ".join(f"w{rng.randrange(1000)}" for _ in range(250)) for _ in range(3)]
    texts += ["".join(word() + rng.choice([" ", "  ", "\n", " \n ", ""]) for _ in range(
        rng.randrange(1, 400))) for _ in range(25)]
    texts += rng.choices(texts, k=15)
    sources = ["web", "web", "web", "", None, "books"]
    rows = [(i, t, rng.choice(sources)) for i, t in enumerate(texts)]
    return rows + [rows[20], rows[20], (None, texts[20], "web"), (None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = documents()
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(
        3).write.parquet(
        f"{path}/documents.parquet")
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 50, 2)] + [(0, 1, 1), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path, rows, labels


def test_filter_audit(spark, folder):
    path, rows, labels = folder
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    parts = defaultdict(list)
    for doc, text, source in rows:
        body = (text or "").encode()
        words = body.split()
        copies = [d for d, t, _ in rows if (t or "") == (text or "") and d is not None]
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum(65 <= b <= 90 for b in body) > 2 * len(text or ""),
                 "D": any(c in (text or "") for c in "#$%&*|"),
                 "E": doc is not None and min(copies) < doc}
        parts[source or ""].append((doc, {f for f in fails if fails[f]}))
    want = []
    for part, docs in parts.items():
        found, totals = [], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                totals[name] += len(gone)
                found.append((name, (part, "".join(order), step, len(left), len(gone),
                                     sum(name in f for _, f in docs) - len(gone),
                                     sum(f == {name} for _, f in docs),
                                     sum(d in good for d, _ in gone),
                                     sum(d in toxic for d, _ in gone))))
        want += [(*row, totals[name]) for name, row in found]
    result = queries.filter_audit(spark, path)
    assert result.columns == ["part", "filter_order", "step", "kept", "removed", "redundant",
                              "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert Counter(map(tuple, result.collect())) == Counter(want)


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def plain_alignment(first, second, decode, text):
    a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = second.encode(text) if text else []
    tokens = [[decode[c] for c in first.id_to_token(i)] for i in a]
    pieces = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else
              second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(pieces) != f" {text or ''}".encode():
        return [], [], [], ""
    a_spans, b_spans = spans(tokens), spans(pieces)
    links = [(a[i], b[j]) for i, (s, e) in enumerate(a_spans)
             for j in range(len(b)) if max(s, b_spans[j][0]) < min(e, b_spans[j][1])]
    cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
    group = lambda ids, at, low, high: ",".join(
        str(i) for i, (s, _) in zip(ids, at) if low <= s < high)
    return a, b, links, ";".join(f"{group(a, a_spans, low, high)}|{group(b, b_spans, low, high)}"
                                 for low, high in zip([0, *cuts[:-1]], cuts))


@pytest.mark.parametrize("frequent", [None, 5])
def test_token_alignment(spark, folder, frequent, monkeypatch):
    path, rows, _ = folder
    tokenizers = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    codes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    decode = {chr(b): b for b in codes}
    for b in range(256):
        if b not in codes:
            decode[chr(256 + len(decode) - len(codes))] = b
    plain = [(doc, *plain_alignment(first, second, decode, text)) for doc, text, _ in rows]
    assert sum(not a for _, a, *_ in plain) > 3 and sum(map(bool, (p[1] for p in plain))) > 40
    counts = Counter(link for p in plain for link in p[3])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = Counter((doc, len(a), len(b), groups.count(";") + bool(groups), len(links),
                    sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                   for doc, a, b, links, groups in plain)
    if frequent:
        whole = queries.with_link_counts
        monkeypatch.setattr(queries, "with_link_counts", lambda rows: whole(rows, frequent))
    assert Counter(map(tuple, queries.token_alignment(spark, path).collect())) == want


def test_long_link_lists_reach_python_in_pieces(spark, monkeypatch):
    look_up = token_alignment._look_up

    def strict(*frequent):
        run = look_up(*frequent)

        def checked(batches):
            for batch in batches:
                assert max(map(len, batch["links"].to_pylist())) <= 128
                yield from run([batch])
        return checked

    monkeypatch.setattr(token_alignment, "_look_up", strict)
    sizes = [0, 1, 127, 128, 129, 256, 1000]
    rows = spark.createDataFrame([(n, list(range(n))) for n in sizes], "n long, links array<long>")
    found = token_alignment.with_link_counts(rows, frequent=300).collect()
    assert {(r.n, r.n_best, r.count_sum) for r in found} == {
        (n, n, sum(sum(i < m for m in sizes) for i in range(n))) for n in sizes}


def vector_rows():
    rng = np.random.default_rng(5)
    rows = [[float(x) for x in v] for v in rng.normal(size=(300, 24))]
    for size, noise in ((150, 0.03), (20, 0.15), (2, 0.1)):  # groups of near copies
        middle = rng.normal(size=24)
        rows += [[float(x) for x in middle + noise * rng.normal(size=24)] for _ in range(size)]
    rows += [rows[0]] * 30 + [[2 * x for x in rows[1]]]
    rows += [None, [], [0.0] * 24, [-0.0] * 24, [1.0, None], [math.nan] * 24, [math.inf, 1.0],
             [1.0, 1.0], [1.0, 1.01], [3.0]]
    order = np.random.default_rng(1).permutation(len(rows)).tolist()
    return [(i * 2, rows[j]) for i, j in enumerate(order)]


def plain_links(rows):
    usable = {i: np.array(v) for i, v in rows if v and all(
        x is not None and math.isfinite(x) for x in v) and any(v)}
    near = {i: {j for j, w in usable.items() if j != i and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.95}
            for i, v in usable.items()}
    root = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            least = min([root[i], *(root[j] for j in others)])
            changed |= least < root[i]
            root[i] = least
    return [(i, len(near.get(i, ())), root[i], root[i] == i) for i, _ in rows]


@pytest.mark.parametrize("leaf, block", [(2000, 2048), (40, 32)])
def test_near_duplicate_vectors(spark, leaf, block, monkeypatch):
    monkeypatch.setattr("cairn.llm.vector_forest.BLOCK", block)
    rows = vector_rows()
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(data, leaf=leaf, trees=12).collect()
    assert Counter(map(tuple, found)) == Counter(plain_links(rows))


def test_vectors_without_links(spark):
    rows = [(None, [1.0, 2.0]), (None, None), (4, [1.0, 2.0]), (4, [1.0, 2.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = Counter(map(tuple, near_duplicate_vectors(data).collect()))
    assert found == Counter({(None, 2, 4, False): 1, (None, 0, None, False): 1,
                             (4, 2, 4, True): 2})
    assert near_duplicate_vectors(data.limit(0)).count() == 0


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame(
        [], "doc_id long, text string, source string, kept long, part int").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    assert queries.filter_audit(spark, str(tmp_path)).count() == 0
    assert queries.token_alignment(spark, str(tmp_path)).count() == 0
