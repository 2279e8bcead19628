"""Grouping, packing, sharding, language, pages, vectors and pairs against plain versions.

All texts, pages and conversations are made up for the tests.
"""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cairn.llm.html_text import main_text, page_texts
from cairn.llm.language import identify_language, language_samples
from cairn.llm.nearest import best_inner_products
from cairn.llm.packing import ByteTokenizer, packed_sequences
from cairn.llm.preferences import preference_segments
from cairn.llm.sharding import balanced_shards
from cairn.llm.simhash import near_duplicate_groups

DOCS = "doc_id long, text string, body string, print int, shard string"


def documents(seed=0):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    base = [[word() for _ in range(rng.randint(1, 200))] for _ in range(12)]
    rows = [None, None, "", " \n", "One", "..."]
    for _ in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = word()
        rows.append(" ".join(words))
    rows.append(" ".join(word() for _ in range(6000)))
    numbered = [(i + 5, t, "x", 1, None) for i, t in enumerate(rows)]
    return numbered + [numbered[9], numbered[9]]


def plain_fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64)
               if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


@pytest.mark.parametrize("bits", [0, 4])
def test_near_duplicate_groups(spark, bits):
    rows = documents()
    prints = [plain_fingerprint(r[1]) for r in rows]
    root = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and root[j] > root[i]:
                    root[j], changed = root[i], True
    least = defaultdict(lambda: 1 << 60)
    for row, group in zip(rows, root):
        least[group] = min(least[group], row[0])
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS), bits=bits).collect()
    assert Counter((r[0], r[1] % (1 << 64), r[2]) for r in got) == Counter(
        (r[0], p, least[g]) for r, p, g in zip(rows, prints, root))
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_packing_round_trip(spark):
    encode = ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"],
                                        "byte_bpe_50k.tiktoken")).encoder()
    rows = [r for r in documents(2)][:-2]
    pieces = packed_sequences(spark.createDataFrame(rows, DOCS).coalesce(2)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for row in rows:
        own = sorted(by_doc[row[0]], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == [*encode(row[1] or "").tolist(), 0]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    odd = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in own]).tolist()
        assert [p["offset"] for p in own] == [0, *ends[:-1]] and ends[-1] <= 1024
        odd += ends[-1] not in (128, 256, 512, 1024)
    assert odd <= 2
    assert packed_sequences(spark.createDataFrame([], DOCS)).count() == 0


def test_balanced_shards(spark):
    rows = documents(3)
    got = balanced_shards(spark.createDataFrame(rows, DOCS), shards=5).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode()))
        for r in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    assert all(len({r["shard"] for r in got if r["text_crc32"] == c}) == 1
               for c in {r["text_crc32"] for r in got})
    assert balanced_shards(spark.createDataFrame([], DOCS)).count() == 0


def test_language_on_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    learned, other = docs.where("doc_id % 4 > 0"), docs.where("doc_id % 4 = 0")
    result = identify_language(other, language_samples(learned, "doc_id"), ["doc_id", "lang"])
    right, rejected = result.agg(F.avg((F.col("lang") == F.col("language")).cast("int")),
                                 F.avg(F.col("rejected").cast("int"))).first()
    assert right > 0.95 and rejected < 0.03


def test_language_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 .."), (4, "ein Baum")],
                                 "doc_id long, text string")
    known = {"de": b"ein baum steht im wald", "en": b"a tree stands in the wood"}
    got = {r["doc_id"]: r for r in identify_language(rows, known, ["doc_id"]).collect()}
    assert [got[i]["language"] for i in (1, 2, 3)] == [None] * 3
    assert all(got[i]["rejected"] for i in (1, 2, 3)) and got[4]["language"] == "de"
    assert all(r["rejected"] for r in identify_language(rows, {}, ["doc_id"]).collect())
    labelled = rows.withColumn("lang", F.lit(None).cast("string"))
    assert language_samples(labelled, "doc_id") == {}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div>
%s<div id="comments"><p>Great post by a reader who has quite a lot to say here.</p></div>
<form><input name=q><button>Go</button></form><footer>&copy; T</footer></body></html>"""


def test_page_text(spark):
    article = ("<h1>A &amp; B</h1><p>First <b>par</b>a<br>graph.<!-- x --><p>Be.</p>"
               "<script>var t='</p>';</script><p>5 &lt; 6&nbsp;now</p>")
    want = "A & B First para graph. Be. 5 < 6 now"
    assert main_text(PAGE % f"<article>{article}</article>") == want
    long = "<p>" + "Plain words of an article without its own element. " * 4 + "</p>"
    assert main_text(PAGE % f"<div>{long}</div>") == " ".join(long[3:-4].split())
    rows = [(1, None), (2, ""), (2, ""), (3, PAGE % f"<article>{article}</article>"), (4, "<")]
    got = page_texts(spark.createDataFrame(rows, "page_id long, html string"), ["page_id"])
    assert Counter(tuple(r) for r in got.collect()) == Counter(
        [(1, ""), (2, ""), (2, ""), (3, want), (4, main_text("<"))])


POST = "Plain words of a post that goes on for a while. " * 3
COMMENT = "<article class=comment><p>A reader has a lot to say, and says it here.</p></article>"


@pytest.mark.parametrize("page", [
    "<!-- <article> --><div><p>%s</p></div>",
    "<script>var t = '<main>';</script><div><p>%s</p></div>",
    "<div><p>%s</p></div><div class=comments>" + COMMENT * 9 + "</div>"])
def test_page_text_outside_article_elements(page):
    assert main_text(page % POST) == POST.strip()


def test_page_text_beside_teaser_articles():
    assert POST.strip() in main_text(f"<div><p>{POST}</p></div><article>Next post</article>")


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><p>%s</p><div class=sidebar>More</div></div>", "%s"),
    ("<form id=page><p>%s</p><input name=q></form>", "%s"),
    ("<div class='post comments-open'><p>%s</p><div id=comments>" + COMMENT * 9 + "</div></div>",
     "%s"),
    ("<article><p class=notice>Notice<p>%s</article>", "%s"),
    ("<article><ul><li class=ad>Buy<li>One<li>Two</ul><p>%s</article>", "One Two %s")])
def test_page_text_in_and_after_marked_elements(page, text):
    assert main_text(page % POST) == text % POST.strip()


@pytest.mark.parametrize("page, text", [
    ("<article><p>%s</p><p><a href=x>Read the report</a></p></article>", "%s Read the report"),
    ("<div><p>%s</p><p><a href=x>Read the report</a></p></div>", "%s Read the report"),
    ("<article><p>%s</p><ul>" + "<li><a href=x>Item</a></li>" * 6 + "</ul></article>",
     "%s" + " Item" * 6),
    ("<div><p><a href=x>Link</p><p>%s</p></div>", "Link %s"),
    ("<ul>" + "<li><a href=x>Item</a></li>" * 6 + "</ul><p>%s</p>", "%s")])
def test_page_text_with_links(page, text):
    assert main_text(page % POST) == text % POST.strip()


@pytest.mark.parametrize("page, text", [
    ("<div><p>%s</p><div class=ad>Buy</div><p>The end.</p></div>", "%s The end."),
    ("<p>%s</p>" + "<p><a href=x>Item</a></p>" * 3 + "<p>Short.</p>"
     + "<p><a href=x>Item</a></p>" * 3 + "<p>%s</p>", "%s" + " Item" * 3 + " Short."
     + " Item" * 3 + " %s"),
    ("<div><h1>Note</h1><p>Closed today.</p></div>", "Note Closed today.")])
def test_page_text_between_surge_and_dive(page, text):
    assert main_text(page.replace("%s", POST)) == text.replace("%s", POST.strip())


def test_page_text_needs_no_article_element():
    article = f"<h1>Title</h1><p>Short.</p><p>{POST}</p><p><a href=x>More</a></p>"
    texts = {main_text(PAGE % f"<{name}>{article}</{name}>") for name in ("article", "section")}
    assert texts == {f"Title Short. {POST.strip()} More"}


def test_best_inner_products(spark):
    rng = random.Random(1)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(4)]) for i in range(400)]
    rows += [(400 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(50)]
    odd = [(900, None), (910, []), (920, [1.0, None, 1.0, 1.0]), (930, [1.0, float("nan")] * 2),
           (940, [1.0, 2.0]), (None, [9.0] * 4)]
    want = []
    for query, a in rows:
        if query % 10 == 0:
            scores = sorted((-int(np.dot(a, b)), i) for i, b in rows if i != query)[:3]
            want += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    vectors = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, vector array<double>")
    got = best_inner_products(vectors, F.col("vec_id") % 10 == 0, k=3, pivots=8)
    assert [r["rank"] for r in got.where("query_id = 0").orderBy("rank").collect()] == [1, 2, 3]
    plain = best_inner_products(vectors.dropDuplicates(["vec_id"]), F.col("vec_id") % 10 == 0,
                                k=3, pivots=8)
    assert sorted(map(tuple, plain.collect())) == want
    assert best_inner_products(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("own", [[[90.0, 0.0]] * 6, [[90.0 + i, 0.0] for i in range(6)]])
def test_best_inner_products_of_repeated_ids(spark, own):
    rows = [(0, v) for v in own] + [(i, [float(i), 1.0]) for i in range(1, 9)]
    got = best_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"),
                              F.col("vec_id") == 0, k=5)
    assert {r["vec_id"] for r in got.collect()} <= set(range(4, 9)) and got.count() == 5


def test_preference_segments(spark):
    kind = "pair_id long, turn long, role string, text string, side int"
    chosen = [(1, 0, "user", "a", 0), (1, 1, "assistant", "b", 0), (1, 2, "user", "c", 0),
              (2, None, None, "n", 0), (2, 1, "user", "q", 0), (2, 1, "user", "q", 0),
              (3, 0, "user", "only", 0), (None, 0, "user", "lost", 0)]
    rejected = [(1, 0, "user", "a", 0), (1, 1, "assistant", None, 0), (1, 2, "user", "c", 0),
                (2, None, None, "n", 0), (2, 1, "user", "q", 0)]
    frames = [spark.createDataFrame(x, kind) for x in (chosen, rejected)]
    got = Counter((r["pair_id"], r["part"], r["rendered"], r["trained"])
                  for r in preference_segments(*frames).collect())
    user = "<|user|>\n%s\n"
    assert got == Counter([
        (1, "prompt", user % "a", False), (1, "chosen", "<|assistant|>\nb\n", True),
        (1, "chosen", user % "c", False), (1, "rejected", "<|assistant|>\n\n", True),
        (1, "rejected", user % "c", False), (2, "prompt", "<||>\nn\n", False),
        (2, "prompt", user % "q", False), (2, "chosen", user % "q", False),
        (3, "chosen", user % "only", False)])
    assert preference_segments(*(f.limit(0) for f in frames)).count() == 0


def test_pipeline_keeps_clean_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, medium), "test")
        assert kept.columns == docs.columns
    assert 0.8 < kept.count() / docs.count() < 1
    assert corpus_pipeline.run(spark, medium).select("doc_id").distinct().count() == kept.count()
