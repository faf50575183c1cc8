"""Page text, packing, mixing and fingerprints."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemkin.llm import fingerprints
from itemkin.llm.mixing import mix_sources, mixed_documents, source_targets
from itemkin.llm.packing import pack, pack_documents
from itemkin.llm.page_text import block_tree, main_text

PAGES = {
    None: "", "": "", "just words": "just words",
    "<article><h1>Head &amp;amp; line</h1><p><b>Bold<br>text <p>A&nbsp;&#233;\n\n b<i>c</i></article>": "Head &amp; line Bold text A é bc",
    "<header>Site</header><article><header><h1>Title</h1></header><p>Hi.</p><section class='comments'><p>A long reader "
    "comment with many plain words and no links at all.</p></section></article><footer>F</footer>": "Title Hi.",
    "<main><p>Go.</p><script>var t='</p>';</script><style>p{}</style><form>Name <input></form><p>On.</p></main>": "Go. On.",
    "<article><p>One</p><div id='ad-3'>Buy this thing now for very little money</div><p>Two": "One Two",
    "<body class='has-sidebar'><div class='sidebar'>Side text of many words that nobody reads</div>"
    "<article class='notice'><p>Kept.</p></article></body>": "Kept.",
    "<form id='aspnetForm'><div class='nav'><a href='/'>Home</a></div><div><h1>Title here</h1><p>The whole page lies in a form.</p>"
    "<p>It goes on.</p></div><div class='footer'>Terms of use and more</div></form>": "Title here The whole page lies in a form. It goes on.",
    "<form><main><p>Alone.</p></main></form>": "Alone.",
    "<div class='content-with-sidebar'><article><p>Short text.</p></article><div class='sidebar'>Side text of many words that "
    "nobody reads</div></div><div class='comments-area'><p>A long comment of a reader.</p><p>And one more.</p></div>": "Short text.",
    "<main><h1>News</h1><div class='layout-sidebar-right'><p>The first paragraph of it.</p><p>The second one.</p></div></main>":
        "News The first paragraph of it. The second one.",
    "<article><p>Long text that goes on <a class='share'>Share</a></p><p>See the <span class='notice'>old</span></p>"
    "<p><span class='ad'>Buy this thing now</span></p></article>": "Long text that goes on Share See the old",
    "<nav><ul><li><a href='/'>Home</a></li></ul></nav><article><p>" + "word " * 50_000 + "</p></article>": ("word " * 50_000).strip(),
}


#: Broken markup, readers' comments as articles, and pages that name none of their parts.
PAGES |= {
    "<article><p>Before <![foo[x]]> after</p><![if !IE]><p>Next.</p><![endif]></article>": "Before after Next.",
    "<article><p>Before.</p><!-- note <p>Hidden.</p></article>": "Before.",
    "<article><p>A<!-->b</p><!-- x --!><p>C.</p><p>D.</p><p class='": "Ab C. D.",
    "<article><p>Big &#" + "9" * 5000 + "; number.</p><!nonsense><?php x ?><p></3>End.</p></article>": "Big \ufffd number. End.",
    "<article><p>The text.</p></article><article class='comment' id='comment-12'><p>A reader says so.</p></article>": "The text.",
    "<article class='post comments-open'><p>The text stays.</p></article>": "The text stays.",
    "<div><a href='/'>Home</a></div><div>Sections</div><div><a href='/a'>World news</a></div><div><h1>A plain page</h1><p>Its "
    "paragraphs have no names at all, only words.</p><p>Short one.</p><p>The last paragraph is a little longer again.</p></div>"
    "<div><a href='/b'>More</a></div><div>Follow us</div><div><a href='/c'>Letter</a></div>":
        "A plain page Its paragraphs have no names at all, only words. Short one. The last paragraph is a little longer again.",
    "<div><p>See <a href='/a'>the plan</a> first, it is short.</p><p>A long paragraph may stand between two others that have "
    "links in them, and it stays.</p><p>Ask <a href='/b'>the office</a> for more of them.</p></div>":
        "See the plan first, it is short. A long paragraph may stand between two others that have links in them, and it stays. "
        "Ask the office for more of them.",
}


def test_word_counts_and_neighbours_decide(spark):
    tree = block_tree(spark)
    assert "feature 0 " in tree and any(f"feature {i} " in tree for i in (2, 3, 4, 5))


def test_main_text_of_made_up_pages(spark):
    pages = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(PAGES)], "page_id int, html string, text string")
    got = pages.select("page_id", main_text(spark, "html").alias("t")).orderBy("page_id").collect()
    assert [r.t for r in got] == list(PAGES.values())


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_sequences_hold_every_token_once(odd_documents, no_documents, tokenizer_path):
    capacity = 512
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = pack_documents(odd_documents, tokenizer_path, capacity).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4")
        assert len(ids) == r.length == min(capacity, r.length) and r.start == r.piece * capacity
        whole[r.doc_id].append((r.piece, ids.tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = defaultdict(list)
    for r in odd_documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        expected[r.doc_id] += [(i // capacity, ids[i:i + capacity]) for i in range(0, len(ids), capacity)]
    assert {k: sorted(v) for k, v in whole.items()} == {k: sorted(v) for k, v in expected.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= capacity
    assert pack_documents(no_documents, tokenizer_path).count() == 0


def test_packing_is_tight():
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 5000).clip(1, 4096).astype(np.int64)
    bins = list(pack(lengths, 4096))
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert max(lengths[b].sum() for b in bins) <= 4096
    assert len(bins) <= np.ceil(lengths.sum() / 4096) * 1.01 + 1
    # Greedy takes 6 and 3; two pieces of 2 fill the gap that 3 leaves.
    assert sorted(pack(np.array([6, 3, 2, 2]), 10), key=len) == [[1], [0, 2, 3]]


def plain_targets(sizes, weights, most=3):
    """Shares by weight, with those above the limit fixed there and the excess shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 5, None: 3}, {"a": 100, "b": 100, "c": 100, "d": 0, "e": 7}, {"é": 1, "z": 1, "Z": 50}, {"a": 0}, {None: 9}])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes, (5, 2, 1)))


def test_each_source_comes_near_its_target(odd_documents, no_documents):
    mixed = mix_sources(odd_documents)
    assert mixed.columns == [*odd_documents.columns, "__mix"]
    rows = mixed.collect()
    assert len(rows) == odd_documents.count()
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        m = r["__mix"]
        assert m.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= m.copies <= 3
        taken[r.source, m.target] += m.size * m.copies
        largest[r.source] = max(largest[r.source], m.size)
    for (source, target), words in taken.items():
        assert abs(words - target) <= largest[source]
    again = mix_sources(odd_documents.repartition(5)).collect()
    key = lambda r: (r.doc_id or -1, r.text or "", r["__mix"].copies)
    assert sorted(map(key, rows)) == sorted(map(key, again))
    assert mixed_documents(odd_documents).count() == sum(r["__mix"].copies for r in rows)
    assert mixed_documents(no_documents).count() == 0


def test_importance_decides_within_a_source(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.when(
        F.col("id") % 4 == 0, "a").otherwise("b").alias("source"), (F.col("id") % 3 + 1).alias("worth"))
    rows = mix_sources(docs, weights=(1.0, 3.0), importance="worth").collect()
    copies = defaultdict(list)
    for r in rows:
        copies[r.worth].append(r["__mix"].copies)
    means = [np.mean(copies[w]) for w in (1, 2, 3)]
    assert means == pytest.approx([0.5, 1.0, 1.5], abs=0.1)


def test_next_document_and_equal_fingerprints(odd_documents, no_documents):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"]).checkpoint()
    rows = sorted(fingerprints.with_next(docs, per_range=7).collect(), key=lambda r: -r.doc_id)
    assert [r.next.doc_id for r in rows] == [r.doc_id for r in rows[1:]] + [rows[0].doc_id]
    assert fingerprints.with_next(odd_documents, per_range=7).count() == odd_documents.count()
    assert fingerprints.with_next(no_documents).count() == 0
    prints = odd_documents.select(F.coalesce("text", F.lit("")).alias("t"), fingerprints.fingerprint(F.col("text")).alias("f"))
    by_text = defaultdict(set)
    for r in prints.collect():
        by_text[hashlib.sha256(r.t.encode()).hexdigest()].add(r.f)
    assert all(len(f) == 1 for f in by_text.values())
    assert len({f for fs in by_text.values() for f in fs}) == len(by_text)


def test_next_document_of_far_apart_ids(spark):
    ids = [-(1 << 63), *range(1, 400), 10**12, (1 << 63) - 1]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id bigint, text string")
    rows = fingerprints.with_next(docs, per_range=20)
    assert {r.doc_id: r.next.doc_id for r in rows.collect()} == dict(zip(ids, [ids[-1], *ids]))


def test_edits_are_located(spark):
    a = "First line. More of it.\nSecond line.\n\nNew section.\nIts end."
    b = a.replace("Its end", "Another end")
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b")).select(
        fingerprints.changed_paragraphs(F.col("a"), F.col("b")).alias("changed"), fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
        fingerprints.likeness(F.col("a"), F.col("a")).alias("same"), fingerprints.changed_paragraphs(F.col("a"), F.col("a")).alias("none")).first()
    assert [tuple(c) for c in row.changed] == [(1, 2)]
    assert row.same == 1.0 and 0.5 < row.near < 1 and row.none == []


@pytest.mark.parametrize("mark, space", [("", " "), (".", " "), ("。", "")])
def test_half_edited_texts_stay_alike(spark, mark, space):
    """Texts without full stops, and with those of other scripts, keep what they share."""
    rng = random.Random(5)
    text = lambda: space.join(f"{rng.randrange(10**12)}{mark}" for _ in range(rng.randrange(50, 200)))
    rows = [(t := text(), t[:len(t) // 2] + text()[:len(t) // 2], text()) for _ in range(200)]
    mine = [fingerprints.fingerprint(F.col(c)).alias(c) for c in "abc"]
    near = spark.createDataFrame(rows, "a string, b string, c string").select(*mine).select(
        fingerprints.likeness(F.col("a"), F.col("b")).alias("edited"), fingerprints.likeness(F.col("a"), F.col("c")).alias("other"))
    assert all(r.edited > 0 and r.other == 0 for r in near.collect())
    assert 0.35 < near.agg(F.avg("edited")).first()[0] < 0.6
