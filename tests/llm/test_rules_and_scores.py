"""Quality rules, the compression classifier and URL rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from itemkin.llm import url_rules
from itemkin.llm.compression_quality import fit_quality_model, quality_score
from itemkin.llm.quality_rules import apply_quality_rules, at_most, repeated_words, safe_cutoffs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_and_base_rules_match_plain_python(odd_documents):
    labels = odd_documents.sparkSession.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id bigint, quality int")
    got = apply_quality_rules(odd_documents, labels).collect()
    expected = []
    for row in odd_documents.collect():
        counts = plain_counts(row.text)
        expected.append((row.doc_id, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0]))
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((tuple(r)[:7] for r in got), key=key) == sorted(expected, key=key)
    assert all(r.kept != r.base_failed for r in got)  # too few labels to certify a cutoff


def test_windows_that_overlap_themselves():
    assert repeated_words([b"a"] * 6) == 6
    assert repeated_words([b"a"] * 5) == 0
    assert repeated_words([]) == 0


def test_binomial_tail_matches_the_sum():
    for k, n, p in [(0, 10, 0.1), (3, 200, 0.05), (9, 1000, 0.02), (5, 5, 0.5)]:
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert at_most(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_bad_text_and_few_good_documents(spark):
    """Good documents have a few symbols; one stratum has too few labels to certify anything."""
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        bad = i % 5 == 0
        text = " ".join(f"w{rng.randrange(9999)}" + ("***" if bad else "*" if rng.random() < 0.02 else "") for _ in range(20))
        rows.append((i, text, "en" if i % 40 else "rare", int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    kept = apply_quality_rules(docs, docs.select("doc_id", "quality")).join(docs, "doc_id")
    shares = {(r.lang, r.quality): r.share for r in kept.groupBy("lang", "quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[("en", 1)] >= 0.98 and shares[("en", 0)] == 0
    assert shares[("rare", 0)] == 1


def test_a_cutoff_that_rejects_good_documents_is_not_chosen(spark):
    good = spark.range(3000).select(
        F.lit("s").alias("stratum"), F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"),
        F.when(F.col("id") % 10 == 0, 80).otherwise(0).alias("n_symbols"), F.lit(0).alias("n_dup_lines"))
    row = safe_cutoffs(good).first()
    assert row.n_good == 3000 and row.max_symbols_per_word == 1.0 and row.max_chars_per_word == 20.0


def test_a_few_hundred_good_documents_certify_all_rules(spark):
    good = spark.range(1200).select(
        F.concat(F.lit("s"), F.col("id") % 4).alias("stratum"), F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"),
        F.lit(0).alias("n_symbols"), F.lit(0).alias("n_dup_lines"))
    assert {tuple(r)[1:] for r in safe_cutoffs(good).collect()} == {(300, 0.3, 20.0, 0.1)}
    assert {tuple(r)[1:] for r in safe_cutoffs(good.where("id < 800")).collect()} == {(200, None, None, None)}


def test_empty_tables(no_documents):
    labels = no_documents.sparkSession.createDataFrame([], "doc_id bigint, quality int")
    assert apply_quality_rules(no_documents, labels).count() == 0
    model = fit_quality_model(no_documents, labels)
    assert no_documents.select(quality_score(model, "text")).count() == 0


def test_classifier_on_labels_it_has_not_seen(spark):
    """Made-up junk carries symbols; good text doesn't."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnr')}" + ("$$$" if i % 4 == 0 else "")
                         for _ in range(rng.randrange(15, 200))), int(i % 4 > 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    seen = F.col("doc_id") < 1000
    model = fit_quality_model(docs, docs.where(seen).select("doc_id", "quality"))
    right = docs.where(~seen).select(((quality_score(model, "text") >= 0.7).cast("int") == F.col("quality")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("a" * 300_000,), ("漢字 🙂",)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(model, "text")).collect())


def test_classifier_without_both_kinds_of_labels(odd_documents):
    spark = odd_documents.sparkSession
    for labels, score in (([], 0.5), ([(7, 1), (14, 1)], 1.0)):
        model = fit_quality_model(odd_documents, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        assert {r[0] for r in odd_documents.select(quality_score(model, "text")).collect()} == {score}


URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/a?x=/es/", "http://example.com/en/", "http://example.com",
        "http://a.example.com/en", "http://notexample.com/en/1", "https://x.net/es/1#t", "https://x.net/fr/", "https://net/es/",
        "ftp://x.org/de", "http://casino-win.org/", "http://mycasino.org/a", "http://x.org/get/casino", "http://x.com/casino/",
        "http://x.org?u=http://net/es/", "a\nb://q.net/es/\n", "http://user@x.net:80/es/", "http://com/", "http://xcom/"]
SITES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    authority = re.split(r"[/?#]", rest, maxsplit=1)[0]
    host, path = authority.translate({c: c + 32 for c in range(65, 91)}), re.split(r"[?#]", rest[len(authority):], maxsplit=1)[0]
    fits = [(len(h + p), h + p, v) for h, p, v in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[1:]
    return host, path, None, "block" if re.search(r"(?<![A-Za-z0-9])casino(?![A-Za-z0-9])", host + path) else "allow"


def test_url_rules_match_plain_python(spark):
    rules = [(f"||{h}{p}", v, 0) for h, p, v in SITES] + [("^casino^", "block", 1)]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS + URLS[:5])],
                                  "page_id bigint, url string, host string, pattern string")
    pages = pages.selectExpr("*", "1 AS best", "2 AS address", "3 AS token", "4 AS verdict")
    judged = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).orderBy("page_id").collect()
    for row in judged:
        j = row.judged
        site = j.pattern[2:] if j.pattern and j.pattern.startswith("||") else None
        assert (j.host, j.path, site, j.verdict) == plain_verdict(row.url), row.url
    assert len(judged) == len(URLS) + 5


def test_patterns_without_a_whole_token_still_match(spark):
    pages = spark.createDataFrame([("http://a.org/banner123.gif",), ("http://a.org/x.gif",)], "url string")
    rules = url_rules.rule_table(spark, [("banner*.gif", "block", 0)])
    assert [r[0] for r in url_rules.judge_urls(pages, rules).orderBy("url").select("judged.verdict").collect()] == ["block", "allow"]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
