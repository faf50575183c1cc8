"""String keys and dump parsing on hand-built inputs, including layout variants."""

from __future__ import annotations

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from itemkin.functions.keys import string_key
from itemkin.plans.sql_parts import key_sql

KEY_CASES = [
    ("", 0), ("A1", 2064), ("Aa", 2112), ("BB", 2112), ("B000000001", -2117397969),
    ("B00000000O", -2117397939), ("B000000010", -2117397939), ("polygenelubricants", -2147483648),
    ("é", 233), ("\U0001F600", 1772899),
]


def test_string_key_known_values(spark):
    df = spark.createDataFrame([(s,) for s, _ in KEY_CASES] + [(None,)], "s string")
    got = {r["s"]: r["k"] for r in df.select("s", string_key("s").alias("k")).collect()}
    for s, k in KEY_CASES:
        assert got[s] == k, s
    assert got[None] is None


def test_string_key_matches_jvm_on_random_text(spark):
    rng = random.Random(7)
    alphabet = "AB09xyz Oé中\U0001F600-_/"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(string_key("s").alias("k"), F.expr("reflect('java.util.Objects', 'hashCode', s)").alias("j"))
    for r in rows.collect():
        assert r["k"] == int(r["j"])


def test_string_key_sql_agrees_on_ascii():
    for s, k in KEY_CASES[:8]:
        assert duckdb.sql(f"SELECT {key_sql(repr(s))}").fetchall()[0][0] == k


# The golden dump: eighteen made-up reviews covering the job's edge cases.
GOLDEN = [
    ("B000000001", "A1", "5.0"), ("B000000001", "A2", "4.0"),
    ("B000000002", "A1", "3.0"),
    ("B000000003", "A1", "3.0"), ("B000000003", "A1", "3.0"),
    ("B000000004", "A2", "3.0"), ("B000000004", "A2", "4.0"),
    ("B000000005", "unknown", "5.0"), ("B000000005", "unknown7", "1.0"), ("B000000005", "A3", "2.0"),
    ("B000000006", "A3", "5.0"), ("B000000006", "A3", "5"),
    ("B00000000O", "A1", "1.0"),
    ("B000000010", "A2", "2.0"),
    ("B00000001O", "A1", "4.0"), ("B00000001O", "A2", "4.0"),
    ("B000000020", "A1", "4.0"), ("B000000020", "A3", "1.0"),
]

EXPECTED_RATINGS = {
    (-2117397969, 2064, "5.0"), (-2117397969, 2065, "4.0"), (-2117397966, 2065, "3.0"),
    (-2117397966, 2065, "4.0"), (-2117397964, 2066, "5"), (-2117397964, 2066, "5.0"),
    (-2117397939, 2064, "1.0"), (-2117397939, 2065, "2.0"), (-2117397908, 2064, "4.0"),
    (-2117397908, 2065, "4.0"), (-2117397908, 2066, "1.0"),
}

EXPECTED_DICTIONARY = {
    (-2117397969, "B000000001"), (-2117397967, "B000000003"), (-2117397966, "B000000004"),
    (-2117397964, "B000000006"), (-2117397908, "B00000001O"), (-2117397908, "B000000020"),
}


def record(product, user, score, body="body", order=None):
    fields = [
        ("product/productId", product), ("product/title", "t"), ("product/price", "unknown"),
        ("review/userId", user), ("review/profileName", "n"), ("review/helpfulness", "0/0"),
        ("review/score", score), ("review/time", "1"), ("review/summary", "s"), ("review/text", body),
    ]
    if order:
        fields = [fields[i] for i in order]
    return [f"{label}: {value}" for label, value in fields]


def dump_text(records, eol="\n", extra_blank=False, final_newline=True):
    lines = []
    for i, rec in enumerate(records):
        lines.extend(rec)
        lines.append("")
        if extra_blank and i % 3 == 0:
            lines.append("")
    text = eol.join(lines) + eol
    if not final_newline:
        text = text.rstrip(eol)
    return text


def lines_frame(spark, text, name="dump.txt"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    if rows and rows[-1][2] == "":
        rows = rows[:-1]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def golden_records(body="body"):
    return [record(p, u, s, body) for p, u, s in GOLDEN]
