"""SimHash groups, repeated passages and shared lines, against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from itemkin.llm import simhash
from itemkin.llm.line_dedup import aligned, patience, without_lines, without_shared_lines
from itemkin.llm.passages import without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits=3):
    """Smallest member's position for each value, by comparing all pairs."""
    group = list(range(len(values)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(values))]


def test_groups_match_all_pairs(odd_documents):
    rows = odd_documents.collect()
    fps = [plain_fingerprint(r.text) for r in rows]
    names = defaultdict(list)
    for row, group in zip(rows, groups := plain_groups(fps)):
        if row.doc_id is not None:
            names[group].append(row.doc_id)
    expected = sorted((r.doc_id or -1, f, min(names[g], default=None)) for r, f, g in zip(rows, fps, groups))
    got = simhash.near_duplicate_groups(odd_documents).collect()
    assert sorted((r.doc_id or -1, r.fp % (1 << 64), r.component_id) for r in got) == expected
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len(set(groups))


def test_links_of_dense_and_scattered_fingerprints(spark):
    """Clusters of variants, chains and random values, with every split of three differing bits over the blocks."""
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(80):
            at = centre
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                at ^= 1 << bit
            values.add(at)
    values = sorted(values)
    fps = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp bigint").repartition(4)
    label = {v: i for i, v in enumerate(values)}
    links = [(label[r.fp % (1 << 64)], label[r.hub % (1 << 64)]) for r in simhash.fingerprint_links(fps).collect()]
    a, b = map(np.array, zip(*links))
    assert simhash.merged_labels(np.arange(len(values)), a, b).tolist() == plain_groups(values)


def test_groups_of_an_empty_table(no_documents):
    assert simhash.near_duplicate_groups(no_documents).count() == 0
    assert simhash.drop_near_duplicates(no_documents).count() == 0


def plain_passages(rows, window=50):
    first = {}
    texts = [WORD.findall(r.text or "") for r in rows]
    ids = [float("inf") if r.doc_id is None else r.doc_id for r in rows]
    for own, words in zip(ids, texts):
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(own, first.get(key, own))
    for row, own, words in zip(rows, ids, texts):
        gone = {i + j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < own for j in range(window)}
        yield row.doc_id or -1, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def test_passages_match_brute_force(odd_documents):
    expected = sorted(plain_passages(odd_documents.collect()))
    got = sorted((r.doc_id or -1, *tuple(r)[1:]) for r in without_repeated_passages(odd_documents).collect())
    assert got == expected
    assert sum(r[2] for r in got) > 1000


def test_passages_of_an_empty_table(no_documents):
    assert without_repeated_passages(no_documents).count() == 0


def test_alignment_is_the_longest_common_order():
    assert aligned([(0, 5), (1, 0), (2, 1), (3, 4), (4, 2)]) in ([1, 2, 4], [1, 2, 3])
    assert aligned([]) == []


def test_shared_blocks_go_from_the_later_document(spark):
    long = "A line with more than five words in it."
    rows = [(1, f"Start one.\n{long}\nYes.\nEnd one with some more words."), (2, f"Other start.\n\n{long}\nYes.\nOther end."),
            (3, "Yes.\nNothing else is shared here at all."), (4, f"{long}\n{long}"), (None, long), (5, None), (6, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("key", F.lit("clash"))
    got = without_shared_lines(docs)
    assert got.columns == [*docs.columns, "__lines"]
    texts = {(r.doc_id, r.text) for r in got.collect()}
    assert texts == {(1, rows[0][1]), (2, "Other start.\n\nOther end."), (3, rows[2][1]), (4, long), (None, ""), (5, None), (6, "")}
    assert got.count() == len(rows)


def test_copies_lose_all_lines_and_the_first_loses_none(odd_documents, no_documents):
    seen = defaultdict(list)
    for row in odd_documents.where("length(trim(text)) > 40 and doc_id is not null").collect():
        seen[row.text].append(row.doc_id)
    got = defaultdict(set)
    for row in without_shared_lines(odd_documents.select("doc_id", "text")).collect():
        got[row.doc_id].add(row.text)
    copied = [(text, ids) for text, ids in seen.items() if len(set(ids)) > 1 and "\n" not in text]
    assert copied
    for text, ids in copied:
        assert text in got[min(ids)]
        assert all("" in got[i] for i in ids if i != min(ids))
    assert without_shared_lines(no_documents).count() == 0


def test_copies_of_several_lines_lose_all_when_others_have_them_in_another_order(spark):
    a, b, c, d, new = (f"The {n} line has more than five words." for n in ("first", "second", "third", "fourth", "new"))
    texts = [f"{c}\n{a}", f"{a}\n{b}\n{c}", f"{a}\n{b}\n{c}",  # 2 has its middle line first
             f"{d}\n{b}", f"{b}\n{a}\n{d}", f"{b}\n{a}\n{d}", f"{b}\n{a}\n{d}\n{new}"]  # 4 has none of its lines first
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in without_shared_lines(docs).collect()}
    assert got[0] == texts[0] and got[1] != ""
    assert [got[i] for i in (2, 5, 6)] == ["", "", new]


def test_short_blocks_stay():
    assert without_lines("a b\nc d\n\nx", [0, 1], 5)[0] == "a b\nc d\n\nx"
    assert without_lines("a b c\n\nc d\nx", [0, 2], 5) == ("\nx", 3, 2)


def test_near_duplicates_with_repeated_and_null_ids(spark):
    rng = random.Random(7)
    words = [f"word{i}" for i in range(400)]
    one, two, three = (" ".join(rng.choices(words, k=500)) for _ in range(3))
    near = one.replace(one.split()[250], "changed", 1)
    docs = spark.createDataFrame(
        [(1, one), (1, two), (2, near), (3, two), (None, three), (None, three + " end"), (4, "")], "doc_id bigint, text string")
    groups = {(r.doc_id, r.fp): r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert len({fp for _, fp in groups}) >= 4
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) in (
        sorted(["", one, two, three]), sorted(["", one, two, three + " end"]))


def plain_patience(own, other):
    """Patience diff as it is usually told: common ends, then unique common lines, then what lies between them."""
    if not own or not other:
        return []
    if own[0] == other[0]:
        return [0] + [i + 1 for i in plain_patience(own[1:], other[1:])]
    if own[-1] == other[-1]:
        return plain_patience(own[:-1], other[:-1]) + [len(own) - 1]
    unique = [(i, other.index(x)) for i, x in enumerate(own) if own.count(x) == other.count(x) == 1]
    if not unique:
        numbered = lambda lines: [(x, lines[:i].count(x)) for i, x in enumerate(lines)]
        return aligned([(i, numbered(other).index(x)) for i, x in enumerate(numbered(own)) if x in numbered(other)])
    chosen = aligned(unique)
    found, before = [], (-1, -1)
    for at in [(i, dict(unique)[i]) for i in chosen] + [(len(own), len(other))]:
        found += [before[0] + 1 + i for i in plain_patience(own[before[0] + 1:at[0]], other[before[1] + 1:at[1]])]
        found += [at[0]] if at[0] < len(own) else []
        before = at
    return found


def test_patience_matches_plain_version():
    rng = random.Random(3)
    for _ in range(600):
        kinds = rng.choice([2, 5, 12, 40])
        own, other = ([rng.randrange(kinds) for _ in range(rng.randrange(16))] for _ in range(2))
        assert patience(own, other) == plain_patience(own, other)


def test_a_repeated_line_does_not_break_a_block(spark):
    a, b, c, s = (f"The {n} line has more than five words." for n in ("first", "second", "third", "repeated"))
    docs = spark.createDataFrame([(1, "\n".join([a, s, b, s, c])), (2, "\n".join([b, s, c])), (3, "\n".join([s, s, "new"]))],
                                 "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in without_shared_lines(docs).collect()} == {
        1: "\n".join([a, s, b, s, c]), 2: "", 3: "new"}
