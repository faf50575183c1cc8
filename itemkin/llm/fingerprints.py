"""Document fingerprints: Merkle trees over sections, paragraphs and sentences.

A text is cut into sections at blank lines, a section into paragraphs at line
ends, and a paragraph into sentences after a full stop, question or exclamation
mark that white space follows, or after a full-width one. A long sentence, or a text without such marks, is
cut further after every word whose hash is divisible by four, and between equal words. That depends only
on the words there, so an edit elsewhere moves no cut. A sentence's digest is a hash of its characters; the
digest of a paragraph, a section and the document is a hash of the digests
below it and of their number. Equal roots mean equal texts. Where two roots differ, comparing
sections and then the paragraphs of those that differ locates the edit.

The fingerprint is the whole tree as one string: the root, then one part per
section, each with one part per paragraph and its sentences' digests. Its
length is about a sixth of the text's.

Null texts count as empty. Nothing is shuffled to fingerprint a table.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from itemkin.llm.tables import counted

SECTION_BREAK = r"(?<=\n)(?=[ \t\r]*\n)"
PARAGRAPH_BREAK = r"(?<=\n)(?=[\s\S])"
SENTENCE_BREAK = r"(?<=[.!?]\s|[。！？｡])(?=[\s\S])"
WORD_BREAK = r"(?<=\s)(?=\S)"
REPEATED_WORD = r"(?<!\S)(\S+\s)(?=\1)"
#: Characters from which on a sentence is cut further.
LONG_SENTENCE = 240
#: Marks a cut. If a text has the character itself, it's cut there too.
CUT = "\x1f"


def _digest(of: Column, width: int = 16) -> Column:
    return F.right(F.lpad(F.lower(F.hex(F.xxhash64(of))), 16, "0"), F.lit(width))


def _tree(text: Column) -> Column:
    """Array of sections, each an array of paragraphs, each its sentences' digests joined by dots.

    The breaks have no width, so every character belongs to one sentence.
    """
    cut = lambda w: F.when(F.xxhash64(w) % 4 == 0, F.concat(w, F.lit(CUT))).otherwise(w)
    parts = lambda s: F.when(F.length(s) < LONG_SENTENCE, F.array(s)).otherwise(
        F.split(F.regexp_replace(F.array_join(F.transform(F.split(s, WORD_BREAK), cut), ""), REPEATED_WORD, f"$1{CUT}"),
                f"(?<={CUT})(?=[\\s\\S])"))
    paragraph = lambda p: F.array_join(F.transform(
        F.flatten(F.transform(F.split(p, SENTENCE_BREAK), parts)), lambda s: _digest(s, 8)), ".")
    section = lambda s: F.transform(F.split(s, PARAGRAPH_BREAK), paragraph)
    return F.transform(F.split(text, SECTION_BREAK), section)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: ``root/section:paragraph,paragraph/section:...``."""
    sections = F.transform(_tree(F.coalesce(text, F.lit(""))), lambda paragraphs: F.concat(
        _digest(F.array_join(F.transform(paragraphs, lambda p: _digest(p)), ",")),
        F.lit(":"), F.array_join(paragraphs, ",")))
    roots = F.array_join(F.transform(sections, lambda s: F.substring(s, 1, 16)), "/")
    # The root also takes in the whole text, so it doesn't depend on the digests' width.
    return F.concat(_digest(F.concat(roots, F.lit("/"), F.sha2(F.coalesce(text, F.lit("")), 256))),
                    F.lit("/"), F.array_join(sections, "/"))


def likeness(a: Column, b: Column) -> Column:
    """Share of their distinct sentences that two fingerprints have in common, from 0 to 1 (equal roots: 1)."""
    sentences = lambda f: F.array_distinct(F.regexp_extract_all(f, F.lit("(?<=[:,.])([0-9a-f]{8})"), F.lit(1)))
    x, y = sentences(a), sentences(b)
    common = F.size(F.array_intersect(x, y))
    same = F.substring(a, 1, 16) == F.substring(b, 1, 16)
    return F.when(same, 1.0).otherwise(2 * common / (F.size(x) + F.size(y)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """``section, paragraph`` (from 0) of the paragraphs of ``a`` that ``b`` lacks, found from the root down."""
    sections = lambda f: F.slice(F.split(f, "/"), 2, F.size(F.split(f, "/")))
    inner = F.flatten(F.transform(sections(b), lambda s: F.split(F.substring_index(s, ":", -1), ",")))
    located = F.transform(sections(a), lambda s, i: F.when(
        F.array_contains(sections(b), s), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
        F.filter(F.transform(F.split(F.substring_index(s, ":", -1), ","), lambda p, j: F.when(
            ~F.array_contains(inner, p), F.struct(i.alias("section"), j.alias("paragraph")))), lambda x: x.isNotNull())))
    return F.when(F.substring(a, 1, 16) == F.substring(b, 1, 16),
                  F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(F.flatten(located))


def with_next(docs: DataFrame, per_range: int = 1000) -> DataFrame:
    """``docs`` (``doc_id`` and other columns) plus a struct ``next``: the row with the next smaller id.

    After the smallest id comes the largest. Ids are cut at their quantiles into
    ranges of about ``per_range`` rows (more if that gives over 5,000 ranges),
    however unevenly the ids are spread. Each range is ordered by itself and also gets a
    copy of the row that follows its last one. Rows with a null id follow the
    smallest id. Among repeated ids the order is that of the other columns.
    """
    ids = docs.select("doc_id")
    n_ranges = min(ids.count() // per_range + 1, 5000)
    listed = lambda values, kind: F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
    cuts = ids.agg(F.percentile_approx("doc_id", listed([i / n_ranges for i in range(1, n_ranges)] or [0.5], "double"),
                                       20 * n_ranges)).first()[0]
    cuts = sorted(set(cuts or [0]))
    bounds = listed(cuts, "bigint")
    # Binary search for the number of cuts up to the id. Null ids form the last range.
    steps = listed([1 << i for i in reversed(range(len(cuts).bit_length()))], "int")
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    cut = F.when(F.col("doc_id").isNotNull(), found).otherwise(-1).alias("__range")
    downward = Window.orderBy(F.desc("__range"))
    # The largest id of a range follows the range above it; that of the highest range follows the lowest.
    firsts = counted(
        docs.select("doc_id", cut).groupBy("__range").agg(F.max("doc_id").alias("__first"))
        .select("__first", F.coalesce(F.lag("__range").over(downward), F.min("__range").over(Window.partitionBy()))
                .alias("__follows")), max_rows=1_000_000)
    row = F.struct(*docs.columns).alias("__row")
    own = docs.select(cut, F.lit(False).alias("__copy"), row)
    copies = docs.join(firsts, docs["doc_id"].eqNullSafe(F.col("__first"))).select(
        F.col("__follows").alias("__range"), F.lit(True).alias("__copy"), row)
    order = Window.partitionBy("__range").orderBy("__copy", F.desc("__row.doc_id"), "__row")
    return (
        own.unionByName(copies).withColumn("next", F.lead("__row").over(order))
        .where(~F.col("__copy")).select("__row.*", "next")
    )
