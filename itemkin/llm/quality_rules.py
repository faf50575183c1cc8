"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Every document gets five counts. Fixed base rules reject fragments and texts
that repeat themselves. Further rules compare a ratio with a cutoff, and the
cutoffs are chosen from labelled documents, separately per stratum (language
by default), so that with probability ``1 - error`` no more than ``risk`` of a
stratum's good documents are rejected:

* The good documents of a stratum that pass the base rules are the holdout.
* Cutoffs are safe when the exact binomial (Clopper-Pearson) upper bound on
  their share of wrongly rejected documents is at most ``risk``. The bound is
  used as a test: seeing so few rejections must have probability at most the
  test's part of ``error``.
* Half of a stratum's part of ``error`` goes to all rules together: their
  cutoffs tighten in step, and the whole ``risk`` is theirs. A few hundred
  labels are enough for that, but one rule that rejects good documents stops all.
* The other half goes to the rules one by one, each with its part of ``risk``.
  That needs more labels, but each rule gets as strict as it can.
* Cutoffs are tested from the loosest to the strictest, stopping at the first
  that fails, which needs no further correction. Both results hold at once, so
  the one that is more steps along is used.

A stratum with too few labels certifies no cutoff, and its documents then
only face the base rules.

Null and empty texts have all counts zero and fail the base rules. A null
stratum is a stratum of its own. A document labelled more than once counts as
good only if all its labels say so. Repeated rows each get their own result.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from itemkin.llm.tables import counted
from itemkin.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rule name -> (ratio of two counts, cutoffs from the loosest to the strictest).
RULES = {
    "symbols_per_word": (("n_symbols", "n_words"), (8.0, 4.0, 2.0, 1.0, 0.7, 0.5, 0.3)),
    "chars_per_word": (("word_chars", "n_words"), (200.0, 100.0, 50.0, 30.0, 20.0)),
    "duplicate_lines_per_word": (("n_dup_lines", "n_words"), (0.5, 0.3, 0.2, 0.1)),
}
COUNTS = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"


def repeated_words(words: list[bytes]) -> int:
    """Words covered by a window of five words that occurs at least twice in the list."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    index: dict[bytes, int] = {}
    codes = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))

    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal numbers for equal pairs."""
        return np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)[1]

    two = joined(codes[:-1], codes[1:])
    four = joined(two[:-2], two[2:])
    window = joined(four[:n], codes[WINDOW - 1:])
    starts = np.flatnonzero(np.bincount(window)[window] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _count(text: str | None) -> tuple[int, int, int, int, int]:
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    spaces = sum(text.count(c) for c in " \t\n\v\f\r")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (len(words), len(text) - spaces, sum(text.count(c) for c in SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words))


def text_counts(text: str) -> Column:
    """Struct of the five counts of column ``text``."""

    @F.arrow_udf(COUNTS)
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([_count(t.as_py()) for t in texts], np.int64).reshape(-1, 5)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(5)], names)

    return counts(F.col(text))


def at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``p``."""
    if k >= n:
        return 1.0
    if k > n * p:
        return 1.0  # over one half, which no test accepts
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    while k > 0 and term > total * 1e-12:
        term *= k * (1 - p) / ((n - k + 1) * p)
        total += term
        k -= 1
    return min(total, 1.0)


def _ratio(rule: str) -> Column:
    top, bottom = RULES[rule][0]
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(0.0)


def safe_cutoffs(good: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """``stratum, n_good`` and per rule the strictest safe cutoff, null where there is none.

    ``good`` holds the counts and ``stratum`` of the good labelled documents.
    """
    counts = [F.count(F.lit(1)).alias("n_good")]
    for rule, (_, cutoffs) in RULES.items():
        counts.append(F.array(*[F.count_if(_ratio(rule) > c) for c in cutoffs]).alias(rule))
    steps = max(len(cutoffs) for _, cutoffs in RULES.values())
    counts.append(F.array(*[
        F.count_if(reduce(or_, [_ratio(rule) > cutoffs[min(i, len(cutoffs) - 1)] for rule, (_, cutoffs) in RULES.items()]))
        for i in range(steps)]).alias("together"))
    by_stratum = good.groupBy("stratum").agg(*counts)
    n_strata = good.agg(F.count_distinct(F.coalesce(F.concat(F.lit("="), "stratum"), F.lit("")))).scalar()

    def passed(rejected: list[int], n: int, risk: float, error: float) -> int:
        """How many cutoffs are safe before the first that isn't."""
        return next((i for i, k in enumerate(rejected) if at_most(k, n, risk) > error), len(rejected))

    names = [f"max_{rule}" for rule in RULES]

    @F.arrow_udf(f"struct<{','.join(f'{name}:double' for name in names)}>")
    def choose(n: pa.Array, n_strata: pa.Array, together: pa.Array, *alone: pa.Array) -> pa.Array:
        chosen = []
        for total, strata, joint, *single in zip(*(c.to_pylist() for c in (n, n_strata, together, *alone))):
            half = error / strata / 2
            level = passed(joint, total, risk, half)
            in_step = [min(level, len(rejected)) for rejected in single]
            one_by_one = [passed(rejected, total, risk / len(RULES), half / len(RULES)) for rejected in single]
            best = max(in_step, one_by_one, key=sum)
            chosen.append({name: cutoffs[i - 1] if i else None for name, i, (_, cutoffs) in zip(names, best, RULES.values())})
        return pa.array(chosen, pa.struct([(name, pa.float64()) for name in names]))

    return by_stratum.withColumn("n_strata", n_strata).select(
        "stratum", "n_good", choose("n_good", "n_strata", "together", *RULES).alias("chosen")).select(
        "stratum", "n_good", "chosen.*")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                        risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """``doc_id``, the five counts, ``base_failed``, ``kept`` and the cutoffs used, one row per document.

    ``docs`` needs ``doc_id``, ``text`` and the ``stratum`` column; ``labels``
    needs ``doc_id`` and ``quality`` (1 good, 0 bad).
    """
    checkpoint_root(docs.sparkSession)
    stats = (
        docs.select("doc_id", F.col(stratum).alias("stratum"), text_counts("text").alias("c"))
        .select("doc_id", "stratum", "c.*")
        .withColumn("base_failed", (F.col("n_words") < 10)
                    | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .checkpoint()
    )
    good_ids = labels.groupBy("doc_id").agg(F.min("quality").alias("q")).where("q = 1").select("doc_id")
    good = stats.where(~F.col("base_failed")).join(good_ids, "doc_id", "left_semi")
    cutoffs = counted(safe_cutoffs(good, risk, error).withColumnRenamed("stratum", "of_stratum"))
    broken = [F.coalesce(_ratio(rule) > F.col(f"max_{rule}"), F.lit(False)) for rule in RULES]
    rejected = broken[0]
    for rule in broken[1:]:
        rejected = rejected | rule
    return (
        stats.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of_stratum")), "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"),
                *[f"max_{rule}" for rule in RULES])
    )
