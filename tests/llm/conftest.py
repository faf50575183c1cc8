"""Made-up documents with the odd cases every operator must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, size string, target string"


def prose(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def rows(seed: int = 1) -> list[tuple]:
    """Documents with copies, variants, shared passages, nulls, repeated rows and ids, and clashing columns."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", "x y \x1c z w", "Ünï 漢字 🙂 \u0085 end",
                                "It's THE end... isn't it?! (yes.), a.b, 12,5%; É, e\u0301. ...,, <|endoftext|>, x<|endoftext|>. ´. 3². ǅ!"]
    base = [prose(rng, rng.randrange(20, 300)) for _ in range(25)]
    texts += base + base[:5] + base[:3]
    for text in base[5:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    passage = prose(rng, 70)
    line = "This line stands in many documents of the table."
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 10)}" for _ in range(6)]
    texts += [f"{line}\n{prose(rng, 25)}\n\nYes.\n{prose(rng, 25)}" for _ in range(6)]
    texts += [" ".join(["again and again"] * 40), prose(rng, 30_000)]
    found = [(i * 7 % 101, t, ["en", "de", None][i % 3], ["a", "b", "b", "c", None][i % 5], None, "k", "s", "t")
             for i, t in enumerate(texts)]
    found += [found[8], found[8], (found[9][0], "another text under the same id " * 3, "en", "a", 1, "k", "s", "t")]
    found += [(None, base[0], "en", "a", 1, "k", "s", "t"), (None, None, None, None, None, None, None, None)]
    rng.shuffle(found)
    return found


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
