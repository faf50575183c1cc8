"""Allow and block rules for web addresses, looked up through their rarest literal token.

A rule is a pattern over an address's host and path:

* ``||`` at the start: the rest begins at the host or at one of its parent domains.
* ``*``: any characters. ``^``: anything but a letter or digit, or the start or end of the address.
* Anything else stands for itself, anywhere in the address.

Checking every address against every rule costs their product. Instead each
rule is filed under one token (a run of letters and digits) that an address
must contain to match: the one that fewest addresses contain. An address only
meets the rules filed under its own tokens, and only these run their regular
expression. Rules without such a token are filed under the empty token, which
every address has.

Of the matching rules those of the lowest ``rank`` count, and of these the one
with the longest pattern decides, an allow rule before a block rule of the same
length. Without a match the address is allowed. Each distinct address is
judged once. Null addresses, and those without ``://``, have an empty host and
path. An empty rule table allows everything.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Words that mark advertising, tracking and spam sites when they stand alone in an address.
SPAM_WORDS = ["ads", "adserver", "adult", "bets", "betting", "casino", "escort", "jackpot", "lottery",
              "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "xxx"]

TOKEN_BREAK = "[^A-Za-z0-9]+"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _regex(pattern: Column) -> Column:
    """The regular expression of a rule's pattern."""
    anchored = pattern.startswith("||")
    body = F.when(anchored, F.expr("substring(pattern, 3)")).otherwise(pattern)
    body = F.regexp_replace(body, r"([\\.+?()\[\]{}|$])", r"\\$1")
    body = F.replace(F.replace(body, F.lit("^"), F.lit("(?:^|[^A-Za-z0-9]|$)")), F.lit("*"), F.lit(".*"))
    return F.concat(F.when(anchored, F.lit(r"^(?:[^/]*\.)?")).otherwise(F.lit("")), body)


def _index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """``rules`` with the ``token`` each is filed under; ``tokens`` has one row per address and token."""
    # A token counts only if the pattern itself delimits it, so that it is a whole token of the address.
    usable = F.regexp_extract_all("pattern", F.lit(r"(?<![A-Za-z0-9*])(?<!^)([A-Za-z0-9]+)(?=[^A-Za-z0-9*])"), F.lit(1))
    literals = rules.select("pattern", F.explode(F.array_distinct(usable)).alias("token"))
    seen = (
        tokens.join(literals.select("token").distinct(), "token", "left_semi")
        .groupBy("token").agg(F.count(F.lit(1)).alias("n_urls"))
    )
    rarest = (
        literals.join(seen, "token", "left")
        .groupBy("pattern").agg(F.min(F.struct(F.coalesce("n_urls", F.lit(0)), "token")).alias("best"))
        .select("pattern", "best.token")
    )
    return rules.join(rarest, "pattern", "left").withColumn("token", F.coalesce("token", F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` plus a struct column ``judged``: ``host, path, pattern, verdict``.

    ``rules`` has ``pattern``, ``verdict`` (``allow`` or ``block``) and ``rank``.
    ``pattern`` is the deciding rule's, or null.
    """
    rules = (
        rules.where(F.col("pattern").isNotNull())
        .groupBy("pattern").agg(F.min(F.struct("rank", "verdict")).alias("r")).select("pattern", "r.*")
    )
    address = F.concat(host_of(F.col(url)), path_of(F.col(url)))
    addresses = pages.select(address.alias("address")).distinct()
    tokens = addresses.select("address", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), F.split("address", TOKEN_BREAK)))).alias("token"))
    index = _index(rules, tokens).withColumn("regex", _regex(F.col("pattern")))
    decided = (
        tokens.join(index, "token")
        .where(F.expr("address rlike regex"))
        .groupBy("address")
        .agg(F.min(F.struct("rank", (-F.length("pattern")).alias("order"), "verdict", "pattern")).alias("__best"))
        .select(F.col("address").alias("__address"), "__best")
    )
    return pages.join(decided, address == F.col("__address"), "left").withColumn("judged", F.struct(
        host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col("__best.pattern").alias("pattern"),
        F.coalesce("__best.verdict", F.lit("allow")).alias("verdict"))).drop("__address", "__best")


def rule_table(spark: SparkSession, rules: list[tuple[str, str, int]]) -> DataFrame:
    """A rule table from ``(pattern, verdict, rank)`` tuples."""
    rows = [F.struct(F.lit(p).alias("pattern"), F.lit(v).alias("verdict"), F.lit(r).alias("rank")) for p, v, r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def spam_rules(rank: int = 1) -> list[tuple[str, str, int]]:
    """Rules that block addresses with one of ``SPAM_WORDS``."""
    return [(f"^{word}^", "block", rank) for word in SPAM_WORDS]
