"""Integer keys for product and user ids.

Ratings and dictionary files identify products and users by a signed 32-bit
key: the JVM string hash, h = 31*h + u over the UTF-16 code units of the id,
starting from 0 and wrapping. Spark's own ``hash`` is Murmur3 and gives other
values, and folding in ``int`` overflows under ANSI mode, so the fold runs in
``bigint`` modulo 2**32 and is mapped back to the signed range at the end.
Folding over characters is about twice as fast as decoding the UTF-16 bytes
through ``hex`` and ``conv``.
Everything stays a JVM expression, so it runs inside the scan stage with no
Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, functions as F

_MOD = 4294967296  # 2**32
_HALF = 2147483648  # 2**31


def string_key(col: str | Column) -> Column:
    """Signed 32-bit JVM string hash of ``col``; NULL stays NULL.

    The fold runs over the string's characters (``split`` on the empty
    pattern yields code points). A character outside the Basic Multilingual
    Plane is two UTF-16 code units, so it contributes its surrogate pair:
    ``h * 31**2 + high * 31 + low``.
    """
    c = F.col(col) if isinstance(col, str) else col

    def step(h, ch):
        cp = F.ascii(ch).cast("bigint")
        offset = cp - 65536
        pair = (F.floor(offset / 1024) + 0xD800) * 31 + F.pmod(offset, F.lit(1024)) + 0xDC00
        return F.when(cp > 0xFFFF, F.pmod(h * 961 + pair, F.lit(_MOD))).otherwise(
            F.pmod(h * 31 + cp, F.lit(_MOD))
        )

    folded = F.aggregate(F.split(c, ""), F.lit(0).cast("bigint"), step)
    return (F.pmod(folded + F.lit(_HALF), F.lit(_MOD)) - F.lit(_HALF)).cast("int")


def encode_ids(df, mapping: dict[str, str]):
    """Add one key column per id column, e.g. ``{"product_id": "item_key"}``."""
    for id_col, key_col in mapping.items():
        df = df.withColumn(key_col, string_key(id_col))
    return df


def dense_numbers(df, id_col: str, number_col: str):
    """One row per distinct id of ``df`` with a number from 0 without gaps, in the order of the ids.

    Unlike hashed keys these never collide, and as they follow the sorted ids they don't depend on how
    the rows are partitioned. Spark sorts the ids into ranges; each range counts its own rows, and the
    sizes of the ranges before it are added. NULL is left out.
    """
    placed = df.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(id_col).select(
        id_col, F.monotonically_increasing_id().alias("place")).checkpoint()
    in_range = F.shiftright("place", 33).alias("range")
    # One row per partition, so it may be numbered in one task and broadcast.
    sizes = placed.groupBy(in_range).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return placed.select(id_col, "place", in_range).join(F.broadcast(starts), "range").select(
        id_col, (F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).alias(number_col))
