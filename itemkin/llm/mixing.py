"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words. Dividing it by the words the source
has gives how often each of its documents is wanted on average, for example
2.3 times. The whole copies are certain: every document is taken twice. The
rest is a sample in which each document is wanted with probability 0.3.

The sample is drawn by Pareto order sampling. Each document draws a uniform
number ``u`` from a hash of its id and text and is ranked by its random odds
``u / (1 - u)`` divided by its inclusion odds ``p / (1 - p)``. Documents are
taken in this order until the source's remaining words are reached, so the
sample has a fixed size in words, to within one document, although documents
are wanted with unequal probabilities (by source, and within a source by
``importance`` if a column with it is named).

No source is sorted. Words are summed over a fixed grid of ranks, which shows
in which cell the limit lies; only that cell's documents are put in order.
What comes back to the documents is one number per source.

Null texts have no words and are taken as often as their source's whole
copies. A null source is a source of its own and comes last. Repeated rows
draw the same number and share their fate. Reruns give the same sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from itemkin.llm.tables import counted
from itemkin.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Cells of the grid of ranks. The limit's cell holds about this fraction of a source.
CELLS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = 3) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    all words. A target stops at ``max_copies`` times its source's size; what
    is left over is shared again by weight until no target is above.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    every = Window.partitionBy()
    weighed = sizes.withColumn("place", (F.row_number().over(in_order) - 1) % len(weights)).withColumn(
        "weight", F.array(*[F.lit(float(w)) for w in weights])[F.col("place").cast("int")])
    # Sources reach their limit in the order of limit per weight. One is at its
    # limit if an even share of what the earlier ones leave would exceed it.
    limit = max_copies * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        weighed.withColumn("limit", limit.cast("double"))
        .withColumn("left", F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("share", F.col("left") / F.col("weight_left"))
        .withColumn("limited", F.col("limit") <= F.col("weight") * F.col("share"))
    )
    # The first source below its limit has the share that holds for the rest; later rows show less.
    return shared.withColumn("even", F.max(F.when(~F.col("limited"), F.col("share"))).over(every)).select(
        "source", "source_size",
        F.when(F.col("limited"), F.col("limit")).otherwise(F.col("weight") * F.col("even")).alias("target"))


def _rank(uniform: Column, chance: Column) -> Column:
    """Random odds by inclusion odds, brought into 0 to 1: ``q / (1 + q)``."""
    q = uniform / (1 - uniform) * (1 - chance) / chance
    return F.when(chance > 0, q / (1 + q)).otherwise(1.0)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = 3,
                importance: str | None = None, seed: int = 0) -> DataFrame:
    """``docs`` plus a struct column ``__mix``: ``size, source_size, target, copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``importance`` names a
    column of positive numbers; within a source, documents are wanted in
    proportion to it, up to ``max_copies`` times.
    """
    checkpoint_root(docs.sparkSession)
    weight = F.coalesce(F.col(importance).cast("double"), F.lit(0.0)) if importance else F.lit(1.0)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    # 52 bits of the hash, centred in their cell: never 0 or 1.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5) / float(1 << 52)
    measured = F.struct(size.alias("size"), uniform.alias("u"), weight.alias("importance")).alias("__own")

    def planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
        """Adds the certain copies and the rank of each row of ``rows`` (``source, __own``)."""
        wanted = F.least(F.coalesce(F.col("__plan.per_importance") * F.col("__own.importance"), F.lit(0.0)),
                         F.lit(float(max_copies)))
        return (
            rows.join(plan, F.col("source").eqNullSafe(F.col("__of")))
            .withColumn("__whole", F.floor(wanted))
            .withColumn("__rank", _rank(F.col("__own.u"), wanted - F.floor(wanted)))
        )

    sizes = docs.select("source", measured).checkpoint()
    totals = sizes.groupBy("source").agg(
        F.sum("__own.size").alias("source_size"),
        F.sum(F.col("__own.size") * F.col("__own.importance")).alias("important"))
    targets = source_targets(totals.select("source", "source_size"), weights, max_copies)
    plan = counted(
        targets.join(totals.select(F.col("source").alias("__of"), "important"), F.col("source").eqNullSafe(F.col("__of")))
        .select("__of", F.struct("source_size", "target", F.when(
            F.col("important") > 0, F.col("target") / F.col("important")).alias("per_importance")).alias("__plan")))

    ranked = planned(sizes, plan)
    sampled = F.col("__rank") < 1
    cell = F.least(F.floor(F.col("__rank") * CELLS), F.lit(CELLS - 1))
    of_source = Window.partitionBy("__of")
    in_order = of_source.orderBy("cell")
    limit_cells = counted(
        ranked.groupBy("__of", cell.alias("cell")).agg(
            F.sum(F.when(sampled, F.col("__own.size")).otherwise(0)).alias("words"),
            F.sum(F.col("__own.size") * F.col("__whole")).alias("certain"),
            F.first("__plan.target").alias("target"))
        .withColumn("missing", F.col("target") - F.sum("certain").over(of_source))
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .withColumn("is_last", F.lead("cell").over(in_order).isNull())
        .where((F.col("before") < F.col("missing"))
               & ((F.col("before") + F.col("words") >= F.col("missing")) | F.col("is_last")))
        .select(F.col("__of").alias("limit_of"), F.col("cell").alias("limit_cell"), "before", "missing"))
    # In the limit's cell a document is taken if more than half of it is still missing.
    up_to = F.col("before") + F.sum("size").over(Window.partitionBy("limit_of").orderBy("__rank"))
    limits = (
        ranked.where(sampled)
        .join(limit_cells, F.col("__of").eqNullSafe(F.col("limit_of")) & (cell == F.col("limit_cell")))
        .groupBy("limit_of", "limit_cell", "before", "missing", "__rank").agg(F.sum("__own.size").alias("size"))
        .withColumn("fits", up_to - F.col("size") / 2 <= F.col("missing"))
        .groupBy("limit_of").agg(F.coalesce(
            F.max(F.when(F.col("fits"), F.col("__rank"))), F.min(F.col("limit_cell") / CELLS) - 1e-12).alias("limit"))
    )
    # A source whose certain copies leave nothing missing has no limit, and no sample is drawn from it.
    plan = counted(plan.join(limits, F.col("__of").eqNullSafe(F.col("limit_of")), "left").select(
        "__of", F.struct("__plan.*", "limit").alias("__plan")))
    extra = F.coalesce((F.col("__rank") <= F.col("__plan.limit")) & sampled, F.lit(False)).cast("int")
    return planned(docs.select("*", measured), plan).select(*docs.columns, F.struct(
        "__own.size", "__plan.source_size", "__plan.target", (F.col("__whole") + extra).cast("int").alias("copies"),
    ).alias("__mix"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; options as in ``mix_sources``."""
    copies = F.explode(F.sequence(F.lit(1), F.col("__mix.copies"))).alias("__copy")
    return mix_sources(docs, **options).where("__mix.copies > 0").select("*", copies).select(*docs.columns)
