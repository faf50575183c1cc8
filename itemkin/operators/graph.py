"""Connected components of products linked through shared reviewers.

The graph is kept bipartite (product — user) instead of expanding it into
product pairs, whose number grows with the square of a heavy reviewer's
activity. Labels propagate as minima: each user takes the smallest label of
its products, each product the smallest label of its users, until no label
changes, and each round also jumps every label to its label's label, so a
long chain of products collapses in logarithmically many rounds. Every step
is a grouped minimum with map-side partial aggregation,
so a product or user with a huge share of the edges costs no more than a
long task. Lineage is cut with ``checkpoint()`` every round, in the shared
checkpoint folder, so a lost executor never forces a replay of earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from itemkin.session import checkpoint_root


def bipartite_components(edges: DataFrame, left: str = "product_id", right: str = "user_id",
                         max_rounds: int = 1000) -> DataFrame:
    """``left, component`` where component is the smallest left id connected to it.

    ``edges`` has one row per distinct (left, right) link; left ids with no
    link are not included (callers add them as their own component).
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(left, right).distinct().checkpoint()
    labels = edges.select(left).distinct().withColumn("component", F.col(left))
    for rounds in range(1, max_rounds + 1):
        user_labels = edges.join(labels, left).groupBy(right).agg(F.min("component").alias("ulabel"))
        proposed = edges.join(user_labels, right).groupBy(left).agg(F.min("ulabel").alias("proposed"))
        new_labels = (
            labels.join(proposed, left, "left")
            .select(left, F.least("component", F.coalesce("proposed", "component")).alias("component"))
        )
        # Pointer jumping: a label is itself a product, so take that product's
        # label too; long chains then collapse in logarithmically many rounds.
        parents = new_labels.select(F.col(left).alias("component"), F.col("component").alias("grand"))
        new_labels = (
            new_labels.join(parents, "component", "left")
            .select(left, F.least("component", F.coalesce("grand", "component")).alias("component"))
        )
        new_labels = new_labels.checkpoint()
        changed = new_labels.join(labels.withColumnRenamed("component", "old"), left).where(
            F.col("component") != F.col("old")
        ).limit(1).count()
        labels = new_labels
        if changed == 0:
            return labels
    raise RuntimeError(f"components still change after {max_rounds} rounds")
