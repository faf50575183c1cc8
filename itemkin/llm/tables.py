"""Small helpers for tables that the operators join."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from itemkin.session import checkpoint_root


def counted(table: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``table``, computed once, and marked for broadcasting if it has at most ``max_rows`` rows.

    For tables of a few numbers per row. A larger one is joined by shuffling.
    """
    checkpoint_root(table.sparkSession)
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= max_rows else table


def gathered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as an array of ``role, text``.

    Null turn numbers come first, and turns of one number are ordered by role and
    text. Null roles and texts become empty. Rows without a ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
