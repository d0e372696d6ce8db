"""Chat transcripts from logs that save a conversation again after every turn.

Such a log holds every conversation many times, each time a little longer. A running hash
over its turns identifies each prefix of a conversation. A logged conversation whose whole
hash is that of another one's proper prefix is a snapshot of it and is dropped before
rendering, so that no turn is trained on more often than it was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with n, the turn's place, and prefix, a hash of all up to it.

    Turns are taken in the order of turn, role and text. The running exclusive-or is over
    hashes that include the place, so order counts.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("n", F.row_number().over(order))
    return placed.withColumn("prefix", F.bit_xor(F.xxhash64("n", "role", "text")).over(so_far))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and n of the conversations that are no prefix of another one.

    Of equal conversations, the one with the smallest conv_id stays.
    """
    hashed = prefix_hashes(turns)
    ends = hashed.groupBy("conv_id").agg(F.max(F.struct("n", "prefix")).alias("end"), F.count("*").alias("size"))
    whole = ends.groupBy("end.n", "end.prefix").agg(F.min("conv_id").alias("conv_id"))
    proper = hashed.join(ends.select("conv_id", F.col("end.n").alias("last")), "conv_id").where("n < last").select("n", "prefix").distinct()
    return whole.join(proper, ["n", "prefix"], "left_anti").select("conv_id", "n")


def without_markers(text: Column) -> Column:
    """``text`` with the template's own markers spaced out, so that no text can pose as a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")


def format_conversations(conversations: DataFrame, default_role: str = "user") -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns and text in the ChatML template.

    Markers of the template inside a role or text are spaced out, as in ``< |im_end| >``.
    A null role counts as ``default_role`` and a null text as empty. Exact repeats of a turn
    (same conversation, turn, role and text) count once, rows without conv_id are left out
    as they belong to no conversation, other columns are ignored, and no rows give no rows.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(default_role)).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    kept = turns.join(maximal_conversations(turns).select("conv_id"), "conv_id", "left_semi")
    rendered = F.concat(F.lit("<|im_start|>"), without_markers(F.col("role")), F.lit("\n"), without_markers(F.col("text")), F.lit("<|im_end|>\n"))
    parts = F.array_sort(F.collect_list(F.struct("turn", "role", "text", rendered.alias("rendered"))))
    return kept.groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.array_join(parts["rendered"], "").alias("text"))
