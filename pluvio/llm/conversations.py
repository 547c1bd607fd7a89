"""Collapse logged chat snapshots to maximal conversations and render them.

Chat logs often store the whole history again after every turn. A conversation is
dropped when its turns are the first turns of a longer one; of equal conversations
the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and hash every prefix.

    The rolling hash combines (place, role, text) of all turns so far. A prefix is known
    by two 64-bit hashes and its length. Windows stream a conversation's turns and can
    spill, so one of any length is safe.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("conv_id", "turn", "role", "text").dropDuplicates().withColumn("place", F.row_number().over(order))
    mark = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    nulls = [F.col(c).isNull() for c in ("role", "text")]
    for name, salt in (("h1", 1), ("h2", 2)):
        turn_hash = F.xxhash64(F.lit(salt), "place", *mark, *nulls)
        rows = rows.withColumn(name, F.bit_xor(turn_hash).over(so_far))
    return rows


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids (`conv_id`, `n_turns`) of conversations that no other one continues.

    Exact repeats of a row count once. Rows without a conv_id form one conversation. Null
    turns come last; ties are ordered by role, then text. Extra columns are ignored.
    """
    prefixes = _prefix_hashes(turns)
    last = prefixes.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    whole = (
        prefixes.join(last.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
        .where(F.col("place") == F.col("n_turns"))
        .select("conv_id", "n_turns", "h1", "h2")
    )
    inner = (
        prefixes.join(last.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
        .where(F.col("place") < F.col("n_turns"))
        .select(F.col("place").alias("n_turns"), "h1", "h2")
        .distinct()
    )
    key = ["n_turns", "h1", "h2"]
    first = whole.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"),
    )
    return first.join(inner, key, "left_anti").select("conv_id", "n_turns")


def format_conversations(
    turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>"
) -> DataFrame:
    """Render each maximal conversation as one text: `conv_id`, `n_turns`, `text`.

    A turn becomes opening, role, line feed, text, closing, line feed. Markers that occur
    inside a logged text or role get a space after their first character, so neither can
    forge a turn. A null role is `user`, a null text is empty.
    """
    keep = maximal_conversations(turns).withColumnRenamed("conv_id", "keep_id")
    body, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit("user"))
    for marker in (opening, closing):
        body, role = (F.replace(c, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}")) for c in (body, role))
    line = F.concat(F.lit(opening), role, F.lit("\n"), body, F.lit(closing + "\n"))
    rows = turns.select("conv_id", "turn", "role", "text").dropDuplicates()
    return (
        rows.join(keep, F.col("conv_id").eqNullSafe(F.col("keep_id")))
        .groupBy("conv_id", "n_turns")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text", line.alias("line")))
            ).alias("lines")
        )
        .select("conv_id", "n_turns", F.array_join("lines.line", "").alias("text"))
    )
