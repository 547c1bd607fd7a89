"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a narrow table that one task takes at least.
TASK_ROWS = 200_000


def in_large_parts(rows: DataFrame, n: int) -> DataFrame:
    """A narrow table of about `n` rows in no more partitions than its size asks for.

    Every task leaves files of its own at each shuffle and checkpoint. Over a small table that
    is worked on again and again, those of the session's many tasks would outgrow its rows.
    """
    return rows.coalesce(1 + n // TASK_ROWS)


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: `id`, `component`.

    `links` has the columns a and b. Alternates between hanging each node's larger and its
    smaller neighbours on the smallest one, which flattens any graph to stars in few
    rounds. Each round aggregates before it shuffles and cuts its lineage by a checkpoint.
    """
    both = links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    edges, before = both.distinct().checkpoint(), None
    n = edges.count()  # no round adds links
    edges = in_large_parts(edges, n)
    while True:
        ways = in_large_parts(edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high"))), n)
        least = ways.groupBy(F.col("low").alias("node")).agg(F.least(F.min("high"), F.first("low")).alias("least"))
        hung = ways.where("high > low").join(least, F.col("low") == F.col("node"))
        stars = in_large_parts(in_large_parts(hung, n).select(F.col("least").alias("low"), "high").distinct(), n)
        below = stars.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        hung = in_large_parts(stars.join(below, F.col("high") == F.col("node")), n)
        ends = hung.select(F.col("least").alias("low"), "high").unionByName(hung.select(F.col("least").alias("low"), F.col("low").alias("high")))
        edges = in_large_parts(in_large_parts(ends.where("low < high"), n).distinct(), n).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first()
        if now == before:
            break
        before = now
    roots = in_large_parts(edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct(), n)
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)
