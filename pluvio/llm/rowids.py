"""Numbers for documents without an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stand-ins start here, after the ids of any counted table.
FIRST_STAND_IN = 1 << 62


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Add `row_id`, the doc_id or a stand-in of its own where that is null.

    Also returns the rows with a stand-in, or None if there are none. Those are written
    once, so that a recomputed task finds the same numbers.
    """
    nameless = docs.where("doc_id IS NULL")
    if nameless.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id")), None
    nameless = nameless.withColumn("row_id", F.monotonically_increasing_id() + F.lit(FIRST_STAND_IN)).checkpoint()
    named = docs.where("doc_id IS NOT NULL").withColumn("row_id", F.col("doc_id"))
    return named.unionByName(nameless), nameless
