"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the characters over its
present share. A document's count is drawn by inverting the Poisson distribution of
that mean at a number hashed from its id, so a rerun or a recomputed task draws the
same counts. A large mean is split into equal parts whose counts are drawn independently
and added up, which has the same distribution. Documents are exploded by their counts and
shuffled globally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most sources whose rates are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
#: Largest mean drawn at once: exp(-mean) must not vanish.
MAX_MEAN = 500.0
#: Copies of a document listed at a time.
LISTED = 10_000


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) from a hash: 53 bits, never 0 or 1."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return (bits.cast("double") + 0.5) / F.lit(float(2**53))


def _poisson_part(rate: Column, u: Column) -> Column:
    """The smallest k whose cumulative Poisson probability reaches u, for a rate up to MAX_MEAN."""
    terms = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int"))
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("cdf"), F.lit(0).alias("k"))

    def step(s: Column, i: Column) -> Column:
        p = s.p * rate / i
        return F.when(s.cdf >= u, s).otherwise(
            F.struct(p.alias("p"), (s.cdf + p).alias("cdf"), i.alias("k"))
        )

    return F.when(F.exp(-rate) >= u, F.lit(0)).otherwise(F.aggregate(terms, start, step, lambda s: s.k))


def _poisson_count(rate: Column, *seeds: Column) -> Column:
    """A Poisson count of any mean, drawn from hashes of the seeds."""
    parts = F.greatest(F.ceil(rate / MAX_MEAN), F.lit(1)).cast("int")

    def add(total: Column, part: Column) -> Column:
        return total + _poisson_part(rate / parts, _uniform(*seeds, part))

    several = F.aggregate(F.sequence(F.lit(1), parts), F.lit(0).cast("long"), add)
    return F.when(rate <= MAX_MEAN, _poisson_part(rate, _uniform(*seeds)).cast("long")).otherwise(several)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, size: str = "text") -> DataFrame:
    """Per source, its characters and the mean number of times its documents appear.

    Without weights every source with text gets the same share. A source missing from
    `weights` gets none. Null is a source of its own; it can't have a stated weight.
    """
    sources = docs.groupBy(F.col("source").alias("mix_source")).agg(
        F.sum(F.coalesce(F.length(size), F.lit(0)).cast("double")).alias("mix_chars")
    )
    if weights is None:
        target = F.when(F.col("mix_chars") > 0, 1.0).otherwise(0.0)
    else:
        total = math.fsum(weights.values())
        if total <= 0 or min(weights.values()) < 0:
            raise ValueError("weights must be positive")
        pairs = [F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        target = F.coalesce(F.create_map(*pairs)[F.col("mix_source")], F.lit(0.0))
        target = F.when(F.col("mix_chars") > 0, target).otherwise(0.0)
    sources = sources.withColumn("mix_target", target)
    totals = sources.agg(F.sum("mix_chars").alias("all_chars"), F.sum("mix_target").alias("all_targets"))
    rate = F.col("mix_target") / F.col("all_targets") * F.col("all_chars") / F.col("mix_chars")
    return sources.join(F.broadcast(totals)).select(  # totals is one row
        "mix_source",
        "mix_chars",
        F.when(F.col("mix_target") > 0, rate).otherwise(0.0).alias("mix_rate"),
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 0, copy_column: str | None = "copy"
) -> DataFrame:
    """Documents repeated to their source's target share, in a global random order.

    Returns the columns of `docs` and, unless None, the copy's number from 0. Repeated
    rows draw the same count. Null ids and null or empty texts are rows like others; an
    empty table gives an empty one. Rows of a hot source spread by hash, not by source.
    """
    rates = repetition_rates(docs, weights).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rated = docs.join(rates, docs["source"].eqNullSafe(rates["mix_source"]))
    n = _poisson_count(F.col("mix_rate"), F.lit(seed), docs["doc_id"])
    counted = rated.select(*[docs[c] for c in docs.columns], n.alias("mix_n")).where("mix_n > 0")
    last = F.col("mix_n") - 1
    runs = counted.withColumn("mix_run", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(LISTED).cast("long"))))
    run = F.sequence("mix_run", F.least(last, F.col("mix_run") + (LISTED - 1)))
    copies = runs.withColumn("mix_copy", F.explode(run.cast("array<int>")))
    place = F.xxhash64(F.lit(seed + 1), docs["doc_id"], F.col("mix_copy"))
    mixed = copies.withColumn("mix_place", place).repartition("mix_place").sortWithinPartitions("mix_place")
    if copy_column:
        mixed = mixed.withColumn(copy_column, F.col("mix_copy"))
    return mixed.drop("mix_n", "mix_run", "mix_place", "mix_copy")
