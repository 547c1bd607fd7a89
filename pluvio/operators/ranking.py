"""Exact ranks, quantiles and ROC-AUC without gathering a group into one task.

Exact order statistics need the rank of every value inside its group. A window
partitioned by the group would put a whole group (say, all rows of one rain class,
or one model feature) into a single task. Instead:

1. equal values are merged first with a grouped count (map-side combined);
2. approximate quantiles split each group's value range into `buckets` ranges
   (a small table: groups x buckets boundaries);
3. per-bucket totals (again a small table) give each bucket's offset by a prefix sum;
4. a window partitioned by (group, bucket) ranks the values inside one bucket only,
   so each window task holds about 1/buckets of a group's distinct values.

The result is exact: approximate boundaries only decide which bucket a value goes
to, never its rank.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _run_length(buckets: int) -> int:
    return math.isqrt(buckets)


def approximate_bounds(value: str, buckets: int) -> Column:
    """Aggregate: approximate quantiles that cut a column into `buckets` ranges, ascending
    and in short runs, so that `bucket_of_value` need not compare a value with all of them."""
    bounds = F.percentile_approx(value, [i / buckets for i in range(1, buckets)], 10 * buckets)
    length = _run_length(buckets)
    return F.transform(F.sequence(F.lit(1), F.size(bounds), F.lit(length)), lambda i: F.slice(bounds, i, length))


def bucket_of_value(runs: str, value: str, buckets: int) -> Column:
    """How many of the `approximate_bounds` in `runs` are smaller than the value."""
    begun = F.size(F.filter(runs, lambda run: run[0] < F.col(value)))
    last = F.size(F.filter(F.get(runs, begun - 1), lambda b: b < F.col(value)))
    return F.when(begun > 0, (begun - 1) * _run_length(buckets) + last).otherwise(0)


def value_prefix(
    df: DataFrame,
    groups: list[str],
    value: str,
    weights: dict[str, F.Column] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Distinct values per group with their weights and the weights of smaller values.

    Returns `groups..., value, <w>, <w>_below` for every weight name `w` (default one
    weight `cnt` = row count). `<w>_below` sums `w` over strictly smaller values of
    the same group. Null values are ignored.
    """
    weights = weights or {"cnt": F.count(F.lit(1))}
    names = list(weights)
    merged = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(*[expr.cast("long").alias(n) if n == "cnt" else expr.alias(n) for n, expr in weights.items()])
    )
    buckets = max(2, buckets)
    bounds = merged.groupBy(*groups).agg(approximate_bounds(value, buckets).alias("_bounds"))
    # One row per group: its size is bounded by the number of groups, not by the data.
    bucketed = merged.join(F.broadcast(bounds), groups, "inner").select(
        *groups,
        value,
        *names,
        bucket_of_value("_bounds", value, buckets).alias("_bucket"),
    )
    totals = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(n).alias(f"_t_{n}") for n in names])
    prior = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{n}").over(prior), F.lit(0)).alias(f"_o_{n}") for n in names],
    )
    # At most groups x buckets rows.
    with_offsets = bucketed.join(F.broadcast(offsets), groups + ["_bucket"], "inner")
    within = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return with_offsets.select(
        *groups,
        value,
        *names,
        *[(F.col(f"_o_{n}") + F.coalesce(F.sum(n).over(within), F.lit(0))).alias(f"{n}_below") for n in names],
    )


def exact_quantiles(
    df: DataFrame, groups: list[str], value: str, probs: list[float], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    Quantile q of n sorted values sits at 0-based position (n-1)q; the result is
    v[floor] + (pos - floor) * (v[ceil] - v[floor]). Returns groups..., n, q<i> columns
    named `q0`, `q1`, ... in the order of `probs`.
    """
    pref = value_prefix(df, groups, value, buckets=buckets)
    sizes = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    targets = sizes.select(
        *groups,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        ((F.col("n") - 1) * F.lit(p)).alias("pos"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("t"),
    ).select(*groups, "n", "t.qi", "t.pos")
    ends = targets.select(
        *groups,
        "n",
        "qi",
        "pos",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("end"), F.floor("pos").cast("long").alias("r")),
                F.struct(F.lit("hi").alias("end"), F.ceil("pos").cast("long").alias("r")),
            )
        ).alias("e"),
    ).select(*groups, "n", "qi", "pos", "e.end", "e.r")
    # The target table has groups x len(probs) x 2 rows; it is broadcast and matched
    # to the one distinct value whose rank range covers each target rank.
    p, e = pref.alias("p"), F.broadcast(ends).alias("e")
    hit = p.join(
        e,
        [F.col(f"p.{g}") == F.col(f"e.{g}") for g in groups]
        + [F.col("e.r") >= F.col("p.cnt_below"), F.col("e.r") < F.col("p.cnt_below") + F.col("p.cnt")],
        "inner",
    ).select(*[F.col(f"e.{g}").alias(g) for g in groups], "e.n", "e.qi", "e.pos", "e.end", F.col(f"p.{value}").alias("v"))
    per_q = hit.groupBy(*groups, "n", "qi", "pos").agg(
        F.max(F.when(F.col("end") == "lo", F.col("v"))).alias("lo"),
        F.max(F.when(F.col("end") == "hi", F.col("v"))).alias("hi"),
    )
    interp = per_q.select(
        *groups,
        "n",
        "qi",
        (F.col("lo") + (F.col("pos") - F.floor("pos")) * (F.col("hi") - F.col("lo"))).alias("q"),
    )
    return interp.groupBy(*groups, "n").pivot("qi", list(range(len(probs)))).agg(F.first("q")).select(
        *groups, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))]
    )


def exact_auc(df: DataFrame, groups: list[str], score: str, label: str) -> DataFrame:
    """ROC-AUC per group: the chance a label-1 row outscores a label-0 row, ties half.

    Null scores are ignored; the AUC is null when a class is absent.
    """
    pos = F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long")
    neg = F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long")
    pref = value_prefix(df, groups, score, weights={"pos": pos, "neg": neg})
    # Twice the number of wins (a tie is half a win); exact while counts stay below 2^53.
    wins = pref.groupBy(*groups).agg(
        F.sum(
            F.lit(2.0) * F.col("pos").cast("double") * F.col("neg_below").cast("double")
            + F.col("pos").cast("double") * F.col("neg").cast("double")
        ).alias("wins2"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return wins.select(
        *groups,
        F.when(
            (F.col("P") > 0) & (F.col("N") > 0),
            F.col("wins2") / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double")),
        ).alias("auc"),
    )
