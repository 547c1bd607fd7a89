"""Monthly summaries of the model's features: fill values and drift without old gold rows.

Each month leaves one KLL sketch per feature. Sketches merge, so the median up to any month
and the distribution of earlier years come from a few kilobytes per month, whatever number
of rows they stand for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.prep import feature_values
from pluvio.schemas import MODEL_FEATURES

#: Sketch size: ranks are off by about 0.2 % at most, and exact up to as many values.
SKETCH_K = 2000
#: Steps at which two distributions are compared; a step in between adds 1/GRID at most.
GRID = 400


def monthly_summaries(gold: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """(month, feature, month_values, sketch) of gold rows; a month comes from its own rows only."""
    values = feature_values(gold.withColumn("month", F.trunc("date", "month")), features, extra=("month",))
    return values.groupBy("month", "feature").agg(
        F.count("value").alias("month_values"), F.kll_sketch_agg_double("value", SKETCH_K).alias("sketch")
    )


def _largest_distance(pairs: DataFrame) -> DataFrame:
    """(month, feature, shift) of rows with two sketches: the greatest difference between the
    shares of their values up to any number."""
    steps = F.array(*[F.lit(i / GRID) for i in range(1, GRID + 1)])

    def points(sketch: str, step: int) -> Column:
        values = F.kll_sketch_get_quantile_double(sketch, steps)
        return F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(step).alias("step")))

    both = F.concat(points("sketch", 1), points("earlier_sketch", -1))
    net = pairs.select("month", "feature", F.explode(both).alias("p"))
    net = net.groupBy("month", "feature", "p.value").agg(F.sum("p.step").alias("net"))
    up_to = F.sum("net").over(Window.partitionBy("month", "feature").orderBy("value"))
    return net.withColumn("apart", F.abs(up_to)).groupBy("month", "feature").agg((F.max("apart") / GRID).alias("shift"))


def feature_watch(summaries: DataFrame) -> DataFrame:
    """Per month and feature: the median of all values so far and the month's `shift`, the
    greatest difference between its distribution and that of the same calendar month of all
    earlier years. Null where there is no value. Later months change no row.
    """
    so_far = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("feature", F.month("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.when(F.col("month_values") > 0, F.col("sketch"))
    merged = summaries.withColumn("sketch", filled).select(
        "month", "feature", "month_values", "sketch",
        F.sum("month_values").over(so_far).alias("values_so_far"),
        F.kll_merge_agg_double("sketch", SKETCH_K).over(so_far).alias("all_sketch"),
        F.coalesce(F.sum("month_values").over(earlier), F.lit(0)).alias("earlier_values"),
        F.kll_merge_agg_double("sketch", SKETCH_K).over(earlier).alias("earlier_sketch"),
    )
    shifts = _largest_distance(merged.where("month_values > 0 AND earlier_values > 0"))
    medians = merged.select(
        "month", "feature", "month_values",
        F.when(F.col("values_so_far") > 0, F.kll_sketch_get_quantile_double("all_sketch", F.lit(0.5))).alias("median"),
    )
    return medians.join(shifts, ["month", "feature"], "left")
