"""Model preparation: out-of-time split, median filling and standardisation.

Medians and moments are statistics of the training rows; they are computed with
distributed aggregations and only the per-feature numbers (two dozen values) come
back to the driver, as model parameters do for any MLlib fit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.ranking import exact_quantiles
from pluvio.schemas import MODEL_FEATURES

CUTOFF = dt.date(2026, 7, 1)


def time_split(gold: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Adds `split`: 'train' before the cutoff date, 'test' from it on. No row is dropped."""
    return gold.withColumn(
        "split", F.when(F.col("date") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))
    )


def feature_values(df: DataFrame, features: list[str] = MODEL_FEATURES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Long form: one row per input row and feature (feature, position, value)."""
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f).cast("double").alias("value"))
          for i, f in enumerate(features)]
    )
    return df.select(*extra, F.explode(pairs).alias("fv")).select(*extra, "fv.feature", "fv.position", "fv.value")


def training_medians(train: DataFrame, features: list[str] = MODEL_FEATURES, approximate: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Median of each feature's non-null training values (mean of the two middle values
    when their count is even); features without values give no row."""
    long = feature_values(train, features)
    if approximate:
        return (
            long.where(F.col("value").isNotNull())
            .groupBy("feature", "position")
            .agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
            .select("feature", F.col("position").cast("int").alias("position"), "median")
        )
    q = exact_quantiles(long, ["feature", "position"], "value", [0.5])
    return q.select("feature", F.col("position").cast("int").alias("position"), F.col("q0").alias("median"))


@dataclass(frozen=True)
class Preparation:
    """Training statistics: kept features in order, their medians, means and scales."""

    features: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    stds: dict[str, float]

    def filled(self, f: str) -> F.Column:
        return F.coalesce(F.col(f).cast("double"), F.lit(self.medians[f]))

    def scaled(self, f: str) -> F.Column:
        return (self.filled(f) - F.lit(self.means[f])) / F.lit(self.scales[f])


def fit_preparation(train: DataFrame, features: list[str] = MODEL_FEATURES) -> Preparation:
    """Medians, then mean and population deviation of the median-filled features."""
    med_rows = training_medians(train, features).collect()
    medians = {r["feature"]: float(r["median"]) for r in med_rows}
    kept = [f for f in features if f in medians]
    filled = [F.coalesce(F.col(f).cast("double"), F.lit(medians[f])) for f in kept]
    aggs = []
    for f, c in zip(kept, filled):
        aggs += [F.avg(c).alias(f"m_{f}"), F.stddev_pop(c).alias(f"s_{f}")]
    row = train.agg(*aggs).collect()[0]
    means = {f: float(row[f"m_{f}"]) for f in kept}
    stds = {f: float(row[f"s_{f}"]) for f in kept}
    scales = {f: (stds[f] if stds[f] != 0 else 1.0) for f in kept}
    return Preparation(kept, medians, means, scales, stds)


def medians_frame(spark, prep: Preparation) -> DataFrame:
    return spark.createDataFrame(
        [(f, MODEL_FEATURES.index(f) + 1, prep.medians[f]) for f in prep.features],
        "feature string, position int, median double",
    )


def moments_frame(spark, prep: Preparation) -> DataFrame:
    return spark.createDataFrame(
        [(f, prep.means[f], prep.stds[f], prep.scales[f]) for f in prep.features],
        "feature string, mean double, std double, scale double",
    )


def feature_matrix(split_gold: DataFrame, prep: Preparation) -> DataFrame:
    """Per gold row: split, label, median-filled features and standardised features."""
    return split_gold.select(
        "station_id",
        "date",
        "split",
        F.col("rain_tomorrow").cast("int").alias("label"),
        F.array(*[prep.filled(f) for f in prep.features]).alias("features"),
        F.array(*[prep.scaled(f) for f in prep.features]).alias("scaled"),
    )


# Reference statements (DuckDB) over a relation named `gold`.
TIME_SPLIT_SQL = """
SELECT station_id, date, CASE WHEN date < DATE '2026-07-01' THEN 'train' ELSE 'test' END AS split FROM gold
"""

TRAINING_MEDIANS_SQL = """
SELECT v.feature, CAST(v.position AS INTEGER) AS position, QUANTILE_CONT(v.value, 0.5) AS median
FROM gold, (VALUES
        ('precip_mm', 1, precip_mm),
        ('precip_lag_1d', 2, precip_lag_1d),
        ('precip_lag_2d', 3, precip_lag_2d),
        ('precip_sum_3d', 4, precip_sum_3d),
        ('precip_sum_7d', 5, precip_sum_7d),
        ('rain_days_7d', 6, rain_days_7d),
        ('dry_days', 7, dry_days),
        ('temp_min', 8, temp_min),
        ('temp_max', 9, temp_max),
        ('temp_avg', 10, temp_avg),
        ('temp_avg_3d', 11, temp_avg_3d),
        ('humidity_avg', 12, humidity_avg),
        ('humidity_avg_3d', 13, humidity_avg_3d),
        ('pressure_avg', 14, pressure_avg),
        ('pressure_change_24h', 15, pressure_change_24h),
        ('wind_speed', 16, wind_speed),
        ('solar_radiation', 17, solar_radiation),
        ('day_of_year_sin', 18, day_of_year_sin),
        ('day_of_year_cos', 19, day_of_year_cos),
        ('altitude', 20, altitude),
        ('lat', 21, lat),
        ('lon', 22, lon)) AS v(feature, position, value)
WHERE gold.date < DATE '2026-07-01' AND v.value IS NOT NULL
GROUP BY v.feature, v.position
"""
