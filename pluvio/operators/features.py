"""Station time-series features and the next-day rain label (gold).

Every feature is a window function over one specification,
``partitionBy(station_id).orderBy(date)``, so the whole gold layer costs one shuffle
by station and one sort; the frames differ only in their row bounds. Frames count
rows, not calendar days: a missing date is bridged, as the model expects.

A window partition holds one station's daily rows (one per day, about 36,500 per
station-century), so even a station that delivers far more hourly rows than the
others does not make a large partition here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pluvio.functions.cells import exact_sum, seasonal_encoding
from pluvio.schemas import GOLD_COLUMNS, SILVER_COLUMNS

WET_MM = 1.0
# Rows need this much history to enter gold.
REQUIRED_HISTORY = ["precip_lag_2d", "precip_sum_7d", "pressure_change_24h"]


STATION = ("station_id",)


def station_window(keys: tuple[str, ...] = STATION, order: str = "date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def _frame(n: int, keys: tuple[str, ...] = STATION) -> WindowSpec:
    return station_window(keys).rowsBetween(-(n - 1), Window.currentRow)


def rolling_sum(c: str, n: int, keys: tuple[str, ...] = STATION) -> Column:
    """Sum over this row and the n-1 before it, in exact decimal; null until n rows exist."""
    f = _frame(n, keys)
    return F.when(F.count(F.lit(1)).over(f) == n, exact_sum(c, f))


def rolling_mean(c: str, n: int, keys: tuple[str, ...] = STATION) -> Column:
    """Mean over this row and the n-1 before it; null unless all n values exist."""
    f = _frame(n, keys)
    return F.when(F.count(c).over(f) == n, F.avg(c).over(f))


def rolling_wet_days(c: str, n: int, wet_mm: float = WET_MM, keys: tuple[str, ...] = STATION) -> Column:
    """Rows of the last n with rain >= wet_mm; null until n rows exist."""
    f = _frame(n, keys)
    wet = F.coalesce(F.col(c) >= F.lit(wet_mm), F.lit(False)).cast("int")
    return F.when(F.count(F.lit(1)).over(f) == n, F.sum(wet).over(f).cast("double"))


def dry_streak(c: str, wet_mm: float = WET_MM, keys: tuple[str, ...] = STATION, carried: str | None = None) -> Column:
    """Length of the run of rows with rain < wet_mm ending at this row; 0 on a wet or null row.

    `carried` names a column with the streak already known for a station's first row here,
    when earlier rows are left out.
    """
    running = station_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(station_window(keys))
    not_dry = ~F.coalesce(F.col(c) < F.lit(wet_mm), F.lit(False))
    last_break = F.max(F.when(not_dry, rn)).over(running)
    before = F.lit(0) if carried is None else F.coalesce(1 - F.first(carried).over(running), F.lit(0))
    return (rn - F.coalesce(last_break, before)).cast("double")


def next_day_target(c: str, wet_mm: float = WET_MM, keys: tuple[str, ...] = STATION) -> tuple[Column, Column]:
    """Tomorrow's rain (next row) and its 0/1 label; a missing tomorrow counts as 0."""
    nxt = F.lead(c).over(station_window(keys))
    return nxt, F.coalesce(nxt >= F.lit(wet_mm), F.lit(False)).cast("int")


def all_station_features(silver: DataFrame, wet_mm: float = WET_MM, keys: tuple[str, ...] = STATION,
                         carried: str | None = None) -> DataFrame:
    """Silver plus all gold features, for every row (warm-up rows included).

    Stations with two rows on one date are left out, since their row order, and so
    every window feature, would be arbitrary. With further `keys`, such as the night on
    which the rows were known, each combination is a series of its own.
    """
    w = station_window(keys)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    precip_tomorrow, rain_tomorrow = next_day_target("precip_mm", wet_mm, keys)
    doy_sin, doy_cos = seasonal_encoding("date")
    repeated = F.coalesce(F.col("date") == F.lag("date").over(w), F.lit(False))
    more = [k for k in keys if k not in SILVER_COLUMNS]
    feats = silver.select(
        *SILVER_COLUMNS,
        *more,
        precip_tomorrow.alias("precip_tomorrow"),
        rain_tomorrow.alias("rain_tomorrow"),
        F.lag("precip_mm", 1).over(w).alias("precip_lag_1d"),
        F.lag("precip_mm", 2).over(w).alias("precip_lag_2d"),
        rolling_sum("precip_mm", 3, keys).alias("precip_sum_3d"),
        rolling_sum("precip_mm", 7, keys).alias("precip_sum_7d"),
        rolling_wet_days("precip_mm", 7, wet_mm, keys).alias("rain_days_7d"),
        (F.col("pressure_avg") - F.lag("pressure_avg").over(w)).alias("pressure_change_24h"),
        dry_streak("precip_mm", wet_mm, keys, carried).alias("dry_days"),
        rolling_mean("temp_avg", 3, keys).alias("temp_avg_3d"),
        rolling_mean("humidity_avg", 3, keys).alias("humidity_avg_3d"),
        doy_sin.alias("day_of_year_sin"),
        doy_cos.alias("day_of_year_cos"),
        F.max(repeated.cast("int")).over(whole).alias("_repeated_dates"),
    )
    return feats.where(F.col("_repeated_dates") == 0).select(*more, *GOLD_COLUMNS)


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Keep rows with the history the model needs; applied after every window."""
    cond = None
    for c in REQUIRED_HISTORY:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return features.where(cond)


def build_gold(silver: DataFrame, wet_mm: float = WET_MM) -> DataFrame:
    """Gold: silver plus the next-day label and the time-series features, without warm-up rows."""
    return drop_incomplete(all_station_features(silver, wet_mm))


def stations_with_repeated_dates(silver: DataFrame) -> DataFrame:
    """Stations that gold leaves out because they have two rows on one date."""
    return (
        silver.groupBy("station_id", "date")
        .count()
        .where(F.col("count") > 1)
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("repeated_dates"))
    )


def latest_observation(gold: DataFrame) -> DataFrame:
    """The newest row of every station (all columns)."""
    w = Window.partitionBy("station_id").orderBy(F.col("date").desc())
    return gold.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def longest_dry_spell(gold: DataFrame) -> DataFrame:
    """Per station, the greatest dry streak and the earliest date it was reached.

    A single grouped aggregation: `min` over a (-streak, date) struct picks the
    longest streak and, among equals, its earliest date, with map-side combining.
    """
    best = F.min(F.struct((-F.col("dry_days")).alias("neg"), F.col("date").alias("date")))
    return gold.groupBy("station_id").agg(best.alias("b")).select(
        "station_id", (-F.col("b.neg")).alias("longest"), F.col("b.date").alias("ended_on")
    )


# Reference statements (DuckDB) over a relation named `gold`.
LATEST_OBSERVATION_SQL = """
SELECT * FROM gold QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY date DESC) = 1
"""

LONGEST_DRY_SPELL_SQL = """
SELECT station_id, MAX(dry_days) AS longest, ARG_MIN(date, (-dry_days, date)) AS ended_on
FROM gold GROUP BY station_id
"""
