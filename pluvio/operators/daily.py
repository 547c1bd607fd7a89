"""Hourly readings to station-day facts (silver) and the station identity lookup.

The roll-up is a grouped aggregation. Readings that already lie together by station-day,
as the feed's current ones do, are rolled up where they are; others are reduced to one row
per station-day and task before the shuffle. The station catalog is a dimension
of bounded size (one row per station); the join to it is left to the planner, which
broadcasts it while it stays under the broadcast threshold and falls back to a
sort-merge join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.cells import exact_sum, radiation_mj
from pluvio.schemas import SILVER_COLUMNS

# Identity used when neither the file nor the catalog knows better.
DEFAULT_CODIGO_IBGE = 4300000
DEFAULT_MUNICIPIO = "N/A"
DEFAULT_LAT = -31.0
DEFAULT_LON = -52.0
DEFAULT_ALTITUDE = 50.0


def daily_aggregates() -> list:
    """Station-day aggregates over hourly columns precip, temp, temp_min, temp_max,
    humidity, pressure, wind and radiation."""
    return [
        F.coalesce(exact_sum("precip"), F.lit(0.0)).alias("precip_mm"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        F.avg("temp").alias("temp_avg"),
        F.avg("humidity").alias("humidity_avg"),
        F.avg("pressure").alias("pressure_avg"),
        F.avg("wind").alias("wind_speed"),
        radiation_mj(F.coalesce(exact_sum("radiation"), F.lit(0.0))).alias("solar_radiation"),
    ]


def daily_rollup(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key (default station_id, date) with the daily aggregates."""
    keys = keys or ["station_id", "date"]
    return hourly.groupBy(*keys).agg(*daily_aggregates())


def catalog_identity(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog identity by exact station_id; defaults fill what the catalog lacks."""
    cat = catalog.select(
        "station_id",
        F.col("codigo_ibge").alias("_cat_ibge"),
        F.col("municipio").alias("_cat_name"),
        F.col("lat").alias("_cat_lat"),
        F.col("lon").alias("_cat_lon"),
    )
    joined = daily.join(cat, "station_id", "left")
    return joined.select(
        *[c for c in daily.columns if c not in ("codigo_ibge", "municipio", "lat", "lon", "altitude")],
        F.coalesce("_cat_ibge", F.lit(DEFAULT_CODIGO_IBGE).cast("bigint")).alias("codigo_ibge"),
        F.coalesce("_cat_name", F.lit(DEFAULT_MUNICIPIO)).alias("municipio"),
        F.coalesce("_cat_lat", F.lit(DEFAULT_LAT)).alias("lat"),
        F.coalesce("_cat_lon", F.lit(DEFAULT_LON)).alias("lon"),
        F.lit(DEFAULT_ALTITUDE).alias("altitude"),
    )


def silver_from_hourly(hourly: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily station facts with catalog identity, in silver column order."""
    return catalog_identity(daily_rollup(hourly), catalog).select(*SILVER_COLUMNS)
