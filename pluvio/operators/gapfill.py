"""Fill missing readings of the hourly feed from the weather service, cell by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.daily import catalog_identity, daily_aggregates
from pluvio.schemas import SILVER_COLUMNS
from pluvio.sources.feed import KEY

#: Measures that the service can fill; it has no reading of the feed's radiation.
FILLED = ["precip", "pressure", "temp", "temp_max", "temp_min", "humidity", "wind"]
#: Hours from the service's local time to UTC.
TO_UTC = 3


def service_hours_utc(hours: DataFrame) -> DataFrame:
    """The service's rows on the full hour, keyed like the feed by UTC date and hour."""
    full = (F.minute("obs_time") == 0) & (F.second("obs_time") == 0)
    utc = F.col("obs_time") + F.expr(f"INTERVAL {TO_UTC} HOURS")
    return hours.where(full).select(
        "station_id", F.to_date(utc).alias("date"), F.hour(utc).alias("hour"), *[F.col(c).alias(f"service_{c}") for c in FILLED]
    )


def fill_hours(feed: DataFrame, service: DataFrame) -> DataFrame:
    """One reading per station, date and hour of either side: the feed's numbers, and the
    service's where the feed has none. `filled` counts the latter."""
    joined = feed.select(*KEY, "radiation", *FILLED).join(service, KEY, "full_outer")
    filled = sum(((F.col(c).isNull() & F.col(f"service_{c}").isNotNull()).cast("int") for c in FILLED), F.lit(0))
    return joined.select(*KEY, "radiation", *[F.coalesce(c, f"service_{c}").alias(c) for c in FILLED], filled.alias("filled"))


def filled_silver(hourly: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily facts with `filled_cells`, the day's numbers that came from the service, and
    `rain_hours`, the hours with a rain reading: 0 tells an unmeasured day from a dry one."""
    daily = hourly.groupBy("station_id", "date").agg(
        *daily_aggregates(), F.sum("filled").alias("filled_cells"), F.count("precip").alias("rain_hours")
    )
    return catalog_identity(daily, catalog).select(*SILVER_COLUMNS, "filled_cells", "rain_hours")
