"""Forecast requests resolved to gold rows.

Requests name a station as typed (case ignored, spaces kept) and optionally a date.
Both lookups are equi-joins on the upper-cased code: against one row per code and
date, or against one row per code holding its latest date, so a popular station
never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_dates(gold: DataFrame) -> DataFrame:
    """(ukey, date, station_id): per upper-cased code and date, the smallest code."""
    return gold.groupBy(F.upper("station_id").alias("ukey"), "date").agg(F.min("station_id").alias("station_id"))


def forecast_lookup(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """(request_id, status, station_id, date) with status 'ok', 'unknown_station' or
    'unknown_date'; station and date are null unless the status is 'ok'."""
    dates = station_dates(gold)
    latest = dates.groupBy("ukey").agg(F.max(F.struct("date", "station_id")).alias("l")).select(
        "ukey", F.col("l.date").alias("l_date"), F.col("l.station_id").alias("l_station")
    )
    req = requests.select("request_id", F.upper("station_id").alias("ukey"), "obs_date")
    by_date = dates.select("ukey", F.col("date").alias("obs_date"), F.col("station_id").alias("d_station"))
    j = req.join(latest, "ukey", "left").join(by_date, ["ukey", "obs_date"], "left")
    known = F.col("l_date").isNotNull()
    dated = F.col("obs_date").isNotNull()
    station = F.when(known & dated, F.col("d_station")).when(known, F.col("l_station"))
    date = F.when(known & dated & F.col("d_station").isNotNull(), F.col("obs_date")).when(
        known & ~dated, F.col("l_date")
    )
    status = F.when(~known, F.lit("unknown_station")).when(station.isNull(), F.lit("unknown_date")).otherwise(
        F.lit("ok")
    )
    return j.select("request_id", status.alias("status"), station.alias("station_id"), date.alias("date"))
