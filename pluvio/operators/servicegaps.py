"""Which weather-service requests would close the rain gaps of the hourly feed.

An hour of a day is a bit, so a station-day with any number of deliveries shrinks to one
integer before the shuffle, and only station-days, never station-hours, are laid out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.gapfill import TO_UTC

ALL_DAY = (1 << 24) - 1


def _local_hour() -> Column:
    """Hours since 1970 in the service's local time, of a row with UTC `date` and `hour`."""
    return F.unix_date("date") * 24 + F.col("hour") - TO_UTC


def _day_and_bit(hours: DataFrame, local: Column) -> DataFrame:
    split = hours.select("station_id", local.alias("at"))
    return split.selectExpr("station_id", "CAST(floor(at / 24) AS INT) AS day", "shiftleft(1, CAST(pmod(at, 24) AS INT)) AS bit")


def open_rain_periods(feed: DataFrame, service: DataFrame, catalog: DataFrame) -> DataFrame:
    """Runs of local days with an hour that neither side answers, per catalog station.

    `feed` holds the current readings. The hours from a station's first to its last reading
    count, also those without a reading; one is open if the feed has no rain number for it and
    `service` (landed response rows) no row at all, so that a null answer is not asked for
    again. Readings without an hour from 0 to 23 are ignored.
    """
    stations = catalog.dropDuplicates(["station_id"]).select("station_id", "lat", "lon")
    read = feed.where(F.col("hour").between(0, 23)).join(stations, "station_id", "left_semi")
    spans = read.groupBy("station_id").agg(F.min(_local_hour()).alias("first"), F.max(_local_hour()).alias("last"))

    full = (F.minute("obs_time") == 0) & (F.second("obs_time") == 0)
    answered = service.where(full).withColumns({"date": F.to_date("obs_time"), "hour": F.hour("obs_time") + TO_UTC})
    known = _day_and_bit(read.where(F.col("precip").isNotNull()), _local_hour()).unionByName(_day_and_bit(answered, _local_hour()))
    known = known.groupBy("station_id", "day").agg(F.bit_or("bit").alias("known"))

    days = spans.selectExpr("*", "explode(sequence(CAST(floor(first / 24) AS INT), CAST(floor(last / 24) AS INT))) AS day")
    from_first = F.expr(f"CASE WHEN day * 24 < first THEN shiftleft({ALL_DAY}, CAST(pmod(first, 24) AS INT)) ELSE {ALL_DAY} END")
    to_last = F.expr(f"CASE WHEN day * 24 + 23 > last THEN shiftright({ALL_DAY}, CAST(23 - pmod(last, 24) AS INT)) ELSE {ALL_DAY} END")
    looked_at = from_first.bitwiseAND(to_last).bitwiseAND(F.lit(ALL_DAY))
    gaps = days.join(known, ["station_id", "day"], "left").withColumn(
        "hours", F.bit_count(looked_at.bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0)))))
    )
    # Consecutive days keep the same distance from their row number.
    run = F.col("day") - F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    periods = gaps.where("hours > 0").withColumn("run", run).groupBy("station_id", "run").agg(
        F.date_from_unix_date(F.min("day")).alias("start_date"), F.date_from_unix_date(F.max("day")).alias("end_date"),
        F.sum("hours").cast("long").alias("open_hours"),
    )
    return periods.join(stations, "station_id").select("station_id", "lat", "lon", "start_date", "end_date", "open_hours")
