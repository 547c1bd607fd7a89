"""Weather-service responses: audit, landing as hourly rows and daily facts.

A response body holds an `hourly` object of parallel arrays, one entry per hour.
`from_json` reads it with a declared schema (an unreadable body gives NULL), and
`posexplode` over the time array turns the arrays into rows; every measure is read
at the same position, so a short or missing array gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.daily import catalog_identity, daily_rollup
from pluvio.schemas import SILVER_COLUMNS

# Measure arrays of a response and the hourly column each one feeds.
SERVICE_ARRAYS = {
    "temperature_2m": ["temp", "temp_max", "temp_min"],
    "relative_humidity_2m": ["humidity"],
    "precipitation": ["precip"],
    "surface_pressure": ["pressure"],
    "wind_speed_10m": ["wind"],
    "direct_normal_irradiance": [],
}
KMH_PER_MS = 3.6
BODY_SCHEMA = "hourly struct<time array<string>, " + ", ".join(f"{a} array<double>" for a in SERVICE_ARRAYS) + ">"
LANDED_COLUMNS = [
    "payload_id", "pos", "station_id", "obs_time", "date", "precip", "pressure", "radiation", "temp",
    "temp_max", "temp_min", "humidity", "wind",
]


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed `hourly` struct (null when unreadable) and `readable`."""
    # Parsed as the only entry of a list and as a field, a body with anything after its object
    # is invalid in one of them.
    entries = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<{BODY_SCHEMA}>>")
    field = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), "body struct<hourly struct<time array<string>>>")
    valid = (F.size(entries) == 1) & field["body"]["hourly"].isNotNull()
    parsed = payloads.withColumn("h", F.when((F.col("status_code") == 200) & valid, F.get(entries, 0)["hourly"]))
    return parsed.withColumn("readable", F.coalesce(F.col("h.time").isNotNull(), F.lit(False)))


def land_hourly_payloads(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One hourly row per readable payload and position of its time array; `keep`
    names payload columns to carry along."""
    p = parsed_payloads(payloads).where("readable")
    exploded = p.select("payload_id", "station_id", *keep, "h", F.posexplode("h.time").alias("pos", "t"))
    obs_time = F.try_to_timestamp(F.col("t"), F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz")

    def at(arr: str) -> F.Column:
        return F.get(F.col(f"h.{arr}"), F.col("pos"))

    temp = at("temperature_2m")
    return exploded.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "station_id",
        obs_time.alias("obs_time"),
        F.to_date(obs_time).alias("date"),
        at("precipitation").alias("precip"),
        at("surface_pressure").alias("pressure"),
        F.lit(None).cast("double").alias("radiation"),
        temp.alias("temp"),
        temp.alias("temp_max"),
        temp.alias("temp_min"),
        at("relative_humidity_2m").alias("humidity"),
        (at("wind_speed_10m") / F.lit(KMH_PER_MS)).alias("wind"),
        *keep,
    )


def failed_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that give no rows, with their status and whether the body was unreadable."""
    p = parsed_payloads(payloads)
    gives_rows = F.col("readable") & (F.size("h.time") > 0)
    return p.where(~gives_rows).select(
        "payload_id", "status_code", (~F.col("readable")).alias("unreadable")
    )


def payload_audit(payloads: DataFrame) -> DataFrame:
    """Per payload: readable, hours covered, null measure entries and retry flag.

    The retry flag compares a payload with earlier requests for the same station and
    window; the window partition is one request window, so it stays small.
    """
    p = parsed_payloads(payloads)
    hours = F.size("h.time")

    def nulls_in(arr: str) -> F.Column:
        present = F.size(F.filter(F.slice(F.coalesce(F.col(f"h.{arr}"), F.array().cast("array<double>")), 1,
                                          F.greatest(hours, F.lit(0))), lambda x: x.isNotNull()))
        return (hours - present).cast("long")

    null_values = sum((nulls_in(a) for a in SERVICE_ARRAYS), F.lit(0).cast("long"))
    w = Window.partitionBy("station_id", "start_date", "end_date").orderBy("requested_at", "payload_id")
    return p.select(
        "payload_id",
        "status_code",
        "readable",
        F.when(F.col("readable"), hours.cast("int")).alias("hours"),
        F.when(F.col("readable"), null_values).alias("null_values"),
        (F.row_number().over(w) > 1).alias("retry"),
    )


def newest_service_hours(payloads: DataFrame) -> DataFrame:
    """Landed hourly rows, keeping per (station_id, obs_time) the row of the newest
    response (greatest requested_at, then payload_id).

    A grouped max over a (requested_at, payload_id, row) struct: duplicates from
    retries are combined map-side.
    """
    landed = land_hourly_payloads(payloads, keep=("requested_at",))
    measures = ["precip", "pressure", "radiation", "temp", "temp_max", "temp_min", "humidity", "wind"]
    best = F.max(F.struct("requested_at", "payload_id", "date", *measures)).alias("b")
    return landed.where(F.col("obs_time").isNotNull()).groupBy("station_id", "obs_time").agg(best).select(
        "station_id", "obs_time", F.col("b.date").alias("date"), *[F.col(f"b.{m}").alias(m) for m in measures]
    )


def silver_from_payloads(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily station facts (local dates) from the newest response per station-hour."""
    hourly = newest_service_hours(payloads)
    return catalog_identity(daily_rollup(hourly), catalog).select(*SILVER_COLUMNS)
