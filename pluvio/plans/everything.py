"""Build gold from everything landed, so that no source's gap hides another's reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.cells import clean_numeric
from pluvio.operators import gapfill
from pluvio.operators.daily import catalog_identity, daily_rollup
from pluvio.operators.features import build_gold
from pluvio.plans.backfill import station_sources
from pluvio.schemas import GATED_MEASURES, GOLD_SCHEMA, IDENTITY_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from pluvio.sources import layers, station_files
from pluvio.sources.feed import KEY, keyed_feed


def file_readings(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Hourly rows of station files as readings that landed with their file or archive."""
    # A member's path is its archive's up to the null character.
    rows = rows.withColumn("source", F.substring_index("path", "\0", 1))
    times = landed.groupBy(F.col("path").alias("source")).agg(F.max("modification_time").alias("landed_at"))
    return rows.join(times, "source").select(*KEY, "landed_at", "source", *GATED_MEASURES)


def feed_readings(raw: DataFrame) -> DataFrame:
    return keyed_feed(raw).select(
        *KEY, F.col("ingested_at").alias("landed_at"), F.col("source_file").alias("source"),
        *[clean_numeric(c).alias(c) for c in GATED_MEASURES],
    )


def newest_numbers(readings: DataFrame) -> DataFrame:
    """One row per station, date and hour: each measure's number from the reading landed last
    that has one, then from the greatest source, then the greatest number.

    Every measure is a maximum, so repeated readings change nothing and shrink before the shuffle.
    """
    def newest(c: str) -> F.Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct("landed_at", "source", F.col(c).alias("number"))))["number"].alias(c)

    return readings.where(F.col("hour").between(0, 23)).groupBy(*KEY).agg(*[newest(c) for c in GATED_MEASURES])


def with_identity(daily: DataFrame, from_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Silver rows with the identity that a station's files give, else the catalog's."""
    known = from_files.select("station_id", F.struct(*IDENTITY_COLUMNS[1:]).alias("of_file"))
    rows = catalog_identity(daily, catalog).join(known, "station_id", "left")
    # A file's identity is complete, as defaults fill what it lacks.
    chosen = {c: F.when(F.col("of_file").isNotNull(), F.col(f"of_file.{c}")).otherwise(F.col(c)) for c in IDENTITY_COLUMNS[1:]}
    return rows.withColumns(chosen).select(*SILVER_COLUMNS)


def build(spark: SparkSession, landed: DataFrame, raw: DataFrame, service: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Silver and gold from all sources, written below `out`; returns gold.

    `landed` holds station files and archives (path, modification_time, content), `raw` the
    feed's rows and `service` the weather service's hours, which fill only what is missing.
    """
    files = station_sources(landed, catalog)
    # Stored, so that files are parsed once and later plans don't carry the parser's expressions.
    layers.write_parquet(station_files.hourly_rows(files, catalog), f"{out}/file_rows")
    readings = feed_readings(raw).unionByName(file_readings(spark.read.parquet(f"{out}/file_rows"), landed))
    hourly = gapfill.fill_hours(newest_numbers(readings), service)
    silver = with_identity(daily_rollup(hourly), station_files.newest_identity(files, catalog), catalog)
    layers.write_parquet(silver, f"{out}/silver")
    layers.write_parquet(build_gold(layers.read_layer(spark, f"{out}/silver", SILVER_SCHEMA)), f"{out}/gold")
    return layers.read_layer(spark, f"{out}/gold", GOLD_SCHEMA)
