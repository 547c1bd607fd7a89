"""One job per published query: a function of (spark, root) returning a DataFrame.

`root` is the folder holding the input tables as `<name>.parquet` (hourly_obs,
station_catalog, station_files, station_archives, hourly_payloads, crop_files,
forecast_requests). Jobs that must persist a layer write it under a fresh folder of
the session's shared checkpoint location and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.config import new_output_dir, prepare_session, read_table, shared_dir
from pluvio.operators import features, gapfill, neighbours, replay, reports, servicegaps
from pluvio.plans import everything, medallion
from pluvio.plans.layers import catalog, feed_gold, feed_hourly, feed_silver
from pluvio.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from pluvio.sources import archives, crops, feed, layers, payloads, station_files


# ---------------------------------------------------------------- feed and layers
def upsert_hourly_feed(spark: SparkSession, root: str) -> DataFrame:
    """Current cleaned reading per station, date and hour of the landed feed."""
    return feed_hourly(spark, root)


def feed_cell_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per measure column, counts of valid, sentinel, empty, null and junk raw cells."""
    prepare_session(spark)
    return feed.feed_cell_audit(read_table(spark, root, "hourly_obs"))


def feed_duplicate_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per station, re-delivered station-hours and how many disagree."""
    prepare_session(spark)
    return feed.feed_duplicate_hours(read_table(spark, root, "hourly_obs"))


def feed_latency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month, how late feed rows land."""
    prepare_session(spark)
    return feed.feed_latency_profile(read_table(spark, root, "hourly_obs"))


def station_daily_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, the departure from the station's norm for the calendar week."""
    return reports.station_daily_anomalies(feed_silver(spark, root))


def station_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per station share of missing hourly measures and the 30 percent gate."""
    return feed.station_quality_gate(feed_hourly(spark, root))


def daily_rain_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: rain over the last seven rows, dry spell, rain tomorrow."""
    return feed_gold(spark, root).select(
        "station_id", "date", "precip_mm", "precip_sum_7d", "dry_days", "rain_tomorrow"
    )


def build_silver_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Daily station facts from the merged feed, written as silver Parquet."""
    out = new_output_dir(spark, "silver_from_feed")
    layers.write_parquet(feed_silver(spark, root), f"{out}/silver")
    return layers.read_layer(spark, f"{out}/silver", SILVER_SCHEMA)


def write_gold(spark: SparkSession, root: str, out: str) -> str:
    """Build gold from the feed and write it with its CSV twin and the list of stations
    left out for repeated dates; returns the gold Parquet path."""
    silver = feed_silver(spark, root)
    gold_path = f"{out}/gold"
    layers.write_layer(features.build_gold(silver), gold_path)
    layers.write_parquet(features.stations_with_repeated_dates(silver), f"{out}/gold_left_out")
    return gold_path


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold from the merged feed, written as Parquet with its CSV twin."""
    path = write_gold(spark, root, new_output_dir(spark, "gold"))
    return layers.read_layer(spark, path, GOLD_SCHEMA)


def register_gold_table(spark: SparkSession, root: str) -> DataFrame:
    """Gold written as Parquet and exposed as an external table for ad-hoc SQL."""
    out = new_output_dir(spark, "gold_table")
    path = write_gold(spark, root, out)
    name = layers.register_table(
        spark, "weather", "features_rain_d1", path, GOLD_SCHEMA, f"{shared_dir(spark)}/pluvio/weather.db"
    )
    return spark.sql(f"SELECT * FROM {name}")


def locale_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Gold written as the semicolon CSV twin and read back with the gold schema."""
    out = new_output_dir(spark, "gold_csv")
    layers.write_locale_csv(feed_gold(spark, root), f"{out}/gold_csv")
    return layers.read_locale_csv(spark, f"{out}/gold_csv", GOLD_SCHEMA)


def read_layer_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Gold read from Parquet, or from its CSV twin when the Parquet copy is unreadable."""
    path = write_gold(spark, root, new_output_dir(spark, "gold_layer"))
    return layers.read_layer(spark, path, GOLD_SCHEMA, verify=True)


def silver_history(spark: SparkSession, root: str) -> DataFrame:
    """Every nightly version of each station-day's measures, written as the history table."""
    prepare_session(spark)
    path = f"{new_output_dir(spark, 'silver_history')}/history"
    layers.write_parquet(replay.silver_history(read_table(spark, root, "hourly_obs")), path)
    return spark.read.parquet(path)


def rain_gauge_check(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month, its rain beside its nearest neighbours'."""
    stations = catalog(spark, root)
    path = f"{new_output_dir(spark, 'gauge_check')}/measured_days"
    layers.write_parquet(neighbours.measured_days(feed_hourly(spark, root), stations), path)
    measured = spark.read.parquet(path)
    placed = stations.join(measured, "station_id", "left_semi").dropDuplicates(["station_id"])
    return neighbours.rain_gauge_check(measured, neighbours.nearest_stations(placed))


# ---------------------------------------------------------------- gold reports
def latest_observation(spark: SparkSession, root: str) -> DataFrame:
    return features.latest_observation(feed_gold(spark, root))


def longest_dry_spell(spark: SparkSession, root: str) -> DataFrame:
    return features.longest_dry_spell(feed_gold(spark, root))


def list_stations(spark: SparkSession, root: str) -> DataFrame:
    return reports.list_stations(feed_gold(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.dataset_summary(feed_gold(spark, root))


def approx_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.dataset_summary(feed_gold(spark, root), approximate=True)


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_profile(feed_gold(spark, root))


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.station_coverage(feed_gold(spark, root))


def rain_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    return reports.rain_by_municipality(feed_gold(spark, root))


def climate_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.climate_summary(feed_gold(spark, root))


def climate_summary_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.climate_summary(feed_gold(spark, root), by_year=True)


def target_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.target_rate(feed_gold(spark, root))


def ordered_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.ordered_preview(feed_gold(spark, root), 5)


def density_by_class(spark: SparkSession, root: str) -> DataFrame:
    return reports.density_by_class(feed_gold(spark, root))


def box_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    return reports.box_stats_by_class(feed_gold(spark, root))


def approx_box_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    return reports.box_stats_by_class(feed_gold(spark, root), approximate=True)


def binned_scatter(spark: SparkSession, root: str) -> DataFrame:
    return reports.binned_scatter(feed_gold(spark, root))


def gated_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold of the stations that pass the hourly quality gate."""
    hourly = feed_hourly(spark, root)
    passing = feed.station_quality_gate(hourly).where("passes").select("station_id")
    silver = feed_silver(spark, root).join(passing, "station_id", "left_semi")
    out = new_output_dir(spark, "gated_gold")
    layers.write_parquet(features.build_gold(silver), f"{out}/gated_gold")
    return layers.read_layer(spark, f"{out}/gated_gold", GOLD_SCHEMA)



# ---------------------------------------------------------------- bronze files
def _files(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "station_files")


def bronze_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of bronze station files: usable or not, identity, missing roles."""
    return station_files.bronze_file_audit(_files(spark, root))


def identity_fallback_audit(spark: SparkSession, root: str) -> DataFrame:
    """Where each identity field of each usable bronze file came from."""
    return station_files.identity_fallback_audit(_files(spark, root), catalog(spark, root))


def write_silver_from_files(spark: SparkSession, files: DataFrame, cat: DataFrame, out: str) -> str:
    """Build silver from bronze files and write it with its CSV twin and the list of
    unusable files; fails when no file is usable. Returns the silver Parquet path."""
    unusable = station_files.unusable_files(files)
    layers.write_parquet(unusable, f"{out}/unusable_files")
    usable = station_files.bronze_file_audit(files).where("usable")
    if usable.isEmpty():
        raise RuntimeError("no usable bronze station file")
    path = f"{out}/silver"
    layers.write_layer(station_files.silver_from_files(files, cat), path)
    return path


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Daily facts from bronze station files, one row per file and date."""
    out = new_output_dir(spark, "silver_from_files")
    path = write_silver_from_files(spark, _files(spark, root), catalog(spark, root), out)
    return layers.read_layer(spark, path, SILVER_SCHEMA)


def extract_station_archives(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog station's file out of the yearly archives, landed as bronze files."""
    prepare_session(spark)
    out = new_output_dir(spark, "bronze_from_archives")
    extracted = archives.extract_archives(read_table(spark, root, "station_archives"), catalog(spark, root))
    layers.write_parquet(extracted, f"{out}/extracted")
    landed = spark.read.parquet(f"{out}/extracted")
    archives.land_bronze_files(archives.latest_per_file_name(landed), f"{out}/bronze").collect()
    return landed


def archive_member_inventory(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return archives.archive_member_inventory(read_table(spark, root, "station_archives"), catalog(spark, root))


# ---------------------------------------------------------------- weather service
def _payloads(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "hourly_payloads")


def land_hourly_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows of readable responses; failed ones are written to a side table."""
    p = _payloads(spark, root)
    out = new_output_dir(spark, "landed_payloads")
    layers.write_parquet(payloads.failed_payloads(p), f"{out}/failed_payloads")
    layers.write_parquet(payloads.land_hourly_payloads(p), f"{out}/hourly")
    return spark.read.parquet(f"{out}/hourly")


def payload_audit(spark: SparkSession, root: str) -> DataFrame:
    return payloads.payload_audit(_payloads(spark, root))


def build_silver_from_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Daily facts from the newest weather-service response per station-hour."""
    out = new_output_dir(spark, "silver_from_payloads")
    layers.write_parquet(payloads.silver_from_payloads(_payloads(spark, root), catalog(spark, root)), f"{out}/silver")
    return layers.read_layer(spark, f"{out}/silver", SILVER_SCHEMA)


def fill_feed_gaps_from_service(spark: SparkSession, root: str) -> DataFrame:
    """Daily facts of the feed with its missing readings filled from the weather service."""
    service = gapfill.service_hours_utc(payloads.newest_service_hours(_payloads(spark, root)))
    silver = gapfill.filled_silver(gapfill.fill_hours(feed_hourly(spark, root), service), catalog(spark, root))
    path = f"{new_output_dir(spark, 'filled_silver')}/silver"
    layers.write_parquet(silver, path)
    return spark.read.parquet(path)


def gold_from_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Gold from archives, station files, the feed and the weather service together."""
    landed = read_table(spark, root, "station_archives").unionByName(_files(spark, root))
    service = gapfill.service_hours_utc(payloads.newest_service_hours(_payloads(spark, root)))
    out = new_output_dir(spark, "all_sources")
    return everything.build(spark, landed, read_table(spark, root, "hourly_obs"), service, catalog(spark, root), out)


def plan_service_requests(spark: SparkSession, root: str) -> DataFrame:
    """The weather-service requests that are still needed to close the feed's rain gaps."""
    landed = payloads.land_hourly_payloads(_payloads(spark, root))
    return servicegaps.open_rain_periods(feed_hourly(spark, root), landed, catalog(spark, root))


def combined_silver(spark: SparkSession, root: str) -> DataFrame:
    """Daily facts of the three sources, matched by column name, tagged with `source`."""
    cat = catalog(spark, root)
    files = station_files.silver_from_files(_files(spark, root), cat)
    service = payloads.silver_from_payloads(_payloads(spark, root), cat)
    return (
        files.withColumn("source", F.lit("files"))
        .unionByName(feed_silver(spark, root).withColumn("source", F.lit("feed")))
        .unionByName(service.withColumn("source", F.lit("service")))
    )


def union_stations(spark: SparkSession, root: str) -> DataFrame:
    return combined_silver(spark, root)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_keys(combined_silver(spark, root))


# ---------------------------------------------------------------- crops
def _uploads(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "crop_files")


def parse_crop_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed crop rows of the accepted uploads; rejected uploads go to a side table."""
    uploads = _uploads(spark, root)
    out = new_output_dir(spark, "crops")
    layers.write_parquet(crops.rejected_uploads(uploads), f"{out}/rejected_uploads")
    return crops.parse_crop_files(uploads)


def crop_climate_join(spark: SparkSession, root: str) -> DataFrame:
    climate = reports.climate_summary(feed_gold(spark, root))
    return crops.join_crops(crops.parse_crop_files(_uploads(spark, root)), climate)


def crop_climate_join_by_year(spark: SparkSession, root: str) -> DataFrame:
    climate = reports.climate_summary(feed_gold(spark, root), by_year=True)
    return crops.join_crops(crops.parse_crop_files(_uploads(spark, root)), climate, by_year=True)


def crop_yield_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per crop, how strongly yield goes with the climate of the same municipality and year."""
    climate = reports.climate_summary(feed_gold(spark, root), by_year=True)
    return crops.yield_correlation(_uploads(spark, root), climate)


# ---------------------------------------------------------------- medallion run
def run_medallion(spark: SparkSession, root: str) -> DataFrame:
    """Archives or bronze files through silver to gold, with each layer's row count."""
    prepare_session(spark)
    return medallion.run_medallion(
        spark,
        read_table(spark, root, "station_archives"),
        read_table(spark, root, "station_files"),
        catalog(spark, root),
        new_output_dir(spark, "medallion"),
    )
