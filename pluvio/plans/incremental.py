"""Incremental jobs: merges of late feed rows and the streaming refreshes.

The stream jobs read an input table as a file stream (each landed Parquet file is
new input) and return the tables their micro-batches maintain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.config import new_output_dir, prepare_session, read_table
from pluvio.operators import merge
from pluvio.plans import training
from pluvio.plans.layers import catalog
from pluvio.streaming import jobs as streams

# Feed rows landed after this instant are merged into tables built from earlier rows.
LATE_CUTOFF = "2026-06-01 00:00:00"


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `<root>/<name>.parquet`, one file or a folder of them, as a file
    stream: each new file is new input.

    All files that wait form one micro-batch. Each batch revises the tables once, so batches
    of a fixed number of files would revise them the more often the more files wait.
    """
    prepare_session(spark)
    schema = read_table(spark, root, name).schema
    # As a pattern the path may name a file; a plain path would have to be a folder.
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(schema).parquet(path)


def _late_merge(spark: SparkSession, root: str, with_gold: bool) -> merge.FeedStore:
    prepare_session(spark)
    raw = read_table(spark, root, "hourly_obs")
    cutoff = F.lit(LATE_CUTOFF).cast("timestamp")
    return merge.merge_after_cutoff(spark, raw, catalog(spark, root), new_output_dir(spark, "late_merge"), cutoff,
                                    with_gold=with_gold)


def silver_merge_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Silver built from rows landed up to the cutoff, then merged with later rows."""
    return _late_merge(spark, root, with_gold=False).silver()


def incremental_gold_merge(spark: SparkSession, root: str) -> DataFrame:
    """Gold revised for every station whose silver changed after the late rows."""
    return _late_merge(spark, root, with_gold=True).gold()


def _feed_stream_store(spark: SparkSession, root: str, name: str, **kw) -> merge.FeedStore:
    return streams.feed_silver_stream(
        spark, table_stream(spark, root, "hourly_obs"), catalog(spark, root), new_output_dir(spark, name), **kw
    )


def stream_feed_silver(spark: SparkSession, root: str) -> DataFrame:
    return _feed_stream_store(spark, root, "stream_feed_silver").silver()


def stream_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    return _feed_stream_store(spark, root, "stream_gold", with_gold=True).gold()


def stream_station_quality(spark: SparkSession, root: str) -> DataFrame:
    return _feed_stream_store(spark, root, "stream_quality", with_quality=True).quality()


def stream_latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One current forecast per station, re-scored as streamed gold changes."""
    folder = new_output_dir(spark, "stream_forecast")
    bundle = f"{folder}/bundle"
    training.write_bundle(spark, root, bundle)
    streams.feed_silver_stream(
        spark, table_stream(spark, root, "hourly_obs"), catalog(spark, root), folder, forecast_bundle=bundle
    )
    return merge.read_if_there(spark, f"{folder}/tables/forecasts").drop(merge.PART)


def stream_payload_landing(spark: SparkSession, root: str) -> DataFrame:
    landed, _ = streams.payload_landing_stream(
        spark, table_stream(spark, root, "hourly_payloads"), new_output_dir(spark, "stream_payloads")
    )
    return spark.read.parquet(landed).drop("batch_id")


def stream_bronze_files(spark: SparkSession, root: str) -> DataFrame:
    silver, _ = streams.bronze_files_stream(
        spark, table_stream(spark, root, "station_files"), catalog(spark, root), new_output_dir(spark, "stream_bronze")
    )
    return spark.read.parquet(silver).drop("batch_id")
