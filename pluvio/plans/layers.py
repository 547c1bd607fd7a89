"""Shared building blocks of the jobs: each input table to its silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.config import prepare_session, read_table
from pluvio.operators.daily import silver_from_hourly
from pluvio.operators.features import build_gold
from pluvio.sources.feed import upsert_hourly_feed


def feed_hourly(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return upsert_hourly_feed(read_table(spark, root, "hourly_obs"))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_catalog")


def feed_silver(spark: SparkSession, root: str) -> DataFrame:
    return silver_from_hourly(feed_hourly(spark, root), catalog(spark, root))


def feed_gold(spark: SparkSession, root: str) -> DataFrame:
    return build_gold(feed_silver(spark, root))
