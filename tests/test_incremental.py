"""Merges and streams end equal to a full rebuild; replays change nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pluvio import sqlref
from pluvio.config import read_table
from pluvio.operators import merge
from pluvio.streaming import jobs as streams
from tests.conftest import duck
from tests.helpers import assert_same_rows


def test_merging_same_rows_twice_changes_nothing(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    raw = read_table(spark, root, "hourly_obs")
    cat = read_table(spark, root, "station_catalog")
    store = merge.FeedStore(spark, f"{scratch_dir}/store", cat)
    late = raw.where(F.col("ingested_at") > F.lit("2026-06-01 00:00:00").cast("timestamp"))
    store.merge(raw)
    store.merge(late)
    store.merge(raw.sample(fraction=0.3, seed=5))
    con = duck(root)
    assert_same_rows(store.silver(), con.sql(sqlref.feed_silver_sql()).df())
    assert_same_rows(store.gold(), con.sql(sqlref.feed_gold_sql()).df())


def test_stream_in_several_files_equals_batch(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    # Land the feed as three files in arbitrary order, one per micro-batch.
    table = pq.read_table(f"{root}/hourly_obs.parquet")
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    n = table.num_rows
    order = [2, 0, 1]
    for i, part in enumerate(order):
        pq.write_table(table.slice(part * n // 3, (part + 1) * n // 3 - part * n // 3), f"{landing}/hourly_obs-{i}.parquet")
    for name in ["station_catalog"]:
        pq.write_table(pq.read_table(f"{root}/{name}.parquet"), f"{landing}/{name}.parquet")
    cat = read_table(spark, root, "station_catalog")
    stream = (
        spark.readStream.schema(read_table(spark, root, "hourly_obs").schema)
        .option("maxFilesPerTrigger", 1)
        .option("pathGlobFilter", "hourly_obs-*.parquet")
        .parquet(landing)
    )
    store = streams.feed_silver_stream(spark, stream, cat, f"{scratch_dir}/out", with_gold=True, with_quality=True)
    con = duck(root)
    assert_same_rows(store.silver(), con.sql(sqlref.feed_silver_sql()).df())
    assert_same_rows(store.gold(), con.sql(sqlref.feed_gold_sql()).df())
    # A restart finds no new input and leaves the tables as they are.
    again = streams.feed_silver_stream(spark, stream, cat, f"{scratch_dir}/out", with_gold=True)
    assert_same_rows(again.silver(), con.sql(sqlref.feed_silver_sql()).df())
