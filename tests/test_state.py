"""Tables that keep state stay right when rows go, files are many and inputs grow."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pluvio.config import read_table
from pluvio.functions.cells import exact_sum
from pluvio.operators import merge
from pluvio.plans import incremental, jobs, training
from pluvio.plans.layers import feed_silver
from pluvio.schemas import FEED_MEASURES
from pluvio.sources.feed import feed_latency_profile
from tests.helpers import assert_same_rows


def split_table(source: str, folder: str, name: str, parts: int) -> None:
    """Write a table as a folder of part files."""
    table = pq.read_table(f"{source}/{name}.parquet")
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/{name}.parquet/part-{i:05d}.parquet")


def test_emptied_partitions_are_replaced(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    rows = spark.createDataFrame([("A", 1), ("B", 2)], f"station_id string, {merge.PART} int")
    merge.replace_partitions(rows, path, [1, 2])
    merge.replace_partitions(rows.where("false"), path, [2])
    assert [r.station_id for r in merge.read_if_there(spark, path).collect()] == ["A"]


def test_only_an_absent_table_counts_as_absent(spark, scratch_dir):
    assert merge.read_if_there(spark, f"{scratch_dir}/nothing") is None
    os.makedirs(f"{scratch_dir}/damaged")
    with open(f"{scratch_dir}/damaged/part-0.parquet", "w") as f:
        f.write("not a parquet file")  # damaged on purpose
    with pytest.raises((PySparkException, Py4JError)):
        merge.read_if_there(spark, f"{scratch_dir}/damaged")


def test_tables_are_typed_before_the_first_merge(spark, data_dir, scratch_dir):
    store = merge.FeedStore(spark, scratch_dir, read_table(spark, f"{data_dir}/sf0.001", "station_catalog"))
    for table in (store.silver(), store.gold(), store.quality()):
        assert table.count() == 0 and "station_id" in table.columns


def test_streams_read_folders_of_part_files(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    for name in ("hourly_obs", "station_catalog", "hourly_payloads", "station_files"):
        split_table(source, scratch_dir, name, 3)
    assert_same_rows(incremental.stream_feed_silver(spark, scratch_dir), jobs.build_silver_from_feed(spark, source).toPandas())
    assert_same_rows(incremental.stream_payload_landing(spark, scratch_dir), jobs.land_hourly_payloads(spark, source).toPandas())


def test_new_rows_change_the_next_training_run(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    for name in ("hourly_obs", "station_catalog"):
        split_table(source, scratch_dir, name, 2)
    first = training.training_moments(spark, scratch_dir).toPandas()
    # Made-up readings: every station a second time, ten degrees warmer and landed later.
    rows = read_table(spark, source, "hourly_obs")
    warmer = rows.withColumn("temp", F.lit("35,5")).withColumn("ingested_at", F.lit("2026-10-31").cast("timestamp"))
    warmer.toPandas().to_parquet(f"{scratch_dir}/hourly_obs.parquet/part-9.parquet", coerce_timestamps="us")
    second = training.training_moments(spark, scratch_dir).toPandas()
    assert not first.equals(second)


def test_one_extreme_cell_does_not_stop_a_sum(spark):
    values = spark.createDataFrame([(0.1,)] * 10 + [(1e25,)], "v double")
    assert values.agg(exact_sum("v")).first()[0] == 1e25
    assert values.where("v < 1").agg(exact_sum("v")).first()[0] == 1.0


def test_a_sum_makes_the_decimal_once_per_value(spark, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Adaptive plans show their code only after they have run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        values = spark.range(10).selectExpr("id % 3 AS k", "id / 10 AS v")
        values.groupBy("k").agg(exact_sum("v")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert capsys.readouterr().out.count("BigDecimal.valueOf(") == 1


def test_latency_percentiles_are_values_that_occur(spark):
    # Made-up deliveries one to ten hours late, and one with no valid date.
    rows = [("A", "2024/03/05", "0100 UTC", f"2024-03-05 {1 + h:02d}:00:00") for h in range(1, 11)] + [("A", "", "0100", "2024-03-05 02:00:00")]
    raw = spark.createDataFrame(rows, "station_id string, obs_date string, obs_hour string, landed string")
    for name in ("source_file", *FEED_MEASURES):
        raw = raw.withColumn(name, F.lit("x"))
    got = feed_latency_profile(raw.withColumn("ingested_at", F.col("landed").cast("timestamp"))).collect()
    assert [tuple(r)[2:] for r in got] == [(10, 5.0, 9.0, 10.0, 10.0)]


def test_anomalies_of_a_week_sum_to_zero(spark, data_dir):
    got = jobs.station_daily_anomalies(spark, f"{data_dir}/sf0.001")
    sums = got.groupBy("station_id", F.weekofyear("date")).agg(F.sum("temp_anomaly").alias("t"), F.count("temp_avg").alias("n"), F.max("temp_days").alias("days"))
    assert sums.where("abs(t) > 1e-6 OR n <> days").count() == 0


def test_a_merge_adds_only_its_own_readings(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    raw = read_table(spark, root, "hourly_obs")
    store = merge.FeedStore(spark, scratch_dir, read_table(spark, root, "station_catalog"))
    store.merge(raw, with_gold=False)
    log = spark.read.parquet(store.readings_path).count()
    few = raw.where("substr(obs_hour, 1, 2) = '03'")
    assert few.count() > 0
    store.merge(few, with_gold=False)
    assert spark.read.parquet(store.readings_path).count() - log <= few.count()
    assert_same_rows(store.silver(), jobs.build_silver_from_feed(spark, root).toPandas())


def test_waiting_files_are_taken_in_one_batch(spark, data_dir, scratch_dir):
    split_table(f"{data_dir}/sf0.001", scratch_dir, "hourly_obs", 70)
    batches = []
    stream = incremental.table_stream(spark, scratch_dir, "hourly_obs").writeStream
    query = stream.foreachBatch(lambda batch, _: batches.append(batch.count())).option("checkpointLocation", f"{scratch_dir}/progress")
    query.trigger(availableNow=True).start().awaitTermination()
    assert batches == [read_table(spark, scratch_dir, "hourly_obs").count()]


def test_the_feed_is_shuffled_once_by_station_day(spark, data_dir):
    plan = feed_silver(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
