"""Backfills from a landing folder, gap filling, yield correlations and the scoring of stored gold."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from tests.helpers import CATALOG_SCHEMA, station_file
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pluvio.operators import gapfill
from pluvio.plans import backfill, jobs, training
from pluvio.schemas import GOLD_COLUMNS, SILVER_COLUMNS

def test_overlapping_sources_give_one_fact_per_day(spark, tmp_path):
    days = [f"2026/01/{d:02d}" for d in range(1, 15)]
    folder = tmp_path / "landing"
    (folder / "a").mkdir(parents=True)
    with zipfile.ZipFile(folder / "a" / "2026.zip", "w") as z:
        z.writestr("RS_T001_X_01.CSV", station_file("T001", dict.fromkeys(days[:10], 11)))
        z.writestr("RS_T001_X_02.CSV", station_file(None, dict.fromkeys(days[5:12], 12)))
        z.writestr("RS_T999_X_01.CSV", station_file("T999", dict.fromkeys(days, 13)))  # not in the catalog
        z.writestr("RS_T002_X_01.CSV", b"too short")
    (folder / "a" / "1_raw.csv").write_bytes(station_file("T001", dict.fromkeys(days[:2], 1)))
    (folder / "b_raw.csv").write_bytes(station_file("T001", dict.fromkeys(days[11:], 14)))
    (folder / "note.txt").write_text("not a station file")
    catalog = spark.createDataFrame([("T001", 1, "Um", -31.0, -52.0), ("T002", 2, "Dois", None, None)], CATALOG_SCHEMA)
    gold = backfill.backfill(spark, f"file://{folder}", catalog, f"{tmp_path}/out").collect()
    silver = {r.date.day: r.temp_avg for r in spark.read.parquet(f"{tmp_path}/out/silver").collect()}
    assert silver == {**dict.fromkeys(range(1, 6), 11), **dict.fromkeys(range(6, 12), 12), **dict.fromkeys(range(12, 15), 14)}
    assert {r.date.day for r in gold} == set(range(7, 15))
    unusable = {r.path.rsplit("/", 1)[-1]: r.missing for r in spark.read.parquet(f"{tmp_path}/out/unusable_files").collect()}
    assert unusable == {"note.txt": None, "T002_.csv": None}
    assert backfill.backfill(spark, f"file://{folder}", catalog, f"{tmp_path}/again").exceptAll(spark.createDataFrame(gold, spark.read.parquet(f"{tmp_path}/out/gold").schema)).count() == 0


def test_backfill_needs_a_usable_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x_raw.csv").write_text("nothing")
    with pytest.raises(RuntimeError, match="no usable"):
        backfill.backfill(spark, f"file://{tmp_path}/in", spark.createDataFrame([], CATALOG_SCHEMA), f"{tmp_path}/out")


def test_service_fills_only_what_the_feed_lacks(spark):
    measures = "precip double, pressure double, temp double, temp_max double, temp_min double, humidity double, wind double"
    day = dt.date(2026, 1, 2)
    feed = spark.createDataFrame(
        [("T1", day, 1, 5.0, None, 1000.0, 20.0, 21.0, 19.0, 50.0, None), ("T1", day, 2, None, 1.0, None, None, None, None, None, None)],
        f"station_id string, date date, hour int, radiation double, {measures}")
    hours = spark.createDataFrame(
        [("T1", dt.datetime(2026, 1, 1, 22), 0.4, 900.0, 1.0, 1.0, 1.0, 1.0, 3.0), ("T1", dt.datetime(2026, 1, 1, 23, 30), 9.0, *[9.0] * 6),
         ("T2", dt.datetime(2026, 1, 2, 21), 0.6, *[2.0] * 6)],
        f"station_id string, obs_time timestamp_ntz, {measures}")
    filled = gapfill.fill_hours(feed, gapfill.service_hours_utc(hours))
    found = {r.station_id: r for r in gapfill.filled_silver(filled, spark.createDataFrame([], CATALOG_SCHEMA)).collect()}
    one, two = found["T1"], found["T2"]
    assert (one.precip_mm, one.pressure_avg, one.temp_avg, one.wind_speed, one.filled_cells, one.rain_hours) == (1.4, 1000.0, 20.0, 3.0, 2, 2)
    assert (two.date, two.precip_mm, two.solar_radiation, two.filled_cells, two.rain_hours) == (dt.date(2026, 1, 3), 0.6, 0.0, 7, 1)


def test_without_service_rows_silver_is_unchanged(spark, data_dir):
    root = f"{data_dir}/odd"
    catalog, hourly = jobs.catalog(spark, root), jobs.feed_hourly(spark, root)
    nothing = gapfill.service_hours_utc(jobs.payloads.newest_service_hours(spark.read.parquet(f"{root}/hourly_payloads.parquet").limit(0)))
    silver = gapfill.filled_silver(gapfill.fill_hours(hourly, nothing), catalog).select(*SILVER_COLUMNS)

    def rounded(df):  # means may differ in the last digit with the order of their rows
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    expected = rounded(jobs.feed_silver(spark, root))
    assert rounded(silver).exceptAll(expected).count() == 0 and silver.count() == expected.count()


def test_stored_gold_is_scored_from_two_locations(spark, data_dir, tmp_path):
    gold = training.feed_gold(spark, f"{data_dir}/sf0.001")
    gold.write.parquet(f"{tmp_path}/gold")
    stored = spark.read.parquet(f"{tmp_path}/gold")
    with pytest.raises(AnalysisException):
        training.score_gold_table(spark, f"{tmp_path}/nothing", f"{tmp_path}/nothing", f"{tmp_path}/x")
    training.save_forest(stored, f"{tmp_path}/bundle")
    with pytest.raises(AnalysisException):
        training.score_gold_table(spark, f"{tmp_path}/nothing", f"{tmp_path}/bundle", f"{tmp_path}/x")
    first = training.score_gold_table(spark, f"{tmp_path}/gold", f"{tmp_path}/bundle", f"{tmp_path}/one")
    assert first.count() == stored.count()
    latest = training.forecast_latest(stored, f"{tmp_path}/bundle")
    assert latest.exceptAll(first).count() == 0
    # Gold rows added later leave the other forecasts as they are.
    stored.limit(3).withColumn("date", F.date_add("date", 9999)).select(*GOLD_COLUMNS).write.mode("append").parquet(f"{tmp_path}/gold")
    second = training.score_gold_table(spark, f"{tmp_path}/gold", f"{tmp_path}/bundle", f"{tmp_path}/two")
    assert second.count() == first.count() + 3 and first.exceptAll(second).count() == 0
