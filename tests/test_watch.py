"""Service requests, gauge checks, silver history, thresholds, feature drift and gold from all sources."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.helpers import CATALOG_SCHEMA, station_file

from pluvio.operators import featurewatch, neighbours, replay, servicegaps
from pluvio.operators.daily import silver_from_hourly
from pluvio.plans import everything, jobs, training
from pluvio.plans.layers import feed_gold
from pluvio.schemas import GOLD_COLUMNS, HOURLY_FEED_SCHEMA, MODEL_FEATURES, SILVER_MEASURES
from pluvio.sources.feed import upsert_hourly_feed


@pytest.fixture(scope="module")
def gold(spark, data_dir):
    path = f"{spark.sparkContext.getCheckpointDir()}/watch_gold"
    feed_gold(spark, f"{data_dir}/sf0.001").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_open_rain_hours_against_a_count_by_hour(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    feed = jobs.upsert_hourly_feed(spark, root).select("station_id", "date", "hour", "precip").toPandas()
    service = jobs.land_hourly_payloads(spark, root).select("station_id", "obs_time").toPandas()
    known = set(spark.read.parquet(f"{root}/station_catalog.parquet").toPandas().station_id)
    hour, back = dt.timedelta(hours=1), dt.timedelta(hours=3)
    rows: dict = {}
    for r in feed.itertuples():
        if r.station_id in known and 0 <= r.hour <= 23:
            rows.setdefault(r.station_id, {})[dt.datetime.combine(r.date, dt.time()) + r.hour * hour - back] = r.precip == r.precip
    answered = {(r.station_id, r.obs_time.to_pydatetime()) for r in service.itertuples() if r.obs_time == r.obs_time}
    expected: dict = {}
    for station, hours in rows.items():
        at = min(hours)
        while at <= max(hours):
            if not hours.get(at) and (station, at) not in answered:
                expected[station, at.date()] = expected.get((station, at.date()), 0) + 1
            at += hour
    found = jobs.plan_service_requests(spark, root).collect()
    days = {(r.station_id, r.start_date + dt.timedelta(days=k)) for r in found for k in range((r.end_date - r.start_date).days + 1)}
    assert days == set(expected) and sum(r.open_hours for r in found) == sum(expected.values())
    starts = {(r.station_id, r.start_date) for r in found}
    assert all((s, d - dt.timedelta(days=1)) not in expected for s, d in starts) and len(starts) == len(found)


def test_answered_periods_need_no_request(spark):
    day = dt.date(2026, 1, 2)
    feed = spark.createDataFrame([("T1", day, 1, 0.2), ("T1", day, 5, None), ("T1", day, 6, 1.0), ("T9", day, 1, None)],
                                 "station_id string, date date, hour int, precip double")
    catalog = spark.createDataFrame([("T1", 1, "Um", None, None)], CATALOG_SCHEMA)
    none = spark.createDataFrame([], "station_id string, obs_time timestamp_ntz")
    (found,) = servicegaps.open_rain_periods(feed, none, catalog).collect()
    assert tuple(found) == ("T1", None, None, dt.date(2026, 1, 1), day, 4)
    hours = [("T1", dt.datetime(2026, 1, 1, 23)), ("T1", dt.datetime(2026, 1, 2, 0)), ("T1", dt.datetime(2026, 1, 2, 1)), ("T1", dt.datetime(2026, 1, 2, 2))]
    assert servicegaps.open_rain_periods(feed, spark.createDataFrame(hours, none.schema), catalog).count() == 0
    late = [*hours[1:], ("T1", dt.datetime(2026, 1, 1, 23, 30))]
    (found,) = servicegaps.open_rain_periods(feed, spark.createDataFrame(late, none.schema), catalog).collect()
    assert (found.start_date, found.end_date, found.open_hours) == (dt.date(2026, 1, 1), dt.date(2026, 1, 1), 1)


def test_a_dry_gauge_among_wet_neighbours(spark):
    places = [("A", 0.0, 0.0), ("B", 0.0, 1.0), ("C", 0.0, -1.0), ("D", 0.0, 179.0), ("E", 0.0, -179.5)]
    stations = spark.createDataFrame(places, "station_id string, lat double, lon double")
    near = {}
    for r in neighbours.nearest_stations(stations, 2).collect():
        near.setdefault(r.station_id, []).append(r.neighbour)
    assert near["A"] == ["B", "C"] and near["D"] == ["E", "B"] and near["E"] == ["D", "C"]
    days = [("A", 1, 0.0), ("B", 1, 0.9), ("C", 1, 1.1), ("A", 2, 0.0), ("B", 2, 0.9), ("A", 3, 0.0), ("C", 4, 9.0)]
    measured = spark.createDataFrame([(s, dt.date(2026, 1, d), mm) for s, d, mm in days], "station_id string, date date, precip_mm double")
    links = spark.createDataFrame([("A", "B"), ("A", "C")], "station_id string, neighbour string")
    (found,) = neighbours.rain_gauge_check(measured, links).collect()
    assert (found.station_id, found.month, found.days, found.precip_mm, found.missed_days) == ("A", dt.date(2026, 1, 1), 2, 0.0, 1)
    assert found.neighbour_mm == pytest.approx(1.9)


def test_history_holds_what_every_night_knew(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/hourly_obs.parquet")
    # Made-up landing times over six nights, so that many station-days change.
    landed = F.expr("timestamp'2026-06-29 00:00:00' + make_interval(0, 0, 0, 0, pmod(xxhash64(station_id, obs_date, obs_hour, source_file), 140))")
    raw = raw.withColumn("ingested_at", landed).cache()
    history = replay.silver_history(raw).toPandas()
    assert history.known_until.notna().any() and not history.duplicated(["station_id", "date", "known_from"]).any()
    none = spark.createDataFrame([], CATALOG_SCHEMA)
    for night in (dt.date(2026, 6, 30), dt.date(2026, 7, 2), dt.date(2027, 1, 1)):
        known = raw.where(F.col("ingested_at") <= F.lit(night).cast("timestamp"))
        expected = silver_from_hourly(upsert_hourly_feed(known), none).toPandas().sort_values(["station_id", "date"])
        then = history[(history.known_from <= night) & (history.known_until.isna() | (history.known_until > night))].sort_values(["station_id", "date"])
        assert list(zip(then.station_id, then.date)) == list(zip(expected.station_id, expected.date))
        for c in SILVER_MEASURES:
            assert np.allclose(then[c].astype(float), expected[c].astype(float), rtol=1e-8, atol=1e-8, equal_nan=True), c


def test_values_that_return_form_a_new_version(spark):
    def row(file: str, precip: str, day: int, hour: int = 5) -> tuple:
        return ("T1", file, "2026/01/01", "0100", precip, *[None] * 8, dt.datetime(2026, 1, day, hour))

    raw = spark.createDataFrame([row("a", "1,0", 2), row("b", "2,0", 3), row("c", "2", 4), row("d", "1,0", 6, 0)], HOURLY_FEED_SCHEMA)
    found = [(r.known_from.day, r.known_until and r.known_until.day, r.precip_mm) for r in replay.silver_history(raw).orderBy("known_from").collect()]
    assert found == [(3, 4, 1.0), (4, 6, 2.0), (6, None, 1.0)]


def test_threshold_is_chosen_on_past_rows(spark, gold, tmp_path):
    found = training.calibrate(gold, f"{tmp_path}/bundle").orderBy("threshold_pct").collect()
    (chosen,) = [r for r in found if r.chosen]
    assert len(found) == 99 and chosen.validation_f1 == max(r.validation_f1 for r in found)
    tests = training.Training(gold).scored("rf").toPandas()
    for r in found:
        rain = tests.probability >= r.threshold_pct / 100
        counts = [int((rain == a)[tests.label == b].sum()) for a, b in ((True, 1), (True, 0), (False, 1), (False, 0))]
        assert [r.tp, r.fp, r.fn, r.tn] == counts
        assert r.holdout_f1 == pytest.approx(2 * r.tp / (2 * r.tp + r.fp + r.fn) if r.tp else 0)
    meta = spark.read.parquet(f"{tmp_path}/bundle/metadata").first()
    assert meta.threshold == chosen.threshold_pct / 100
    empty = training.calibrate(gold.limit(0), f"{tmp_path}/none").where("chosen").collect()
    assert [tuple(r) for r in empty] == [(30, 0.0, True, 0, 0, 0, 0, 0.0)]


def test_feature_medians_and_drift_come_from_stored_months(spark, gold, tmp_path):
    path, last = f"{tmp_path}/summaries", dt.date(2026, 7, 1)
    training.add_months(gold.where(F.col("date") < F.lit(last)), path)
    before = featurewatch.feature_watch(spark.read.parquet(path)).toPandas()
    training.add_months(gold.where(F.col("date") >= F.lit(last)), path)
    after = featurewatch.feature_watch(spark.read.parquet(path)).toPandas()
    key = ["month", "feature"]
    kept = after[after.month < last].sort_values(key).reset_index(drop=True)
    assert len(after) > len(before) and before.sort_values(key).reset_index(drop=True).equals(kept)
    rows = gold.toPandas()
    rows["month"] = [d.replace(day=1) for d in rows.date]
    assert len(after) == rows.month.nunique() * len(MODEL_FEATURES)
    for r in after.itertuples():
        so_far = np.sort(rows[rows.month <= r.month][r.feature].dropna().to_numpy(float))
        own = np.sort(rows[rows.month == r.month][r.feature].dropna().to_numpy(float))
        same_month = [m < r.month and m.month == r.month.month for m in rows.month]
        earlier = np.sort(rows[same_month][r.feature].dropna().to_numpy(float))
        assert r.month_values == len(own)
        n, low, high = len(so_far), np.searchsorted(so_far, r.median) + 1, np.searchsorted(so_far, r.median, "right")
        assert low <= high and low - 0.01 * n - 1 <= (n + 1) / 2 <= high + 0.01 * n + 1
        if len(own) and len(earlier):
            at = np.concatenate([own, earlier])
            exact = np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(earlier, at, "right") / len(earlier)).max()
            assert abs(r.shift - exact) < 0.02
        else:
            assert r.shift != r.shift


def test_gold_takes_each_number_from_the_newest_source_that_has_it(spark, tmp_path):
    days = [f"2026/01/{d:02d}" for d in range(1, 15)]
    box = io.BytesIO()
    # Made-up station files: the archive's lies below the loose one, which landed later.
    with zipfile.ZipFile(box, "w") as z:
        z.writestr("RS_T1_X_01.CSV", station_file("T1", dict.fromkeys(days, 11)))
    landed = spark.createDataFrame(
        [("a/2026.zip", dt.datetime(2026, 2, 1), bytearray(box.getvalue())), ("b/T1_X_raw.csv", dt.datetime(2026, 2, 3), bytearray(station_file("T1", dict.fromkeys(days[:10], 12))))],
        "path string, modification_time timestamp, content binary")
    # The feed's cells: a newer temperature on one day, and an empty one that hides nothing.
    feed = [("T1", "f", day, "0000", None, None, None, temp, None, None, None, None, None, dt.datetime(2026, 3, 1)) for day, temp in ((days[8], "20,5"), (days[9], "-9999"))]
    raw = spark.createDataFrame(feed, HOURLY_FEED_SCHEMA)
    numbers = "service_precip double, service_pressure double, service_temp double, service_temp_max double, service_temp_min double, service_humidity double, service_wind double"
    service = spark.createDataFrame([("T1", dt.date(2026, 1, 14), 1, 0.6, *[13.0] * 6)], f"station_id string, date date, hour int, {numbers}")
    catalog = spark.createDataFrame([("T1", 7, "Um", None, None)], CATALOG_SCHEMA)
    found = everything.build(spark, landed, raw, service, catalog, f"{tmp_path}/out")
    rows = {r.date.day: r for r in found.collect()}
    assert found.columns == GOLD_COLUMNS and sorted(rows) == list(range(7, 15))
    assert [rows[d].temp_avg for d in range(7, 15)] == [12, 12, 20.5, 12, 11, 11, 11, 12]
    assert rows[14].precip_mm == 0.8 and (rows[7].municipio, rows[7].codigo_ibge, rows[7].altitude) == ("Um", 7, 10.0)
    again = everything.build(spark, landed.unionByName(landed), raw.unionByName(raw), service, catalog, f"{tmp_path}/again")
    assert again.exceptAll(found).count() == 0 and again.count() == len(rows)
