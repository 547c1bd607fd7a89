"""Reports, joins and look-ups against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pluvio.functions.cells import rain_decision, rain_status
from pluvio.operators import forecast, prep, reports
from pluvio.schemas import GOLD_SCHEMA

DAY = dt.date(2026, 1, 1)


def test_repeated_station_days_name_their_sources(spark):
    rows = [("A", DAY, "feed"), ("A", DAY, "files"), ("A", DAY, "feed"), ("B", DAY, "feed"), ("A", None, "files")]
    found = reports.duplicate_keys(spark.createDataFrame(rows, "station_id string, date date, source string")).collect()
    assert [tuple(r) for r in found] == [("A", DAY, 2, ["feed", "files"])]


def test_density_is_the_sum_of_its_kernels(spark):
    values = {0: [1.0, 2.0, 4.0], 1: [5.0, 5.5], 2: [3.0]}
    rows = [(c, v) for c, vs in values.items() for v in vs] + [(0, None)]
    found = reports.density_by_class(spark.createDataFrame(rows, "rain_tomorrow int, pressure_change_24h double"), points=20).collect()
    assert len(found) == 40  # a single value has no spread
    for r in found:
        vs = values[r.rain_tomorrow]
        mean = sum(vs) / len(vs)
        h = math.sqrt(sum((v - mean) ** 2 for v in vs) / (len(vs) - 1)) * len(vs) ** -0.2
        expected = sum(math.exp(-(((r.x - v) / h) ** 2) / 2) for v in vs) / (len(vs) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, expected, rel_tol=1e-9)


def test_requests_find_their_station_and_date(spark):
    gold = spark.createDataFrame([("A1", DAY), ("A1", DAY + dt.timedelta(1)), ("b2", DAY)], "station_id string, date date")
    asked = [(1, "a1", DAY), (2, "A1", None), (3, "B2", None), (4, "A1", DAY - dt.timedelta(1)), (5, "zz", None), (6, "A1 ", None)]
    requests = spark.createDataFrame(asked, "request_id int, station_id string, obs_date date")
    found = {r.request_id: (r.status, r.station_id, r.date and (r.date - DAY).days) for r in forecast.forecast_lookup(requests, gold).collect()}
    assert found == {1: ("ok", "A1", 0), 2: ("ok", "A1", 1), 3: ("ok", "b2", 0), 4: ("unknown_date", None, None),
                     5: ("unknown_station", None, None), 6: ("unknown_station", None, None)}


def test_decisions_include_the_threshold(spark):
    rows = spark.createDataFrame([(0.29999,), (0.3,), (0.9,)], "p double").select(rain_decision("p").alias("rain"))
    assert [tuple(r) for r in rows.select("rain", rain_status("rain")).collect()] == [(False, "Tempo Seco"), (True, "Risco de Chuva"), (True, "Risco de Chuva")]


def test_standardised_features(spark):
    train = spark.createDataFrame([(1.0, 7.0), (None, 7.0), (3.0, 7.0), (8.0, 7.0)], "a double, b double")
    own = prep.fit_preparation(train, ["a", "b"])
    assert own.medians == {"a": 3.0, "b": 7.0} and own.means["a"] == 3.75 and own.scales["b"] == 1.0
    scaled = [r[0] for r in train.select(F.round(own.scaled("a") * own.stds["a"], 9)).collect()]
    assert scaled == [-2.75, -0.75, -0.75, 4.25] and math.isclose(own.stds["a"], math.sqrt(26.75 / 4))


def test_summary_counts_repeated_keys_without_grouping_by_day(spark):
    keys = [("A", DAY), ("A", DAY), ("A", DAY + dt.timedelta(1)), ("B", DAY), ("B", None), (None, DAY)]
    rows = [tuple({"station_id": s, "date": d, "codigo_ibge": 1}.get(c) for c in GOLD_SCHEMA.names) for s, d in keys]
    gold = spark.createDataFrame(rows, GOLD_SCHEMA)
    for approximate in (False, True):
        found = {r.indicator: r.value for r in reports.dataset_summary(gold, approximate).collect()}
        assert (found["rows"], found["stations"], found["municipalities"], found["duplicate_keys"]) == ("6", "2", "1", "3")
    # Each group would hold sketches of several kB.
    plan = reports.dataset_summary(gold, approximate=True)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate(keys=[], " in plan and "keys=[station_id" not in plan
