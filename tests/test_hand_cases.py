"""Small hand-checked cases for cell cleaning, station windows and metrics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pluvio.functions.cells import cell_class, clean_numeric, parse_obs_date, radiation_mj
from pluvio.operators import features, metrics, ranking
from pluvio.schemas import SILVER_SCHEMA


def test_cell_cleaning(spark):
    # Made-up raw cells covering every class.
    cells = ["0,4", ",4", "-9999", "-9999,0", "", None, "NaN", "//", " 12 ", "1.5d", "Infinity"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(clean_numeric("c").alias("v"), cell_class("c").alias("k")).collect()
    assert [r.v for r in got] == [0.4, 0.4, None, None, None, None, None, None, 12.0, None, None]
    assert [r.k for r in got] == [
        "valid", "valid", "sentinel", "sentinel", "empty", "null", "junk", "junk", "valid", "junk", "junk"
    ]


def test_dates_and_radiation(spark):
    df = spark.createDataFrame([("2026/01/02", 1015.0), ("2026-01-03", 1025.0), ("31/12/2099", 0.0)], "d string, r double")
    got = df.select(parse_obs_date("d").alias("d"), radiation_mj("r").alias("mj")).collect()
    assert [r.d for r in got] == [dt.date(2026, 1, 2), dt.date(2026, 1, 3), None]
    assert [r.mj for r in got] == [1.01, 1.02, 0.0]


# One station in January 2026 with a missing 8th, a day of exactly 1.0 mm, a missing
# humidity and a missing pressure (made-up values).
WINDOW_DAYS = [
    (1, 0.0, 1010.0, 70.0), (2, 2.0, 1008.0, 80.0), (3, 0.0, 1012.0, 60.0), (4, 0.4, 1013.0, 65.0),
    (5, 1.0, 1009.0, 85.0), (6, 0.0, 1011.0, 75.0), (7, 0.0, 1014.0, 50.0), (9, 0.8, 1012.0, None),
    (10, 5.0, None, 90.0), (11, 0.0, 1006.0, 80.0), (12, 0.0, 1010.0, 70.0),
]
# day: (rain_tomorrow, precip_sum_7d, pressure_change_24h, humidity_avg_3d, dry_days, in gold)
EXPECTED = {
    1: (1, None, None, None, 1, False), 2: (0, None, -2, None, 0, False), 3: (0, None, 4, 70, 1, False),
    4: (1, None, 1, 68.3333333, 2, False), 5: (0, None, -4, 70, 0, False), 6: (0, None, 2, 75, 1, False),
    7: (0, 3.4, 3, 70, 2, True), 9: (1, 4.2, -2, None, 3, True), 10: (0, 7.2, None, None, 0, False),
    11: (0, 7.2, None, None, 1, False), 12: (0, 6.8, 4, 80, 2, True),
}


def _window_silver(spark):
    rows = [
        (dt.date(2026, 1, d), p, 10.0, 20.0, 15.0, h, pr, 2.0, 10.0, "T001", 4300000, "CAMPO", -31.5, -52.25, 13.4)
        for d, p, pr, h in WINDOW_DAYS
    ]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_window_case(spark):
    got = {r.date.day: r for r in features.all_station_features(_window_silver(spark)).collect()}
    gold_days = {r.date.day for r in features.build_gold(_window_silver(spark)).collect()}
    for day, (label, sum7, dp, hum3, dry, in_gold) in EXPECTED.items():
        r = got[day]
        assert r.rain_tomorrow == label, day
        assert (r.precip_sum_7d is None) if sum7 is None else math.isclose(r.precip_sum_7d, sum7), day
        assert (r.pressure_change_24h is None) if dp is None else math.isclose(r.pressure_change_24h, dp), day
        assert (r.humidity_avg_3d is None) if hum3 is None else math.isclose(r.humidity_avg_3d, hum3, rel_tol=1e-6), day
        assert r.dry_days == dry, day
        assert (day in gold_days) == in_gold, day
    assert got[12].precip_tomorrow is None and got[12].rain_tomorrow == 0


def test_repeated_dates_leave_station_out(spark):
    silver = _window_silver(spark)
    twice = silver.unionByName(silver.where(F.dayofmonth("date") == 3).withColumn("station_id", F.lit("T001")))
    other = silver.withColumn("station_id", F.lit("T002"))
    gold = features.build_gold(twice.unionByName(other))
    assert {r.station_id for r in gold.select("station_id").distinct().collect()} == {"T002"}


def test_median_and_population_deviation(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 10.0, None]], "v double").withColumn("g", F.lit(1))
    q = ranking.exact_quantiles(df, ["g"], "v", [0.5]).collect()[0]
    assert q.q0 == 2.5 and q.n == 4
    sd = df.agg(F.stddev_pop("v")).collect()[0][0]
    assert math.isclose(sd, 3.535534, rel_tol=1e-6)


@pytest.mark.parametrize("buckets", [2, 3, 256])
def test_quantiles_match_linear_interpolation(spark, buckets):
    import numpy as np

    vals = [float(x) for x in np.random.default_rng(7).integers(0, 50, 500)]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(vals)], "g int, v double")
    got = {r.g: r for r in ranking.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], buckets=buckets).collect()}
    for g in range(3):
        sub = np.array([v for i, v in enumerate(vals) if i % 3 == g])
        for i, p in enumerate([0.25, 0.5, 0.75]):
            assert math.isclose(got[g][f"q{i}"], float(np.quantile(sub, p)), rel_tol=1e-12)


def test_auc_and_f1(spark):
    scored = spark.createDataFrame(
        [(0.9, 1), (0.6, 0), (0.6, 1), (0.3, 1), (0.3, 0), (0.1, 0)], "probability double, label int"
    ).withColumn("model", F.lit("m"))
    auc = ranking.exact_auc(scored, ["model"], "probability", "label").collect()[0].auc
    assert math.isclose(auc, 7 / 9)
    f1 = metrics.f1_at_threshold(scored, ["model"]).collect()[0].f1
    assert math.isclose(f1, 0.75)


def test_auc_against_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    s = rng.integers(0, 20, 400).astype(float)
    y = rng.integers(0, 2, 400)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "score double, label int").withColumn(
        "g", F.lit(0)
    )
    pos, neg = s[y == 1], s[y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = ranking.exact_auc(df, ["g"], "score", "label").collect()[0].auc
    assert math.isclose(got, brute, rel_tol=1e-12)


def test_classification_report(spark):
    decided = spark.createDataFrame(
        [(1, True), (1, True), (1, False), (0, True), (0, False), (0, False), (0, False)], "label int, decision boolean"
    )
    rep = {r.label: r for r in metrics.classification_report(decided).collect()}
    assert math.isclose(rep["1"].precision, 2 / 3) and math.isclose(rep["1"].recall, 2 / 3)
    assert math.isclose(rep["0"].precision, 3 / 4) and math.isclose(rep["0"].recall, 3 / 4)
    assert math.isclose(rep["accuracy"].f1, 5 / 7) and rep["accuracy"].support == 7
    assert math.isclose(rep["weighted avg"].precision, (3 / 4 * 4 + 2 / 3 * 3) / 7)


def test_values_find_their_bucket(spark):
    values = [float(v * v % 101) for v in range(300)]
    for buckets in (2, 3, 10, 50):
        rows = spark.createDataFrame([(v,) for v in values], "v double")
        bounds = rows.agg(ranking.approximate_bounds("v", buckets).alias("runs"))
        found = rows.join(bounds).select("v", "runs", ranking.bucket_of_value("runs", "v", buckets).alias("bucket")).collect()
        assert max(len(found[0].runs), *map(len, found[0].runs)) <= 2 + 2 * buckets**0.5
        for r in found:
            assert r.bucket == sum(b < r.v for run in r.runs for b in run)
