"""Nightly replays and monthly retraining against separate rebuilds and fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.operators import features, models, prep, replay, walkforward
from pluvio.operators.daily import silver_from_hourly
from pluvio.plans import backtest, training
from pluvio.plans.layers import feed_gold
from pluvio.schemas import GOLD_COLUMNS
from pluvio.sources.feed import upsert_hourly_feed


@pytest.fixture(scope="module")
def gold(spark, data_dir):
    path = f"{spark.sparkContext.getCheckpointDir()}/backtest_gold"
    feed_gold(spark, f"{data_dir}/sf0.001").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_each_night_equals_gold_built_from_what_had_landed(spark, data_dir):
    root, nights, first = f"{data_dir}/odd", 5, dt.datetime(2026, 7, 1)
    raw = spark.read.parquet(f"{root}/hourly_obs.parquet")
    # Made-up landing times: days after June 20 land spread over the following nights.
    late = F.expr("timestamp'2026-06-29 00:00:00' + make_interval(0, 0, 0, 0, pmod(xxhash64(station_id, obs_date, obs_hour, source_file), 160))")
    raw = raw.withColumn("ingested_at", F.when(F.col("obs_date").substr(6, 5) >= "06/20", late).otherwise(F.col("ingested_at"))).cache()
    catalog = spark.read.parquet(f"{root}/station_catalog.parquet")
    versions = replay.day_versions(raw, catalog, first, nights).checkpoint()
    whole = replay.day_versions(raw, catalog, first, replay.NEVER - 1).checkpoint()
    spans = ["station_id", "date", "since", "until", "precip_mm"]
    assert replay.up_to_night(whole, nights).select(spans).exceptAll(versions.select(spans)).count() == 0
    newest = whole.where(F.col("until") == replay.NEVER).select("station_id", "date", "precip_mm")
    assert newest.exceptAll(silver_from_hourly(upsert_hourly_feed(raw), catalog).select(newest.columns)).count() == 0
    found = replay.newest_gold_by_night(versions, nights).toPandas()
    assert versions.where("since > 0").count() > 0
    for night in (1, 3, 5):
        known = raw.where(F.col("ingested_at") <= F.lit(first + dt.timedelta(days=night)))
        rebuilt = features.latest_observation(features.build_gold(silver_from_hourly(upsert_hourly_feed(known), catalog)))
        expected = rebuilt.select(*GOLD_COLUMNS).toPandas().sort_values("station_id").reset_index(drop=True)
        got = found[found.night == night].drop(columns="night").sort_values("station_id").reset_index(drop=True)
        # The newest known row has no tomorrow yet.
        assert len(got) == len(expected) > 0
        for c in GOLD_COLUMNS:
            if c not in ("precip_tomorrow", "rain_tomorrow"):
                same = (got[c] == expected[c]) | (got[c].isna() & expected[c].isna())
                if got[c].dtype == float:
                    same |= np.isclose(got[c].astype(float), expected[c].astype(float), rtol=1e-12)
                assert same.all(), (night, c)


def test_each_month_equals_a_fit_of_its_own(gold):
    months = backtest.month_starts(dt.date(2026, 3, 1), 4)
    fitted = walkforward.fit_before(gold, months[:2])
    for k, month in enumerate(months[:2]):
        train = gold.where(F.col("date") < F.lit(month)).withColumn("split", F.lit("train"))
        own = prep.fit_preparation(train)
        assert own.features == fitted.features
        assert np.allclose([own.medians[f] for f in own.features], fitted.medians[k], rtol=1e-12)
        assert np.allclose([own.means[f] for f in own.features], fitted.means[k], rtol=1e-9)
        assert np.allclose([own.scales[f] for f in own.features], fitted.scales[k], rtol=1e-7)
        model = models.fit_logistic(prep.feature_matrix(train, own))
        assert np.allclose([*model.coefficients, model.intercept], fitted.coefficients[k], atol=1e-4)


def test_months_without_rows_or_labels(gold):
    months = [dt.date(2015, 1, 1), dt.date(2015, 2, 1), dt.date(2026, 8, 1), dt.date(2030, 1, 1), dt.date(2030, 2, 1)]
    found = {r.month: r for r in backtest.walk_forward(gold, months).collect()}
    empty, future = found[months[0]], found[months[3]]
    assert (empty.train_rows, empty.test_rows, empty.rain_rate, empty.auc, empty.f1, empty.brier) == (0, 0, None, None, None, None)
    assert future.train_rows == gold.count() and future.test_rows == 0 and future.auc is None
    last = found[months[2]]
    assert last.test_rows > 0 and 0 <= last.auc <= 1 and 0 < last.brier < 1
    assert last.train_rows == gold.where("date < '2026-08-01'").count()


def test_settings_are_chosen_on_past_rows(gold, tmp_path):
    settings = [(3, 2, 0.3), (1, 1, 0.1)]
    # Half of the holdout's days are moved two months back, where the settings are chosen.
    moved = (F.col("date") >= F.lit(prep.CUTOFF)) & (F.dayofmonth("date") % 2 == 0)
    shifted = gold.withColumn("date", F.when(moved, F.add_months("date", -2)).otherwise(F.col("date")))
    found = training.tune(shifted, f"{tmp_path}/bundle", settings).collect()
    (chosen,) = [r for r in found if r.chosen]
    assert chosen.validation_auc == max(r.validation_auc for r in found) and chosen.holdout_auc is not None
    assert all(r.holdout_auc is None and r.holdout_f1 is None for r in found if not r.chosen)
