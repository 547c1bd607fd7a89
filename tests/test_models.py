"""Models find the planted signal (next-day rain follows falling pressure) and the
saved bundle scores exactly like the fitted forest."""

from __future__ import annotations

import functools
import math

import pytest
from pyspark.sql import functions as F

from pluvio.operators import models
from pluvio.plans import training


@pytest.fixture(autouse=True, scope="module")
def one_run():
    """The reports on one folder share a training run here, so each model is fitted once."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "training", functools.cache(training.training))
        yield


def test_models_find_signal_and_bundle_round_trips(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    board = {r.model: r for r in training.model_leaderboard(spark, root).collect()}
    assert set(board) == {"Logistic Regression", "Random Forest", "Boosted Trees"}
    for r in board.values():
        assert r.auc >= 0.70 and 0.0 <= r.f1 <= 1.0
    imp = training.feature_importance(spark, root).collect()
    for model in ("Boosted Trees", "Random Forest"):
        rows = [r for r in imp if r.model == model]
        assert math.isclose(sum(r.importance for r in rows), 1.0, rel_tol=1e-9)
        assert max(rows, key=lambda r: r.importance).feature == "pressure_change_24h"
    top = training.top_features(spark, root).collect()
    assert [r.rank for r in top] == list(range(1, 16)) and top[0].feature == "pressure_change_24h"
    trip = training.model_bundle_round_trip(spark, root)
    assert trip.count() == training.fit_random_forest(spark, root).count()
    assert trip.where(F.col("probability_saved") != F.col("probability_loaded")).count() == 0


def test_logistic_fit_is_the_optimum(spark, data_dir):
    """The gradient of 1/2 |w|^2 + sum log(1 + exp(-s (w.x + b))) vanishes at the fit."""
    import numpy as np

    root = f"{data_dir}/sf0.001"
    coef = {r.feature: r.coefficient for r in training.fit_logistic(spark, root).collect()}
    t = training.training(spark, root)
    rows = t.matrix.where(F.col("split") == "train").select("scaled", "label").collect()
    x = np.array([r.scaled for r in rows])
    y = np.array([r.label for r in rows])
    w = np.array([coef[f] for f in t.preparation.features])
    b = coef["intercept"]
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = w + x.T @ (p - y)
    grad_b = float(np.sum(p - y))
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3


def test_fits_leave_no_core_idle_in_the_last_round(spark):
    assert [models.even_rounds(n, 8) for n in (1, 8, 9, 13, 30)] == [1, 8, 8, 16, 32]
    cores = spark.sparkContext.defaultParallelism
    train = spark.range(0, 1000, 1, cores + 1).selectExpr("array(double(id)) AS features", "id % 2 AS label")
    rows = models._rows_to_fit(train, "features")
    assert rows.count() == 1000 and rows.rdd.getNumPartitions() == cores * max(1, round((cores + 1) / cores))
    rows.unpersist()
