"""Regressions for many training periods at once, each on the rows before its date.

All periods share every pass over the gold rows: a task adds up what each period needs
(moments, then gradients and curvatures of Newton's method) and hands on a few hundred
numbers per period, which one grouped sum joins. No row is repeated for the periods it
belongs to, and the number of passes does not depend on the number of periods.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.prep import feature_values
from pluvio.operators.ranking import value_prefix
from pluvio.schemas import MODEL_FEATURES

MOST_ROUNDS, TOLERANCE = 60, 1e-10


def medians_before(gold: DataFrame, dates: list[dt.date], features: list[str] = MODEL_FEATURES) -> np.ndarray:
    """Exact medians of each feature over the rows before each date: dates x features, NaN
    where no row has a value. Values are ranked once for all dates."""
    weights = {f"m{k}": F.count_if(F.col("date") < F.lit(date)) for k, date in enumerate(dates)}
    ranked = value_prefix(feature_values(gold, features, extra=("date",)), ["position"], "value", weights)
    totals = ranked.groupBy("position").agg(*[F.sum(m).alias(f"n_{m}") for m in weights])
    # One row for each feature.
    sized = ranked.join(F.broadcast(totals), "position")
    middles = []
    for k, m in enumerate(weights):
        low, high = F.floor((F.col(f"n_{m}") - 1) / 2), F.floor(F.col(f"n_{m}") / 2)
        first, last = F.col(f"{m}_below"), F.col(f"{m}_below") + F.col(m)
        times = ((low >= first) & (low < last)).cast("int") + ((high >= first) & (high < last)).cast("int")
        middles.append(F.struct(F.lit(k).alias("k"), F.when(F.col(m) > 0, times).otherwise(0).alias("times")))
    hits = sized.select("position", "value", F.inline(F.array(*middles))).where("times > 0")
    out = np.full((len(dates), len(features)), np.nan)
    for r in hits.groupBy("k", "position").agg((F.sum(F.col("value") * F.col("times")) / 2).alias("median")).collect():
        out[r.k, r.position - 1] = r.median
    return out


def _summed(gold: DataFrame, dates: list[dt.date], features: list[str], size: int,
            add: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sums of `add(period, x, label)` over the rows before each date: dates x size.

    `x` holds the features' values (NaN for null) of some rows, `label` their 0/1 labels.
    """
    ends = np.array(dates, "datetime64[D]")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ends), size))
        for batch in batches:
            when, label, x = _arrays(batch, features)
            for k, end in enumerate(ends):
                rows = when < end
                if rows.any():
                    total[k] += add(k, x[rows], label[rows])
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    rows = gold.select("date", "rain_tomorrow", *features).mapInArrow(run, "place long, value double")
    out = np.zeros(len(ends) * size)
    for r in rows.groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[r.place] = r.value
    return out.reshape(len(ends), size)


def _arrays(batch: pa.RecordBatch, features: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    when = batch["date"].to_numpy(zero_copy_only=False).astype("datetime64[D]")
    label = batch["rain_tomorrow"].to_numpy(zero_copy_only=False).astype(float)
    x = np.column_stack([batch[f].cast(pa.float64()).to_numpy(zero_copy_only=False) for f in features])
    return when, label, x


@dataclass(frozen=True)
class PeriodModels:
    """For each date the training rows by label, the preparation and the coefficients."""

    dates: list[dt.date]
    features: list[str]
    rows: np.ndarray
    positives: np.ndarray
    medians: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray  #: the intercept comes last

    def prepared(self, k: int, x: np.ndarray) -> np.ndarray:
        """Filled and standardised features with a constant column; a feature that no
        training row has is constant too."""
        filled = np.where(np.isnan(x), self.medians[k], x)
        scaled = np.nan_to_num((filled - self.means[k]) / self.scales[k])
        return np.column_stack([scaled, np.ones(len(x))])


def fit_before(gold: DataFrame, dates: list[dt.date], features: list[str] = MODEL_FEATURES) -> PeriodModels:
    """An L2-regularised logistic regression (C = 1, free intercept) for each date, trained
    on the standardised gold rows dated before it."""
    medians, width = medians_before(gold, dates, features), len(features)

    def moments(k: int, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        away = np.nan_to_num(x - medians[k])
        return np.concatenate([[len(x), label.sum()], away.sum(axis=0), (away**2).sum(axis=0)])

    sums = _summed(gold, dates, features, 2 + 2 * width, moments)
    rows = np.maximum(sums[:, :1], 1)
    away, squares = sums[:, 2 : 2 + width] / rows, sums[:, 2 + width :] / rows
    spread = np.sqrt(np.maximum(squares - away**2, 0))
    scales = np.where(spread > 1e-9 * np.maximum(np.abs(np.nan_to_num(medians)), 1e-3), spread, 1.0)
    start = np.zeros((len(dates), width + 1))
    models = PeriodModels(dates, features, sums[:, 0], sums[:, 1], medians, medians + away, scales, start)
    return PeriodModels(**{**models.__dict__, "coefficients": _newton(gold, models)})


def _newton(gold: DataFrame, models: PeriodModels) -> np.ndarray:
    """Newton's method for all periods together; a step that raises a period's loss is halved."""
    width = len(models.features) + 1
    penalty = np.append(np.ones(width - 1), 0.0)
    at, step = models.coefficients.copy(), np.zeros_like(models.coefficients)
    loss = np.full(len(models.dates), np.inf)
    # A period with one label only has no optimum.
    live = (models.positives > 0) & (models.positives < models.rows)
    for _ in range(MOST_ROUNDS):
        if not live.any():
            break
        trial = at + step

        def slopes(k: int, x: np.ndarray, label: np.ndarray, trial=trial, live=live) -> np.ndarray:
            if not live[k]:
                return np.zeros(1 + width + width * width)
            x = models.prepared(k, x)
            score = x @ trial[k]
            p = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
            own = np.logaddexp(0, score).sum() - score @ label
            return np.concatenate([[own], x.T @ (p - label), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

        sums = _summed(gold, models.dates, models.features, 1 + width + width * width, slopes)
        for k in np.flatnonzero(live):
            now = sums[k, 0] + 0.5 * (penalty * trial[k] ** 2).sum()
            if now > loss[k] * (1 + 1e-12) + 1e-12:
                step[k] /= 2
                continue
            at[k], loss[k] = trial[k], now
            slope = sums[k, 1 : width + 1] + penalty * at[k]
            curvature = sums[k, width + 1 :].reshape(width, width) + np.diag(penalty)
            step[k] = -np.linalg.solve(curvature, slope)
            live[k] = np.abs(step[k]).max() > TOLERANCE * (1 + np.abs(at[k]).max())
    return at


def score_period(gold: DataFrame, models: PeriodModels, ends: list[dt.date]) -> DataFrame:
    """(period, label, probability) of the gold rows from each date up to its end, by its model."""
    starts, ends = np.array(models.dates, "datetime64[D]"), np.array(ends, "datetime64[D]")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            when, label, x = _arrays(batch, models.features)
            for k in range(len(starts)):
                rows = (when >= starts[k]) & (when < ends[k])
                if rows.any():
                    p = 1 / (1 + np.exp(-models.prepared(k, x[rows]) @ models.coefficients[k]))
                    yield pa.record_batch({"period": np.full(len(p), k), "label": label[rows].astype(np.int64), "probability": p})

    return gold.select("date", "rain_tomorrow", *models.features).mapInArrow(run, "period long, label long, probability double")
