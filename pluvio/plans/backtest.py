"""Backtests: what monthly retraining and nightly forecasts would have said at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.config import new_output_dir, prepare_session, read_table
from pluvio.operators import metrics, models, replay, walkforward
from pluvio.operators.daily import silver_from_hourly
from pluvio.operators.features import build_gold
from pluvio.operators.ranking import exact_auc
from pluvio.plans import training
from pluvio.plans.layers import catalog
from pluvio.sources.feed import upsert_hourly_feed

FIRST_MONTH, MONTHS = dt.date(2025, 9, 1), 12
#: The night on whose gold the forest is trained; the replayed nights follow it.
TRAINING_NIGHT, NIGHTS = dt.datetime(2026, 7, 1), 61


def month_starts(first: dt.date, n: int) -> list[dt.date]:
    return [dt.date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1) for k in range(n)]


def monthly_walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """Retrain the regression before each of twelve months and measure it on that month."""
    return walk_forward(training.stored_gold(spark, root), month_starts(FIRST_MONTH, MONTHS + 1))


def walk_forward(gold: DataFrame, months: list[dt.date]) -> DataFrame:
    """One row for each month but the last, which only ends the one before it.

    A month's model is trained on all gold rows before it. Scores are null without test
    rows, or if the training rows lack a label value.
    """
    starts, ends = months[:-1], months[1:]
    fitted = walkforward.fit_before(gold, starts)
    usable = ((fitted.positives > 0) & (fitted.positives < fitted.rows)).tolist()
    rows = list(zip(range(len(starts)), starts, fitted.rows.astype(int).tolist(), usable, strict=True))
    periods = gold.sparkSession.createDataFrame(rows, "period long, month date, train_rows long, usable boolean")
    scored = walkforward.score_period(gold, fitted, ends)
    probability, label = F.col("probability"), F.col("label")
    means = scored.groupBy("period").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("rain_rate"), F.avg((probability - label) ** 2).alias("brier")
    )
    found = periods.join(means, "period", "left").join(exact_auc(scored, ["period"], "probability", "label"), "period", "left")
    found = found.join(metrics.f1_at_threshold(scored, ["period"]), "period", "left")
    return found.select(
        "month", "train_rows", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "rain_rate",
        *[F.when(F.col("usable"), F.col(c)).alias(c) for c in ("auc", "f1", "brier")],
    )


def replay_nightly_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of 61 nights from what had landed by then, beside the rain that followed."""
    prepare_session(spark)
    raw, stations = read_table(spark, root, "hourly_obs"), catalog(spark, root)
    out = new_output_dir(spark, "replay")
    landed = raw.where(F.col("ingested_at") <= F.lit(TRAINING_NIGHT.isoformat()).cast("timestamp"))
    path = f"{out}/training_gold"
    build_gold(silver_from_hourly(upsert_hourly_feed(landed), stations)).write.parquet(path)
    train = spark.read.parquet(path).where(F.col("date") < F.lit(TRAINING_NIGHT.date()))
    training.save_forest(train, f"{out}/bundle")
    return replay_forecasts(raw, stations, f"{out}/bundle", TRAINING_NIGHT, NIGHTS)


def replay_forecasts(raw: DataFrame, stations: DataFrame, bundle: str, first: dt.datetime, nights: int) -> DataFrame:
    """Each night's forecast of each station from its newest gold row as known that night.

    `run_date` is the night; `rained` is the label that the row has in gold built from all
    rows, null while the day after it is unknown there. That gold comes from each day's
    newest version, so the feed is read and shuffled once for all nights and the outcome.
    """
    versions = replay.day_versions(raw, stations, first, replay.NEVER - 1).checkpoint()
    known = replay.newest_gold_by_night(replay.up_to_night(versions, nights), nights)
    final_gold = build_gold(versions.where(F.col("until") == replay.NEVER))
    pipeline, _, threshold = models.load_bundle(raw.sparkSession, bundle)
    scored = models.bundle_probability(pipeline, known)
    truth = final_gold.where("precip_tomorrow IS NOT NULL").select("station_id", "date", F.col("rain_tomorrow").alias("rained"))
    probability = F.col("rain_probability")
    return scored.join(truth, ["station_id", "date"], "left").select(
        F.date_add(F.lit(first.date()), F.col("night")).alias("run_date"), "station_id", "date", "precip_mm",
        probability.alias("probability"), (probability >= threshold).alias("will_rain"), "rained",
    )
