"""Training and scoring jobs: split, preparation, the three fits, metrics, the bundle
and forecasts.

Each job is one training run: it writes the gold rows once, reads them back for every
statistic, fit and score, and fits each model it needs once. Nothing is kept from run to
run, so new rows always count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.config import new_output_dir, read_table
from pluvio.operators import features as feat
from pluvio.operators import featurewatch, forecast, metrics, models, prep
from pluvio.operators.ranking import approximate_bounds, bucket_of_value, exact_auc
from pluvio.plans.layers import feed_gold
from pluvio.schemas import GOLD_SCHEMA

#: Training rows from this date on choose settings and thresholds.
VALIDATION_START = dt.date(2026, 5, 1)
MODEL_NAMES = {"lr": "Logistic Regression", "rf": "Random Forest", "gbt": "Boosted Trees"}


class Training:
    """One run over stored gold: the split, its preparation and the models fitted so far."""

    def __init__(self, gold: DataFrame):
        self.split_gold = prep.time_split(gold)
        self.preparation = prep.fit_preparation(self.split_gold.where(F.col("split") == "train"))
        self.matrix = prep.feature_matrix(self.split_gold, self.preparation)
        self._fitted: dict = {}

    def fitted(self, which: str):
        if which not in self._fitted:
            fit = {"lr": models.fit_logistic, "rf": models.fit_random_forest, "gbt": models.fit_boosted_trees}[which]
            self._fitted[which] = fit(self.matrix.where(F.col("split") == "train"))
        return self._fitted[which]

    def scored(self, which: str) -> DataFrame:
        """The holdout rows scored by a model."""
        column = "scaled" if which == "lr" else "features"
        return models.score(self.fitted(which), self.matrix.where(F.col("split") == "test"), column)


def stored_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold built from the feed, written once and read back."""
    path = f"{new_output_dir(spark, 'training')}/gold"
    feed_gold(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def training(spark: SparkSession, root: str) -> Training:
    return Training(stored_gold(spark, root))


# ---------------------------------------------------------------- preparation
def time_split(spark: SparkSession, root: str) -> DataFrame:
    return prep.time_split(feed_gold(spark, root)).select("station_id", "date", "split")


def _train_gold(spark: SparkSession, root: str) -> DataFrame:
    return prep.time_split(feed_gold(spark, root)).where(F.col("split") == "train")


def training_medians(spark: SparkSession, root: str) -> DataFrame:
    return prep.training_medians(_train_gold(spark, root))


def approx_training_medians(spark: SparkSession, root: str) -> DataFrame:
    return prep.training_medians(_train_gold(spark, root), approximate=True)


def training_moments(spark: SparkSession, root: str) -> DataFrame:
    return prep.moments_frame(spark, training(spark, root).preparation)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return training(spark, root).matrix


def _test_feature_values(t: Training) -> DataFrame:
    feats = t.preparation.features
    tests = t.matrix.where(F.col("split") == "test").select(
        "label", *[F.col("features")[i].alias(f) for i, f in enumerate(feats)]
    )
    return prep.feature_values(tests, feats, extra=("label",))


def feature_auc(spark: SparkSession, root: str) -> DataFrame:
    """Holdout ROC-AUC of every median-filled feature used alone as the score."""
    t = training(spark, root)
    auc = exact_auc(_test_feature_values(t), ["feature"], "value", "label")
    names = spark.createDataFrame([(f,) for f in t.preparation.features], "feature string")
    return names.join(auc, "feature", "left")


def approx_feature_auc(spark: SparkSession, root: str, buckets: int = 2000) -> DataFrame:
    """Feature AUCs over values grouped into approximate-quantile buckets: ties inside
    a bucket count one half, so no per-value ranking is needed."""
    t = training(spark, root)
    vals = _test_feature_values(t)
    bounds = vals.groupBy("feature").agg(approximate_bounds("value", buckets).alias("b"))
    # One row per feature.
    bucketed = vals.join(F.broadcast(bounds), "feature", "inner").select(
        "feature", "label", bucket_of_value("b", "value", buckets).cast("double").alias("bucket")
    )
    auc = exact_auc(bucketed, ["feature"], "bucket", "label")
    names = spark.createDataFrame([(f,) for f in t.preparation.features], "feature string")
    return names.join(auc, "feature", "left")


# ---------------------------------------------------------------- models
def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    t = training(spark, root)
    return models.logistic_coefficients(spark, t.fitted("lr"), t.preparation.features)


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return training(spark, root).scored("rf")


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return training(spark, root).scored("gbt")


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return _leaderboard(training(spark, root))


def _leaderboard(t: Training) -> DataFrame:
    all_scores = None
    for key, name in MODEL_NAMES.items():
        s = t.scored(key).select(F.lit(name).alias("model"), "label", "probability")
        all_scores = s if all_scores is None else all_scores.unionByName(s)
    return metrics.leaderboard(all_scores)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(training(spark, root).scored("gbt"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    t = training(spark, root)
    return models.importances(
        spark,
        {MODEL_NAMES["gbt"]: t.fitted("gbt"), MODEL_NAMES["rf"]: t.fitted("rf")},
        t.preparation.features,
    )


def top_features(spark: SparkSession, root: str) -> DataFrame:
    imp = feature_importance(spark, root).where(F.col("model") == MODEL_NAMES["gbt"])
    return metrics.top_k(imp.select("feature", "importance"), 15)


# ---------------------------------------------------------------- bundle and forecasts
def _save_bundle(spark: SparkSession, t: Training, path: str):
    bundle = models.bundle_pipeline(t.preparation, t.fitted("rf"))
    models.save_bundle(spark, bundle, t.preparation, path)
    return bundle


def save_forest(train: DataFrame, path: str) -> None:
    """Fit a forest on gold rows, filled with their own medians, and save the bundle."""
    prepared = prep.fit_preparation(train)
    matrix = prep.feature_matrix(train.withColumn("split", F.lit("train")), prepared)
    forest = models.fit_random_forest(matrix)
    models.save_bundle(train.sparkSession, models.bundle_pipeline(prepared, forest), prepared, path)


def write_bundle(spark: SparkSession, root: str, path: str) -> None:
    _save_bundle(spark, training(spark, root), path)


def model_bundle_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the holdout before saving and after loading the bundle in a new session."""
    t = training(spark, root)
    path = f"{new_output_dir(spark, 'bundle')}/forest"
    bundle = _save_bundle(spark, t, path)
    tests = t.split_gold.where(F.col("split") == "test")
    saved = models.bundle_probability(bundle, tests).select(
        "station_id", "date", F.col("rain_probability").alias("probability_saved")
    )
    fresh = spark.newSession()
    loaded_pipeline, _, _ = models.load_bundle(fresh, path)
    loaded = models.bundle_probability(loaded_pipeline, tests).select(
        "station_id", "date", F.col("rain_probability").alias("probability_loaded")
    )
    return saved.join(loaded, ["station_id", "date"], "inner")


def forecast_lookup(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_lookup(read_table(spark, root, "forecast_requests"), feed_gold(spark, root))


def forecast_requests(requests: DataFrame, gold: DataFrame, bundle: str) -> DataFrame:
    """Forecasts for the resolved requests from a gold table and a saved bundle's path."""
    found = forecast.forecast_lookup(requests, gold).where(F.col("status") == "ok")
    rows = found.select("request_id", "station_id", "date").join(gold, ["station_id", "date"], "inner")
    pipeline, _, threshold = models.load_bundle(gold.sparkSession, bundle)
    return models.forecast_rows(models.bundle_probability(pipeline, rows), threshold, keys=("request_id",))


def forecast_latest(gold: DataFrame, bundle: str) -> DataFrame:
    """Forecast of every station in a gold table from its newest row and a saved bundle."""
    pipeline, _, threshold = models.load_bundle(gold.sparkSession, bundle)
    return models.forecast_rows(models.bundle_probability(pipeline, feat.latest_observation(gold)), threshold)


def _gold_and_bundle(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    gold, path = stored_gold(spark, root), f"{new_output_dir(spark, 'bundle')}/forest"
    _save_bundle(spark, Training(gold), path)
    return gold, path


def batch_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Train and save a bundle, then forecast the table of requests with it."""
    return forecast_requests(read_table(spark, root, "forecast_requests"), *_gold_and_bundle(spark, root))


def forecast_all_stations(spark: SparkSession, root: str) -> DataFrame:
    """Train and save a bundle, then forecast every station with it."""
    return forecast_latest(*_gold_and_bundle(spark, root))


def train_and_compare(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard with train and test row counts; the forest bundle is always written."""
    t = training(spark, root)
    _save_bundle(spark, t, f"{new_output_dir(spark, 'bundle')}/forest")
    counts = {r["split"]: r["count"] for r in t.split_gold.groupBy("split").count().collect()}
    return _leaderboard(t).select(
        "model", "auc", "f1",
        F.lit(counts.get("train", 0)).cast("long").alias("train_rows"),
        F.lit(counts.get("test", 0)).cast("long").alias("test_rows"),
    )


# ---------------------------------------------------------------- stored gold and tuning
def score_gold_table(spark: SparkSession, gold_path: str, bundle: str, out: str) -> DataFrame:
    """Forecast every row of a stored gold table with a saved bundle, and write the forecasts.

    Reads these two locations only and fails if either holds nothing.
    """
    pipeline, _, threshold = models.load_bundle(spark, bundle)
    gold = spark.read.schema(GOLD_SCHEMA).parquet(gold_path)
    models.forecast_rows(models.bundle_probability(pipeline, gold), threshold).write.parquet(out)
    return spark.read.parquet(out)


def score_stored_gold(spark: SparkSession, root: str) -> DataFrame:
    """Store gold and a bundle as a training run does, then forecast from these alone."""
    out = new_output_dir(spark, "scored_gold")
    feed_gold(spark, root).write.parquet(f"{out}/gold")
    _save_bundle(spark, Training(spark.read.parquet(f"{out}/gold")), f"{out}/bundle")
    return score_gold_table(spark, f"{out}/gold", f"{out}/bundle", f"{out}/forecasts")


# ---------------------------------------------------------------- threshold and drift
def _f1(tp: int, fp: int, fn: int) -> float:
    return 2 * tp / (2 * tp + fp + fn) if tp else 0.0


def _outcomes(scored: DataFrame | None) -> list[tuple[int, int, int, int]]:
    """(tp, fp, fn, tn) at thresholds of 1 to 99 percent."""
    # One number per label and whole percent.
    found = [] if scored is None else [(r.percent, r.label, r.rows) for r in metrics.counts_by_percent(scored).collect()]

    def rows(label: int, rain: bool, threshold: int) -> int:
        return sum(n for percent, of, n in found if of == label and (percent >= threshold) == rain)

    return [(rows(1, True, t), rows(0, True, t), rows(1, False, t), rows(0, False, t)) for t in range(1, 100)]


def calibrate_rain_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Choose the forest's rain threshold on past rows and show all thresholds on the holdout."""
    return calibrate(stored_gold(spark, root), f"{new_output_dir(spark, 'calibrated')}/forest")


def calibrate(gold: DataFrame, bundle: str) -> DataFrame:
    """One row per threshold of 1 to 99 percent, exactly one of them chosen.

    A forest trained on the rows before VALIDATION_START is scored on the other training rows;
    the best F1 there decides, then nearness to the served 30 percent, then the smaller one.
    The forest trained on all training rows gives the holdout's counts and is saved with the
    chosen threshold. Without rows to train on or to score, counts and F1 are 0, and nothing
    is saved if there are no training rows at all.
    """
    past, recent = F.col("date") < F.lit(prep.CUTOFF), F.col("date") >= F.lit(VALIDATION_START)

    def fitted(train: DataFrame, test: DataFrame):
        if train.isEmpty():
            return None, None, None
        prepared = prep.fit_preparation(train)
        forest = models.fit_random_forest(prep.feature_matrix(train.withColumn("split", F.lit("train")), prepared))
        return prepared, forest, models.score(forest, prep.feature_matrix(test.withColumn("split", F.lit("test")), prepared))

    *_, validated = fitted(gold.where(past & ~recent), gold.where(past & recent))
    validation = [_f1(tp, fp, fn) for tp, fp, fn, _ in _outcomes(validated)]
    chosen = min(range(1, 100), key=lambda t: (-validation[t - 1], abs(t - 100 * models.THRESHOLD), t))
    prepared, forest, scored = fitted(gold.where(past), gold.where(~past))
    if forest is not None:
        models.save_bundle(gold.sparkSession, models.bundle_pipeline(prepared, forest), prepared, bundle, chosen / 100)
    rows = [(t, validation[t - 1], t == chosen, tp, fp, fn, tn, _f1(tp, fp, fn)) for t, (tp, fp, fn, tn) in enumerate(_outcomes(scored), 1)]
    return gold.sparkSession.createDataFrame(rows, "threshold_pct int, validation_f1 double, chosen boolean, tp bigint, fp bigint, "
                                                   "fn bigint, tn bigint, holdout_f1 double")


def monthly_feature_watch(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary per month and feature, then report medians and drift from these alone."""
    path = f"{new_output_dir(spark, 'feature_watch')}/summaries"
    add_months(feed_gold(spark, root), path)
    return featurewatch.feature_watch(spark.read.parquet(path))


def add_months(gold: DataFrame, path: str) -> None:
    """Store the summaries of the months in `gold`, replacing those of the same months only."""
    summaries = featurewatch.monthly_summaries(gold)
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


#: Boosted-tree settings to choose from: rounds, depth and learning rate. The first is the default.
BOOSTED_SETTINGS = [(120, 4, 0.04), (20, 4, 0.2), (20, 3, 0.2), (10, 5, 0.3)]


def tune_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Choose the boosted model's settings on past rows and measure the choice on the holdout."""
    return tune(stored_gold(spark, root), f"{new_output_dir(spark, 'tuned')}/boosted")


def tune(gold: DataFrame, bundle: str, settings: list[tuple[int, int, float]] = BOOSTED_SETTINGS) -> DataFrame:
    """One row per setting: its AUC on the newest training rows and, for the chosen one, the
    holdout's AUC and F1 after training on all training rows.

    Each fit fills nulls with the medians of the rows it is trained on. The chosen model is
    saved with its medians, feature order and threshold. If the validation rows lack a
    label, no AUC exists and the first setting is taken. Holdout rows play no part in the choice.
    """
    spark, past = gold.sparkSession, F.col("date") < F.lit(prep.CUTOFF)

    def fitted(train: DataFrame, test: DataFrame, some: list[tuple[int, int, float]]):
        prepared = prep.fit_preparation(train)
        rows = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
        matrix = prep.feature_matrix(rows, prepared).persist()
        for setting in some:
            model = models.fit_boosted_trees(matrix.where("split = 'train'"), *setting)
            yield setting, prepared, model, models.score(model, matrix.where("split = 'test'")).withColumn("one", F.lit(1))
        matrix.unpersist()

    def auc(scored: DataFrame) -> float | None:
        row = exact_auc(scored, ["one"], "probability", "label").first()
        return None if row is None else row.auc

    newest = F.col("date") >= F.lit(VALIDATION_START)
    found = {s: auc(scored) for s, _, _, scored in fitted(gold.where(past & ~newest), gold.where(past & newest), settings)}
    known = [s for s in settings if found[s] is not None]
    chosen = min(known, key=lambda s: (-found[s], s)) if known else settings[0]
    for _, prepared, model, scored in fitted(gold.where(past), gold.where(~past), [chosen]):
        models.save_bundle(spark, models.bundle_pipeline(prepared, model), prepared, bundle)
        f1 = metrics.f1_at_threshold(scored, ["one"]).first()
        holdout = (auc(scored), None if f1 is None else f1.f1)
    rows = [(*s, found[s], s == chosen, *(holdout if s == chosen else (None, None))) for s in settings]
    return spark.createDataFrame(rows, "rounds int, depth int, learning_rate double, validation_auc double, chosen boolean, "
                                       "holdout_auc double, holdout_f1 double")
