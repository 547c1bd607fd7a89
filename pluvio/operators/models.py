"""MLlib classifiers for next-day rain, their importances and the forecast bundle.

Training data are the feature arrays of `prep.feature_matrix` turned into MLlib
vectors; fits run as MLlib's distributed iterations over a cached training set.
The bundle is a `PipelineModel` (median filling, vector assembly, forest) saved with
a small metadata table holding the feature order and the decision threshold.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.cells import rain_decision, rain_status
from pluvio.operators.prep import Preparation
from pluvio.schemas import FORECAST_OBSERVED

THRESHOLD = 0.30
SEED = 42
FOREST_LABEL = "Random Forest Classifier (150 trees)"


def _vectors(matrix: DataFrame, column: str) -> DataFrame:
    return matrix.withColumn("vec", array_to_vector(column))


def even_rounds(partitions: int, cores: int) -> int:
    """The number of partitions near `partitions` that keeps all cores busy to the end."""
    return partitions if partitions <= cores else cores * max(1, round(partitions / cores))


def _rows_to_fit(train: DataFrame, column: str) -> DataFrame:
    """Vectors and labels, cached for the many passes of a fit.

    A pass lasts as long as its busiest core: nine partitions on eight cores take twice the
    time of eight. Rows are therefore dealt anew when the last round would leave cores idle.
    """
    data = _vectors(train, column).select("vec", F.col("label").cast("double").alias("label"))
    found = data.rdd.getNumPartitions()
    wanted = even_rounds(found, train.sparkSession.sparkContext.defaultParallelism)
    return (data if wanted == found else data.repartition(wanted)).cache()


def fit_logistic(train: DataFrame, max_iter: int = 1000):
    """L2 logistic regression with C = 1 on standardised features (`scaled`).

    MLlib minimises mean log loss + regParam/2 * |w|^2, so regParam = 1/n gives the
    optimum of sum log loss + 1/2 * |w|^2; the intercept is not penalised.
    """
    data = _rows_to_fit(train, "scaled")
    n = data.count()
    lr = LogisticRegression(
        featuresCol="vec", labelCol="label", maxIter=max_iter, regParam=1.0 / n, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, tol=1e-12,
    )
    model = lr.fit(data)
    data.unpersist()
    return model


def fit_random_forest(train: DataFrame, num_trees: int = 150, max_depth: int = 6, min_leaf: int = 4,
                      seed: int = SEED):
    """Forest on median-filled features: bootstrap samples, sqrt(features) per split."""
    data = _rows_to_fit(train, "features")
    rf = RandomForestClassifier(
        featuresCol="vec", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt", bootstrap=True, seed=seed,
    )
    model = rf.fit(data)
    data.unpersist()
    return model


def fit_boosted_trees(train: DataFrame, rounds: int = 120, max_depth: int = 4, rate: float = 0.04,
                      seed: int = SEED):
    """Gradient-boosted trees with logistic loss on median-filled features.

    MLlib fits the first tree to labels of -1 and 1 and gives it weight 1; `rate` weighs the
    later ones. It takes the sum for half the log odds, so the probability is
    1 / (1 + exp(-2 * sum)). Other libraries' scores differ for the same settings.
    """
    data = _rows_to_fit(train, "features")
    gbt = GBTClassifier(
        featuresCol="vec", labelCol="label", maxIter=rounds, maxDepth=max_depth, stepSize=rate,
        lossType="logistic", seed=seed,
    )
    model = gbt.fit(data)
    data.unpersist()
    return model


def score(model, matrix: DataFrame, column: str = "features", threshold: float = THRESHOLD) -> DataFrame:
    """(station_id, date, label, probability, decision) for every row of `matrix`."""
    out = model.transform(_vectors(matrix, column))
    prob = vector_to_array("probability")[1]
    return out.select(
        "station_id", "date", F.col("label").cast("int").alias("label"), prob.alias("probability"),
        rain_decision(prob, threshold).alias("decision"),
    )


def logistic_coefficients(spark: SparkSession, model, features: list[str]) -> DataFrame:
    coefs = [float(x) for x in model.coefficients.toArray()]
    rows = list(zip(features, coefs)) + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def importances(spark: SparkSession, models: dict, features: list[str]) -> DataFrame:
    """(model, feature, importance) from each tree ensemble's split-gain importances."""
    rows = []
    for name, m in models.items():
        vals = m.featureImportances.toArray()
        rows += [(name, f, float(vals[i])) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


# ---------------------------------------------------------------- bundle
def _literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def bundle_pipeline(prep: Preparation, forest) -> PipelineModel:
    """Median filling, vector assembly and the forest as one PipelineModel over raw
    gold columns."""
    fill = ", ".join(f"coalesce(CAST(`{f}` AS DOUBLE), {_literal(prep.medians[f])}) AS `_filled_{f}`"
                     for f in prep.features)
    filler = SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"_filled_{f}" for f in prep.features], outputCol="vec",
                                handleInvalid="keep")
    return PipelineModel(stages=[filler, assembler, forest])


def save_bundle(spark: SparkSession, bundle: PipelineModel, prep: Preparation, path: str,
                threshold: float = THRESHOLD) -> None:
    bundle.write().overwrite().save(f"{path}/pipeline")
    meta = spark.createDataFrame(
        [(i + 1, f, float(prep.medians[f]), float(threshold)) for i, f in enumerate(prep.features)],
        "position int, feature string, median double, threshold double",
    )
    meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/metadata")


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str], float]:
    """The pipeline, its feature order and its threshold."""
    pipeline = PipelineModel.read().session(spark).load(f"{path}/pipeline")
    meta = spark.read.parquet(f"{path}/metadata").orderBy("position").collect()
    return pipeline, [r["feature"] for r in meta], float(meta[0]["threshold"])


def bundle_probability(pipeline: PipelineModel, gold_rows: DataFrame) -> DataFrame:
    """Gold rows with `rain_probability` from the bundle (helper columns dropped)."""
    out = pipeline.transform(gold_rows)
    helper = [c for c in out.columns if c.startswith("_filled_")] + ["vec", "rawPrediction", "probability",
                                                                     "prediction"]
    return out.withColumn("rain_probability", vector_to_array("probability")[1]).drop(*helper)


def forecast_rows(scored: DataFrame, threshold: float, keys: tuple[str, ...] = ()) -> DataFrame:
    """Forecast columns from bundle-scored gold rows: identity, date, observed values
    before filling, model name, rounded probability, threshold, decision and status."""
    will = rain_decision("rain_probability", threshold)
    return scored.select(
        *keys, "station_id", "codigo_ibge", "municipio", "date", *FORECAST_OBSERVED,
        F.lit(FOREST_LABEL).alias("model"),
        F.round("rain_probability", 4).alias("probability"),
        F.lit(float(threshold)).alias("threshold"),
        will.alias("will_rain"),
        rain_status(will).alias("status"),
    )

