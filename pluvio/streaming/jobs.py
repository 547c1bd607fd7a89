"""Structured Streaming jobs that keep the layers current as input arrives.

Each job reads its input as a stream and hands every micro-batch to `foreachBatch`,
which merges it into Parquet tables with idempotent, keyed writes. The stream's
checkpoint records which input has been processed, so a restart resumes without
losing or double-counting rows; a micro-batch replayed after a failure rewrites the
same partitions with the same content.

Late data is never dropped: there is no watermark, because a late or re-delivered
reading must still revise its day. State lives in the merged tables, not in the
streaming state store, so it is bounded by the tables' size rather than growing in
executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import features, merge, models
from pluvio.sources import payloads, station_files


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop (restartable from `checkpoint`)."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def feed_silver_stream(spark: SparkSession, feed_stream: DataFrame, catalog: DataFrame, folder: str,
                       with_gold: bool = False, with_quality: bool = False,
                       forecast_bundle: str | None = None) -> merge.FeedStore:
    """Merge streamed raw feed rows into current readings and silver (optionally gold,
    the quality gate and per-station forecasts)."""
    store = merge.FeedStore(spark, f"{folder}/tables", catalog)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        touched = store.merge(batch, with_gold=with_gold or forecast_bundle is not None, with_quality=with_quality)
        if forecast_bundle is not None:
            refresh_forecasts(spark, store, touched, forecast_bundle, f"{folder}/tables/forecasts")

    _run(feed_stream, handle, f"{folder}/checkpoint", "feed_silver")
    return store


def refresh_forecasts(spark: SparkSession, store: merge.FeedStore, touched: DataFrame, bundle: str,
                      path: str) -> None:
    """Re-score the newest gold row of every touched station; one row per station."""
    pipeline, _, threshold = models.load_bundle(spark, bundle)
    stations = touched.select("station_id").distinct().withColumn(merge.PART, merge.bucket_of("station_id"))
    parts = [r[merge.PART] for r in stations.select(merge.PART).distinct().collect()]
    latest = features.latest_observation(store.gold().join(stations.select("station_id"), "station_id", "left_semi"))
    new = models.forecast_rows(models.bundle_probability(pipeline, latest), threshold).select(
        "station_id", "date", "probability", "will_rain", "status"
    )
    old = merge.read_if_there(spark, path)
    if old is not None:
        old = old.where(F.col(merge.PART).isin(parts)).drop(merge.PART)
        new = old.join(stations.select("station_id"), "station_id", "left_anti").unionByName(new)
    merge.replace_partitions(new.withColumn(merge.PART, merge.bucket_of("station_id")), path, parts)


def payload_landing_stream(spark: SparkSession, payload_stream: DataFrame, folder: str) -> tuple[str, str]:
    """Land streamed weather-service responses; failed ones go to a side table.

    Both tables are partitioned by micro-batch id, so a replayed batch replaces its
    own partition. Returns the paths of the landed and failed tables.
    """
    landed, failed = f"{folder}/hourly", f"{folder}/failed_payloads"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        b = batch.withColumn("batch_id", F.lit(batch_id))
        payloads.land_hourly_payloads(b, keep=("batch_id",)).write.mode("overwrite").partitionBy(
            "batch_id").parquet(landed)
        payloads.failed_payloads(b).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy(
            "batch_id").parquet(failed)

    _run(payload_stream, handle, f"{folder}/checkpoint", "payload_landing")
    return landed, failed


def bronze_files_stream(spark: SparkSession, file_stream: DataFrame, catalog: DataFrame, folder: str) -> tuple[str, str]:
    """Daily facts from newly landed bronze files; unusable files are listed.

    Partitioned by micro-batch id; each file arrives in exactly one batch. Returns the
    paths of the silver and unusable-file tables.
    """
    silver, unusable = f"{folder}/silver", f"{folder}/unusable_files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        files = batch.select("path", "content").persist()
        station_files.silver_from_files(files, catalog).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite").partitionBy("batch_id").parquet(silver)
        station_files.unusable_files(files).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite").partitionBy("batch_id").parquet(unusable)
        files.unpersist()

    _run(file_stream, handle, f"{folder}/checkpoint", "bronze_files")
    return silver, unusable
