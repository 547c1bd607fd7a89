"""Keyed merges into Parquet tables: the current feed readings, silver and gold.

The hourly readings are a log: each merge adds the winners of its own rows and rewrites
none, so a merge costs what it lands, not what has landed before. The current reading of a
station-hour is the greatest in the log.

The daily tables are partitioned by a hash bucket of `station_id`. A merge recomputes only
the buckets holding stations touched by newly landed rows and replaces exactly those
partitions (dynamic partition overwrite); other partitions are not rewritten. Contents that
replace older ones are checkpointed into the session's shared checkpoint folder before the
overwrite, since Spark cannot overwrite files the same plan still reads.

Every merge is idempotent: the current reading of a station-hour is a maximum under
a total order, and silver and gold rows of touched keys are recomputed from the
merged readings. Merging the same rows twice, or replaying a micro-batch after a
failure, leaves the tables unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.daily import silver_from_hourly
from pluvio.operators.features import build_gold
from pluvio.schemas import GOLD_COLUMNS, HOURLY_FEED_SCHEMA, SILVER_COLUMNS
from pluvio.sources.feed import by_station_day, clean_winners, current_winners, feed_winners, station_quality_gate

BUCKETS = 32
PART = "part"
#: Partition of the log of readings: the merge that added them.
MERGE = "merge"


def bucket_of(station: str | F.Column = "station_id", buckets: int = BUCKETS) -> F.Column:
    col = F.col(station) if isinstance(station, str) else station
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None if nothing was ever written there; other errors propagate."""
    try:
        return spark.read.parquet(path).where("station_id IS NOT NULL")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def replace_partitions(df: DataFrame, path: str, parts: list[int]) -> None:
    """Replace the partitions `parts` under `path` by the rows of `df`.

    Each gets a marker row without a station, which readers skip: a partition that has
    lost all its rows is then overwritten too, not left as it was.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    markers = spark.createDataFrame([(p,) for p in parts], f"{PART} int")
    df = df.unionByName(markers, allowMissingColumns=True)
    if read_if_there(spark, path) is not None:
        df = df.checkpoint(eager=True)
    df.write.mode("overwrite").partitionBy(PART).parquet(path)


class FeedStore:
    """The log of hourly readings (raw winners), silver and gold under one folder."""

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame, buckets: int = BUCKETS):
        self.spark, self.folder, self.catalog, self.buckets = spark, folder.rstrip("/"), catalog, buckets
        self.readings_path = f"{self.folder}/readings"
        self.silver_path = f"{self.folder}/silver"
        self.gold_path = f"{self.folder}/gold"
        self.quality_path = f"{self.folder}/station_quality"

    def _read(self, path: str, parts: list[int] | None = None) -> DataFrame | None:
        df = read_if_there(self.spark, path)
        return df if df is None or parts is None else df.where(F.col(PART).isin(parts))

    def _no_readings(self) -> DataFrame:
        return feed_winners(self.spark.createDataFrame([], HOURLY_FEED_SCHEMA))

    def readings(self) -> DataFrame:
        """Current readings; like the tables below, typed and empty before the first merge."""
        found = self._read(self.readings_path)
        return self._no_readings() if found is None else current_winners(by_station_day(found.drop(MERGE)))

    def silver(self) -> DataFrame:
        found = self._read(self.silver_path)
        if found is None:
            found = silver_from_hourly(clean_winners(self._no_readings()), self.catalog)
        return found.select(*SILVER_COLUMNS)

    def gold(self) -> DataFrame:
        found = self._read(self.gold_path)
        return (build_gold(self.silver()) if found is None else found).select(*GOLD_COLUMNS)

    def quality(self) -> DataFrame:
        found = self._read(self.quality_path)
        return station_quality_gate(clean_winners(self._no_readings())) if found is None else found.drop(PART)

    def merge(self, landed_raw: DataFrame, with_gold: bool = True, with_quality: bool = False) -> DataFrame:
        """Merge raw feed rows; returns the touched (station_id, date) keys."""
        # 1. Readings: add the winners of the new rows to the log.
        earlier, added = self._read(self.readings_path), f"{MERGE}=m{uuid.uuid4().hex}"
        feed_winners(landed_raw).write.parquet(f"{self.readings_path}/{added}")
        new = read_if_there(self.spark, f"{self.readings_path}/{added}")
        # Stored, so that the planner knows how small the touched days of a small merge are.
        days = new.select("station_id", "date").distinct().withColumn(PART, bucket_of("station_id", self.buckets))
        days.write.parquet(f"{self.folder}/touched/{added}")
        touched = self.spark.read.parquet(f"{self.folder}/touched/{added}")
        # At most `buckets` numbers: as literals they prune the tables' partitions.
        parts = [r[PART] for r in touched.select(PART).distinct().collect()]
        if not parts:
            return touched.drop(PART)
        stations = touched.select("station_id").distinct()

        def current(keys: DataFrame) -> DataFrame:
            """Cleaned current readings of the touched stations or days in `keys`."""
            if earlier is None:
                return clean_winners(new)
            old = earlier.drop(MERGE).join(keys, keys.columns, "left_semi")
            return clean_winners(current_winners(by_station_day(old.unionByName(new))))

        # 2. Silver: recompute the touched station-days from their current readings.
        fresh = silver_from_hourly(current(touched.select("station_id", "date")), self.catalog)
        old_s = self._read(self.silver_path, parts)
        kept = None if old_s is None else old_s.join(touched.select("station_id", "date"), ["station_id", "date"],
                                                     "left_anti").select(*SILVER_COLUMNS)
        new_s = fresh if kept is None else kept.unionByName(fresh)
        replace_partitions(new_s.withColumn(PART, bucket_of("station_id", self.buckets)), self.silver_path, parts)

        # 3. Gold: rebuild the touched stations from their whole silver history (their
        # later windows, dry streaks and the previous row's label all depend on it).
        if with_gold:
            silver = self._read(self.silver_path, parts).select(*SILVER_COLUMNS)
            station_silver = silver.join(stations, "station_id", "left_semi")
            rebuilt = build_gold(station_silver)
            old_g = self._read(self.gold_path, parts)
            kept_g = None if old_g is None else old_g.join(stations, "station_id", "left_anti").select(*GOLD_COLUMNS)
            new_g = rebuilt if kept_g is None else kept_g.unionByName(rebuilt)
            replace_partitions(new_g.withColumn(PART, bucket_of("station_id", self.buckets)), self.gold_path, parts)

        # 4. Per-station missing-data share over the station's current readings.
        if with_quality:
            q = station_quality_gate(current(stations))
            old_q = self._read(self.quality_path, parts)
            kept_q = None if old_q is None else old_q.join(stations, "station_id", "left_anti").drop(PART)
            new_q = q if kept_q is None else kept_q.unionByName(q)
            replace_partitions(new_q.withColumn(PART, bucket_of("station_id", self.buckets)), self.quality_path, parts)
        return touched.drop(PART)


def merge_after_cutoff(spark: SparkSession, raw: DataFrame, catalog: DataFrame, folder: str, cutoff,
                       with_gold: bool = True) -> FeedStore:
    """Build the store from rows landed up to `cutoff`, then merge the later rows."""
    store = FeedStore(spark, folder, catalog)
    store.merge(raw.where(F.col("ingested_at") <= F.lit(cutoff)), with_gold=with_gold)
    store.merge(raw.where(F.col("ingested_at") > F.lit(cutoff)), with_gold=with_gold)
    return store
