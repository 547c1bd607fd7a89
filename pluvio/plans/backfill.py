"""Build gold for years of history from a landing folder: archives and loose station files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.features import build_gold
from pluvio.schemas import GOLD_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from pluvio.sources import archives, layers, station_files


def station_sources(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """All station files of landed (path, content) rows, loose or in a ZIP, as (path, content).

    A member's path is its archive's, a null character, its place in the archive and
    `<station_id>_.csv`. Paths therefore sort by archive, then by place, and a member whose
    text has no station code takes the one that its name held.
    """
    landed = landed.select("path", "content")
    zipped = F.lower("path").endswith(".zip")
    members = archives.station_members(landed.where(zipped), catalog, every=True)
    place = F.lpad(F.col("member_index").cast("string"), 10, "0")
    path = F.concat("archive", F.lit("\0"), place, F.lit("/"), "station_id", F.lit("_.csv"))
    return landed.where(~zipped).unionByName(members.select(path.alias("path"), "content"))


def one_fact_per_day(daily: DataFrame) -> DataFrame:
    """Of the rows for one station and date, the whole row of the greatest path."""
    best = F.max_by(F.struct(*SILVER_COLUMNS), "path").alias("row")
    return daily.groupBy(F.col("station_id").alias("of_station"), F.col("date").alias("on_date")).agg(best).select("row.*")


def backfill(spark: SparkSession, folder: str, catalog: DataFrame, out: str) -> DataFrame:
    """Silver and gold from everything in `folder`, written below `out`; returns gold.

    Files and members that cannot be used are listed in `unusable_files` with the columns
    they lack. Fails when nothing can be used. Running it again gives the same rows.
    """
    sources = station_sources(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder), catalog)
    audit = station_files.bronze_file_audit(sources)
    listed = F.translate("path", "\0", "!").alias("path")
    layers.write_parquet(audit.select(listed, "eligible", "line_count", "missing", "usable"), f"{out}/audit")
    audited = spark.read.parquet(f"{out}/audit")
    if audited.where("usable").isEmpty():
        raise RuntimeError(f"no usable station file in {folder}")
    layers.write_parquet(audited.where("not usable").drop("usable"), f"{out}/unusable_files")
    layers.write_parquet(one_fact_per_day(station_files.daily_by_file(sources, catalog)), f"{out}/silver")
    layers.write_parquet(build_gold(layers.read_layer(spark, f"{out}/silver", SILVER_SCHEMA)), f"{out}/gold")
    return layers.read_layer(spark, f"{out}/gold", GOLD_SCHEMA)
