"""The medallion run: archives or landed bronze files, through silver to gold.

Every layer is written with `overwrite`, so a re-run, or a restart after a stop,
replaces earlier outputs with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.features import build_gold
from pluvio.schemas import SILVER_SCHEMA
from pluvio.sources import archives, layers, station_files


def run_medallion(
    spark: SparkSession, archive_rows: DataFrame, file_rows: DataFrame, catalog: DataFrame, out: str
) -> DataFrame:
    """Archives when present, else existing bronze files; fails with neither.

    Writes bronze files (when extracting), silver and gold Parquet with CSV twins
    under `out`, and returns one (layer, rows) row per layer.
    """
    if not archive_rows.isEmpty():
        layers.write_parquet(archives.latest_per_file_name(archives.extract_archives(archive_rows, catalog)), f"{out}/extracted")
        extracted = spark.read.parquet(f"{out}/extracted")
        archives.land_bronze_files(extracted, f"{out}/bronze").count()
        # Files that an earlier run left in the folder are not this run's input.
        bronze = extracted.select(F.concat(F.lit(f"{out}/bronze/"), "file_name").alias("path"), "content")
    elif not file_rows.isEmpty():
        bronze = file_rows
    else:
        raise RuntimeError("no bronze input: neither archives nor landed station files")
    bronze_files = bronze.count()
    if station_files.bronze_file_audit(bronze).where("usable").isEmpty():
        raise RuntimeError("no usable bronze station file")
    layers.write_layer(station_files.silver_from_files(bronze, catalog), f"{out}/silver")
    silver = layers.read_layer(spark, f"{out}/silver", SILVER_SCHEMA)
    layers.write_layer(build_gold(silver), f"{out}/gold")
    silver_rows = spark.read.parquet(f"{out}/silver").count()
    gold_rows = spark.read.parquet(f"{out}/gold").count()
    return spark.createDataFrame(
        [("bronze", bronze_files), ("silver", silver_rows), ("gold", gold_rows)], "layer string, rows bigint"
    )
