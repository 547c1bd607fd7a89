"""Layer storage with damaged copies, repeated medallion runs, and readings beyond DECIMAL."""

from __future__ import annotations

import datetime as dt
import glob
import io
import zipfile

import pytest
from tests.helpers import CATALOG_SCHEMA, station_file
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pluvio.functions.cells import exact_sum
from pluvio.operators import features
from pluvio.plans.medallion import run_medallion
from pluvio.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from pluvio.sources import layers, payloads


def silver_rows(rain: list[float]) -> list[tuple]:
    """Invented daily facts of one station."""
    day = dt.date(2026, 1, 1)
    return [(day + dt.timedelta(days=i), mm, 1.0, 2.0, 1.5, 50.0, 1000.0 + i, 1.0, 1.0, "T1", 1, "" if i % 2 else None, 0.0, 0.0, 5.0)
            for i, mm in enumerate(rain)]


def test_twin_keeps_empty_text_and_null_apart(spark, tmp_path):
    df = spark.createDataFrame(silver_rows([0.1, 2.5]), SILVER_SCHEMA)
    layers.write_locale_csv(df, f"{tmp_path}/twin")
    back = layers.read_locale_csv(spark, f"{tmp_path}/twin", SILVER_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_damaged_parquet_is_read_from_the_twin(spark, tmp_path):
    df = spark.createDataFrame(silver_rows([1.0] * 50), SILVER_SCHEMA).coalesce(1)
    path = f"{tmp_path}/silver"
    layers.write_layer(df, path)
    (file,) = glob.glob(f"{path}/*.parquet")
    with open(file, "r+b") as f:
        f.seek(4)
        f.write(b"\xff" * 200)  # data pages; the footer stays whole
    for crc in glob.glob(f"{path}/.*.parquet.crc"):
        open(crc, "wb").close()
    assert layers.read_layer(spark, path, SILVER_SCHEMA, verify=True).count() == 50
    with open(file, "wb") as f:
        f.write(b"not parquet")
    assert layers.read_layer(spark, path, SILVER_SCHEMA).count() == 50
    with pytest.raises(RuntimeError, match="neither"):
        layers.read_layer(spark, f"{tmp_path}/nothing", SILVER_SCHEMA)


def test_other_errors_of_a_layer_surface(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/ids")
    with pytest.raises(PySparkException, match="UNRESOLVED_COLUMN"):
        layers.read_layer(spark, f"{tmp_path}/ids", GOLD_SCHEMA)


def test_repeated_medallion_run_uses_only_its_own_input(spark, tmp_path):
    def archive(*codes):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            for code in codes:
                z.writestr(f"RS_{code}_X.CSV", station_file(code, {"2026/01/01": 20, "2026/01/02": 21}))
        return spark.createDataFrame([("2026.zip", out.getvalue())], "path string, content binary")

    catalog = spark.createDataFrame([("T001", 1, "Um", None, None), ("T002", 2, "Dois", None, None)], CATALOG_SCHEMA)
    no_files = spark.createDataFrame([], "path string, content binary")
    sizes = [{r.layer: r.rows for r in run_medallion(spark, archive(*codes), no_files, catalog, f"file://{tmp_path}/run").collect()}
             for codes in (("T001", "T002"), ("T001",))]
    assert sizes == [{"bronze": 2, "silver": 4, "gold": 0}, {"bronze": 1, "silver": 2, "gold": 0}]


def test_sums_keep_every_finite_value(spark):
    rows = spark.createDataFrame([("a", 0.1)] * 10 + [("b", 9e25), ("b", 1.0), ("c", 1e-12), ("c", None), ("d", None)], "k string, v double")
    found = {r.k: r.v for r in rows.groupBy("k").agg(exact_sum("v").alias("v")).collect()}
    assert found == {"a": 1.0, "b": 9e25, "c": 1e-12, "d": None}
    silver = spark.createDataFrame(silver_rows([0.1] * 8 + [1.8e20] * 2 + [0.1]), SILVER_SCHEMA)
    sums = [r.precip_sum_3d for r in features.all_station_features(silver).orderBy("date").collect()]
    assert sums[:2] == [None, None] and sums[2] == 0.3 and sums[-2] == 3.6e20


def test_bodies_with_anything_after_their_object_are_unreadable(spark):
    # Made-up bodies of which only the first two are valid JSON.
    good = '{"hourly":{"time":["2026-01-01T00:00"],"precipitation":[1.5]}}'
    bodies = [good, f" {good}\n", f"{good}]", f"{good}] trailing", f"{good}}}", f"{good},{good}", good[:-1], f"{good} x", "[]", "", None]
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "payload_id int, status_code int, body string")
    assert [r.payload_id for r in payloads.parsed_payloads(rows).where("readable").orderBy("payload_id").collect()] == [0, 1]
    assert rows.where(F.col("body").isNull()).count() == 1
