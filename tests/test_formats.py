"""Odd but valid files, made up for the tests, are read as their formats say."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pluvio.functions.cells import clean_cells, clean_numeric
from pluvio.sources import layers, payloads, station_files


def test_a_blank_last_line_counts(spark):
    files = spark.createDataFrame([("a", bytearray(b"x;1\r\n\r\n")), ("b", bytearray(b"x;1\n"))], "path string, content binary")
    lines = {r.path: r.lines for r in station_files.file_lines(files).collect()}
    assert lines == {"a": ["x;1", ""], "b": ["x;1"]}


def test_text_after_the_json_object_is_unreadable(spark):
    body = '{"hourly": {"time": ["2024-01-01T00:00"]}}'
    rows = [(i, 200, b) for i, b in enumerate([body, body + "  ", body + " trailing", body + "," + body, None])]
    got = payloads.parsed_payloads(spark.createDataFrame(rows, "payload_id int, status_code int, body string"))
    assert {r.payload_id: r.readable for r in got.collect()} == {0: True, 1: True, 2: False, 3: False, 4: False}


def test_csv_twin_keeps_spaces(spark, scratch_dir):
    schema = StructType([StructField("name", StringType())])
    layers.write_layer(spark.createDataFrame([(" A ",), ("B",)], schema), f"{scratch_dir}/layer")
    twin = layers.read_locale_csv(spark, f"{scratch_dir}/layer_csv", schema)
    assert {r.name for r in twin.where(F.length("name") > 0).collect()} == {" A ", "B"}


def test_each_cell_is_parsed_once(spark):
    # Made-up cells of every kind.
    cells = spark.createDataFrame([("1,5",), (" -9999 ",), ("-9999,0",), ("",), ("1d",), ("NaN",), (None,), (".5",)], "a string")
    cleaned = clean_cells(cells.withColumn("b", F.col("a")), ["a", "b"])
    assert [r.a for r in cleaned.collect()] == [1.5, None, None, None, None, None, None, 0.5]
    assert [r.b for r in cleaned.collect()] == [r[0] for r in cells.select(clean_numeric("a")).collect()]
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("cast(") == 2
