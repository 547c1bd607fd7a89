"""Round trips through the real file formats: station files, ZIP archives, service
responses and crop uploads, built here from small made-up rows."""

from __future__ import annotations

import datetime as dt
import io
import json
import math
import zipfile

from pluvio.sources import archives, payloads, station_files

CATALOG_SCHEMA = "station_id string, codigo_ibge bigint, municipio string, lat double, lon double"

# A made-up station file: eight metadata lines, a header and three hourly rows.
STATION_FILE = (
    "REGIAO:;S\nUF:;RS\nESTACAO:;CAMPO TESTE\nCODIGO (WMO):;T001\nLATITUDE:;-31,5\nLONGITUDE:;-52,25\n"
    "ALTITUDE:;13,4\nDATA DE FUNDACAO:;01/01/20\n"
    "Data;Hora;PRECIPITAÇÃO (mm);PRESSAO ATMOSFERICA (mB);RADIACAO GLOBAL (kJ/m²);TEMPERATURA DO AR (°C);"
    "TEMPERATURA MÁXIMA (°C);TEMPERATURA MÍNIMA (°C);UMIDADE RELATIVA (%);VENTO, RAJADA MAXIMA (m/s);"
    "VENTO, VELOCIDADE (m/s);\n"
    "2026/01/01;0000;,4;1010,0;;20,0;21,0;19,0;80;9,0;2,0;\n"
    "2026/01/01;1200;0,6;1012,0;1015;24,0;25,5;22,0;-9999;30,0;4,0;\n"
    "2026/01/02;0000;-9999;-9999;-9999;18,0;18,5;17,5;90;5,0;1,0;\n"
)


def _files(spark, items):
    return spark.createDataFrame([(p, bytearray(t.encode("latin-1"))) for p, t in items], "path string, content binary")


def test_station_file_to_silver(spark):
    files = _files(spark, [("in/T001_Campo_raw.csv", STATION_FILE)])
    cat = spark.createDataFrame([], CATALOG_SCHEMA)
    rows = {r.date: r for r in station_files.silver_from_files(files, cat).collect()}
    a, b = rows[dt.date(2026, 1, 1)], rows[dt.date(2026, 1, 2)]
    assert (a.precip_mm, a.temp_min, a.temp_max, a.temp_avg, a.humidity_avg, a.pressure_avg, a.wind_speed,
            a.solar_radiation) == (1.0, 19.0, 25.5, 22.0, 80.0, 1011.0, 3.0, 1.01)
    assert (b.precip_mm, b.pressure_avg, b.solar_radiation, b.humidity_avg) == (0.0, None, 0.0, 90.0)
    assert (a.station_id, a.codigo_ibge, a.municipio, a.lat, a.lon, a.altitude) == (
        "T001", 4300000, "CAMPO TESTE", -31.5, -52.25, 13.4)


def test_station_file_variants(spark):
    crlf = STATION_FILE.replace("\n", "\r\n")
    short = "\n".join(STATION_FILE.split("\n")[:8]) + "\n"
    no_wind = STATION_FILE.replace("VENTO, VELOCIDADE", "VENTO VEL")
    no_code = STATION_FILE.replace("CODIGO (WMO):;T001\n", "SITUACAO:;Operante\n")
    repeated = STATION_FILE.replace("UF:;RS", "ESTACAO:;PRIMEIRO")
    dashed = STATION_FILE.replace("2026/01/0", "2026-01-0")
    drizzle = STATION_FILE.split("2026/01/01;0000")[0] + "".join(
        f"2026/01/03;{h:02d}00;0,1;1010;;20;21;19;80;9;2;\n" for h in range(10)) + "\n"
    files = _files(spark, [
        ("a/T001_x_raw.csv", crlf), ("a/T002_x_raw.csv", short), ("a/T003_x_raw.csv", no_wind),
        ("a/T004_x_raw.csv", no_code), ("a/T005_x_raw.CSV", STATION_FILE), ("a/T006_x_raw.csv", repeated),
        ("a/T007_x_raw.csv", dashed), ("a/T008_x_raw.csv", drizzle), ("a/note.txt", "x\n"),
    ])
    audit = {r.path: r for r in station_files.bronze_file_audit(files).collect()}
    assert audit["a/T001_x_raw.csv"].usable and audit["a/T001_x_raw.csv"].line_count == 12
    assert not audit["a/T002_x_raw.csv"].eligible and audit["a/T002_x_raw.csv"].line_count == 8
    assert audit["a/T003_x_raw.csv"].missing == ["wind"]
    assert audit["a/T004_x_raw.csv"].meta_code is None and audit["a/T004_x_raw.csv"].usable
    assert not audit["a/T005_x_raw.CSV"].eligible and audit["a/T005_x_raw.CSV"].missing is None
    assert audit["a/T006_x_raw.csv"].meta_name == "CAMPO TESTE"
    cat = spark.createDataFrame([("T004", 4300123, "Cidade", None, -50.0)], CATALOG_SCHEMA)
    ident = {r.path: r for r in station_files.identity_fallback_audit(files, cat).collect()}
    assert ident["a/T004_x_raw.csv"].station_id == "T004"
    assert (ident["a/T004_x_raw.csv"].code_source, ident["a/T004_x_raw.csv"].ibge_source,
            ident["a/T004_x_raw.csv"].name_source) == ("file_name", "catalog", "catalog")
    silver = station_files.silver_from_files(files, cat).collect()
    by_station = {}
    for r in silver:
        by_station.setdefault(r.station_id, []).append(r)
    # Files naming T001 in their header: CRLF, repeated key and dashed dates (two days
    # each) and the drizzle file (one day); two files for one station-day stay two rows.
    assert len(by_station["T001"]) == 7
    assert [r.precip_mm for r in by_station["T001"] if r.date == dt.date(2026, 1, 3)] == [1.0]
    assert by_station["T004"][0].municipio == "Cidade" and by_station["T004"][0].codigo_ibge == 4300123


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members:
            z.writestr(name, text.encode("latin-1"))
    return bytearray(buf.getvalue())


def test_archive_extraction(spark, scratch_dir):
    # Two members for T001, one for a station outside the catalog.
    arch = spark.createDataFrame(
        [("a/2026.zip", _zip([("2026/RS_T001_A_01.CSV", "first"), ("2026/RS_T001_A_02.CSV", "second"),
                              ("2026/RS_T009_B_01.CSV", "other")]))],
        "path string, content binary",
    )
    cat = spark.createDataFrame([("T001", 1, "Campo Alto / Sul ", None, None)], CATALOG_SCHEMA)
    got = archives.extract_archives(arch, cat).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.member_name, bytes(r.content), r.file_name) == (
        "2026/RS_T001_A_01.CSV", b"first", "T001_Campo_Alto___Sul__raw.csv")
    inv = {r.member_name: r for r in archives.archive_member_inventory(arch, cat).collect()}
    assert inv["2026/RS_T001_A_01.CSV"].taken and not inv["2026/RS_T001_A_02.CSV"].taken
    assert inv["2026/RS_T009_B_01.CSV"].station_id is None and inv["2026/RS_T001_A_02.CSV"].size == 6
    written = archives.land_bronze_files(archives.extract_archives(arch, cat), f"file://{scratch_dir}/bronze").collect()
    with open(f"{scratch_dir}/bronze/T001_Campo_Alto___Sul__raw.csv", "rb") as f:
        assert f.read() == b"first" and written[0].length == 5


def test_service_responses(spark):
    body = {"hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"],
                       "temperature_2m": [20.0, None, 22.0], "relative_humidity_2m": [80, 81],
                       "precipitation": [0.1, 0.2, 0.3], "surface_pressure": [1000, 1001, 1002],
                       "wind_speed_10m": [3.6, 7.2, 0.0], "direct_normal_irradiance": [0, 0, 0]}}
    rows = [
        (1, "S1", dt.datetime(2024, 1, 2), 200, json.dumps(body)),
        (2, "S1", dt.datetime(2024, 1, 3), 200, '{"hourly": {"time": ["2024-01-01T00:0'),  # truncated on purpose
        (3, "S1", dt.datetime(2024, 1, 4), 429, '{"error":true,"reason":"too many"}'),
        (4, "S1", dt.datetime(2024, 1, 5), 504, None),
    ]
    p = spark.createDataFrame(rows, "payload_id bigint, station_id string, requested_at timestamp, status_code int, body string")
    p = p.selectExpr("*", "DATE'2024-01-01' AS start_date", "DATE'2024-01-01' AS end_date")
    landed = sorted(payloads.land_hourly_payloads(p).collect(), key=lambda r: r.pos)
    assert [r.pos for r in landed] == [0, 1, 2] and landed[1].temp is None and landed[2].humidity is None
    assert math.isclose(landed[1].wind, 2.0) and landed[0].radiation is None
    audit = {r.payload_id: r for r in payloads.payload_audit(p).collect()}
    assert audit[1].readable and audit[1].hours == 3 and audit[1].null_values == 2
    assert not audit[2].readable and audit[2].hours is None
    assert [audit[i].retry for i in (1, 2, 3, 4)] == [False, True, True, True]
    failed = {r.payload_id: r for r in payloads.failed_payloads(p).collect()}
    assert set(failed) == {2, 3, 4} and failed[2].unreadable
