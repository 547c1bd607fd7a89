"""Bronze station files: audit, hourly parsing and daily facts with file identity.

A station file is Latin-1 text: eight `KEY:;value` metadata lines, a `;` header on
line 9 and one row per hour, with a decimal comma and -9999 for missing values.
Header names and column order vary between files, so each file's columns are
resolved by keyword once, from its own header, and every hourly row is read by
those positions. Everything stays in built-in array and string functions: a file
is one row (as the `binaryFile` source gives it), its lines an array, and its hourly
rows come from exploding that array in the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.cells import clean_numeric, code_from_file_name, last_path_segment, parse_number, parse_obs_date, parse_obs_hour
from pluvio.operators.daily import (
    DEFAULT_ALTITUDE,
    DEFAULT_CODIGO_IBGE,
    DEFAULT_LAT,
    DEFAULT_LON,
    DEFAULT_MUNICIPIO,
    daily_aggregates,
)
from pluvio.schemas import SILVER_COLUMNS

METADATA_LINES = 8
HEADER_LINE = 9

# Column roles and the header keywords that identify them. The date column must
# contain 'Data' exactly (case matters); the other keywords are matched against the
# upper-cased column name. The leftmost matching column takes the role.
DATE_KEYWORD = "Data"
ROLE_KEYWORDS = {
    "precip": ["PRECIPITA"],
    "pressure": ["NIVEL DA ESTACAO", "PRESSAO ATMOSFERICA"],
    "radiation": ["RADIACAO"],
    "temp": ["BULBO SECO", "TEMPERATURA DO AR"],
    "temp_max": ["MÁXIMA", "MAXIMA"],
    "temp_min": ["MÍNIMA", "MINIMA"],
    "humidity": ["UMIDADE RELATIVA"],
    "wind": ["VENTO, VELOCIDADE"],
}
ROLES = ["date"] + list(ROLE_KEYWORDS)
# Daily facts don't need the hour, so a file without this column is still usable.
HOUR_KEYWORD = "Hora"

META_CODE_KEY = "CODIGO (WMO)"
META_NAME_KEY = "ESTACAO"


def file_lines(files: DataFrame) -> DataFrame:
    """(path, lines): content decoded as Latin-1, split at LF, a CR before each LF
    dropped; a final line break adds no line."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    body = F.regexp_replace(text, r"\n\z", "")
    lines = F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.transform(F.split(body, "\n"), lambda ln: F.regexp_replace(ln, r"\r\z", ""))
    )
    return files.select("path", lines.alias("lines"))


def _meta_value(key: str) -> Column:
    """Value of a metadata key among lines 1-8; the last repeated key wins."""
    entries = F.transform(
        F.filter(F.slice("lines", 1, METADATA_LINES), lambda ln: ln.contains(";")),
        lambda ln: F.struct(
            F.replace(F.trim(F.split(ln, ";")[0]), F.lit(":"), F.lit("")).alias("k"),
            F.trim(F.get(F.split(ln, ";"), 1)).alias("v"),
        ),
    )
    return F.try_element_at(F.filter(entries, lambda e: e["k"] == F.lit(key)), F.lit(-1))["v"]


def _role_match(role: str, name: Column) -> Column:
    if role in ("date", "hour"):
        return name.contains(DATE_KEYWORD if role == "date" else HOUR_KEYWORD)
    up = F.upper(name)
    cond = None
    for kw in ROLE_KEYWORDS[role]:
        cond = up.contains(kw) if cond is None else cond | up.contains(kw)
    return cond


def _role_index(role: str) -> Column:
    """1-based position of the leftmost header column taking `role`; 0 when none."""
    header = F.split(F.get(F.col("lines"), HEADER_LINE - 1), ";")
    return F.array_position(F.transform(header, lambda h: _role_match(role, h)), True)


def described_files(files: DataFrame) -> DataFrame:
    """Per file: line count, eligibility, metadata identity and column positions."""
    lined = file_lines(files)
    name = last_path_segment("path")
    out = lined.select(
        "path",
        "lines",
        F.size("lines").alias("line_count"),
        (name.endswith(".csv") & (F.size("lines") >= HEADER_LINE)).alias("eligible"),
        _meta_value(META_CODE_KEY).alias("meta_code"),
        _meta_value(META_NAME_KEY).alias("meta_name"),
        _meta_value("LATITUDE").alias("meta_lat"),
        _meta_value("LONGITUDE").alias("meta_lon"),
        _meta_value("ALTITUDE").alias("meta_alt"),
        *[_role_index(r).alias(f"idx_{r}") for r in [*ROLES, "hour"]],
    )
    missing = F.array_sort(
        F.filter(
            F.array(*[F.when(F.col(f"idx_{r}") == 0, F.lit(r)) for r in ROLES]), lambda x: x.isNotNull()
        )
    )
    return out.withColumn("missing", F.when(F.col("eligible"), missing)).withColumn(
        "usable", F.col("eligible") & (F.size(F.coalesce("missing", F.array().cast("array<string>"))) == 0)
    )


def bronze_file_audit(files: DataFrame) -> DataFrame:
    """One row per file: line count, eligibility, metadata code and name, missing roles
    and whether the file is usable."""
    return described_files(files).select(
        "path", F.col("line_count").cast("int").alias("line_count"), "eligible", "meta_code", "meta_name",
        "missing", "usable",
    )


def _identity(desc: DataFrame, catalog: DataFrame) -> DataFrame:
    """File identity joined to the catalog, with the source of each field."""
    station_id = F.coalesce(F.col("meta_code"), code_from_file_name(last_path_segment("path")))
    cat = catalog.select(
        F.col("station_id").alias("_cat_id"),
        F.col("codigo_ibge").alias("_cat_ibge"),
        F.col("municipio").alias("_cat_name"),
        F.col("lat").alias("_cat_lat"),
        F.col("lon").alias("_cat_lon"),
    )
    with_id = desc.withColumn("station_id", station_id)
    j = with_id.join(cat, with_id["station_id"] == cat["_cat_id"], "left")
    lat_h, lon_h, alt_h = parse_number("meta_lat"), parse_number("meta_lon"), parse_number("meta_alt")
    in_cat = F.col("_cat_id").isNotNull()
    return j.select(
        *[c for c in with_id.columns],
        F.coalesce(F.col("_cat_ibge"), F.lit(DEFAULT_CODIGO_IBGE).cast("bigint")).alias("codigo_ibge"),
        F.coalesce(F.col("_cat_name"), F.col("meta_name"), F.lit(DEFAULT_MUNICIPIO)).alias("municipio"),
        F.coalesce(lat_h, F.col("_cat_lat"), F.lit(DEFAULT_LAT)).alias("lat"),
        F.coalesce(lon_h, F.col("_cat_lon"), F.lit(DEFAULT_LON)).alias("lon"),
        F.coalesce(alt_h, F.lit(DEFAULT_ALTITUDE)).alias("altitude"),
        F.when(F.col("meta_code").isNotNull(), "header").otherwise("file_name").alias("code_source"),
        F.when(in_cat, "catalog").otherwise("default").alias("ibge_source"),
        F.when(F.col("_cat_name").isNotNull(), "catalog")
        .when(F.col("meta_name").isNotNull(), "header")
        .otherwise("default")
        .alias("name_source"),
        F.when(lat_h.isNotNull(), "header").when(F.col("_cat_lat").isNotNull(), "catalog").otherwise("default").alias(
            "lat_source"
        ),
        F.when(lon_h.isNotNull(), "header").when(F.col("_cat_lon").isNotNull(), "catalog").otherwise("default").alias(
            "lon_source"
        ),
        F.when(alt_h.isNotNull(), "header").otherwise("default").alias("altitude_source"),
    )


def identity_fallback_audit(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per usable file: where each identity field came from."""
    desc = described_files(files).where("usable").drop("lines")
    return _identity(desc, catalog).select(
        "path", "station_id", "code_source", "ibge_source", "name_source", "lat_source", "lon_source",
        "altitude_source",
    )


IDENTITY = ["station_id", "codigo_ibge", "municipio", "lat", "lon", "altitude"]


def hourly_rows(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hourly rows of the usable files with the file's identity and cleaned cells.

    Blank lines are skipped, repeated lines count twice, rows without a valid date
    are dropped. `hour` is null where the file names no hour column. The line array is not
    carried into the exploded rows.
    """
    desc = _identity(described_files(files).where("usable"), catalog)
    idx = [f"idx_{r}" for r in [*ROLES, "hour"]]
    rows = desc.select(
        "path", *IDENTITY, *idx,
        F.explode(F.slice("lines", HEADER_LINE + 1, F.greatest(F.size("lines"), F.lit(1)))).alias("line"),
    ).where(F.trim("line") != F.lit(""))
    fields = F.split("line", ";")

    def cell(role: str) -> Column:
        return F.get(fields, F.col(f"idx_{role}") - 1)

    return rows.select(
        "path",
        *IDENTITY,
        parse_obs_date(cell("date")).alias("date"),
        parse_obs_hour(cell("hour")).alias("hour"),
        *[clean_numeric(cell(r)).alias(r) for r in ROLE_KEYWORDS],
    ).where(F.col("date").isNotNull())


def newest_identity(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """One identity per station with a usable file: that of the file with the greatest path."""
    described = _identity(described_files(files).where("usable").drop("lines"), catalog)
    best = F.max_by(F.struct(*IDENTITY[1:]), "path").alias("identity")
    return described.groupBy("station_id").agg(best).select("station_id", "identity.*")


def daily_by_file(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily facts, one row per usable file (`path`) and date, with the file's identity.

    The identity columns depend on the file only, so they ride along as grouping keys
    instead of a second join.
    """
    daily = hourly_rows(files, catalog).groupBy("path", "date", *IDENTITY).agg(*daily_aggregates())
    return daily.select("path", *SILVER_COLUMNS)


def silver_from_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily facts of all usable files. Two files for one station and day give two rows."""
    return daily_by_file(files, catalog).drop("path")


def unusable_files(files: DataFrame) -> DataFrame:
    """Files that cannot be parsed, with the roles their header lacks (null when the
    file is not eligible at all)."""
    return bronze_file_audit(files).where(~F.col("usable")).select("path", "eligible", "line_count", "missing")
