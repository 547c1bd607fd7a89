"""Silver and gold storage: Parquet, the semicolon CSV twin, fallback reads and the
external SQL table.

The CSV twin serves spreadsheet users: header line, ';' separator, dates as
yyyy-MM-dd, decimal comma, null as an empty field, and double quotes around text
holding ';', a quote or a line break. Reading it back with the layer's schema gives
the same rows.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructType

CSV_OPTIONS = {"header": "true", "sep": ";", "quote": '"', "escape": '"', "nullValue": "", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# An empty field is null and a quoted empty one is empty text; reading tells them apart only
# with a null value that no text has.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0"}
# What Spark reports for a copy that is missing, empty or damaged.
UNREADABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "CANNOT_READ_FILE_FOOTER", "FAILED_READ_FILE")
# A failed task reaches Python as the JVM's own error.
FAILURES = (PySparkException, Py4JJavaError)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a layer as Snappy Parquet, replacing an earlier copy. Errors propagate,
    so a failed write never leaves a stale table to be read later."""
    w = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def to_locale_text(df: DataFrame) -> DataFrame:
    """Every column as text: doubles with a decimal comma, dates as yyyy-MM-dd."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DoubleType):
            cols.append(F.replace(c.cast("string"), F.lit("."), F.lit(",")).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_locale_csv(df: DataFrame, path: str) -> None:
    """Write the CSV twin of a layer (one folder of part files)."""
    to_locale_text(df).write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def from_locale_text(df: DataFrame, schema: StructType) -> DataFrame:
    """Type text columns by `schema`: decimal comma for doubles, empty as null."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DoubleType):
            c = F.replace(c, F.lit(","), F.lit(".")).cast("double")
        elif isinstance(f.dataType, DateType):
            c = F.to_date(c, "yyyy-MM-dd")
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_locale_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a semicolon CSV with decimal comma into `schema` (columns bound by name)."""
    text = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(path)
    return from_locale_text(text, schema)


def _is_unreadable(error: Exception) -> bool:
    return any(f"[{condition}" in str(error) for condition in UNREADABLE)


def read_layer(spark: SparkSession, path: str, schema: StructType, csv_path: str | None = None,
               verify: bool = False) -> DataFrame:
    """Read a layer from Parquet, or from its CSV twin when the Parquet copy is missing or
    its files cannot be opened. Fails when neither copy reads; other errors surface.

    With `verify` every page is read once before the copy is trusted, so that damage within
    a file leads to the twin as well.
    """
    csv_path = csv_path or f"{path.rstrip('/')}_csv"
    try:
        df = spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if verify:
            df.write.format("noop").mode("overwrite").save()
        return df
    except FAILURES as error:
        if not _is_unreadable(error):
            raise
    try:
        return read_locale_csv(spark, csv_path, schema)
    except FAILURES as error:
        if not _is_unreadable(error):
            raise
        raise RuntimeError(f"neither the Parquet copy {path!r} nor the CSV twin {csv_path!r} can be read") from error


def write_layer(df: DataFrame, path: str, with_csv: bool = True) -> None:
    """Write a layer as Parquet and, by default, its CSV twin beside it (`<path>_csv`)."""
    write_parquet(df, path)
    if with_csv:
        write_locale_csv(df.sparkSession.read.schema(df.schema).parquet(path), f"{path.rstrip('/')}_csv")


def register_table(
    spark: SparkSession, database: str, table: str, path: str, schema: StructType, database_location: str
) -> str:
    """Declare an external Parquet table over `path` with the given columns, replacing
    an earlier declaration of the same name.

    The table is external: dropping it leaves the files in place. Returns the
    qualified name.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{database_location}'")
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING PARQUET LOCATION '{path}'")
    return name
