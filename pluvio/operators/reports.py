"""Profiles and summaries of the gold table.

Each report is one or two grouped aggregations with map-side combining; none brings
rows to the driver. Sums of rain are exact decimal sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.cells import exact_sum, format_period
from pluvio.operators.features import station_window
from pluvio.operators.ranking import exact_quantiles
from pluvio.schemas import GOLD_COLUMNS, IDENTITY_COLUMNS


def list_stations(gold: DataFrame) -> DataFrame:
    """Distinct station identities present in gold (text compared exactly)."""
    return gold.select(*IDENTITY_COLUMNS).distinct()


def duplicate_key_count(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row: rows beyond the first for each key (default station_id, date)."""
    keys = keys or ["station_id", "date"]
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_keys"))


def dataset_summary(gold: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Eight headline indicators as (indicator, value) text rows.

    With `approximate`, stations and municipalities use HyperLogLog++ counts
    (relative standard deviation `rsd`), which keep a fixed-size sketch per task
    instead of a set of distinct values.
    """
    null_cells = sum((F.count_if(F.col(c).isNull()).cast("long") for c in GOLD_COLUMNS), F.lit(0).cast("long"))
    # Gold lies by station and date already. Counting distinct keys beside the sketches would
    # instead keep a set of sketches for every station-day.
    same_key = F.col("date") == F.lag("date").over(station_window())
    repeats = F.col("station_id").isNull() | F.col("date").isNull() | F.coalesce(same_key, F.lit(False))
    gold = gold.withColumn("_repeats", repeats)
    if approximate:
        stations = F.approx_count_distinct("station_id", rsd)
        municipalities = F.approx_count_distinct("codigo_ibge", rsd)
    else:
        stations = F.count_distinct("station_id")
        municipalities = F.count_distinct("codigo_ibge")
    head = gold.agg(
        F.count(F.lit(1)).alias("rows"),
        stations.alias("stations"),
        municipalities.alias("municipalities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        null_cells.alias("null_cells"),
        F.count_if("_repeats").alias("duplicate_keys"),
    )
    return head.select(
        F.explode(
            F.array(
                F.struct(F.lit("rows").alias("indicator"), F.col("rows").cast("string").alias("value")),
                F.struct(F.lit("columns").alias("indicator"), F.lit(str(len(GOLD_COLUMNS))).alias("value")),
                F.struct(F.lit("stations").alias("indicator"), F.col("stations").cast("string").alias("value")),
                F.struct(F.lit("municipalities").alias("indicator"), F.col("municipalities").cast("string").alias("value")),
                F.struct(F.lit("first_date").alias("indicator"), format_period("first_date").alias("value")),
                F.struct(F.lit("last_date").alias("indicator"), format_period("last_date").alias("value")),
                F.struct(F.lit("duplicate_keys").alias("indicator"), F.col("duplicate_keys").cast("string").alias("value")),
                F.struct(F.lit("null_cells").alias("indicator"), F.col("null_cells").cast("string").alias("value")),
            )
        ).alias("kv")
    ).select(F.col("kv.indicator").alias("indicator"), F.col("kv.value").alias("value"))


def duplicate_keys(union: DataFrame) -> DataFrame:
    """Repeated (station_id, date) keys of combined daily facts with their sources."""
    return (
        union.groupBy("station_id", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("source")).alias("sources"))
        .where(F.col("n") > 1)
        .select("station_id", "date", (F.col("n") - 1).alias("extra_rows"), "sources")
    )


def round_half_even_2(c: F.Column) -> F.Column:
    """Round to 2 decimals on the double value, halves to even."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def missing_profile(gold: DataFrame) -> DataFrame:
    """Null count and percentage per column, only columns with nulls, largest first."""
    wide = gold.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in GOLD_COLUMNS]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in GOLD_COLUMNS)
    long = wide.selectExpr(f"stack({len(GOLD_COLUMNS)}, {stack}) as (column_name, missing)", "_rows")
    return (
        long.where(F.col("missing") > 0)
        .select(
            "column_name",
            F.col("missing").cast("long").alias("missing"),
            round_half_even_2(F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("percent"),
        )
        .orderBy(F.col("missing").desc(), F.col("column_name"))
    )


def station_coverage(gold: DataFrame) -> DataFrame:
    return gold.groupBy("station_id", "municipio").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )


def rain_by_municipality(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy("municipio")
        .agg(exact_sum("precip_mm").alias("precip_total_mm"))
        .orderBy("precip_total_mm", "municipio")
    )


def climate_summary(gold: DataFrame, by_year: bool = False, wet_mm: float = 1.0) -> DataFrame:
    """Per municipality code (and calendar year): rain total, rain days, mean temperature
    and mean solar radiation."""
    keys = ["codigo_ibge"] + (["year"] if by_year else [])
    src = gold.withColumn("year", F.year("date")) if by_year else gold
    return src.groupBy(*keys).agg(
        exact_sum("precip_mm").alias("precip_total_mm"),
        F.count_if(F.col("precip_mm") >= F.lit(wet_mm)).cast("long").alias("rain_days"),
        F.avg("temp_avg").alias("temp_avg"),
        F.avg("solar_radiation").alias("solar_rad_avg"),
    )


def target_rate(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("rain_tomorrow") == 1).cast("long").alias("rain_rows")
    ).select("rows", "rain_rows", (F.col("rain_rows") / F.col("rows")).alias("rate"))


def ordered_preview(gold: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the smallest (station_id, date); a top-k, not a full sort."""
    return gold.orderBy("station_id", "date").limit(n)


def station_daily_anomalies(silver: DataFrame) -> DataFrame:
    """How far each station-day departs from the station's mean for that ISO week number.

    Every year's days count alike, the day itself included.
    """
    week = Window.partitionBy("station_id", F.weekofyear("date"))
    columns = ["station_id", "date"]
    for name, value in (("temp", F.col("temp_avg")), ("pressure", F.col("pressure_avg"))):
        normal = F.avg(value).over(week)
        columns += [
            value, normal.alias(f"{name}_normal"), (value - normal).alias(f"{name}_anomaly"), F.count(value).over(week).alias(f"{name}_days"),
        ]
    return silver.select(*columns)


def density_by_class(gold: DataFrame, x: str = "pressure_change_24h", label: str = "rain_tomorrow",
                     points: int = 200) -> DataFrame:
    """Gaussian kernel density of `x` per class on a grid of `points` values.

    Bandwidth h = sample standard deviation * n^(-1/5); the grid runs from min - 3h to
    max + 3h. Each row adds its kernel at every grid point and the sums are combined
    map-side per (class, point), so only classes x points rows are shuffled.
    """
    vals = gold.where(F.col(x).isNotNull()).select(F.col(label).alias("c"), F.col(x).alias("v"))
    stats = (
        vals.groupBy("c")
        .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo0"),
             F.max("v").alias("hi0"))
        .where(F.col("n") >= 2)
        .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .where(F.col("h") > 0)
        .withColumn("lo", F.col("lo0") - F.lit(3.0) * F.col("h"))
        .withColumn("hi", F.col("hi0") + F.lit(3.0) * F.col("h"))
    )
    # One row per class.
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda k: F.struct(
            k.alias("k"), (F.col("lo") + k * (F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("x")
        ),
    )
    joined = vals.join(F.broadcast(stats.select("c", "n", "h", "lo", "hi")), "c", "inner")
    contrib = joined.select("c", "n", "h", "v", F.explode(grid).alias("g")).select(
        "c", "n", "h", F.col("g.k").alias("k"), F.col("g.x").alias("x"),
        F.exp(-F.pow((F.col("g.x") - F.col("v")) / F.col("h"), 2) / F.lit(2.0)).alias("kern"),
    )
    norm = F.lit(math.sqrt(2.0 * math.pi))
    return contrib.groupBy("c", "k", "x", "n", "h").agg(F.sum("kern").alias("s")).select(
        F.col("c").cast("int").alias(label),
        F.col("k").cast("int").alias("k"),
        "x",
        (F.col("s") / (F.col("n") * F.col("h") * norm)).alias("density"),
    )


def _box_from_quartiles(vals: DataFrame, quart: DataFrame) -> DataFrame:
    """Whiskers and outliers of each class given its quartiles (one row per class)."""
    q = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "low_fence", F.col("q1") - F.lit(1.5) * F.col("iqr")
    ).withColumn("high_fence", F.col("q3") + F.lit(1.5) * F.col("iqr"))
    joined = vals.join(F.broadcast(q), "c", "inner")
    # Values outside the fences are exactly the values outside the whiskers.
    return joined.groupBy("c", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("low_fence"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("high_fence"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("low_fence")) | (F.col("v") > F.col("high_fence"))).cast("long").alias(
            "outliers"
        ),
    )


def box_stats_by_class(gold: DataFrame, x: str = "humidity_avg", label: str = "rain_tomorrow",
                       approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR and outlier count per class."""
    vals = gold.where(F.col(x).isNotNull()).select(F.col(label).alias("c"), F.col(x).alias("v"))
    if approximate:
        quart = vals.groupBy("c").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("qs"),
        ).select("c", "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    else:
        quart = exact_quantiles(vals, ["c"], "v", [0.25, 0.5, 0.75]).select(
            "c", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
        )
    box = _box_from_quartiles(vals, quart)
    return box.select(
        F.col("c").cast("int").alias(label), F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "whisker_low", "whisker_high", "outliers",
    )


def binned_scatter(gold: DataFrame, x: str = "solar_radiation", y: str = "temp_max", label: str = "rain_tomorrow",
                   wx: float = 1.0, wy: float = 1.0) -> DataFrame:
    return (
        gold.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(
            F.col(label).alias(label),
            F.floor(F.col(x) / F.lit(wx)).cast("long").alias("x_bin"),
            F.floor(F.col(y) / F.lit(wy)).cast("long").alias("y_bin"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Reference statements (DuckDB) over a relation named `gold`, stating what the reports
# above return.
LIST_STATIONS_SQL = "SELECT DISTINCT station_id, codigo_ibge, municipio, lat, lon, altitude FROM gold"

DATASET_SUMMARY_SQL = """
WITH s AS (
    SELECT COUNT(*) AS n, COUNT(DISTINCT station_id) AS st, COUNT(DISTINCT codigo_ibge) AS mu,
           MIN(date) AS d0, MAX(date) AS d1,
           COUNT(*) - COUNT(DISTINCT (station_id, date)) AS dup,
           (COUNT(*) - COUNT(date)) + (COUNT(*) - COUNT(precip_mm)) + (COUNT(*) - COUNT(temp_min)) + (COUNT(*) - COUNT(temp_max)) + (COUNT(*) - COUNT(temp_avg)) + (COUNT(*) - COUNT(humidity_avg)) + (COUNT(*) - COUNT(pressure_avg)) + (COUNT(*) - COUNT(wind_speed)) + (COUNT(*) - COUNT(solar_radiation)) + (COUNT(*) - COUNT(station_id)) + (COUNT(*) - COUNT(codigo_ibge)) + (COUNT(*) - COUNT(municipio)) + (COUNT(*) - COUNT(lat)) + (COUNT(*) - COUNT(lon)) + (COUNT(*) - COUNT(altitude)) + (COUNT(*) - COUNT(precip_tomorrow)) + (COUNT(*) - COUNT(rain_tomorrow)) + (COUNT(*) - COUNT(precip_lag_1d)) + (COUNT(*) - COUNT(precip_lag_2d)) + (COUNT(*) - COUNT(precip_sum_3d)) + (COUNT(*) - COUNT(precip_sum_7d)) + (COUNT(*) - COUNT(rain_days_7d)) + (COUNT(*) - COUNT(pressure_change_24h)) + (COUNT(*) - COUNT(dry_days)) + (COUNT(*) - COUNT(temp_avg_3d)) + (COUNT(*) - COUNT(humidity_avg_3d)) + (COUNT(*) - COUNT(day_of_year_sin)) + (COUNT(*) - COUNT(day_of_year_cos)) AS nc
    FROM gold)
SELECT 'rows' AS indicator, CAST(n AS VARCHAR) AS value FROM s
UNION ALL SELECT 'columns', '28' FROM s
UNION ALL SELECT 'stations', CAST(st AS VARCHAR) FROM s
UNION ALL SELECT 'municipalities', CAST(mu AS VARCHAR) FROM s
UNION ALL SELECT 'first_date', strftime(d0, '%d/%m/%Y') FROM s
UNION ALL SELECT 'last_date', strftime(d1, '%d/%m/%Y') FROM s
UNION ALL SELECT 'duplicate_keys', CAST(dup AS VARCHAR) FROM s
UNION ALL SELECT 'null_cells', CAST(nc AS VARCHAR) FROM s
"""

MISSING_PROFILE_SQL = """
WITH c AS (SELECT COUNT(*) AS _rows, COUNT(*) - COUNT(date) AS "date", COUNT(*) - COUNT(precip_mm) AS "precip_mm", COUNT(*) - COUNT(temp_min) AS "temp_min", COUNT(*) - COUNT(temp_max) AS "temp_max", COUNT(*) - COUNT(temp_avg) AS "temp_avg", COUNT(*) - COUNT(humidity_avg) AS "humidity_avg", COUNT(*) - COUNT(pressure_avg) AS "pressure_avg", COUNT(*) - COUNT(wind_speed) AS "wind_speed", COUNT(*) - COUNT(solar_radiation) AS "solar_radiation", COUNT(*) - COUNT(station_id) AS "station_id", COUNT(*) - COUNT(codigo_ibge) AS "codigo_ibge", COUNT(*) - COUNT(municipio) AS "municipio", COUNT(*) - COUNT(lat) AS "lat", COUNT(*) - COUNT(lon) AS "lon", COUNT(*) - COUNT(altitude) AS "altitude", COUNT(*) - COUNT(precip_tomorrow) AS "precip_tomorrow", COUNT(*) - COUNT(rain_tomorrow) AS "rain_tomorrow", COUNT(*) - COUNT(precip_lag_1d) AS "precip_lag_1d", COUNT(*) - COUNT(precip_lag_2d) AS "precip_lag_2d", COUNT(*) - COUNT(precip_sum_3d) AS "precip_sum_3d", COUNT(*) - COUNT(precip_sum_7d) AS "precip_sum_7d", COUNT(*) - COUNT(rain_days_7d) AS "rain_days_7d", COUNT(*) - COUNT(pressure_change_24h) AS "pressure_change_24h", COUNT(*) - COUNT(dry_days) AS "dry_days", COUNT(*) - COUNT(temp_avg_3d) AS "temp_avg_3d", COUNT(*) - COUNT(humidity_avg_3d) AS "humidity_avg_3d", COUNT(*) - COUNT(day_of_year_sin) AS "day_of_year_sin", COUNT(*) - COUNT(day_of_year_cos) AS "day_of_year_cos" FROM gold),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (_rows)) INTO NAME column_name VALUE missing)
SELECT column_name, CAST(missing AS BIGINT) AS missing,
       ROUND_EVEN(100.0 * missing / _rows * 100.0, 0) / 100.0 AS percent
FROM u WHERE missing > 0
ORDER BY missing DESC, column_name
"""

STATION_COVERAGE_SQL = """
SELECT station_id, municipio, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS rows
FROM gold GROUP BY station_id, municipio
"""

RAIN_BY_MUNICIPALITY_SQL = """
SELECT municipio, SUM(CAST(precip_mm AS DECIMAL(30,10)))::DOUBLE AS precip_total_mm
FROM gold GROUP BY municipio ORDER BY precip_total_mm, municipio
"""

CLIMATE_SUMMARY_SQL = """
SELECT codigo_ibge, SUM(CAST(precip_mm AS DECIMAL(30,10)))::DOUBLE AS precip_total_mm,
       COUNT(*) FILTER (WHERE precip_mm >= 1.0) AS rain_days,
       AVG(temp_avg) AS temp_avg, AVG(solar_radiation) AS solar_rad_avg
FROM gold GROUP BY codigo_ibge
"""

CLIMATE_SUMMARY_BY_YEAR_SQL = """
SELECT codigo_ibge, CAST(YEAR(date) AS INTEGER) AS year,
       SUM(CAST(precip_mm AS DECIMAL(30,10)))::DOUBLE AS precip_total_mm,
       COUNT(*) FILTER (WHERE precip_mm >= 1.0) AS rain_days,
       AVG(temp_avg) AS temp_avg, AVG(solar_radiation) AS solar_rad_avg
FROM gold GROUP BY codigo_ibge, YEAR(date)
"""

TARGET_RATE_SQL = """
SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE rain_tomorrow = 1) AS rain_rows,
       (COUNT(*) FILTER (WHERE rain_tomorrow = 1)) / COUNT(*) AS rate
FROM gold
"""

ORDERED_PREVIEW_SQL = "SELECT * FROM gold ORDER BY station_id, date LIMIT 5"

BINNED_SCATTER_SQL = """
SELECT rain_tomorrow, CAST(FLOOR(solar_radiation / 1.0) AS BIGINT) AS x_bin,
       CAST(FLOOR(temp_max / 1.0) AS BIGINT) AS y_bin, COUNT(*) AS rows
FROM gold WHERE solar_radiation IS NOT NULL AND temp_max IS NOT NULL
GROUP BY ALL
"""

BOX_STATS_BY_CLASS_SQL = """
WITH q AS (
    SELECT rain_tomorrow, COUNT(*) AS n,
           QUANTILE_CONT(humidity_avg, 0.25) AS q1, QUANTILE_CONT(humidity_avg, 0.5) AS median,
           QUANTILE_CONT(humidity_avg, 0.75) AS q3
    FROM gold WHERE humidity_avg IS NOT NULL GROUP BY rain_tomorrow
), f AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.rain_tomorrow, f.n, f.q1, f.median, f.q3,
       MIN(g.humidity_avg) FILTER (WHERE g.humidity_avg >= f.lo) AS whisker_low,
       MAX(g.humidity_avg) FILTER (WHERE g.humidity_avg <= f.hi) AS whisker_high,
       COUNT(*) FILTER (WHERE g.humidity_avg < f.lo OR g.humidity_avg > f.hi) AS outliers
FROM f JOIN gold g ON g.rain_tomorrow = f.rain_tomorrow AND g.humidity_avg IS NOT NULL
GROUP BY f.rain_tomorrow, f.n, f.q1, f.median, f.q3
"""
