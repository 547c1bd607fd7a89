"""The landed hourly feed: cleaning, re-delivery merge and cell audits.

Rows arrive interleaved by file, late, and re-delivered under other file names with
different values. One reading per (station, date, hour) wins: the latest
``ingested_at``, then the greatest ``source_file``, then the greatest raw cells
compared as text. The winner is found with a grouped ``max`` over a struct that
orders by exactly that rule and carries the whole row. Rows are shuffled once, by
station and day, so that the daily roll-up of the winners needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.cells import cell_class, clean_cells, clean_numeric, parse_number, parse_obs_date, parse_obs_hour
from pluvio.schemas import FEED_MEASURES, GATED_MEASURES

KEY = ["station_id", "date", "hour"]


def keyed_feed(raw: DataFrame) -> DataFrame:
    """Raw feed rows with parsed `date` and `hour`; rows without a valid date are dropped."""
    return (
        raw.select(
            "station_id",
            parse_obs_date("obs_date").alias("date"),
            parse_obs_hour("obs_hour").alias("hour"),
            "source_file",
            "ingested_at",
            *FEED_MEASURES,
        )
        .where(F.col("date").isNotNull())
    )


def winner_struct() -> F.Column:
    """A delivery as a struct whose greatest value per station-hour is the current one."""
    # Field order is the tie-break order; the raw text cells decide last.
    return F.struct(
        F.col("ingested_at").alias("ingested_at"),
        F.col("source_file").alias("source_file"),
        *[F.col(c).alias(c) for c in FEED_MEASURES],
    )


def feed_winners(raw: DataFrame) -> DataFrame:
    """The winning raw delivery per (station_id, date, hour) as a struct column `w`.

    The winner rule is a maximum over a total order, so it is associative: winners of
    parts of the feed can be merged again with `merge_winners` in any order.
    """
    return current_winners(by_station_day(keyed_feed(raw)).select(*KEY, winner_struct().alias("w")))


def by_station_day(rows: DataFrame) -> DataFrame:
    """The rows with each station-day in one partition, where its hours and the day itself
    are grouped without moving them again."""
    return rows.repartition("station_id", "date")


def current_winners(winners: DataFrame) -> DataFrame:
    """The greatest `w` per station-hour."""
    return winners.groupBy(*KEY).agg(F.max("w").alias("w"))


def merge_winners(current: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge the winners of newly landed raw rows into a table of current winners.

    Keys the new rows do not touch pass through unchanged; merging the same rows
    twice changes nothing.
    """
    return current_winners(current.unionByName(feed_winners(landed)))


def clean_winners(winners: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current hourly readings: the winner's file, landing time and cleaned numbers; `keep`
    names further columns to carry along."""
    cells = winners.select(*KEY, *keep, *[f"w.{c}" for c in ("source_file", "ingested_at", *FEED_MEASURES)])
    return clean_cells(cells, FEED_MEASURES)


def upsert_hourly_feed(raw: DataFrame) -> DataFrame:
    """One current, cleaned reading per station, date and hour.

    Idempotent and order-free: landing any subset of rows again gives the same table.
    """
    return clean_winners(feed_winners(raw))


def feed_cell_audit(raw: DataFrame) -> DataFrame:
    """Per measure column, how many raw cells are valid, sentinel, empty, null or junk."""
    classes = raw.select(*[cell_class(c).alias(c) for c in FEED_MEASURES])
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in FEED_MEASURES:
        for k in ("valid", "sentinel", "empty", "null", "junk"):
            aggs.append(F.count_if(F.col(c) == F.lit(k)).alias(f"{c}__{k}"))
    wide = classes.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', `{c}__valid`, `{c}__sentinel`, `{c}__empty`, `{c}__null`, `{c}__junk`" for c in FEED_MEASURES
    )
    return wide.selectExpr(
        f"stack({len(FEED_MEASURES)}, {stack_args}) as (column_name, valid, sentinel, empty, null_cells, junk)",
        "rows",
    ).select("column_name", "rows", "valid", "sentinel", "empty", "null_cells", "junk")


def feed_duplicate_hours(raw: DataFrame) -> DataFrame:
    """Per station, re-deliveries of the same station-hour and how many disagree.

    Two steps of aggregation, both with fixed-width buffers and map-side combining:
    per station-hour (count and whether the cleaned readings disagree), then per station. The hot station's rows spread
    over its many station-hours, so neither step concentrates on one task.
    """
    keyed = keyed_feed(raw).select(*KEY, *[clean_numeric(c).alias(c) for c in FEED_MEASURES])
    n = F.count(F.lit(1))
    # A station-hour conflicts when some measure has two different values, or is
    # null in some deliveries and not in others (null equals null).
    differs = [
        (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < n)) for c in FEED_MEASURES
    ]
    conflict = differs[0]
    for d in differs[1:]:
        conflict = conflict | d
    per_hour = keyed.groupBy(*KEY).agg(n.alias("n"), F.coalesce(conflict, F.lit(False)).alias("conflict"))
    return (
        per_hour.groupBy("station_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("station_hours"),
            F.count_if("conflict").alias("conflicting_hours"),
        )
        .select(
            "station_id",
            "rows",
            "station_hours",
            (F.col("rows") - F.col("station_hours")).alias("extra_rows"),
            "conflicting_hours",
        )
    )


def station_quality_gate(hourly: DataFrame, max_missing: float = 0.30) -> DataFrame:
    """Per station: hours, null cells among the eight gated measures, share and pass flag."""
    missing = sum((F.col(c).isNull().cast("long") for c in GATED_MEASURES), F.lit(0).cast("long"))
    n = len(GATED_MEASURES)
    return (
        hourly.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("hours"), F.sum(missing).alias("missing_cells"))
        .select(
            "station_id",
            "hours",
            "missing_cells",
            (F.col("missing_cells") / (F.col("hours") * F.lit(n))).alias("missing_share"),
        )
        .withColumn("passes", F.col("missing_share") <= F.lit(max_missing))
    )


__all__ = [
    "by_station_day",
    "current_winners",
    "feed_cell_audit",
    "feed_duplicate_hours",
    "keyed_feed",
    "clean_winners",
    "feed_winners",
    "merge_winners",
    "parse_number",
    "station_quality_gate",
    "upsert_hourly_feed",
]


# Reference statements (DuckDB). FEED_CELL_AUDIT_SQL reads `hourly_obs`;
# STATION_QUALITY_GATE_SQL reads `current_hourly` (the current readings).
FEED_CELL_AUDIT_SQL = """
SELECT 'precip' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE k = 'valid') AS valid, COUNT(*) FILTER (WHERE k = 'sentinel') AS sentinel,
       COUNT(*) FILTER (WHERE k = 'empty') AS empty, COUNT(*) FILTER (WHERE k = 'null') AS null_cells,
       COUNT(*) FILTER (WHERE k = 'junk') AS junk
FROM (SELECT CASE WHEN precip IS NULL THEN 'null' WHEN TRIM(precip) = '' THEN 'empty'
             WHEN regexp_full_match(REPLACE(TRIM(precip), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CASE WHEN TRY_CAST(REPLACE(TRIM(precip), ',', '.') AS DOUBLE) = -9999 THEN 'sentinel' ELSE 'valid' END
             ELSE 'junk' END AS k FROM hourly_obs)
UNION ALL
SELECT 'pressure' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE k = 'valid') AS valid, COUNT(*) FILTER (WHERE k = 'sentinel') AS sentinel,
       COUNT(*) FILTER (WHERE k = 'empty') AS empty, COUNT(*) FILTER (WHERE k = 'null') AS null_cells,
       COUNT(*) FILTER (WHERE k = 'junk') AS junk
FROM (SELECT CASE WHEN pressure IS NULL THEN 'null' WHEN TRIM(pressure) = '' THEN 'empty'
             WHEN regexp_full_match(REPLACE(TRIM(pressure), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CASE WHEN TRY_CAST(REPLACE(TRIM(pressure), ',', '.') AS DOUBLE) = -9999 THEN 'sentinel' ELSE 'valid' END
             ELSE 'junk' END AS k FROM hourly_obs)
UNION ALL
SELECT 'radiation' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE k = 'valid') AS valid, COUNT(*) FILTER (WHERE k = 'sentinel') AS sentinel,
       COUNT(*) FILTER (WHERE k = 'empty') AS empty, COUNT(*) FILTER (WHERE k = 'null') AS null_cells,
       COUNT(*) FILTER (WHERE k = 'junk') AS junk
FROM (SELECT CASE WHEN radiation IS NULL THEN 'null' WHEN TRIM(radiation) = '' THEN 'empty'
             WHEN regexp_full_match(REPLACE(TRIM(radiation), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CASE WHEN TRY_CAST(REPLACE(TRIM(radiation), ',', '.') AS DOUBLE) = -9999 THEN 'sentinel' ELSE 'valid' END
             ELSE 'junk' END AS k FROM hourly_obs)
UNION ALL
SELECT 'temp' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE k = 'valid') AS valid, COUNT(*) FILTER (WHERE k = 'sentinel') AS sentinel,
       COUNT(*) FILTER (WHERE k = 'empty') AS empty, COUNT(*) FILTER (WHERE k = 'null') AS null_cells,
       COUNT(*) FILTER (WHERE k = 'junk') AS junk
FROM (SELECT CASE WHEN temp IS NULL THEN 'null' WHEN TRIM(temp) = '' THEN 'empty'
             WHEN regexp_full_match(REPLACE(TRIM(temp), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CASE WHEN TRY_CAST(REPLACE(TRIM(temp), ',', '.') AS DOUBLE) = -9999 THEN 'sentinel' ELSE 'valid' END
             ELSE 'junk' END AS k FROM hourly_obs)
UNION ALL
SELECT 'temp_max' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE k = 'valid') AS valid, COUNT(*) FILTER (WHERE k = 'sentinel') AS sentinel,
       COUNT(*) FILTER (WHERE k = 'empty') AS empty, COUNT(*) FILTER (WHERE k = 'null') AS null_cells,
       COUNT(*) FILTER (WHERE k = 'junk') AS junk
FROM (SELECT CASE WHEN temp_max IS NULL THEN 'null' WHEN TRIM(temp_max) = '' THEN 'empty'
             WHEN regexp_full_match(REPLACE(TRIM(temp_max), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CASE WHEN TRY_CAST(REPLACE(TRIM(temp_max), ',', '.') AS DOUBLE) = -9999 THEN 'sentinel' ELSE 'valid' END
             ELSE 'junk' END AS k FROM hourly_obs)
UNION ALL
SELECT 'temp_min' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE k = 'valid') AS valid, COUNT(*) FILTER (WHERE k = 'sentinel') AS sentinel,
       COUNT(*) FILTER (WHERE k = 'empty') AS empty, COUNT(*) FILTER (WHERE k = 'null') AS null_cells,
       COUNT(*) FILTER (WHERE k = 'junk') AS junk
FROM (SELECT CASE WHEN temp_min IS NULL THEN 'null' WHEN TRIM(temp_min) = '' THEN 'empty'
             WHEN regexp_full_match(REPLACE(TRIM(temp_min), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CASE WHEN TRY_CAST(REPLACE(TRIM(temp_min), ',', '.') AS DOUBLE) = -9999 THEN 'sentinel' ELSE 'valid' END
             ELSE 'junk' END AS k FROM hourly_obs)
UNION ALL
SELECT 'humidity' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE k = 'valid') AS valid, COUNT(*) FILTER (WHERE k = 'sentinel') AS sentinel,
       COUNT(*) FILTER (WHERE k = 'empty') AS empty, COUNT(*) FILTER (WHERE k = 'null') AS null_cells,
       COUNT(*) FILTER (WHERE k = 'junk') AS junk
FROM (SELECT CASE WHEN humidity IS NULL THEN 'null' WHEN TRIM(humidity) = '' THEN 'empty'
             WHEN regexp_full_match(REPLACE(TRIM(humidity), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CASE WHEN TRY_CAST(REPLACE(TRIM(humidity), ',', '.') AS DOUBLE) = -9999 THEN 'sentinel' ELSE 'valid' END
             ELSE 'junk' END AS k FROM hourly_obs)
UNION ALL
SELECT 'wind' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE k = 'valid') AS valid, COUNT(*) FILTER (WHERE k = 'sentinel') AS sentinel,
       COUNT(*) FILTER (WHERE k = 'empty') AS empty, COUNT(*) FILTER (WHERE k = 'null') AS null_cells,
       COUNT(*) FILTER (WHERE k = 'junk') AS junk
FROM (SELECT CASE WHEN wind IS NULL THEN 'null' WHEN TRIM(wind) = '' THEN 'empty'
             WHEN regexp_full_match(REPLACE(TRIM(wind), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CASE WHEN TRY_CAST(REPLACE(TRIM(wind), ',', '.') AS DOUBLE) = -9999 THEN 'sentinel' ELSE 'valid' END
             ELSE 'junk' END AS k FROM hourly_obs)
UNION ALL
SELECT 'gust' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE k = 'valid') AS valid, COUNT(*) FILTER (WHERE k = 'sentinel') AS sentinel,
       COUNT(*) FILTER (WHERE k = 'empty') AS empty, COUNT(*) FILTER (WHERE k = 'null') AS null_cells,
       COUNT(*) FILTER (WHERE k = 'junk') AS junk
FROM (SELECT CASE WHEN gust IS NULL THEN 'null' WHEN TRIM(gust) = '' THEN 'empty'
             WHEN regexp_full_match(REPLACE(TRIM(gust), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CASE WHEN TRY_CAST(REPLACE(TRIM(gust), ',', '.') AS DOUBLE) = -9999 THEN 'sentinel' ELSE 'valid' END
             ELSE 'junk' END AS k FROM hourly_obs)
"""

STATION_QUALITY_GATE_SQL = """
SELECT station_id, COUNT(*) AS hours,
       SUM((precip IS NULL)::INT + (pressure IS NULL)::INT + (radiation IS NULL)::INT + (temp IS NULL)::INT
           + (temp_max IS NULL)::INT + (temp_min IS NULL)::INT + (humidity IS NULL)::INT
           + (wind IS NULL)::INT)::BIGINT AS missing_cells,
       missing_cells / (8.0 * COUNT(*)) AS missing_share,
       missing_cells / (8.0 * COUNT(*)) <= 0.30 AS passes
FROM current_hourly GROUP BY station_id
"""


def feed_latency_profile(raw: DataFrame) -> DataFrame:
    """Per station and month, how many hours after their observation hour rows landed.

    Every delivery counts. Percentiles are values that occur: the smallest latency that at
    least that share of the group's rows do not exceed. Latencies are counted by value
    first, so a station with very many rows meets in no single task before it is small.
    """
    rows = keyed_feed(raw).where(F.col("hour").between(0, 23))
    observed = F.unix_micros(F.col("date").cast("timestamp")) + F.col("hour").cast("long") * 3_600_000_000
    latency = (F.unix_micros(F.col("ingested_at").cast("timestamp")) - observed) / F.lit(3.6e9)
    month = F.trunc("date", "month").alias("month")
    counted = rows.groupBy("station_id", month, latency.alias("hours")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("station_id", "month")
    ranked = counted.withColumn("up_to", F.sum("n").over(group.orderBy("hours"))).withColumn("rows", F.sum("n").over(group))
    shares = [
        F.min(F.when(100 * F.col("up_to") >= p * F.col("rows"), F.col("hours"))).alias(f"p{p}_hours") for p in (50, 90, 99)
    ]
    return ranked.groupBy("station_id", "month").agg(F.sum("n").alias("rows"), *shares, F.max("hours").alias("max_hours"))
