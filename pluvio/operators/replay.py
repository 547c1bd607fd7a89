"""What a nightly run knew: readings with the nights from which and until which they held.

Every reading of the feed holds from the first night after it landed until the night
after another delivery replaced it. Station-days change only on nights when one of their
hours did, so most have a single version. A station's days before its first changing one
are the same every night: their features are computed once, and only the days after them
are laid out night by night, with the last rows and the dry streak before them carried
along.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.daily import catalog_identity, daily_aggregates
from pluvio.operators.features import all_station_features, drop_incomplete
from pluvio.schemas import GOLD_COLUMNS, SILVER_COLUMNS, SILVER_MEASURES
from pluvio.sources.feed import KEY, by_station_day, clean_winners, keyed_feed, winner_struct

#: Rows before a day that its window features reach back to.
REACH = 7
NIGHT = ("station_id", "night")
#: A night after all others, in days since 1970.
NEVER = 2**31 - 1


def daily_versions(landed: DataFrame, end: int) -> DataFrame:
    """Daily aggregates of each station-day for every night on which one of its hours changed.

    `landed` holds keyed feed rows and `since`, the first night that knew them. A version
    holds from `since` up to but not including `until`, which is `end` for the last.
    """
    # A later night's winner landed later, so it always replaces the earlier one.
    winners = by_station_day(landed).groupBy(*KEY, "since").agg(F.max(winner_struct()).alias("w"))
    replaced = F.lead("since", 1, end).over(Window.partitionBy(*KEY).orderBy("since"))
    changes = F.collect_set("since").over(Window.partitionBy("station_id", "date"))
    held = winners.select("*", replaced.alias("until"), changes.alias("changes"))
    versions = F.filter("changes", lambda night: (night >= F.col("since")) & (night < F.col("until")))
    held = held.select(*KEY, "w", F.explode(versions).alias("since"))
    hourly = clean_winners(held, keep=("since",))
    daily = hourly.groupBy("station_id", "date", "since").agg(*daily_aggregates())
    next_version = Window.partitionBy("station_id", "date").orderBy("since")
    return daily.withColumn("until", F.lead("since", 1, end).over(next_version))


def silver_history(raw: DataFrame) -> DataFrame:
    """Every version of each station-day's measures, with the nights that knew it.

    A night is 00:00 UTC of a date and knows what landed until then. `known_from` is a
    version's first night and `known_until` the next version's, null for the newest. A
    delivery that changes no measure starts no version; values that return later do.
    """
    night = F.expr("CAST((unix_micros(ingested_at) + 86399999999) DIV 86400000000 AS INT)")
    daily = daily_versions(keyed_feed(raw).withColumn("since", night), NEVER)
    in_order = Window.partitionBy("station_id", "date").orderBy("since")

    def differs(c: str) -> Column:
        # Means may differ in their last digits by the order in which they were summed.
        before = F.lag(c).over(in_order)
        apart = F.abs(F.col(c) - before) > 1e-9 * F.greatest(F.lit(1.0), F.abs(c))
        return (F.col(c).isNull() != before.isNull()) | F.coalesce(apart, F.lit(False))

    changed = functools.reduce(Column.__or__, [differs(c) for c in SILVER_MEASURES], F.row_number().over(in_order) == 1)
    versions = daily.withColumn("changed", changed).where("changed")
    return versions.select(
        "station_id", "date", F.date_from_unix_date("since").alias("known_from"),
        F.date_from_unix_date(F.lead("since").over(in_order)).alias("known_until"), *SILVER_MEASURES,
    )


def day_versions(raw: DataFrame, catalog: DataFrame, first: dt.datetime, nights: int) -> DataFrame:
    """Silver rows with the nights they held: `since` up to but not including `until`.

    Night 0 is at `first` (UTC) and the others follow daily; rows that landed after the
    last night are not known on any.
    """
    day = 86400
    late = F.unix_micros("ingested_at") / 1e6 - F.lit(first.replace(tzinfo=dt.timezone.utc).timestamp())
    landed = keyed_feed(raw).withColumn("since", F.greatest(F.ceil(late / day), F.lit(0)).cast("int")).where(F.col("since") <= nights)
    daily = daily_versions(landed, nights + 1)
    return catalog_identity(daily, catalog).select(*SILVER_COLUMNS, "since", "until")


def up_to_night(versions: DataFrame, nights: int) -> DataFrame:
    """The versions that some night up to number `nights` knew, the last ones open-ended."""
    return versions.where(F.col("since") <= nights).withColumn("until", F.least("until", F.lit(nights + 1)))


def newest_gold_by_night(versions: DataFrame, nights: int) -> DataFrame:
    """For every night from 1 and every station in that night's gold: its newest gold row."""
    constant = (F.col("since") == 0) & (F.col("until") == nights + 1)
    starts = versions.where(~constant).groupBy("station_id").agg(F.min("date").alias("starts"))
    rows = versions.join(starts, "station_id", "left").withColumn("steady", F.coalesce(F.col("date") < F.col("starts"), F.lit(True)))

    steady = all_station_features(rows.where("steady"))
    newest = Window.partitionBy("station_id").orderBy(F.col("date").desc())
    carried = steady.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= REACH)
    all_nights = F.explode(F.sequence(F.lit(1), F.lit(nights))).alias("night")
    before = carried.join(starts, "station_id", "left_semi").select(*SILVER_COLUMNS, F.col("dry_days").alias("carried"), F.lit(True).alias("old"), all_nights)
    held = F.when(F.greatest("since", F.lit(1)) < F.col("until"), F.sequence(F.greatest("since", F.lit(1)), F.col("until") - 1))
    changing = rows.where("not steady").select(
        *SILVER_COLUMNS, F.lit(None).cast("double").alias("carried"), F.lit(False).alias("old"), F.explode(held).alias("night")
    )
    by_night = drop_incomplete(all_station_features(before.unionByName(changing), keys=NIGHT, carried="carried"))
    # Features of carried rows reach back too far; the steady rows' own stand for them.
    by_night = by_night.join(starts, "station_id").where(F.col("date") >= F.col("starts")).select("night", *GOLD_COLUMNS)
    settled = drop_incomplete(steady).groupBy("station_id").agg(F.max_by(F.struct(*GOLD_COLUMNS), "date").alias("row"))
    known = by_night.unionByName(settled.select("row.*", all_nights))
    found = known.groupBy(*NIGHT).agg(F.max_by(F.struct(*GOLD_COLUMNS), "date").alias("row"))
    return found.select("night", "row.*")
