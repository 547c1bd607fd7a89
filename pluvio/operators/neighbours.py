"""Each station's rain beside that of its nearest neighbours, to find blocked gauges."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.cells import exact_sum
from pluvio.operators.features import WET_MM

# The task-side function travels by value, so executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOURS = 5
#: Stations measured against all others at a time.
BLOCK = 64


def _on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat.astype(float)), np.radians(lon.astype(float))
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def nearest_stations(stations: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """(station_id, neighbour): the `n` nearest other stations by great-circle distance, the
    smaller code first among equally near ones.

    `stations` has one row (station_id, lat, lon) per station. Codes are a letter and three
    digits, so there are 26,000 at most, and every task gets all positions.
    """
    known = stations.select("station_id", "lat", "lon").toPandas().sort_values("station_id")
    all_ids, points = known.station_id.to_numpy(), _on_sphere(known.lat.to_numpy(), known.lon.to_numpy())
    shared = stations.sparkSession.sparkContext.broadcast((all_ids, points))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, places = shared.value
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                some = batch.iloc[start : start + BLOCK]
                own = _on_sphere(some.lat.to_numpy(), some.lon.to_numpy())
                # The chord grows with the arc. Rounding to micrometres leaves ties to the code.
                chords = np.sqrt(sum((own[:, None, k] - places[None, :, k]) ** 2 for k in range(3))).round(12)
                chords[some.station_id.to_numpy()[:, None] == ids[None, :]] = np.inf
                order = np.argsort(chords, axis=1, kind="stable")[:, : min(n, len(ids) - 1)]
                yield pd.DataFrame({"station_id": np.repeat(some.station_id.to_numpy(), order.shape[1]), "neighbour": ids[order.ravel()]})

    return stations.select("station_id", "lat", "lon").mapInPandas(nearest, "station_id string, neighbour string")


def measured_days(hourly: DataFrame, catalog: DataFrame) -> DataFrame:
    """(station_id, date, precip_mm) of catalog stations with a position, without the days on
    which no hour has a rain number: those are unmeasured, not dry."""
    placed = catalog.where("lat IS NOT NULL AND lon IS NOT NULL").select("station_id")
    rain = hourly.where("precip IS NOT NULL").join(placed, "station_id", "left_semi")
    return rain.groupBy("station_id", "date").agg(exact_sum("precip").alias("precip_mm"))


def rain_gauge_check(measured: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Per station and month: its rain and its neighbours' mean rain over the days that it and
    at least one neighbour measured, and the days dry here but wet there."""
    near = measured.select(F.col("station_id").alias("neighbour"), "date", F.col("precip_mm").alias("near_mm"))
    around = neighbours.join(near, "neighbour").groupBy("station_id", "date").agg(
        exact_sum("near_mm").alias("near_sum"), F.count("near_mm").alias("near_count")
    )
    compared = measured.join(around, ["station_id", "date"])
    # Sums are compared, since a mean of decimals may have no exact value.
    missed = (F.col("precip_mm") < WET_MM) & (F.col("near_sum") >= F.col("near_count") * WET_MM)
    return compared.groupBy("station_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), exact_sum("precip_mm").alias("precip_mm"),
        F.sum(F.col("near_sum") / F.col("near_count")).alias("neighbour_mm"), F.count_if(missed).alias("missed_days"),
    )
