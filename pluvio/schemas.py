"""Column orders, schemas and model feature lists of the layers."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Hourly measures of the landed feed, in their column order.
FEED_MEASURES = [
    "precip", "pressure", "radiation", "temp", "temp_max", "temp_min", "humidity", "wind", "gust",
]
# Measures that count toward a station's missing-data share (gust is not one).
GATED_MEASURES = FEED_MEASURES[:-1]

# Hourly measures read from the weather service, after landing.
SERVICE_MEASURES = ["precip", "pressure", "radiation", "temp", "temp_max", "temp_min", "humidity", "wind"]

SILVER_MEASURES = [
    "precip_mm", "temp_min", "temp_max", "temp_avg", "humidity_avg", "pressure_avg",
    "wind_speed", "solar_radiation",
]
IDENTITY_COLUMNS = ["station_id", "codigo_ibge", "municipio", "lat", "lon", "altitude"]
SILVER_COLUMNS = ["date"] + SILVER_MEASURES + IDENTITY_COLUMNS

GOLD_FEATURE_COLUMNS = [
    "precip_tomorrow", "rain_tomorrow", "precip_lag_1d", "precip_lag_2d", "precip_sum_3d",
    "precip_sum_7d", "rain_days_7d", "pressure_change_24h", "dry_days", "temp_avg_3d",
    "humidity_avg_3d", "day_of_year_sin", "day_of_year_cos",
]
GOLD_COLUMNS = SILVER_COLUMNS + GOLD_FEATURE_COLUMNS

# The model's 22 input features, in order.
MODEL_FEATURES = [
    "precip_mm", "precip_lag_1d", "precip_lag_2d", "precip_sum_3d", "precip_sum_7d",
    "rain_days_7d", "dry_days", "temp_min", "temp_max", "temp_avg", "temp_avg_3d",
    "humidity_avg", "humidity_avg_3d", "pressure_avg", "pressure_change_24h", "wind_speed",
    "solar_radiation", "day_of_year_sin", "day_of_year_cos", "altitude", "lat", "lon",
]

# Observed values returned with a forecast, taken from gold before any filling.
FORECAST_OBSERVED = ["temp_avg", "temp_max", "humidity_avg", "pressure_avg", "pressure_change_24h", "precip_mm"]

_D = DoubleType()


def _silver_fields() -> list[StructField]:
    return (
        [StructField("date", DateType())]
        + [StructField(c, _D) for c in SILVER_MEASURES]
        + [
            StructField("station_id", StringType()),
            StructField("codigo_ibge", LongType()),
            StructField("municipio", StringType()),
            StructField("lat", _D),
            StructField("lon", _D),
            StructField("altitude", _D),
        ]
    )


SILVER_SCHEMA = StructType(_silver_fields())
GOLD_SCHEMA = StructType(
    _silver_fields()
    + [StructField("precip_tomorrow", _D), StructField("rain_tomorrow", IntegerType())]
    + [StructField(c, _D) for c in GOLD_FEATURE_COLUMNS[2:]]
)

#: The landed feed: raw cells stay text.
HOURLY_FEED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ["station_id", "source_file", "obs_date", "obs_hour", *FEED_MEASURES]]
    + [StructField("ingested_at", TimestampType())]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("station_id", StringType()),
        StructField("codigo_ibge", LongType()),
        StructField("municipio", StringType()),
        StructField("lat", _D),
        StructField("lon", _D),
    ]
)

FORECAST_SCHEMA_FIELDS = [
    StructField("model", StringType()),
    StructField("probability", _D),
    StructField("threshold", _D),
    StructField("will_rain", BooleanType()),
    StructField("status", StringType()),
]
