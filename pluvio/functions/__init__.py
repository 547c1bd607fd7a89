"""Column expressions: raw cell cleaning, date parsing, encodings and decisions."""

from pluvio.functions.cells import (
    bronze_file_name,
    cell_class,
    clean_numeric,
    code_from_file_name,
    exact_sum,
    format_period,
    parse_number,
    parse_obs_date,
    parse_obs_hour,
    radiation_mj,
    rain_decision,
    rain_status,
    seasonal_encoding,
)

__all__ = [
    "bronze_file_name",
    "cell_class",
    "clean_numeric",
    "code_from_file_name",
    "exact_sum",
    "format_period",
    "parse_number",
    "parse_obs_date",
    "parse_obs_hour",
    "radiation_mj",
    "rain_decision",
    "rain_status",
    "seasonal_encoding",
]
