"""Column expressions for raw weather cells, dates and derived scalars.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

# Missing-value sentinel used by station loggers.
SENTINEL = -9999.0

# A plain decimal number after trimming and reading ',' as the decimal point.
# Spark's own cast also accepts 'NaN', 'Infinity' and a 'd'/'f' suffix, which raw
# cells must not turn into numbers, so the text is checked before casting.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: str | Column) -> Column:
    """Trimmed cell text with ',' read as the decimal point."""
    return F.replace(F.trim(_col(c)), F.lit(","), F.lit("."))


def parse_number(c: str | Column) -> Column:
    """The cell as a DOUBLE when it is a plain number, else NULL (sentinels kept)."""
    return plain_number(number_text(c))


def plain_number(text: Column) -> Column:
    """`number_text` as a DOUBLE, or NULL when it is no plain number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def clean_numeric(c: str | Column) -> Column:
    """Raw cell to DOUBLE: null, empty, junk text and the -9999 sentinel become NULL."""
    return without_sentinel(parse_number(c))


def without_sentinel(number: Column) -> Column:
    return F.when(number != F.lit(SENTINEL), number)


def clean_cells(rows: DataFrame, names: list[str]) -> DataFrame:
    """The rows with `clean_numeric` applied to the named columns.

    Each step is a projection of its own: in a single expression Spark would trim and parse
    every cell again wherever the result of the step before is used.
    """
    for step in (number_text, plain_number, without_sentinel):
        rows = rows.withColumns({c: step(F.col(c)) for c in names})
    return rows


def cell_class(c: str | Column) -> Column:
    """Classify a raw cell as 'null', 'empty', 'sentinel', 'valid' or 'junk'."""
    raw = _col(c)
    v = parse_number(raw)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.trim(raw) == F.lit(""), F.lit("empty"))
        .when(v == F.lit(SENTINEL), F.lit("sentinel"))
        .when(v.isNotNull(), F.lit("valid"))
        .otherwise(F.lit("junk"))
    )


def parse_obs_date(c: str | Column) -> Column:
    """`yyyy/MM/dd` or `yyyy-MM-dd` text to DATE; anything else (e.g. dd/MM/yyyy) is NULL."""
    return F.try_to_date(F.replace(_col(c), F.lit("/"), F.lit("-")), "yyyy-MM-dd")


def parse_obs_hour(c: str | Column) -> Column:
    """Hour of `HHMM` or `HHMM UTC` text: the integer of its first two characters."""
    return F.substring(_col(c), 1, 2).try_cast("int")


def exact_sum(c: str | Column, window: WindowSpec | None = None) -> Column:
    """Sum of a DOUBLE column carried out in DECIMAL, returned as DOUBLE; over `window` if given.

    Ten hourly readings of 0.1 mm must add up to exactly 1.0 mm, which a floating
    sum does not guarantee; the decimal sum is also independent of partitioning.
    Where a value has more digits than DECIMAL(30,10) holds, the floating sum stands in,
    so that no finite value is left out.
    """
    value = _col(c)
    decimal = value.try_cast("decimal(30,10)")
    # The comparison comes first and the sum takes every decimal, so that Spark makes the
    # decimal once per value: it does not share what stands in a branch.
    unfit = ~F.coalesce(decimal.cast("double") == value, F.lit(False)) & value.isNotNull()
    parts = [F.max(unfit), F.sum(value), F.sum(decimal)]
    any_unfit, floating, exact = [p if window is None else p.over(window) for p in parts]
    return F.when(any_unfit, floating).otherwise(exact.cast("double"))


def radiation_mj(total_kj: str | Column) -> Column:
    """Daily radiation total in kJ/m² to MJ/m², rounded to 2 decimals with halves to even
    on the double value (1015 kJ gives 1.01, where BROUND would give 1.02)."""
    return F.rint(_col(total_kj) / F.lit(1000.0) * F.lit(100.0)) / F.lit(100.0)


def seasonal_encoding(date_col: str | Column) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*dayofyear/365.25, with 1 January = 1."""
    angle = F.lit(2.0 * math.pi) * F.dayofyear(_col(date_col)).cast("double") / F.lit(365.25)
    return F.sin(angle), F.cos(angle)


def bronze_file_name(code: str | Column, name: str | Column) -> Column:
    """`<code>_<name>_raw.csv` with every space and '/' of the name turned into '_'."""
    return F.concat(_col(code), F.lit("_"), F.translate(_col(name), " /", "__"), F.lit("_raw.csv"))


def code_from_file_name(file_name: str | Column) -> Column:
    """Station code encoded in a bronze file name: the text before its first '_'."""
    return F.substring_index(_col(file_name), "_", 1)


def last_path_segment(path: str | Column) -> Column:
    return F.substring_index(_col(path), "/", -1)


# Rain decision labels shown to forecast users.
STATUS_RAIN = "Risco de Chuva"
STATUS_DRY = "Tempo Seco"


def rain_decision(prob: str | Column, threshold: float = 0.30) -> Column:
    """Inclusive threshold on the unrounded probability."""
    return _col(prob) >= F.lit(threshold)


def rain_status(decision: str | Column) -> Column:
    return F.when(_col(decision), F.lit(STATUS_RAIN)).otherwise(F.lit(STATUS_DRY))


def format_period(date_col: str | Column) -> Column:
    """Dates in reports are written dd/MM/yyyy."""
    return F.date_format(_col(date_col), "dd/MM/yyyy")
