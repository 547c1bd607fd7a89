"""Fixed-size summaries of a whole table that tasks can hold.

They steer work and never decide a result: a bitmap leaves out rows that surely have no
partner before a shuffle, and an exact join follows.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap (16 MB). A fuller bitmap lets more rows through, never fewer.
BITS = 1 << 27
_SEGMENT = 1 << 15


def bitmap(rows: DataFrame, column: str) -> Broadcast:
    """A broadcast bitmap with the bit of every value of a 64-bit column set."""
    place = F.pmod(F.col(column), F.lit(BITS)) + 1  # segment n has the places after (n - 1) * 32768
    segments = rows.groupBy(F.bitmap_bucket_number(place).alias("segment")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros(BITS // 8, dtype=np.uint8)
    for row in segments.toLocalIterator():
        at = (row.segment - 1) * _SEGMENT // 8
        out[at : at + _SEGMENT // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return rows.sparkSession.sparkContext.broadcast(out)


def has_bit(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bit of each value is set."""
    place = np.mod(values.view(np.int64), BITS)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
