"""Record order.

Records are ordered by (message timestamp, partition, offset, position in the
message).  That order decides which tick opens and closes a candle, which
snapshot is first and last in a window, and which contract record is current.

Aggregates such as ``min_by``/``max_by`` need one scalar to order by.  A struct
would push the aggregate onto the sort-based path, so the four coordinates are
packed into a single ``decimal(38,0)``, which Spark keeps in a fixed-width
hash-aggregation buffer:

    micros since epoch (16 digits) | partition (4) | offset (12) | position (6)

The packing is exact and order-preserving while every coordinate fits its
digits.  A coordinate outside its range fails the job loudly instead of
silently mis-ordering records.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TYPE = "decimal(38,0)"

_TS_DIGITS, _PART_DIGITS, _OFFSET_DIGITS, _POS_DIGITS = 16, 4, 12, 6


def record_order(ts: str = "ts", partition: str = "partition", offset: str = "offset", pos: str = "pos") -> Column:
    """Order key of a record from its message coordinates and position."""
    micros = F.unix_micros(F.col(ts))
    part = F.col(partition)
    off = F.col(offset).cast("long")
    p = F.col(pos).cast("long")
    in_range = (
        micros.between(0, 10**_TS_DIGITS - 1)
        & part.between(0, 10**_PART_DIGITS - 1)
        & off.between(0, 10**_OFFSET_DIGITS - 1)
        & p.between(0, 10**_POS_DIGITS - 1)
    )
    # offset * 10^6 + pos stays below 10^18, inside a long.
    low = (off * F.lit(10**_POS_DIGITS) + p).cast("decimal(18,0)")
    packed = (
        micros.cast("decimal(16,0)") * F.lit(Decimal(10 ** (_PART_DIGITS + _OFFSET_DIGITS + _POS_DIGITS)))
        + part.cast("decimal(4,0)") * F.lit(Decimal(10 ** (_OFFSET_DIGITS + _POS_DIGITS)))
        + low
    ).cast(ORDER_TYPE)
    return F.when(in_range, packed).otherwise(
        F.raise_error(F.lit("record coordinates exceed the packed order key range")).cast(ORDER_TYPE)
    )
