"""Column expressions shared by the operators: time arithmetic, rounding, sensor rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)

#: No controller was in service before; earlier times count from a controller's last start.
FIRST_SERVICE = dt.datetime(2000, 1, 1)

#: Ambient light above this is dark (0..100 scale, higher means darker).
DARK_ABOVE = 20
#: A lit lamp whose own LDR reads above this is faulty.
FAULT_ABOVE = 50
#: Raw sensor counts run 0..1030 and scale to 0..100 by integer division.
RAW_FULL_SCALE = 1030
#: Lamps per controller in the widened feature layout.
LAMPS_PER_DEVICE = 4


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal, built from text so the session time zone never applies."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), col(ts))


def epoch_seconds(ts: str | Column) -> Column:
    return F.timestamp_diff("SECOND", ts_lit(EPOCH), col(ts))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def r2(x: str | Column) -> Column:
    """Round to two places, halves up: ``floor(x * 100 + 0.5) / 100``.

    Used for every reported money and energy figure so that the result does not depend on
    the engine's own tie rule.
    """
    return F.floor(col(x) * 100 + 0.5).cast("double") / 100


def weekday(ts: str | Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(col(ts)).cast("int")


def hour(ts: str | Column) -> Column:
    return F.hour(col(ts)).cast("int")


def scale_raw(raw: str | Column) -> Column:
    """The controller's integer scaling of a raw 0..1030 count to 0..100 (1023 gives 99)."""
    return F.floor(col(raw).cast("long") * 100 / F.lit(RAW_FULL_SCALE)).cast("int")


def empty_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def through_lambda(c: str | Column) -> Column:
    """The same value, passed through a lambda, for one column of a wide projection.

    Spark compiles the columns of a projection into a single method unless one of them has a lambda. The JVM never
    optimises methods above 8,000 bytes, so that a projection of some fifty columns would run interpreted.
    """
    return F.transform(F.array(col(c)), lambda x: x)[0]
