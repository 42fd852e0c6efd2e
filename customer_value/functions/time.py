"""Elapsed-time arithmetic on TIMESTAMP_NTZ columns.

Day counts are whole elapsed 24-hour periods, rounded toward minus infinity:
23:00 to 01:00 the next day is 0 days.  ``datediff`` counts calendar dates and
would say 1, so it is not used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (no time-zone shift)."""
    text = as_timestamp(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end`` as BIGINT, floored.

    The difference of two TIMESTAMP_NTZ values is an exact interval, whatever
    the session's time zone and its clock changes.
    """
    elapsed = end - start
    days = F.extract(F.lit("DAY"), elapsed)
    return (days - F.when(F.make_dt_interval(days.cast("int")) > elapsed, 1).otherwise(0)).cast("bigint")


def epoch_micros(moment: Column) -> Column:
    """Microseconds from 1970 to a TIMESTAMP_NTZ, free of time zones."""
    elapsed = moment - F.lit(EPOCH).cast("timestamp_ntz")
    part = {unit: F.extract(F.lit(unit), elapsed) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    minutes = (part["DAY"].cast("bigint") * 24 + part["HOUR"]) * 60 + part["MINUTE"]
    return minutes * 60_000_000 + (part["SECOND"] * 1_000_000).cast("bigint")
