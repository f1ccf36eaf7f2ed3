"""Helpers for ``TIMESTAMP_NTZ`` columns, independent of the session time zone and DST transitions."""

from pyspark.sql import Column
from pyspark.sql.functions import day, hour, lit, make_timestamp_ntz, month, year


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(24,6)").cast("double")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. Built from components because ``date_trunc`` uses the session time zone."""
    return make_timestamp_ntz(
        year(time), month(time), day(time), hour(time), lit(0), lit(0)
    )
