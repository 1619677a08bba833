"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

`date_trunc`, `timestampdiff` and `unix_micros` use the session time zone and shift timestamps that
fall into a daylight-saving gap. This module uses interval arithmetic, which is unaffected.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoplake.functions.logic import ColumnOrName, as_column


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal in UTC. Naive datetimes are assumed to be UTC."""
    utc = value.replace(tzinfo=None) - (value.utcoffset() or timedelta())
    return F.lit(utc.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def utc_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    return utc_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def time_bucket_index(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the bucket index counted from year 1. `bucket_size` is truncated to whole seconds."""
    seconds = (as_column(timestamp) - timestamp_ntz_literal(datetime.min)).cast("long")
    return F.floor(seconds / int(bucket_size.total_seconds()))
