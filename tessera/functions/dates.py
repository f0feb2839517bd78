"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text timestamp layout used by the trip data, e.g. 9/1/2015 0:42.
TRIP_TIME_FORMAT = "M/d/yyyy H:mm"


def day_name(ts: Column) -> Column:
    """Full English weekday name, such as 'Monday', in the session time zone."""
    return F.date_format(ts, "EEEE")


def parse_time(text: Column, fmt: str = TRIP_TIME_FORMAT) -> Column:
    """Timestamp from text in ``fmt``; text that does not parse gives null instead of an error."""
    return F.try_to_timestamp(text, F.lit(fmt))


def epoch_seconds(text: Column, fmt: str = TRIP_TIME_FORMAT) -> Column:
    """Seconds since the epoch of a text timestamp, null when it does not parse."""
    return F.unix_timestamp(parse_time(text, fmt))
