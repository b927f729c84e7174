"""Parsing of action times and the reporting keys derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action times are written `yyyy-MM-dd H:mm:ss`: the hour has one or two
# digits, every other field is zero-padded, and there is no zone.
ACTION_TIME_PATTERN = "yyyy-MM-dd H:mm:ss"
ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"

# Reporting keys and their formats: date-hour, day, second, day key, minute key.
TIME_KEY_FORMATS = {
    "date_hour": "yyyy-MM-dd_HH",
    "day": "yyyy-MM-dd",
    "time": "yyyy-MM-dd HH:mm:ss",
    "date_key": "yyyyMMdd",
    "minute_key": "yyyyMMddHHmm",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_action_time(c: str | Column = "action_time") -> Column:
    """Timestamp of a raw action time, or null when it is not a real moment.

    The text must have the exact shape above (so `2019/08/17 9:12:03`, `now`
    and empty text fail) and name a real calendar moment (so `2019-09-31`
    and hour 25 fail).  The wall-clock value is kept as it is.
    """
    text = _col(c)
    return F.when(text.rlike(ACTION_TIME_SHAPE), F.try_to_timestamp(text, F.lit(ACTION_TIME_PATTERN)))


def parse_load_date(c: str | Column = "date") -> Column:
    """The `yyyy-MM-dd` load date as a date, null when it is not one."""
    return _col(c).try_cast("date")


def time_keys(c: str | Column = "action_time") -> dict[str, Column]:
    """The five zero-padded reporting keys of a timestamp column."""
    ts = _col(c)
    return {name: F.date_format(ts, fmt) for name, fmt in TIME_KEY_FORMATS.items()}
