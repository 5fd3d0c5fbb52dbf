"""Text <-> timestamp conversions for log dates.

The library works in UTC; :func:`visitflow.session.use_utc` pins the session
time zone so that these expressions read and write UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log-line timestamps: numbers may be unpadded, e.g. 2026/3/4 1:2:3.
LOG_TIME_PATTERN = "y/M/d H:m:s"
# Canonical text form of a timestamp.
LOG_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"


def parse_time(text: Column, pattern: str = LOG_TIME_PATTERN) -> Column:
    """Parse text to a timestamp; null when it does not match or is not a real instant."""
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_time_strict(text: Column, pattern: str = LOG_TIME_PATTERN) -> Column:
    """Like :func:`parse_time` but fails the task on the first bad text."""
    parsed = parse_time(text, pattern)
    return F.when(parsed.isNull() & text.isNotNull(), F.raise_error(F.concat(F.lit("bad time text: "), text))).otherwise(parsed)


def format_time(ts: Column, fmt: str = LOG_TIME_FORMAT) -> Column:
    """Format a timestamp; fractions of a second are dropped, never rounded."""
    return F.date_format(ts, fmt)


def log_line_time_text(line: Column) -> Column:
    """The date-and-time part of a log line: text before its second space."""
    return F.substring_index(line, " ", 2)


def valid_day(text: Column) -> Column:
    """The date of a strict ``yyyy-MM-dd`` text, or null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
