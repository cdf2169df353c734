"""Arithmetic and parsing for ``timestamp_ntz`` values. Results are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    try_to_timestamp,
    unix_date,
    when,
)

from oddspend.functions.numbers import as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DEFAULT_FORMAT = "%Y-%m-%d %H:%M:%S"

_DEFAULT_FORMAT_REGEX = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"
# Maps each strftime directive to its Spark patterns: (optional leading zeros, fixed width).
_DIRECTIVES = {
    "%Y": ("yyyy", "yyyy"),
    "%y": ("yy", "yy"),
    "%m": ("M", "MM"),
    "%b": ("MMM", "MMM"),
    "%B": ("MMMM", "MMMM"),
    "%d": ("d", "dd"),
    "%j": ("D", "DDD"),
    "%H": ("H", "HH"),
    "%I": ("h", "hh"),
    "%p": ("a", "a"),
    "%M": ("m", "mm"),
    "%S": ("s", "ss"),
    "%f": ("SSSSSS", "SSSSSS"),
    "%z": ("XX", "XX"),
}


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def moment(time: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC first."""
    if time.tzinfo:
        time = time.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(time.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def epoch_micros(time: Column | str) -> Column:
    return micros_between(moment(datetime(1970, 1, 1)), time)


def epoch_seconds(time: Column | str) -> Column:
    """Return whole seconds since the Unix epoch, interpreting the timestamp as UTC."""
    days = unix_date(as_column(time).cast("date")).cast("long")
    return days * 86_400 + hour(time) * 3_600 + minute(time) * 60 + second(time)


def hour_start(time: Column | str) -> Column:
    return as_column(time).cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time)
    )


def month_label(time: Column | str) -> Column:
    return date_format(as_column(time).cast("date"), "yyyy-MM")


def calendar_fields(time: Column | str) -> dict[str, Column]:
    """Return columns for the day of week (Monday is 0), the hour and a 0/1 weekend flag."""
    weekday = F.weekday(time)
    return {
        "day_of_week": weekday,
        "hour": hour(time),
        "is_weekend": (weekday >= 5).cast("int"),
    }


def parse_moment(text: Column | str) -> Column:
    """Text such as ``2025-01-03 09:05:00``, leading zeros optional, as a timestamp; anything else is null."""
    text = as_column(text)
    return when(text.rlike(_DEFAULT_FORMAT_REGEX), text.try_cast("timestamp_ntz"))


def is_valid_timestamp(
    text: Column | str, strftime_format: str = DEFAULT_FORMAT
) -> Column:
    """Check whether the entire string is a valid timestamp in the given strftime format. Null is invalid."""
    if strftime_format == DEFAULT_FORMAT:
        return parse_moment(text).isNotNull()
    return try_to_timestamp(text, lit(_to_spark_pattern(strftime_format))).isNotNull()


def _to_spark_pattern(strftime_format: str) -> str:
    """Convert a strftime format to a Spark datetime pattern.

    Adjacent fields, as in ``%Y%m%d``, need fixed-width patterns to be parsed unambiguously.
    """

    def translate_match(match: re.Match) -> str:
        if match["literal"]:
            return "'" + match["literal"].replace("%%", "%").replace("'", "''") + "'"
        directives = re.findall("%.", match[0])
        if unsupported := set(directives) - set(_DIRECTIVES):
            raise ValueError(
                f"Unsupported directives {sorted(unsupported)} in {strftime_format!r}"
            )
        return "".join(
            _DIRECTIVES[directive][len(directives) > 1] for directive in directives
        )

    return re.sub(
        r"(?P<literal>(?:[^%]|%%)+)|(?:%[^%])+", translate_match, strftime_format
    )
