"""Duration, timestamp and UTC date helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    unix_micros,
    unix_seconds,
    when,
)

from playlake.functions.numbers import to_tenths

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# The console network's formats, such as PT3H20M9S and 2024-02-03T04:05:06.78Z.
_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
_DURATION = rf"^PT(?:{_NUMBER}H)?(?:{_NUMBER}M)?(?:{_NUMBER}S)?\z"
_ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
)


def parse_play_duration(
    text: Column, seconds_per_hour: int = SECONDS_PER_HOUR
) -> Column:
    """Parse a `PT[nH][nM][nS]` duration to minutes with one decimal; null for other formats."""
    hours, minutes, seconds = (
        concat(lit("0"), regexp_extract(text, _DURATION, group)).cast("double")
        for group in (1, 2, 3)
    )
    total_minutes = (hours + minutes / 60 + seconds / seconds_per_hour) * 60
    return when(text.rlike(_DURATION), to_tenths(total_minutes))


def parse_play_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp to fractional epoch seconds; null if the format or time is invalid."""
    return when(
        text.rlike(_ISO_TIMESTAMP), unix_micros(text.try_cast("timestamp")) / 1e6
    )


def day_of_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_of_epoch(unix_seconds(timestamp))
