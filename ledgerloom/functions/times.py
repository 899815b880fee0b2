"""UTC date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The largest epoch second that fits in a signed 64-bit nanosecond timestamp.
MAX_EPOCH_S = 9_223_372_036


def epoch_to_timestamp(epoch_s: Column) -> Column:
    """Convert epoch seconds to a timestamp; null if the absolute value exceeds ``MAX_EPOCH_S``."""
    return F.timestamp_seconds(
        F.when(epoch_s.between(-MAX_EPOCH_S, MAX_EPOCH_S), epoch_s)
    )


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: Column) -> Column:
    hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * SECONDS_PER_HOUR)


def date_to_periods(day: Column) -> Column:
    """Return a date's ``(grain, period)`` pairs for the 'day', 'month' and 'all' grains."""
    date_str = day.cast("string")
    periods = {
        "day": date_str,
        "month": F.substring(date_str, 1, len("yyyy-mm")),
        "all": F.lit("all"),
    }
    pairs = [
        F.struct(F.lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    return F.array(*pairs)
