"""UTC date arithmetic, and event time formatting and parsing.

All calculations use epoch seconds, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Event times are serialized as yyyy-MM-dd HH:mm:ss in UTC. Year 0 is not a valid calendar year.
_EVENT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def period_start(timestamp: Column, seconds: int) -> Column:
    """Floor the timestamp to the start of its epoch-aligned window of length `seconds`."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in signed, fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, floored to the microsecond."""
    return F.timestamp_micros(F.floor(seconds * 1e6))


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Return a click's calendar features: hour 0-23, weekday 1-7 (Sunday = 1) and month 1-12."""
    epoch_seconds = F.unix_seconds(timestamp)
    utc_date = F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))
    return {
        "click_hour": (F.pmod(epoch_seconds, F.lit(DAY)) / HOUR).cast("int"),
        "click_weekday": F.dayofweek(utc_date),
        "click_month": F.month(utc_date),
    }


def format_event_time(timestamp: Column, days: int = 0) -> Column:
    """Shift a timestamp by `days` and format it as an event time, dropping fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp) + days * DAY, epoch
    ).cast("string")


def parse_event_time(text: Column) -> Column:
    """Parse an event time string as a timestamp; return null unless the format matches exactly."""
    return F.when(
        text.rlike(_EVENT_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
