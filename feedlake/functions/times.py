"""Parse, format and compare timestamps independently of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Supported ISO-8601 formats. Spark's built-in cast rejects some of these and accepts others.
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(?::?[0-5]\d)?)"
_FULL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
)
_ISO_8601_PATTERN = (
    r"\A(?!0000)(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:[.,](\d{1,9}))?)?)?"
    + _TIMEZONE_PATTERN
    + r"?)?\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(dt) - _EPOCH)))


def parse_event_time(column: str) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null for any other input.

    A date (`YYYY-MM-DD` or `YYYYMMDD`) may be followed by `T` or a space and a time of hour, minute
    or second precision, with optional fractional seconds and time zone (UTC by default). Nearly all
    values are full timestamps and are cast directly; only the rest are normalized first.
    """
    text = F.col(column)
    normalized = F.regexp_replace(text, _ISO_8601_PATTERN, "$1-$3-$4T$5:$6:$7.$8$9")
    zero_filled = F.regexp_replace(normalized, r"(?<=[T:.])(?!\d)", "00")
    return (
        F.when(text.rlike(_FULL_TIMESTAMP_PATTERN + _TIMEZONE_PATTERN + r"\z"), text)
        .when(text.rlike(_FULL_TIMESTAMP_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(_ISO_8601_PATTERN),
            F.regexp_replace(zero_filled, r"(\.\d+)\z", "$1Z"),
        )
        .try_cast("timestamp_ltz")
    )


def format_timestamp(column: str) -> Column:
    """Format as `YYYY-MM-DDTHH:MM:SSZ`, adding six fractional digits for nonzero microseconds."""
    utc_ntz = F.expr(
        f"timestampadd(SECOND, unix_seconds({column}), TIMESTAMP_NTZ '1970-01-01')"
    )
    micros = F.pmod(F.unix_micros(column), F.lit(MICROS_PER_SECOND))
    return F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")),
        F.when(micros == 0, "").otherwise(
            F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
        ),
        F.lit("Z"),
    )


def utc_day_sql(column: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({column}) / {SECONDS_PER_DAY}) AS INT))"


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(utc_day_sql(column))


def combine_date_and_time(date_col: str, time_of_day: timedelta) -> Column:
    """Return the timestamp `time_of_day` after midnight UTC on the date in `date_col`."""
    midnight_micros = F.unix_date(date_col).cast("long") * (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return F.timestamp_micros(midnight_micros + to_micros(time_of_day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in whole seconds, rounded down, using integer arithmetic."""
    micros_per_second = F.lit(MICROS_PER_SECOND)
    borrow = F.pmod(F.unix_micros(end), micros_per_second) < F.pmod(
        F.unix_micros(start), micros_per_second
    )
    return F.unix_seconds(end) - F.unix_seconds(start) - borrow.cast("long")
