"""UTC date and timestamp functions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from shelfspark.functions import ColumnOrName

SECONDS_PER_DAY = 24 * 60 * 60
MICROS_PER_SECOND = 1_000_000

# An ISO 8601 timestamp, with or without separators. Seconds and offset are optional.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)

# The canonical format, which Spark can cast without normalization.
_CANONICAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add seconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    normalized = (
        when(text.rlike(rf"{_CANONICAL_TIMESTAMP_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(rf"{_CANONICAL_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), _normalize_iso_timestamp(text))
    )
    return normalized.try_cast("timestamp")


def _normalize_iso_timestamp(text: Column) -> Column:
    minute_prefix = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:")
    second, fraction, offset = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (6, 7, 8)
    )
    return concat(
        minute_prefix,
        lpad(second, 2, "0"),
        lit("."),
        rpad(fraction, 6, "0"),
        when(offset == "", "Z").otherwise(offset),
    )
