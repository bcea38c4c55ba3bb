"""Column expressions for parsing and formatting timestamps and amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.clock import wall_to_ntz

# Timestamp format in till exports, e.g. "3/7/2025, 6:04:09 PM". Zero-padding is optional.
TILL_TIME_FORMAT = "M/d/yyyy, h:mm:ss a"

# Validate formats explicitly: Spark's parsers also accept variants such as padding and extra digits.
_TILL_TIME_PATTERN = r"^\d\d?/\d\d?/\d{4}, \d\d?:\d\d:\d\d [AaPp][Mm]\z"
_ISO_TIME_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?\z"
_ISO_LENGTH_WITHOUT_ZONE = len("2025-01-01 00:00:00")


def parse_till_time(text: Column) -> Column:
    """Parse a till timestamp string as a wall-clock time, returning null if it is invalid."""
    text_with_zone = F.concat(text, F.lit("Z"))
    wall_time = F.try_to_timestamp(text_with_zone, F.lit(TILL_TIME_FORMAT + "X"))
    return F.when(text.rlike(_TILL_TIME_PATTERN), wall_time)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for other input."""
    has_zone = F.length(text) > _ISO_LENGTH_WITHOUT_ZONE
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_TIME_PATTERN), text_with_zone.try_cast("timestamp"))


def format_iso_time(times: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2025-10-24T10:20:07Z``, truncating fractional seconds."""
    utc_text = wall_to_ntz(F.timestamp_seconds(F.unix_seconds(times))).cast("string")
    return F.concat(F.translate(utc_text, " ", "T"), F.lit("Z"))


def format_amount(amount: Column | str) -> Column:
    """Format a number in fixed-point notation to two decimals, dropping one trailing zero: 12.0, 12.5, -3.07."""
    return F.regexp_replace(F.format_string("%.2f", amount), "0$", "")
