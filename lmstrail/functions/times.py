"""Time expressions: parsing request bounds, zone conversion, distances.

Stored instants are UTC ``TIMESTAMP_NTZ``. Local wall-clock values are also
``TIMESTAMP_NTZ``; ``convert_timezone`` applies the zone's daylight-saving
rules. An ambiguous wall time (the repeated autumn hour) resolves to the
earlier instant and a skipped one (the spring gap) to the offset in force
before the change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/New_York"
DEFAULT_TOLERANCE_SECONDS = 20 * 60

EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"

# Accepted request bound formats: a date, or a date and a time separated by a
# space or 'T'. Year has four digits, other fields one or two; no zone, offset
# or fraction.
BOUND_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2}))?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_wall(c: Column | str) -> Column:
    """Parse bound text into a wall-clock ``timestamp_ntz``, or null.

    A bare date means midnight. Dates that do not exist (``2025-02-30``) and
    out-of-range fields give null.
    """
    text = trim_space(c)
    ok = text.rlike(BOUND_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(text, BOUND_PATTERN, i)

    def num(i: int, default: int = 0) -> Column:
        raw = part(i)
        return F.when(raw == "", F.lit(default)).otherwise(raw.cast("int"))

    seconds = num(6)
    value = F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), seconds)
    return F.when(ok & (seconds < 60), value)


def to_utc(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Read a wall-clock value in ``zone`` and return the UTC instant."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(c))


def to_local(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(c))


def distance_us(a: Column | str, b: Column | str) -> Column:
    """Absolute gap between two instants in whole microseconds."""
    return F.abs(F.timestamp_diff("MICROSECOND", _col(a), _col(b)))


def shift_seconds(c: Column | str, seconds: int) -> Column:
    """An instant moved by a fixed number of seconds (no calendar rules)."""
    return F.timestamp_add("SECOND", F.lit(seconds), _col(c))


def format_report_time(c: Column | str) -> Column:
    """``09/02/2025 at 12:05 AM``; null prints as the empty string."""
    return F.coalesce(F.date_format(_col(c), "MM/dd/yyyy 'at' hh:mm a"), F.lit(""))


def report_title(username: Column | str, start_wall: Column | str, end_wall: Column | str) -> Column:
    """``<login> logs summary report (<start date> to <end date>)``."""
    return F.concat(
        F.coalesce(_col(username), F.lit("")),
        F.lit(" logs summary report ("),
        F.date_format(_col(start_wall), "yyyy-MM-dd"),
        F.lit(" to "),
        F.date_format(_col(end_wall), "yyyy-MM-dd"),
        F.lit(")"),
    )
