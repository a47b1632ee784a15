"""Time parsing and UTC calendar helpers as JVM-side column expressions.

Every helper here gives the same answer whatever the session time zone:
parsed text always carries an explicit offset before it reaches Spark's
parser, and dates and hours are computed from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# ISO 8601 date-time as the event API writes it: a date, a time with minutes
# and optional seconds and fraction, and an optional `Z` or `+hh:mm` offset.
# Digits of a fraction behind the sixth are dropped.  A bare date means midnight.  Text without a zone is UTC.
ISO_INSTANT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]+))?)?)?"
    r"(Z|z|[+-][0-9]{2}:?[0-9]{2})?$"
)


# Spark datetime pattern of ISO text carrying a zone (seconds and fraction optional).
_ZONED_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSS]]XXX"


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def iso_instant_sql(var: str) -> str:
    """SQL parsing the text in variable ``var`` as an ISO 8601 instant (UTC).

    Text with a `Z` or `+hh:mm` zone is parsed by one pattern; anything else
    (a bare date, a compact offset, no zone) is first normalised with the
    regex groups of ISO_INSTANT_PATTERN and given an explicit offset, so the
    result never depends on the session time zone.  Invalid text gives NULL.
    """
    p = sql_text(ISO_INSTANT_PATTERN)
    s = f"trim({var})"

    def group(i: int) -> str:
        return f"regexp_extract({s}, {p}, {i})"

    def part(i: int) -> str:
        return f"coalesce(nullif({group(i)}, ''), '00')"

    zone = (
        f"CASE WHEN upper({group(6)}) IN ('', 'Z') THEN '+00:00' "
        f"WHEN length({group(6)}) = 5 THEN concat(substr({group(6)}, 1, 3), ':', substr({group(6)}, 4, 2)) "
        f"ELSE {group(6)} END"
    )
    general = (
        f"CASE WHEN {s} RLIKE {p} THEN try_to_timestamp(concat({group(1)}, ' ', {part(2)}, ':', "
        f"{part(3)}, ':', {part(4)}, '.', rpad(left({group(5)}, 6), 6, '0'), {zone}), "
        f"'yyyy-MM-dd HH:mm:ss.SSSSSSXXX') END"
    )
    fast = f"try_to_timestamp({s}, {sql_text(_ZONED_PATTERN)})"
    return f"coalesce({fast}, {general})"


def parse_iso_instant(text_sql: str) -> Column:
    """ISO 8601 text (a SQL expression) to a UTC instant; NULL for NULL, empty or invalid."""
    return F.expr(f"transform(array({text_sql}), v -> {iso_instant_sql('v')})[0]")


def is_invalid_iso_text_sql(var: str) -> str:
    """SQL: text in ``var`` that is non-empty after trimming yet gives no instant."""
    return f"(length(trim({var})) > 0 AND ({iso_instant_sql(var)}) IS NULL)"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    micros = F.unix_micros(ts)
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """Instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_midnight(d: Column) -> Column:
    """00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86_400)


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a decimal."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_HOUR))
