"""Scalar column expressions of the reporting model.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mission that owns responses landed without a mission name.
DEFAULT_MISSION = "longbaseline_survey"

# Default half-width of the observation/event band join, in hours.
DEFAULT_JOIN_WINDOW_HOURS = 6

# The five space-weather event types, in request order.
EVENT_TYPES = ["CME", "FLR", "GST", "IPS", "SEP"]

# Activity levels and their numeric scores.
LEVEL_SCORES = {"high": 3, "moderate": 2, "low": 1, "none": 0}

# Flare class letters from weakest to strongest.
FLARE_LETTERS = "ABCMX"

# A flare class: one letter A, B, C, M or X (either case) then a decimal number.
FLARE_CLASS_PATTERN = r"^([ABCMXabcmx])([0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def content_hash(body: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 body; a NULL body hashes as empty text."""
    return F.sha2(F.coalesce(body, F.lit("")), 256)


def default_mission(name: Column, default: str = DEFAULT_MISSION) -> Column:
    """NULL or empty mission names become the default mission."""
    return F.coalesce(F.nullif(name, F.lit("")), F.lit(default))


def params_json(params: Column, drop_names: tuple[str, ...] = ("api_key",)) -> Column:
    """JSON object from an array of (name, value) structs, keys sorted.

    Parameters named in ``drop_names`` (secrets) are left out.
    """
    kept = F.filter(params, lambda p: ~p["name"].isin(list(drop_names)))
    entries = F.array_sort(kept)
    return F.to_json(F.map_from_entries(entries))


def strip_json_members(json_text: Column, names: tuple[str, ...] = ("api_key",)) -> Column:
    """The same JSON object without the listed members, keys sorted."""
    as_map = F.from_json(json_text, "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: ~k.isin(list(names)))
    names_left = F.array_sort(F.map_keys(kept))
    ordered = F.map_from_arrays(names_left, F.transform(names_left, lambda k: F.element_at(kept, k)))
    return F.when(as_map.isNotNull(), F.to_json(ordered)).otherwise(json_text)


def strip_query_param(url: Column, name: str = "api_key") -> Column:
    """Remove every query pair ``name=<value>`` and one adjoining ``&`` each."""
    # First every pair followed by `&`, then one in last position with the `&` before it.
    inner = F.regexp_replace(url, rf"(?<=[?&]){name}=[^&#]*&", "")
    return F.regexp_replace(inner, rf"&{name}=[^&#]*|(?<=\?){name}=[^&#]*", "")


def euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def activity_level(has_x: Column, has_m: Column, event_count: Column) -> Column:
    """First rule that holds: X flare high; M flare or 3+ events moderate; any event low."""
    return (
        F.when(has_x, F.lit("high"))
        .when(has_m | (event_count >= 3), F.lit("moderate"))
        .when(event_count > 0, F.lit("low"))
        .otherwise(F.lit("none"))
    )


def activity_score(level: Column) -> Column:
    expr = F.lit(0)
    for name, score in LEVEL_SCORES.items():
        if score:
            expr = F.when(level == name, F.lit(score)).otherwise(expr)
    return expr.cast("int")


def level_rank(level: Column) -> Column:
    """Order of activity levels, none < low < moderate < high."""
    return activity_score(level)


def natural_key_columns(prefix: str = "nk_") -> list[Column]:
    """Natural key of an event as separate columns (NULL equals NULL when grouping).

    The id when it is not NULL (empty text is a real id); otherwise the
    type-independent fallback fields time, class, location and source location.
    """
    has_id = F.col("event_id").isNotNull()
    fallback = ["event_time", "class_type", "location", "source_location"]
    cols = [F.col("event_id").alias(f"{prefix}event_id")]
    cols += [F.when(~has_id, F.col(c)).alias(f"{prefix}{c}") for c in fallback]
    return cols


NATURAL_KEY_NAMES = [
    "nk_event_id", "nk_event_time", "nk_class_type", "nk_location", "nk_source_location"
]


def flare_letter(class_type: Column) -> Column:
    """Upper-cased class letter when the class parses, else NULL."""
    return F.when(
        class_type.rlike(FLARE_CLASS_PATTERN), F.upper(F.substring(class_type, 1, 1))
    )


def flare_strength(class_type: Column) -> Column:
    """Sortable strength struct (letter rank, magnitude); NULL when the class does not parse."""
    ok = class_type.rlike(FLARE_CLASS_PATTERN)
    letter_rank = F.instr(F.lit(FLARE_LETTERS), F.upper(F.substring(class_type, 1, 1)))
    magnitude = (F.regexp_extract(class_type, FLARE_CLASS_PATTERN, 2)).try_cast("double")
    return F.when(ok, F.struct(letter_rank.alias("letter_rank"), magnitude.alias("magnitude")))


def descending_text(text: Column) -> Column:
    """A key whose ascending order is the descending code-point order of ``text``.

    Lets "least text wins" rules sit inside a ``max(struct(...))`` aggregate,
    which combines map-side and so never gathers a hot key in one task.  The
    UTF-8 bytes are hex-encoded with every digit inverted; a terminator above
    all digits makes a prefix sort after its extensions; NULL maps above
    everything (NULL sorts first in ascending order).
    """
    inverted = F.translate(F.hex(F.encode(text, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.when(text.isNull(), F.lit("I")).otherwise(F.concat(inverted, F.lit("H")))


def nulls_last(c: Column) -> Column:
    """Struct that sorts ascending with NULL after every value."""
    return F.struct(c.isNull().alias("is_null"), c.alias("value"))


def parse_json_text(text: Column) -> Column:
    """JSON text as a variant, strings of any length included; NULL if it is not JSON."""
    return F.from_json(text, "variant", {"maxStringLen": str(2**31 - 1)})
