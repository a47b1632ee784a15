"""Global event catalog: one row per distinct event over all missions.

Events are global, so one event is stored once per mission whose window
holds it.  The catalog reduces those copies with a single ``max(struct)``
aggregate (map-side combined, skew-proof) that picks the latest copy and
carries its whole row along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.functions.columns import (
    NATURAL_KEY_NAMES,
    descending_text,
    flare_strength,
    natural_key_columns,
)


def catalog_with_chosen_copy(events: DataFrame, then_greatest: tuple[str, ...] = ()) -> DataFrame:
    """One row per (event_type, natural key) with counts and the chosen copy.

    The chosen copy has the greatest ingest time, then run id, then response
    hash, then version (NULL lowest), then the least class, location and note
    (NULL first).  Among equal ones the greatest values of ``then_greatest`` decide,
    NULL lowest.  Its columns are under ``chosen``.
    """
    keyed = events.select("*", *natural_key_columns())
    order = F.struct(
        F.col("bronze_ingested_at"),
        F.col("source_ingestion_run_id"),
        F.col("source_response_hash"),
        F.col("version_id").isNotNull(),
        F.col("version_id"),
        descending_text(F.col("class_type")),
        descending_text(F.col("location")),
        descending_text(F.col("note")),
    )
    payload = F.struct(*[F.col(c) for c in events.columns])
    return keyed.groupBy("event_type", *NATURAL_KEY_NAMES).agg(
        F.max(F.struct(order.alias("o"), *then_greatest, payload.alias("row"))).alias("best"),
        F.count_distinct("mission_name").alias("mission_count"),
        F.count(F.lit(1)).alias("copies"),
        F.min("bronze_ingested_at").alias("first_seen"),
        F.max("bronze_ingested_at").alias("last_seen"),
    ).select(
        "event_type",
        *NATURAL_KEY_NAMES,
        F.col("best.row").alias("chosen"),
        "mission_count",
        "copies",
        "first_seen",
        "last_seen",
    )


def global_event_catalog(events: DataFrame) -> DataFrame:
    cat = catalog_with_chosen_copy(events)
    return cat.select(
        "event_type",
        F.col("chosen.event_id").alias("event_id"),
        F.col("chosen.event_time").alias("event_time"),
        F.col("chosen.class_type").alias("class_type"),
        F.col("chosen.location").alias("location"),
        F.col("chosen.source_location").alias("source_location"),
        F.col("chosen.active_region_number").alias("active_region_number"),
        F.col("chosen.version_id").alias("version_id"),
        F.col("chosen.note").alias("note"),
        F.col("mission_count").cast("long"),
        F.col("copies").cast("long"),
        "first_seen",
        "last_seen",
    )


def strongest_class(class_type: Column) -> Column:
    """Aggregate: strongest parseable class, ties by least text; NULL when none."""
    best = F.max(
        F.when(
            flare_strength(class_type).isNotNull(),
            F.struct(flare_strength(class_type).alias("s"), descending_text(class_type).alias("t"),
                     class_type.alias("c")),
        )
    )
    return best["c"]


def json_array_elements(json_text: Column) -> Column:
    """Elements of a JSON array text as variants; NULL for NULL, invalid or non-array text."""
    return F.try_variant_get(F.try_parse_json(json_text), "$", "array<variant>")


def text_member(element: Column, key: str) -> Column:
    """Member ``key`` of an object element when it is JSON text, else NULL."""
    v = F.try_variant_get(element, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(element, f"$.{key}", "string"))
