"""Mission timeline, serving tables and the daily activity summary.

The series origin is the earliest observation of the whole table (or of each
mission).  It is computed as an aggregate, not as a window over an empty
partition spec, which Spark would run in a single partition: the table-wide
origin is a scalar subquery, the per-mission origin an aggregate joined back
on the mission (adaptive execution broadcasts it or splits a hot mission).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.functions.columns import activity_level, activity_score, euclidean_norm
from helioframe.functions.timeparse import utc_date, utc_hour
from helioframe.sources.contracts import (
    cast_to,
    DAILY_ACTIVITY_SUMMARY,
    MISSION_TIMELINE,
    SERVING_EVENTS,
    SERVING_TIMELINE,
)

TS = "observation_timestamp_utc"


def _elapsed_hours(ts: Column, origin: Column) -> Column:
    """Whole hours between two instants: whole seconds divided by 3600, truncated."""
    seconds = F.unix_seconds(ts) - F.unix_seconds(origin)
    return (seconds / F.lit(3600)).cast("long")


def with_origin(enriched: DataFrame, per: list[str] | None = None) -> DataFrame:
    """Add ``_origin``: earliest observation overall, or per ``per`` columns."""
    if not per:
        origin = enriched.select(F.min(TS)).scalar()
        return enriched.withColumn("_origin", origin)
    origins = enriched.groupBy(*per).agg(F.min(TS).alias("_origin"))
    return enriched.join(origins, per, "left")


def mission_timeline(
    enriched: DataFrame,
    origin_per: list[str] | None = None,
    processed_at: Column | None = None,
) -> DataFrame:
    """Timeline rows: elapsed hours, distance, speed and activity level."""
    df = with_origin(enriched, origin_per)
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    count = F.col("nearby_space_weather_event_count")
    out = df.select(
        "mission_name",
        TS,
        _elapsed_hours(F.col(TS), F.col("_origin")).alias("mission_elapsed_hours"),
        "target_body",
        "center",
        euclidean_norm(F.col("x_km"), F.col("y_km"), F.col("z_km")).alias("earth_moon_distance_km"),
        euclidean_norm(F.col("vx_km_s"), F.col("vy_km_s"), F.col("vz_km_s")).alias("moon_speed_km_s"),
        "x_km", "y_km", "z_km", "vx_km_s", "vy_km_s", "vz_km_s",
        count.alias("nearby_space_weather_event_count"),
        "nearby_event_types_csv",
        "nearby_flare_classes_csv",
        "has_nearby_m_class_flare",
        "has_nearby_x_class_flare",
        activity_level(F.col("has_nearby_x_class_flare"), F.col("has_nearby_m_class_flare"),
                       count).alias("space_weather_activity_level"),
        stamp.alias("processed_at"),
    )
    return cast_to(out, MISSION_TIMELINE)


def serving_timeline(timeline: DataFrame) -> DataFrame:
    """Timeline plus UTC date, UTC hour and numeric activity score."""
    out = timeline.select(
        "*",
        utc_date(F.col(TS)).alias("observation_date"),
        utc_hour(F.col(TS)).alias("observation_hour_utc"),
        activity_score(F.col("space_weather_activity_level")).alias("space_weather_activity_score"),
    )
    return cast_to(out, SERVING_TIMELINE)


def serving_events(events: DataFrame) -> DataFrame:
    """Typed events with UTC event date and hour, without start/peak/end/submission times."""
    out = events.select(
        "*",
        utc_date(F.col("event_time")).alias("event_date"),
        utc_hour(F.col("event_time")).alias("event_hour_utc"),
    )
    return cast_to(out, SERVING_EVENTS)


def daily_activity_summary(serving: DataFrame) -> DataFrame:
    """Per mission, UTC date and level: hours, summed events, distance and speed stats."""
    out = serving.groupBy("mission_name", "observation_date", "space_weather_activity_level").agg(
        F.count(F.lit(1)).alias("timeline_hours"),
        F.sum("nearby_space_weather_event_count").alias("nearby_space_weather_event_count"),
        F.avg("earth_moon_distance_km").alias("avg_earth_moon_distance_km"),
        F.min("earth_moon_distance_km").alias("min_earth_moon_distance_km"),
        F.max("earth_moon_distance_km").alias("max_earth_moon_distance_km"),
        F.avg("moon_speed_km_s").alias("avg_moon_speed_km_s"),
        F.max("space_weather_activity_score").alias("max_space_weather_activity_score"),
    )
    return cast_to(out, DAILY_ACTIVITY_SUMMARY)
