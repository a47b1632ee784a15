"""Reporting jobs: timeline, serving tables, daily summary and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.operators import band_join, timeline
from helioframe.plans.common import tables


def build_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mission timeline with elapsed hours from the table-wide earliest observation."""
    t = tables(spark, base_dir)
    return timeline.mission_timeline(t("enriched_hours"))


def timeline_mission_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mission timeline with elapsed hours from each mission's first observation."""
    t = tables(spark, base_dir)
    return timeline.mission_timeline(t("enriched_hours"), origin_per=["mission_name"])


def serving_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting timeline with UTC date, hour and activity score."""
    t = tables(spark, base_dir)
    return timeline.serving_timeline(timeline.mission_timeline(t("enriched_hours")))


def serving_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting copy of the typed events with UTC date and hour."""
    t = tables(spark, base_dir)
    return timeline.serving_events(t("space_weather_events"))


def daily_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily summary per mission and activity level from the serving timeline."""
    t = tables(spark, base_dir)
    serving = timeline.serving_timeline(timeline.mission_timeline(t("enriched_hours")))
    return timeline.daily_activity_summary(serving)


def mission_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily summary computed straight from vectors and each mission's own events."""
    t = tables(spark, base_dir)
    enriched = band_join.enrich_observations(
        t("state_vectors"), t("space_weather_events"), by_mission=True
    )
    serving = timeline.serving_timeline(timeline.mission_timeline(enriched))
    return timeline.daily_activity_summary(serving)


def ordered_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole daily summary ordered by date, level text and mission."""
    summary = daily_activity_summary(spark, base_dir)
    return summary.orderBy("observation_date", "space_weather_activity_level", "mission_name").select(
        "observation_date", "space_weather_activity_level", "timeline_hours",
        "nearby_space_weather_event_count", "avg_earth_moon_distance_km", "avg_moon_speed_km_s",
    )


def first_timeline_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 earliest timeline rows (top-k: sorted per task, merged once)."""
    t = tables(spark, base_dir)
    tl = timeline.mission_timeline(t("enriched_hours"))
    return tl.orderBy(
        "observation_timestamp_utc", "mission_elapsed_hours", "earth_moon_distance_km",
        "moon_speed_km_s", "nearby_space_weather_event_count", "nearby_event_types_csv",
        "space_weather_activity_level",
    ).limit(50).select(
        "mission_elapsed_hours", "observation_timestamp_utc", "earth_moon_distance_km",
        "moon_speed_km_s", "nearby_space_weather_event_count", "nearby_event_types_csv",
        "space_weather_activity_level",
    )


def first_enriched_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 earliest enriched observations."""
    t = tables(spark, base_dir)
    cols = [
        "observation_timestamp_utc", "target_body", "nearby_space_weather_event_count",
        "nearby_event_types_csv", "nearby_flare_classes_csv", "has_nearby_m_class_flare",
        "has_nearby_x_class_flare",
    ]
    return t("enriched_hours").select(*cols).orderBy(*cols).limit(50)


def first_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 earliest typed state vectors."""
    t = tables(spark, base_dir)
    order = [
        "observation_timestamp_utc", "mission_name", "target_body", "center",
        "source_ingestion_run_id", "x_km", "y_km", "z_km", "vx_km_s", "vy_km_s", "vz_km_s",
        "processed_at",
    ]
    return t("state_vectors").orderBy(*order).limit(25).select(
        "source_ingestion_run_id", "target_body", "center", "observation_timestamp_utc",
        "x_km", "y_km", "z_km", "vx_km_s", "vy_km_s", "vz_km_s", "mission_name", "processed_at",
    )


def first_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 50 typed events by time (untimed first) and type."""
    t = tables(spark, base_dir)
    cols = [
        "event_time", "event_type", "event_id", "class_type", "location", "source_location",
        "active_region_number", "mission_name", "processed_at",
    ]
    return t("space_weather_events").orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(
        50
    ).select(
        "event_type", "event_id", "event_time", "class_type", "location", "source_location",
        "active_region_number", "mission_name", "processed_at",
    )


def busiest_hours_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty enriched observations with the most nearby events."""
    t = tables(spark, base_dir)
    return t("enriched_hours").orderBy(
        F.col("nearby_space_weather_event_count").desc(), "observation_timestamp_utc",
        "mission_name", "target_body", "nearby_event_types_csv", "nearby_flare_classes_csv",
    ).limit(20).select(
        "mission_name", "target_body", "observation_timestamp_utc",
        "nearby_space_weather_event_count", "nearby_event_types_csv", "nearby_flare_classes_csv",
    )


def recent_vector_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most recently landed ephemeris responses with body length."""
    t = tables(spark, base_dir)
    return t("raw_vector_responses").orderBy(
        F.col("ingested_at").desc(), "response_hash", "ingestion_run_id"
    ).limit(10).select(
        "ingestion_run_id", "source_system", "source_endpoint", "response_status_code",
        F.length("response_body").cast("int").alias("response_body_length"),
        "response_hash", "ingested_at", "ingested_date", "mission_name",
    )


def recent_event_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most recently landed event responses with body length."""
    t = tables(spark, base_dir)
    return t("raw_event_responses").orderBy(
        F.col("ingested_at").desc(), F.col("event_type").asc_nulls_first(), "response_hash",
        "ingestion_run_id",
    ).limit(20).select(
        "ingestion_run_id", "source_system", "source_endpoint", "event_type",
        "response_status_code",
        F.length("response_body").cast("int").alias("response_body_length"),
        "response_hash", "ingested_at", "ingested_date", "mission_name",
    )


def top_hours_per_mission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mission, the three enriched observations with the most nearby events.

    A per-mission window with a rank limit plans as a ``WindowGroupLimit``
    that keeps only three rows per mission in every task before the shuffle,
    so a hot mission never moves more than three rows per task.
    """
    t = tables(spark, base_dir)
    order = [
        F.col("nearby_space_weather_event_count").desc(), "observation_timestamp_utc",
        "target_body", "center", "nearby_event_types_csv", "nearby_flare_classes_csv",
    ]
    w = Window.partitionBy("mission_name").orderBy(*order)
    return t("enriched_hours").withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= 3
    ).select(
        "mission_name", F.col("rank").cast("int"), "observation_timestamp_utc", "target_body",
        "center", "nearby_space_weather_event_count", "nearby_event_types_csv",
        "nearby_flare_classes_csv",
    )


def mission_activity_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mission, timeline hours at each activity level and the active share."""
    t = tables(spark, base_dir)
    tl = timeline.mission_timeline(t("enriched_hours"))
    level = F.col("space_weather_activity_level")
    out = tl.groupBy("mission_name").agg(
        F.count_if(level == "none").alias("none_hours"),
        F.count_if(level == "low").alias("low_hours"),
        F.count_if(level == "moderate").alias("moderate_hours"),
        F.count_if(level == "high").alias("high_hours"),
        F.count(F.lit(1)).alias("total_hours"),
    )
    return out.withColumn(
        "active_share",
        (F.col("low_hours") + F.col("moderate_hours") + F.col("high_hours"))
        / F.col("total_hours"),
    )
