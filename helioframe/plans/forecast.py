"""Short-range activity-level forecast per mission from the known event record.

For each mission the forecast starts at its latest enriched observation T.
For every horizon h of the coming hours, the events of the mission known by
T (event time at or before T) whose ±6 h window still covers T + h give the
expected nearby count and flare flags, and so the level the enrichment rule
would assign if nothing new happened (persistence of the known record).
Each row also carries the mission's observed level at T and the share of its
past hours above level ``none`` (the base rate), so a consumer can weigh the
persistence forecast against climatology.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.columns import DEFAULT_JOIN_WINDOW_HOURS, activity_level
from helioframe.operators import band_join, timeline
from helioframe.plans.common import tables

# Known events reach no further: their window ends this many hours after them.
FORECAST_HOURS = DEFAULT_JOIN_WINDOW_HOURS


def activity_level_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    tl = timeline.mission_timeline(t("enriched_hours"))
    level_rank = F.when(F.col("space_weather_activity_level") == "high", 3).when(
        F.col("space_weather_activity_level") == "moderate", 2).when(
        F.col("space_weather_activity_level") == "low", 1).otherwise(0)
    per_mission = tl.groupBy("mission_name").agg(
        F.max("observation_timestamp_utc").alias("origin"),
        F.avg((F.col("space_weather_activity_level") != "none").cast("double")).alias("base_rate_active"),
        F.max_by(F.struct(level_rank.alias("r"), F.col("space_weather_activity_level").alias("l")),
                 F.col("observation_timestamp_utc"))["l"].alias("level_at_origin"),
    )
    horizons = per_mission.select(
        "mission_name", "origin", "base_rate_active", "level_at_origin",
        F.explode(F.sequence(F.lit(1), F.lit(FORECAST_HOURS))).alias("horizon_hours"),
    ).withColumn(
        "observation_timestamp_utc",
        F.timestamp_micros(F.unix_micros("origin") + F.col("horizon_hours") * F.lit(3_600_000_000)),
    )
    known = t("space_weather_events").join(
        per_mission.select("mission_name", "origin"), "mission_name", "inner"
    ).where(F.col("event_time") <= F.col("origin"))
    per_time = band_join.nearby_by_time(
        horizons.select("mission_name", "observation_timestamp_utc"), known, ["mission_name"],
        DEFAULT_JOIN_WINDOW_HOURS,
    )
    out = horizons.join(per_time, ["mission_name", "observation_timestamp_utc"], "left")
    count = F.coalesce(F.col("n_with_id"), F.lit(0)).cast("long")
    has_m = F.coalesce(F.col("has_m"), F.lit(False))
    has_x = F.coalesce(F.col("has_x"), F.lit(False))
    return out.select(
        "mission_name",
        F.col("origin").alias("forecast_origin_utc"),
        F.col("horizon_hours").cast("int"),
        F.col("observation_timestamp_utc").alias("forecast_hour_utc"),
        count.alias("known_nearby_event_count"),
        has_m.alias("known_m_class_flare"),
        has_x.alias("known_x_class_flare"),
        activity_level(has_x, has_m, count).alias("forecast_level"),
        "level_at_origin",
        "base_rate_active",
    )
