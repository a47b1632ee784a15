"""Reports over typed state vectors and enriched hours: quality, geometry and episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.columns import euclidean_norm, level_rank
from helioframe.operators import band_join, sequences, series, timeline
from helioframe.operators.series import COMPONENTS, SERIES_KEYS
from helioframe.plans.common import tables

TS = "observation_timestamp_utc"


def latest_vectors_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """One state vector per mission, body, centre and time: the latest landed copy."""
    t = tables(spark, base_dir)
    return series.latest_vectors_per_instant(t("state_vectors"))


def craft_moon_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each spacecraft's distance from the Moon and speed relative to it, to watch approaches."""
    return series.moon_relative_motion(tables(spark, base_dir)("state_vectors"))


def _distance(df: DataFrame) -> DataFrame:
    return df.withColumn("distance", euclidean_norm(F.col("x_km"), F.col("y_km"), F.col("z_km")))


def vector_continuity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position jump against reported speed for consecutive observations of each body."""
    t = tables(spark, base_dir)
    latest = series.latest_vectors_per_instant(t("state_vectors"))
    nxt = sequences.successors(latest, SERIES_KEYS, TS, [TS, "x_km", "y_km", "z_km"])
    pairs = nxt.where(F.col("_succ").isNotNull())
    gap = (F.unix_micros(F.col("_succ.observation_timestamp_utc")) - F.unix_micros(TS)) / 1_000_000
    jump = euclidean_norm(F.col("_succ.x_km") - F.col("x_km"), F.col("_succ.y_km") - F.col("y_km"),
                          F.col("_succ.z_km") - F.col("z_km"))
    speed = euclidean_norm(F.col("vx_km_s"), F.col("vy_km_s"), F.col("vz_km_s"))
    out = pairs.select(
        *SERIES_KEYS, TS,
        F.col("_succ.observation_timestamp_utc").alias("next_timestamp_utc"),
        gap.cast("long").alias("gap_seconds"),
        jump.alias("jump_km"),
        speed.alias("reported_speed_km_s"),
        (jump / gap).alias("implied_speed_km_s"),
    )
    return out.select(
        *SERIES_KEYS, TS, "next_timestamp_utc", "gap_seconds", "jump_km", "implied_speed_km_s",
        "reported_speed_km_s",
        F.when(F.col("reported_speed_km_s") != 0,
               F.col("implied_speed_km_s") / F.col("reported_speed_km_s")).alias("speed_ratio"),
    )


def vector_run_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the two latest ingestion runs of each tracked body."""
    t = tables(spark, base_dir)
    sv = t("state_vectors")
    runs = sv.groupBy(*SERIES_KEYS, "source_ingestion_run_id").agg(
        F.max("bronze_ingested_at").alias("run_ingested_at")
    )
    run_order = F.struct("run_ingested_at", "source_ingestion_run_id")
    latest_run = runs.groupBy(*SERIES_KEYS).agg(
        F.max(run_order)["source_ingestion_run_id"].alias("latest_run_id")
    )
    ranked = runs.join(latest_run, SERIES_KEYS, "inner").where(
        F.col("source_ingestion_run_id") != F.col("latest_run_id")
    ).groupBy(*SERIES_KEYS, "latest_run_id").agg(
        F.max(run_order)["source_ingestion_run_id"].alias("previous_run_id")
    )
    tagged = sv.join(ranked, SERIES_KEYS, "inner")
    latest = tagged.where(F.col("source_ingestion_run_id") == F.col("latest_run_id")).select(
        *SERIES_KEYS, TS, *[F.col(c).alias(f"l_{c}") for c in ["x_km", "y_km", "z_km"]]
    )
    previous = tagged.where(F.col("source_ingestion_run_id") == F.col("previous_run_id")).select(
        *SERIES_KEYS, TS, *[F.col(c).alias(f"p_{c}") for c in ["x_km", "y_km", "z_km"]]
    )
    # Distinct positions per (body, time, run) first, so repeated rows do not multiply pairs.
    latest = latest.distinct()
    previous = previous.distinct()
    change = euclidean_norm(F.col("l_x_km") - F.col("p_x_km"), F.col("l_y_km") - F.col("p_y_km"),
                            F.col("l_z_km") - F.col("p_z_km"))
    per_time = latest.join(previous, [*SERIES_KEYS, TS], "inner").groupBy(*SERIES_KEYS, TS).agg(
        F.max(change).alias("change")
    )
    stats = per_time.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("shared_points"),
        F.count_if(F.col("change") > 0).alias("changed_points"),
        F.max("change").alias("max_position_change_km"),
    )
    return ranked.join(stats, SERIES_KEYS, "left").select(
        *SERIES_KEYS, "latest_run_id", "previous_run_id",
        F.coalesce("shared_points", F.lit(0)).cast("long").alias("shared_points"),
        F.coalesce("changed_points", F.lit(0)).cast("long").alias("changed_points"),
        F.coalesce("max_position_change_km", F.lit(0.0)).alias("max_position_change_km"),
    )


def closest_approach_per_mission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest and farthest distance of each tracked body from its centre, and when."""
    t = tables(spark, base_dir)
    sv = _distance(t("state_vectors")).withColumn(
        "speed", euclidean_norm(F.col("vx_km_s"), F.col("vy_km_s"), F.col("vz_km_s"))
    )
    # min over (distance, time, -speed): least distance, earliest time, then greatest speed.
    lo = F.min(F.struct("distance", F.col(TS), (-F.col("speed")).alias("neg_speed")))
    hi = F.max(F.struct("distance", (-F.unix_micros(TS)).alias("neg_t"), F.col(TS)))
    out = sv.groupBy(*SERIES_KEYS).agg(
        lo.alias("lo"), hi.alias("hi"), F.count(F.lit(1)).alias("observations")
    )
    return out.select(
        *SERIES_KEYS,
        F.col("lo.distance").alias("min_distance_km"),
        F.col(f"lo.{TS}").alias("min_distance_at"),
        (-F.col("lo.neg_speed")).alias("speed_at_min_km_s"),
        F.col("hi.distance").alias("max_distance_km"),
        F.col(f"hi.{TS}").alias("max_distance_at"),
        "observations",
    )


def mission_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected, observed, missing and off-grid points of each mission's time grid."""
    t = tables(spark, base_dir)
    missions = t("missions")
    grid = series.mission_grid(missions).where(F.col("grid_time").isNotNull())
    observed = t("state_vectors").select("mission_name", F.col(TS).alias("grid_time"))
    # Expected and observed instants meet in one grouping: a join would take the unfolded
    # grid for as small as the missions table and send it to every task.
    instants = grid.select("*", F.lit(1).alias("_expected"), F.lit(False).alias("_seen")).unionByName(
        observed.select("*", F.lit(0).alias("_expected"), F.lit(True).alias("_seen"))
    ).groupBy("mission_name", "grid_time").agg(F.sum("_expected").alias("_expected"), F.bool_or("_seen").alias("_seen"))
    on_grid = F.col("_expected") > 0
    per_mission = instants.groupBy("mission_name").agg(
        F.sum("_expected").alias("expected_points"),
        F.sum(F.when(F.col("_seen"), F.col("_expected"))).alias("observed_points"),
        F.count_if(~on_grid).alias("off_grid_points"),
        F.min(F.when(on_grid & ~F.col("_seen"), F.col("grid_time"))).alias("first_missing"),
    )
    out = missions.select("mission_name").join(per_mission, "mission_name", "left")
    return out.select(
        "mission_name",
        F.coalesce("expected_points", F.lit(0)).cast("long").alias("expected_points"),
        F.coalesce("observed_points", F.lit(0)).cast("long").alias("observed_points"),
        (F.coalesce("expected_points", F.lit(0)) - F.coalesce("observed_points", F.lit(0)))
        .cast("long").alias("missing_points"),
        F.coalesce("off_grid_points", F.lit(0)).cast("long").alias("off_grid_points"),
        "first_missing",
    )


def resample_vectors_to_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each body's vectors on its mission grid, linearly interpolated between neighbours."""
    t = tables(spark, base_dir)
    missions = t("missions")
    latest = series.latest_vectors_per_instant(t("state_vectors")).join(
        missions.select("mission_name"), "mission_name", "left_semi"
    )
    span = latest.groupBy(*SERIES_KEYS).agg(F.min(TS).alias("lo"), F.max(TS).alias("hi"))
    grid = series.mission_grid(missions).where(F.col("grid_time").isNotNull())
    # The unfolded grid looks as small as the missions table; the spans are the smaller side.
    wanted = grid.join(span.hint("shuffle_hash"), "mission_name", "inner").where(
        (F.col("grid_time") >= F.col("lo")) & (F.col("grid_time") <= F.col("hi"))
    ).select(*SERIES_KEYS, F.col("grid_time").alias(TS))
    obs = latest.select(*SERIES_KEYS, TS, F.struct(TS, *COMPONENTS).alias("_v"),
                        F.lit(0).alias("_kind"))
    probes = wanted.select(*SERIES_KEYS, TS, F.lit(None).cast(obs.schema["_v"].dataType).alias("_v"),
                           F.lit(1).alias("_kind"))
    near = sequences.nearest_values(
        obs.unionByName(probes), SERIES_KEYS, TS, [F.col(TS), F.col("_kind")], F.col("_v"),
        include_current=True,
    ).where(F.col("_kind") == 1)
    # _prev is the latest observation at or before g; _next the earliest strictly after.
    exact = F.col(f"_prev.{TS}") == F.col(TS)
    t0 = F.unix_micros(F.col(f"_prev.{TS}"))
    t1 = F.unix_micros(F.col(f"_next.{TS}"))
    frac = (F.unix_micros(TS) - t0) / (t1 - t0)
    comps = [
        F.when(exact, F.col(f"_prev.{c}"))
        .otherwise(F.col(f"_prev.{c}") + (F.col(f"_next.{c}") - F.col(f"_prev.{c}")) * frac)
        .alias(c)
        for c in COMPONENTS
    ]
    return near.select(*SERIES_KEYS, TS, *comps, (~exact).alias("interpolated"))


def distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of centre distance per tracked body.

    Order statistics are found by rank over range-partitioned data
    (``series.exact_group_quantiles``), so no group is buffered in one task.
    ``approx_distance_quantiles`` is the cheaper sketch for very long series.
    """
    t = tables(spark, base_dir)
    latest = _distance(series.latest_vectors_per_instant(t("state_vectors")))
    q = series.exact_group_quantiles(latest, SERIES_KEYS, "distance", [0.5, 0.9, 0.99])
    return q.select(
        *SERIES_KEYS, "points",
        F.col("q0").alias("p50_distance_km"), F.col("q1").alias("p90_distance_km"),
        F.col("q2").alias("p99_distance_km"),
    )


# Accuracy of the quantile sketch: rank error at most n / accuracy.
DISTANCE_SKETCH_ACCURACY = 10_000


def approx_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile distance per body from a mergeable sketch."""
    t = tables(spark, base_dir)
    latest = _distance(series.latest_vectors_per_instant(t("state_vectors")))
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], DISTANCE_SKETCH_ACCURACY)
    return latest.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("points"), q.alias("q")
    ).select(
        *SERIES_KEYS, "points",
        F.col("q")[0].alias("p50_distance_km"), F.col("q")[1].alias("p90_distance_km"),
        F.col("q")[2].alias("p99_distance_km"),
    )


def activity_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of consecutive observations at one activity level per tracked body."""
    t = tables(spark, base_dir)
    tl = timeline.mission_timeline(t("enriched_hours"))
    level = F.col("space_weather_activity_level")
    per_instant = tl.groupBy(*SERIES_KEYS, TS).agg(
        F.max(F.struct(level_rank(level).alias("r"), level.alias("level"))).alias("m")
    ).select(*SERIES_KEYS, TS, F.col("m.level").alias("level"))
    with_pred = sequences.nearest_values(
        per_instant, SERIES_KEYS, TS, [F.col(TS)], F.struct(TS, "level"),
        include_current=False, prev_name="_pred", next_name="_succ",
    )
    starts = with_pred.withColumn(
        "_start", F.when(F.col("_pred").isNull() | (F.col("_pred.level") != F.col("level")),
                         F.col(TS))
    )
    # Each row belongs to the latest episode start at or before it.
    tagged = sequences.nearest_values(
        starts, SERIES_KEYS, TS, [F.col(TS)], F.col("_start"), include_current=True,
        prev_name="_episode", next_name="_unused",
    )
    return tagged.groupBy(*SERIES_KEYS, "_episode").agg(
        F.first("level").alias("space_weather_activity_level"),
        F.min(TS).alias("episode_start"),
        F.max(TS).alias("episode_end"),
        F.count(F.lit(1)).alias("observations"),
    ).select(*SERIES_KEYS, "space_weather_activity_level", "episode_start", "episode_end",
             "observations")


def nearby_event_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observation/event pair of one mission within six hours."""
    t = tables(spark, base_dir)
    pairs = band_join.nearby_pairs(t("state_vectors"), t("space_weather_events"))
    return pairs.select(
        "mission_name", "target_body", "center", TS, "source_ingestion_run_id", "event_type",
        "event_id", "event_time", "class_type", "offset_seconds",
    )


def nearest_event_per_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closest timed event of the same mission for each observed time of each body."""
    t = tables(spark, base_dir)
    sv = t("state_vectors")
    near = series.nearest_event(sv, t("space_weather_events"), ["mission_name"])
    bodies = sv.select(*SERIES_KEYS, TS).distinct()
    return bodies.join(near, ["mission_name", TS], "left").select(
        *SERIES_KEYS, TS, "event_type", "event_id", "event_time", "class_type", "gap_seconds"
    )


JOIN_WINDOWS = [1, 3, 6, 12, 24]


def join_window_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-mission enrichment totals for windows of 1, 3, 6, 12 and 24 hours.

    Observations are dealt out once, by mission and stretch of time, and are grouped and
    meet their events there, so the pairs are counted where they arise.
    """
    t = tables(spark, base_dir)
    near = band_join.events_around_times(t("state_vectors"), t("space_weather_events"), JOIN_WINDOWS)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    def observed_within(hours: int, distance: str) -> Column:
        return total(F.when(F.col(distance) <= hours * 3_600_000_000, F.col("observations")))

    totals = near.agg(F.array(*[
        F.struct(
            F.lit(w).cast("int").alias("window_hours"),
            total(F.col("observations")).alias("observations"),
            observed_within(w, "nearest_event").alias("observations_with_events"),
            total(F.col("copies") * F.col(f"events_{w}")).alias("total_event_count"),
            observed_within(w, "nearest_x_flare").alias("high_flag_rows"),
        )
        for w in JOIN_WINDOWS
    ]).alias("windows"))
    return totals.select(F.inline("windows"))
