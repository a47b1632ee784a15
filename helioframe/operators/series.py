"""State-vector series operators: latest copy per instant, grids and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.functions.columns import euclidean_norm, nulls_last
from helioframe.functions.timeparse import utc_midnight
from helioframe.operators import sequences
from helioframe.session import new_run_dir

SERIES_KEYS = ["mission_name", "target_body", "center"]
COMPONENTS = ["x_km", "y_km", "z_km", "vx_km_s", "vy_km_s", "vz_km_s"]


def latest_vectors_per_instant(vectors: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """One vector per mission, body and centre (``keys``) and time: the copy of the latest response.

    Greatest ingest time, run id, hash and processing time win, then the least
    components.  The copies are dealt out before they are compared, so a task sorts
    one shuffle partition and not a whole input split.
    """
    instant = [*keys, "observation_timestamp_utc"]
    order = F.struct(
        F.col("bronze_ingested_at"),
        F.col("source_ingestion_run_id"),
        F.col("source_response_hash"),
        F.col("processed_at"),
        *[(-F.col(c)).alias(f"neg_{c}") for c in COMPONENTS],
    )
    row = F.struct(*[F.col(c) for c in vectors.columns])
    best = vectors.repartition(*instant).groupBy(*instant).agg(
        F.max(F.struct(order.alias("o"), row.alias("row"))).alias("best")
    )
    return best.select("best.row.*").select(*vectors.columns)


def mission_grid(missions: DataFrame) -> DataFrame:
    """Expected instants of each mission: start 00:00 UTC to end 00:00 UTC every step.

    Missions are few bytes but many instants, so they are dealt out before they unfold.
    """
    tasks = int(missions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start = utc_midnight(F.col("mission_start_date"))
    end = utc_midnight(F.col("mission_end_date"))
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.col("step_minutes"), F.lit(0))
    return missions.where(F.col("step_minutes") > 0).repartition(tasks, "mission_name").select(
        "mission_name",
        F.when(end >= start, F.sequence(start, end, step)).alias("grid"),
    ).select("mission_name", F.explode_outer("grid").alias("grid_time"))


def nearest_event(
    observations: DataFrame,
    events: DataFrame,
    keys: list[str],
    bucket_micros: int = sequences.DAY_MICROS,
) -> DataFrame:
    """For each distinct (keys, time) observation, the nearest timed event of the same keys.

    Events are first reduced to one representative per (keys, event_time) by
    the tie rule (type, id, class ascending, NULL last).  The representatives
    and the observation times are then merged in time order, and the nearest
    one before and after each observation is found with bucketed windows
    (see ``sequences.nearest_values``).  Ties in distance go to the earlier
    event.
    """
    ev = events.where(F.col("event_time").isNotNull())
    tie = F.struct(nulls_last(F.col("event_type")), nulls_last(F.col("event_id")),
                   nulls_last(F.col("class_type")))
    reps = ev.groupBy(*keys, "event_time").agg(
        F.min(F.struct(tie.alias("tie"), F.struct("event_type", "event_id", "event_time",
                                                  "class_type").alias("e"))).alias("m")
    ).select(*keys, F.col("event_time").alias("_t"), F.lit(0).alias("_kind"),
             F.col("m.e").alias("_event"))
    obs = observations.select(*keys, F.col("observation_timestamp_utc").alias("_t")).distinct()
    obs = obs.select(*keys, "_t", F.lit(1).alias("_kind"),
                     F.lit(None).cast(reps.schema["_event"].dataType).alias("_event"))
    merged = reps.unionByName(obs)
    near = sequences.nearest_values(
        merged, keys, "_t", [F.col("_t"), F.col("_kind")], F.col("_event"),
        include_current=True, bucket_micros=bucket_micros,
    ).where(F.col("_kind") == 1)
    t = F.unix_micros(F.col("_t"))
    gap_prev = t - F.unix_micros(F.col("_prev.event_time"))
    gap_next = F.unix_micros(F.col("_next.event_time")) - t
    pick = (
        F.when(F.col("_prev").isNull(), F.col("_next"))
        .when(F.col("_next").isNull(), F.col("_prev"))
        .when(gap_prev <= gap_next, F.col("_prev"))
        .otherwise(F.col("_next"))
    )
    return near.select(*keys, F.col("_t").alias("observation_timestamp_utc"), pick.alias("pick")).select(
        *keys, "observation_timestamp_utc",
        F.col("pick.event_type").alias("event_type"),
        F.col("pick.event_id").alias("event_id"),
        F.col("pick.event_time").alias("event_time"),
        F.col("pick.class_type").alias("class_type"),
        (F.abs(F.unix_micros(F.col("pick.event_time")) - F.unix_micros("observation_timestamp_utc"))
         / 1_000_000).cast("long").alias("gap_seconds"),
    )


def exact_group_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probabilities: list[float],
    partitions: int | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group, skew-safe.

    For n sorted values d[0..n-1] and p, h = p(n-1) and the quantile is
    d[floor h] + (h - floor h)(d[floor h + 1] - d[floor h]).  Instead of
    buffering a group in one task, rows are range-partitioned by (keys,
    value), so a large group is spread over consecutive partitions; each row
    gets its rank from a local rank plus the counts of the group in earlier
    partitions (a table of partitions x groups), and only the rows at the
    needed ranks are kept.  Output: keys, ``points`` and ``q0``, ``q1``, ...
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    ranged = data.repartitionByRange(n_parts, *keys, "_v").withColumn("_pid", F.spark_partition_id())
    # Written once: ranks and counts must see the same partition borders.
    path = new_run_dir(spark, "ranked-values")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy("_v"))
    )
    counts = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *keys, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("points"),
    )
    ranked = local.join(offsets, ["_pid", *keys]).withColumn(
        "_rank", F.col("_offset") + F.col("_local") - 1
    )
    wanted = []
    for i, p in enumerate(probabilities):
        h = (F.col("points") - 1) * F.lit(p)
        lo = F.floor(h).cast("long")
        wanted.append(F.struct(F.lit(i).alias("q"), lo.alias("r"), (h - lo).alias("frac"),
                               F.lit(0).alias("side")))
        wanted.append(F.struct(F.lit(i).alias("q"), F.least(lo + 1, F.col("points") - 1).alias("r"),
                               (h - lo).alias("frac"), F.lit(1).alias("side")))
    needs = offsets.select(*keys, "points").distinct().select(
        *keys, "points", F.explode(F.array(*wanted)).alias("w")
    ).select(*keys, "points", "w.*")
    picked = ranked.join(needs.withColumnRenamed("r", "_rank"), [*keys, "points", "_rank"])
    per_q = picked.groupBy(*keys, "points", "q").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("hi"),
        F.first("frac").alias("frac"),
    ).select(*keys, "points", "q",
             (F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))).alias("value"))
    return per_q.groupBy(*keys, "points").pivot("q", list(range(len(probabilities)))).agg(
        F.first("value")
    ).select(*keys, F.col("points").cast("long"),
             *[F.col(str(i)).alias(f"q{i}") for i in range(len(probabilities))])


def moon_relative_motion(vectors: DataFrame, moon: str = "moon") -> DataFrame:
    """Distance from the Moon and speed relative to it for every latest vector of another body.

    The Moon's own vector is the latest one about the same centre at the same time,
    whatever its mission; about the Moon itself it is zero.  Without one, both values
    are NULL.
    """
    craft = latest_vectors_per_instant(vectors.where(F.col("target_body") != moon))
    instant = ["center", "observation_timestamp_utc"]
    of_moon = latest_vectors_per_instant(vectors.where(F.col("target_body") == moon), ["center"]).select(
        *instant, *[F.col(c).alias(f"moon_{c}") for c in COMPONENTS]
    )
    offset = [F.col(c) - F.when(F.col("center") == moon, F.lit(0.0)).otherwise(F.col(f"moon_{c}")) for c in COMPONENTS]
    return craft.join(of_moon, instant, "left").select(
        *SERIES_KEYS, "observation_timestamp_utc",
        euclidean_norm(*offset[:3]).alias("moon_distance_km"),
        euclidean_norm(*offset[3:]).alias("relative_speed_km_s"),
    )
