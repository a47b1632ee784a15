"""Reports over the typed event table: catalog, revisions, flares, links, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.columns import (
    NATURAL_KEY_NAMES,
    flare_letter,
    flare_strength,
    natural_key_columns,
)
from helioframe.functions.timeparse import hours_between, utc_date, utc_hour, utc_hour_start
from helioframe.operators import catalog, sequences
from helioframe.operators.graph import connected_components
from helioframe.plans.common import tables




def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables(spark, base_dir)("space_weather_events")


def global_event_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct event over all missions, latest copy, with copy counts."""
    return catalog.global_event_catalog(_events(spark, base_dir))


def event_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each identified event was revised: versions, submission span, class changes."""
    ev = _events(spark, base_dir).where(
        F.col("event_id").isNotNull() & (F.col("event_id") != "")
    )
    out = ev.groupBy("event_type", "event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("version_id").alias("distinct_versions"),
        F.min("version_id").alias("min_version_id"),
        F.max("version_id").alias("max_version_id"),
        F.min("submission_time").alias("first_submission_time"),
        F.max("submission_time").alias("last_submission_time"),
        F.count_distinct("class_type").alias("distinct_classes"),
    )
    return out.withColumn("class_changed", F.col("distinct_classes") > 1)


def strongest_flares_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten strongest distinct flares by class."""
    cat = catalog.global_event_catalog(_events(spark, base_dir))
    flares = cat.where((F.col("event_type") == "FLR") & flare_strength(F.col("class_type")).isNotNull())
    strength = flare_strength(F.col("class_type"))
    return flares.orderBy(
        strength["letter_rank"].desc(), strength["magnitude"].desc(),
        F.col("event_time").asc_nulls_last(), F.col("event_id").asc_nulls_last(),
    ).limit(10).select(
        "event_id", "class_type", "event_time", "active_region_number", "source_location",
        "mission_count",
    )


def active_region_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active region: distinct flares and mass ejections, time span, strongest class."""
    cat = catalog.global_event_catalog(_events(spark, base_dir)).where(
        F.col("active_region_number").isNotNull()
    )
    flr_class = F.when(F.col("event_type") == "FLR", F.col("class_type"))
    return cat.groupBy("active_region_number").agg(
        F.count_if(F.col("event_type") == "FLR").alias("flares"),
        F.count_if(F.col("event_type") == "CME").alias("cmes"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        catalog.strongest_class(flr_class).alias("strongest_flare_class"),
    )


def instrument_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct catalog events per type and instrument named in the instrument list."""
    cat = catalog.catalog_with_chosen_copy(_events(spark, base_dir), ("instruments_json",))
    names = F.filter(
        F.transform(
            catalog.json_array_elements(F.col("chosen.instruments_json")),
            lambda e: catalog.text_member(e, "displayName"),
        ),
        lambda n: n.isNotNull(),
    )
    per_event = cat.select("event_type", F.explode(F.array_distinct(names)).alias("instrument"))
    return per_event.groupBy("event_type", "instrument").agg(F.count(F.lit(1)).alias("events"))


def linked_event_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct links from identified events to the activity ids they list."""
    ev = _events(spark, base_dir).where(
        F.col("event_id").isNotNull() & (F.col("event_id") != "")
    )
    ids = F.filter(
        F.transform(
            catalog.json_array_elements(F.col("linked_events_json")),
            lambda e: catalog.text_member(e, "activityID"),
        ),
        lambda n: n.isNotNull(),
    )
    return ev.select(
        "event_type", "event_id", F.explode(ids).alias("linked_activity_id")
    ).distinct()


def _catalog_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = catalog.catalog_with_chosen_copy(_events(spark, base_dir))
    chosen = cat.select("event_type", "chosen.event_time", "chosen.submission_time")
    return chosen.where(
        F.col("event_time").isNotNull() & F.col("submission_time").isNotNull()
    ).select("event_type", hours_between(F.col("submission_time"), F.col("event_time")).alias("delay_hours"))


def event_submission_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type: count, mean, least and greatest report delay in hours."""
    return _catalog_delays(spark, base_dir).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("delay_hours").alias("mean_delay_hours"),
        F.min("delay_hours").alias("min_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


# Accuracy of the quantile sketches: rank error at most n / accuracy.
SKETCH_ACCURACY = 10_000


def approx_submission_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile report delay per type (bounded rank error)."""
    q = F.percentile_approx("delay_hours", [0.5, 0.95], SKETCH_ACCURACY)
    return _catalog_delays(spark, base_dir).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), q.alias("q")
    ).select(
        "event_type", "events", F.col("q")[0].alias("p50_delay_hours"),
        F.col("q")[1].alias("p95_delay_hours"),
    )


def daily_flare_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct flares per UTC day by class letter."""
    cat = catalog.global_event_catalog(_events(spark, base_dir)).where(
        (F.col("event_type") == "FLR") & F.col("event_time").isNotNull()
    )
    letter = flare_letter(F.col("class_type"))
    out = cat.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count_if(letter == "B").alias("b_flares"),
        F.count_if(letter == "C").alias("c_flares"),
        F.count_if(letter == "M").alias("m_flares"),
        F.count_if(letter == "X").alias("x_flares"),
        F.count_if(letter.isNull() | (letter == "A")).alias("other_flares"),
        F.count(F.lit(1)).alias("all_flares"),
    )
    return out


def _timed_distinct_events(ev: DataFrame) -> DataFrame:
    """Distinct (event_type, natural key, event_time) of timed rows."""
    return ev.where(F.col("event_time").isNotNull()).select(
        "event_type", *natural_key_columns(), "event_time", "class_type"
    ).groupBy("event_type", *NATURAL_KEY_NAMES, "event_time").agg(
        F.max(F.coalesce(F.col("class_type").startswith("M") | F.col("class_type").startswith("X"),
                         F.lit(False))).alias("m_or_x")
    )


def hourly_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events per UTC hour and type; copies under many missions count once."""
    ev = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    keyed = ev.select(
        utc_hour_start(F.col("event_time")).alias("hour_start"), "event_type", *natural_key_columns()
    ).distinct()
    return keyed.groupBy("hour_start", "event_type").agg(F.count(F.lit(1)).alias("events"))


def rolling_24h_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events, flares and M/X flares in the trailing 24 hours of every hour.

    Each distinct event adds to the 24 hour starts from its own hour onward,
    so the trailing sums are a 24-way explode and an aggregate instead of a
    window over the whole timeline.
    """
    ev = _events(spark, base_dir)
    timed = _timed_distinct_events(ev)
    per_hour = timed.groupBy(utc_hour_start(F.col("event_time")).alias("h")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == "FLR").alias("f"),
        F.count_if((F.col("event_type") == "FLR") & F.col("m_or_x")).alias("mx"),
    )
    spread = per_hour.select(
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("k"), "h", "n", "f", "mx"
    ).select(
        F.timestamp_micros(F.unix_micros("h") + F.col("k") * F.lit(3_600_000_000)).alias("hour_start"),
        "n", "f", "mx",
    )
    sums = spread.groupBy("hour_start").agg(
        F.sum("n").alias("events_24h"), F.sum("f").alias("flares_24h"),
        F.sum("mx").alias("m_or_x_flares_24h"),
    )
    grid = per_hour.agg(F.min("h").alias("lo"), F.max("h").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.make_dt_interval(F.lit(0), F.lit(1)))).alias("hour_start")
    )
    return grid.join(sums, "hour_start", "left").select(
        "hour_start",
        F.coalesce("events_24h", F.lit(0)).cast("long").alias("events_24h"),
        F.coalesce("flares_24h", F.lit(0)).cast("long").alias("flares_24h"),
        F.coalesce("m_or_x_flares_24h", F.lit(0)).cast("long").alias("m_or_x_flares_24h"),
    )


def event_type_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct timed events by type and UTC hour of day, with the share of the type."""
    timed = _timed_distinct_events(_events(spark, base_dir))
    counts = timed.groupBy("event_type", utc_hour(F.col("event_time")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("events")
    )
    # At most 5 types x 24 hours: the per-type window holds 24 rows.
    w = Window.partitionBy("event_type")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(w))


def event_quiet_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty longest gaps between consecutive distinct event times."""
    times = _events(spark, base_dir).where(F.col("event_time").isNotNull()).select(
        "event_time"
    ).distinct()
    nxt = sequences.successors(times, [], "event_time", ["event_time"])
    gaps = nxt.where(F.col("_succ").isNotNull()).select(
        F.col("event_time").alias("gap_start"),
        F.col("_succ.event_time").alias("gap_end"),
    ).withColumn("gap_hours", hours_between(F.col("gap_end"), F.col("gap_start")))
    return gaps.orderBy(F.col("gap_hours").desc(), "gap_start").limit(20)


def approx_distinct_events_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct events per UTC day from a HyperLogLog++ sketch (1% target error)."""
    ev = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    keyed = ev.select(utc_date(F.col("event_time")).alias("day"), "event_type",
                      *natural_key_columns())
    # The sketch needs one non-NULL value per distinct event: the key as JSON text.
    key_text = F.to_json(F.struct("event_type", *NATURAL_KEY_NAMES))
    return keyed.groupBy("day").agg(
        F.approx_count_distinct(key_text, 0.01).cast("double").alias("approx_events")
    )


def event_field_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type: rows and how many carry each field."""
    ev = _events(spark, base_dir)

    def present(c: str):
        return F.count(F.col(c))

    return ev.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_id").isNotNull() & (F.col("event_id") != "")).alias("with_event_id"),
        F.count_if(F.col("event_id") == "").alias("empty_event_id"),
        present("event_time").alias("with_event_time"),
        present("class_type").alias("with_class_type"),
        present("location").alias("with_location"),
        present("source_location").alias("with_source_location"),
        present("active_region_number").alias("with_active_region"),
        present("submission_time").alias("with_submission_time"),
    )


def mission_event_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mission: distinct stored events by type, timed events and strongest flare class."""
    t = tables(spark, base_dir)
    ev = t("space_weather_events").select("*", *natural_key_columns())
    per_event = ev.groupBy("mission_name", "event_type", *NATURAL_KEY_NAMES).agg(
        F.max(F.col("event_time").isNotNull()).alias("timed"),
        catalog.strongest_class(F.when(F.col("event_type") == "FLR", F.col("class_type"))).alias("cls"),
    )
    per_mission = per_event.groupBy("mission_name").agg(
        *[F.count_if(F.col("event_type") == ty).alias(f"{ty.lower()}_events")
          for ty in ["CME", "FLR", "GST", "IPS", "SEP"]],
        F.count_if("timed").alias("timed_events"),
        catalog.strongest_class(F.col("cls")).alias("strongest_flare_class"),
    )
    missions = t("missions").select("mission_name")
    out = missions.join(per_mission, "mission_name", "left")
    counts = ["cme_events", "flr_events", "gst_events", "ips_events", "sep_events", "timed_events"]
    return out.select(
        "mission_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "strongest_flare_class",
    )



def linked_event_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chains of related activity: connected components of the linked-event graph."""
    edges = linked_event_edges(spark, base_dir)
    return connected_components(edges, "event_id", "linked_activity_id")


def mission_quiet_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mission: timed events stored for it and its longest gap between consecutive ones.

    A long gap inside a mission's window separates a quiet period from a
    missing event fetch, and so does a mission without any timed event.  Consecutive distinct event times are found per
    mission with the bucketed successor lookup, so a mission holding most of
    the events is still spread over many tasks.
    """
    ev = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    times = ev.select("mission_name", "event_time").distinct()
    nxt = sequences.successors(times, ["mission_name"], "event_time", ["event_time"])
    gaps = nxt.where(F.col("_succ").isNotNull()).select(
        "mission_name",
        F.col("event_time").alias("gap_start"),
        F.col("_succ.event_time").alias("gap_end"),
    ).withColumn("gap_hours", hours_between(F.col("gap_end"), F.col("gap_start")))
    longest = gaps.groupBy("mission_name").agg(
        F.max(F.struct("gap_hours", (-F.unix_micros("gap_start")).alias("neg_start"),
                       "gap_start", "gap_end")).alias("g")
    )
    distinct_events = ev.select("mission_name", "event_type", *natural_key_columns()).distinct()
    counts = distinct_events.groupBy("mission_name").agg(F.count(F.lit(1)).alias("timed_events"))
    missions = tables(spark, base_dir)("missions").select("mission_name")
    return missions.join(counts, "mission_name", "left").join(longest, "mission_name", "left").select(
        "mission_name",
        F.coalesce("timed_events", F.lit(0)).alias("timed_events"),
        F.col("g.gap_start").alias("longest_gap_start"),
        F.col("g.gap_end").alias("longest_gap_end"),
        F.col("g.gap_hours").alias("longest_gap_hours"),
    )


def _covered_micros(start: Column, end: Column, wanted: Column) -> Column:
    """What each ``wanted`` span adds to those before it in its mission and day, taken by start time."""
    before = Window.partitionBy("mission_name", "flare_date").orderBy("_from", "_to").rowsBetween(
        Window.unboundedPreceding, Window.currentRow - 1
    )
    reached = F.max(F.when(wanted, end)).over(before)
    return F.when(wanted, F.greatest(end - F.greatest(start, F.coalesce(reached, start)), F.lit(0))).otherwise(0)


def flare_minutes_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mission and UTC day, minutes with a solar flare in progress, and with a strong one (class M or X).

    Only the copies of a flare that landed last count.  Time that several flares cover
    counts once, and a flare across midnight counts on both days.
    """
    flares = _events(spark, base_dir).where(F.col("event_type") == "FLR")
    strong = F.coalesce(F.col("class_type").startswith("M") | F.col("class_type").startswith("X"), F.lit(False))
    span = F.struct("event_start_time", "event_end_time", strong.alias("strong"))
    key = ["mission_name", *NATURAL_KEY_NAMES]
    latest = (
        flares.select("*", *natural_key_columns())
        .groupBy(*key, "bronze_ingested_at").agg(F.collect_set(span).alias("spans"))
        .groupBy(*key).agg(F.max_by("spans", "bronze_ingested_at").alias("spans"))
        .select("mission_name", F.inline("spans"))
        .where(F.col("event_end_time") > F.col("event_start_time"))
        .distinct()
    )
    last_day = F.to_date(F.col("event_end_time") - F.expr("interval 1 microsecond"))
    day = F.unix_micros(F.col("flare_date").cast("timestamp"))
    daily = latest.withColumn("flare_date", F.explode(F.sequence(F.to_date("event_start_time"), last_day))).select(
        "mission_name", "flare_date", "strong",
        F.greatest(F.unix_micros("event_start_time"), day).alias("_from"),
        F.least(F.unix_micros("event_end_time"), day + 86_400_000_000).alias("_to"),
    )
    start, end = F.col("_from"), F.col("_to")
    added = daily.withColumn("_any", _covered_micros(start, end, F.lit(True))).withColumn(
        "_strong", _covered_micros(start, end, F.col("strong"))
    )
    return added.groupBy("mission_name", "flare_date").agg(
        (F.sum("_any") / 60_000_000).alias("flare_minutes"), (F.sum("_strong") / 60_000_000).alias("strong_flare_minutes")
    )
