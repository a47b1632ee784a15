"""Writing stages of the layered store and the full, restartable refresh.

A store is a folder of Parquet tables:

* ``raw_vector_responses``, ``raw_event_responses``: append-only landed responses
* ``landed_hashes``: keys of the landed responses, in folders by hash prefix
* ``state_vectors``: typed vectors, replaced per ingestion run
* ``space_weather_events``, ``enriched_hours``, ``mission_timeline``: replaced per
  mission; all four lie in a fixed number of folders (``tables.replace_keys``)
* ``serving_timeline``, ``serving_events``, ``daily_activity_summary``: replaced
  whole, each write a new committed version (``tables.replace_whole``) or, in a store
  with a ``namespace``, the new content of a catalog table
* ``ingestion_runs``: audit rows, one partition per landed batch
* ``vector_parse_rejects``: quarantined lines, replaced per run
* ``event_parse_rejects``: quarantined event parts, one partition per batch
* ``parsed_runs``: vector runs parsed so far, one partition per batch
* ``merged_responses``: keys of the event responses merged so far, one partition per batch

A refresh parses only what its batch landed and enriches only the observations
that the new vectors and events touch.
Every stage is idempotent: landing appends only responses not yet landed and
every other write is an overwrite of what the stage owns.  After a stage
commits it leaves a marker under ``_progress``; ``refresh_layers`` skips
stages that have one, so a run that stopped part-way resumes where it stopped
and ends equal to an uninterrupted run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioframe.functions.columns import content_hash, default_mission
from helioframe.operators import band_join, events, landing, timeline, vectors
from helioframe.plans.publish import publish_table
from helioframe.session import new_run_dir, shared_work_dir, use_utc
from helioframe.sources import fetch, landed_hashes
from helioframe.sources import tables as store
from helioframe.sources.contracts import (
    cast_to,
    ENRICHED_HOURS,
    INGESTION_RUNS,
    MISSION_TIMELINE,
    RAW_EVENT_RESPONSES,
    RAW_VECTOR_RESPONSES,
    SPACE_WEATHER_EVENTS,
    STATE_VECTORS,
    require_non_null,
)

STAGES = [
    "land_responses",
    "clean_vectors",
    "clean_events",
    "enrich_hourly",
    "build_timeline",
    "build_serving_tables",
]


class StopRequested(RuntimeError):
    """Raised when a refresh is asked to stop after a given stage."""


@dataclass
class StageReport:
    stage: str
    table_name: str
    rows_written: int
    batch_id: str


@dataclass
class Store:
    """A folder of layer tables; with ``strict``, a NULL in a required column fails the write.

    With a ``namespace``, the reporting tables are catalog tables in it: each replacement
    is one change in the catalog, so readers find the old rows or the new ones at any moment.
    """

    spark: SparkSession
    root: str
    strict: bool = False
    namespace: str = ""
    batch_id: str = ""
    reports: list[StageReport] = field(default_factory=list)

    def path(self, name: str) -> str:
        return store.table_path(self.root, name)

    def batch_path(self, kind: str, batch_id: str) -> str:
        """Folder of what the store keeps about one batch."""
        return f"{self.root.rstrip('/')}/{kind}/{batch_id}"

    def exists(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        schema = {
            "raw_vector_responses": RAW_VECTOR_RESPONSES,
            "raw_event_responses": RAW_EVENT_RESPONSES,
            "state_vectors": STATE_VECTORS,
            "space_weather_events": SPACE_WEATHER_EVENTS,
            "enriched_hours": ENRICHED_HOURS,
            "mission_timeline": MISSION_TIMELINE,
        }.get(name)
        if schema is not None:
            # An explicit schema reads files written before a column existed
            # with that column NULL (additive schema evolution).
            if not self.exists(name):
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        return store.read_table(self.spark, self.root, name).drop(store.BUCKET)

    def replace_keys(
        self, df: DataFrame, name: str, key: str, cleared: DataFrame | None = None, rows: list[Column] | None = None
    ) -> None:
        """Replace the rows of a layer table that share a ``key``, or all of ``rows``, with ``df``; remove those of ``cleared``."""
        store.replace_keys(df, self.path(name), key, cleared, rows=rows)

    def hashes_path(self, name: str) -> str:
        return f"{self.path('landed_hashes')}/{name}"

    def read_current(self, name: str) -> DataFrame:
        if self.namespace:
            return self.spark.table(f"{self.namespace}.{name}")
        return store.read_current(self.spark, self.path(name))

    def replace_current(self, df: DataFrame, name: str) -> None:
        """Make ``df`` the whole content of a reporting table."""
        if self.namespace:
            publish_table(df, self.namespace, name, f"{self.path(name)}/{uuid.uuid4().hex}")
        else:
            store.replace_whole(df, self.path(name))

    def report(self, stage: str, table_name: str, rows: int) -> None:
        self.reports.append(StageReport(stage, table_name, int(rows), self.batch_id))

    def required(self, schema: T.StructType, *optional: str) -> list[str]:
        """Columns of ``schema`` that a strict store fills in every row."""
        return [f.name for f in schema.fields if self.strict and f.name not in optional]

    # progress markers, one per batch and stage --------------------------
    def _marker(self, batch_id: str, stage: str) -> str:
        return f"{self.root.rstrip('/')}/_progress/{batch_id}/{stage}"

    def done(self, batch_id: str, stage: str) -> bool:
        return _exists(self.spark, f"{self._marker(batch_id, stage)}/_SUCCESS")

    def mark_done(self, batch_id: str, stage: str) -> None:
        store.mark(self.spark, self._marker(batch_id, stage))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


# --- stages ------------------------------------------------------------------


def _all_landings_indexed(st: Store, batch_id: str) -> bool:
    """Whether every other batch that began to land has its hashes in the index."""
    begun = store.folder_names(st.spark, st.batch_path("_batches", ""))
    return begun - {batch_id} <= store.folder_names(st.spark, st.batch_path("_progress", "indexed"))


def landed_matches(st: Store, name: str, envelopes: DataFrame, batch_id: str) -> DataFrame:
    """Keys of landed responses among which are all that equal one of ``envelopes``.

    They come from the index, which is built at the first landing.  While a landing
    that stopped half-way waits for its restart, the landed table itself is read.
    """
    path = st.hashes_path(name)
    if not landed_hashes.has_index(st.spark, path):
        landed_hashes.add_hashes(st.read(name), path)
    if not _all_landings_indexed(st, batch_id):
        return st.read(name)
    return landed_hashes.possible_matches(envelopes, path)


def land_responses(st: Store, fetches: DataFrame, missions: DataFrame, batch_id: str) -> None:
    """Land a fetched batch: append new vector and event responses, audit the run.

    The new responses are first written to a batch table, so the audit rows
    describe the batch as it was first landed.  A restarted stage compares that table
    with the landed ones and appends only what is still missing.
    """
    spark = st.spark
    batch = st.batch_path("_batches", batch_id)
    restarted = _exists(spark, f"{batch}/_SUCCESS")
    if not restarted:
        answered = fetches.where(F.col("response_status_code").isNotNull())
        # Written, so that every body is hashed once.
        env = store.written(landing.response_envelopes(answered, missions), new_run_dir(spark, "envelopes"))
        new_vec = landing.new_vector_responses(env, landed_matches(st, "raw_vector_responses", env, batch_id))
        new_ev = landing.new_event_responses(env, landed_matches(st, "raw_event_responses", env, batch_id))
        union = new_vec.withColumn("_target", F.lit("vector")).unionByName(
            new_ev.withColumn("_target", F.lit("event"))
        )
        staged = store.written(union, batch)
    else:
        staged = spark.read.parquet(batch)
    new = {
        "raw_vector_responses": landing.as_raw_vectors(staged.where(F.col("_target") == "vector")),
        "raw_event_responses": landing.as_raw_events(staged.where(F.col("_target") == "event")),
    }
    for name, schema in (("raw_vector_responses", RAW_VECTOR_RESPONSES), ("raw_event_responses", RAW_EVENT_RESPONSES)):
        rows = _not_landed(st, name, new[name]) if restarted else new[name]
        rows, obs = _counted(rows, name)
        store.append_by_name(rows, st.path(name), schema, st.required(schema, "response_body"))
        st.report("land_responses", name, obs.get.get("rows", 0))
    if not st.done("indexed", batch_id):
        for name, rows in new.items():
            landed_hashes.add_hashes(rows, st.hashes_path(name))
        st.mark_done("indexed", batch_id)
    summary = landing.run_summary(fetches, staged.select("fetch_id"))
    (
        cast_to(summary, INGESTION_RUNS)
        .write.mode("overwrite")
        .parquet(f"{st.path('ingestion_runs')}/batch_id={batch_id}")
    )


def _not_landed(st: Store, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` of a batch without those that a landed table holds."""
    landed, keys = st.read(name), ["response_hash"]
    if name == "raw_event_responses":
        landed, keys = landed.where(F.col("event_type") == F.col("source_endpoint")), ["event_type", "response_hash"]
    return rows.join(landed.select(keys).distinct(), keys, "left_anti").select(rows.columns)


def clean_vectors_stage(st: Store, batch_id: str) -> None:
    """Parse the runs that the batch touched or that were never parsed; replace their rows.

    Every body is parsed once.  Reports bodies read and skipped, lines skipped and
    rows written; the skipped lines go to the quarantine table.
    """
    raw = st.read("raw_vector_responses")
    own = f"{st.path('parsed_runs')}/batch_id={batch_id}"
    if not _exists(st.spark, f"{own}/_SUCCESS"):
        # Kept, as a restarted stage finds other runs without vectors, and for the enrichment.
        known = st.read("state_vectors").select(F.col("source_ingestion_run_id").alias("ingestion_run_id"))
        if st.exists("parsed_runs"):
            known = known.union(st.read("parsed_runs").select("ingestion_run_id"))
        touched = st.spark.read.parquet(st.batch_path("_batches", batch_id)).select("ingestion_run_id")
        runs = raw.select("ingestion_run_id").distinct().join(known.distinct(), "ingestion_run_id", "left_anti").union(touched)
        runs.distinct().write.mode("overwrite").parquet(own)
    runs = st.spark.read.parquet(own)
    landed = landing.spread_bodies(raw.join(runs, "ingestion_run_id", "left_semi"))
    typed = store.written(vectors.typed_bodies(landed), new_run_dir(st.spark, "typed-bodies"))
    parsed, obs = _counted(vectors.vectors_of(typed), "vectors")
    parsed = require_non_null(parsed, st.required(STATE_VECTORS))
    st.replace_keys(parsed, "state_vectors", "source_ingestion_run_id")
    st.report("clean_vectors", "state_vectors", obs.get.get("rows", 0))
    rejects, rejects_obs = _counted(vectors.rejects_of(typed), "rejected_lines")
    st.replace_keys(rejects, "vector_parse_rejects", "source_ingestion_run_id")
    st.report("clean_vectors", "vector_parse_rejects", rejects_obs.get.get("rows", 0))
    bodies = typed.agg(F.count(F.lit(1)).alias("read"), F.count_if(~F.col("valid")).alias("skipped")).first()
    st.report("clean_vectors", "bodies_read", bodies["read"])
    st.report("clean_vectors", "bodies_skipped", bodies["skipped"])


def append_new_vector_runs(st: Store) -> None:
    """Parse only landed runs the vector table lacks and add them (whole runs)."""
    known = st.read("state_vectors").select(
        F.col("source_ingestion_run_id").alias("ingestion_run_id")
    ).distinct()
    pending = st.read("raw_vector_responses").join(known, "ingestion_run_id", "left_anti")
    parsed, obs = _counted(vectors.parse_state_vectors(pending), "new_run_vectors")
    st.replace_keys(parsed, "state_vectors", "source_ingestion_run_id")
    st.report("append_new_vector_runs", "state_vectors", obs.get.get("rows", 0))


def redact_event_keys(st: Store) -> str:
    """Rewrite the landed event table without stored API keys, in one switch."""
    redacted = landing.redact_landed_keys(st.read("raw_event_responses"))
    return store.rewrite_table(redacted, st.path("raw_event_responses"))


def backfill_event_rows(st: Store) -> str:
    """Rewrite the landed event table with legacy NULL types and dates filled, in one switch."""
    legacy = st.read("raw_event_responses")
    if landed_hashes.has_index(st.spark, st.hashes_path("raw_event_responses")):
        # With a type, these rows count as landed.
        untyped = landing.backfill_legacy_rows(legacy.where(F.col("event_type").isNull()))
        landed_hashes.add_hashes(untyped, st.hashes_path("raw_event_responses"))
    return store.rewrite_table(landing.backfill_legacy_rows(legacy), st.path("raw_event_responses"))


def _response_key() -> list[Column]:
    """What tells landed event responses apart; never NULL."""
    return [
        F.col("ingestion_run_id"), F.col("response_hash"), F.col("ingested_at"),
        events.event_type_of(F.col("event_type"), F.col("source_endpoint")).alias("merged_type"),
        default_mission(F.col("mission_name")).alias("merged_mission"),
    ]


def unmerged_event_responses(st: Store, batch_id: str) -> DataFrame:
    """Landed event responses that no other batch has merged into the typed events."""
    raw = st.read("raw_event_responses")
    if not st.exists("merged_responses"):
        return raw
    merged = st.read("merged_responses").where(F.col("batch_id") != batch_id).drop("batch_id")
    return raw.select("*", *_response_key()[3:]).join(merged, merged.columns, "left_anti").select(raw.columns)


def merge_events_stage(st: Store, batch_id: str) -> DataFrame:
    """Parse the responses not merged before and merge their events, latest copy first.

    All stored rows of the events written are replaced, all others stay as they are,
    repeats included.  What the batch changes is written before the merge, so a
    restarted stage merges the same again.  Returns the rows written, with the event
    times (``stored_times``) of the copies they replaced.
    """
    changes = st.batch_path("_event_changes", batch_id)
    if not _exists(st.spark, f"{changes}/_SUCCESS"):
        pending = landing.spread_bodies(unmerged_event_responses(st, batch_id))
        flat, flat_obs = _counted(events.flatten_event_responses(pending), "flattened")
        events.newer_event_copies(events.latest_event_copies(flat), st.read("space_weather_events")).write.mode(
            "overwrite"
        ).parquet(changes)
        st.report("clean_events", "flattened_events", flat_obs.get.get("rows", 0))
        problems, problems_obs = _counted(events.event_parse_problems(pending), "event_problems")
        problems.write.mode("overwrite").parquet(f"{st.path('event_parse_rejects')}/batch_id={batch_id}")
        st.report("clean_events", "event_parse_rejects", problems_obs.get.get("rows", 0))
        merged = pending.select(*_response_key()).distinct()
        merged.write.mode("overwrite").parquet(f"{st.path('merged_responses')}/batch_id={batch_id}")
    written = st.spark.read.parquet(changes)
    st.replace_keys(written.drop("stored_times"), "space_weather_events", "mission_name", rows=events.event_key())
    st.report("clean_events", "space_weather_events", written.count())
    return written


def _emptied_missions(missions: DataFrame, source: DataFrame) -> DataFrame:
    """Missions of the run that the source no longer has rows for."""
    present = source.select("mission_name").distinct()
    return missions.select("mission_name").distinct().join(present, "mission_name", "left_anti")


def enrich_stage(st: Store, missions: DataFrame, by_mission: bool = False) -> None:
    """Enrich observations; replace every mission, clearing missions left without input."""
    enriched, obs = _counted(
        band_join.enrich_observations(
            st.read("state_vectors"), st.read("space_weather_events"), by_mission=by_mission
        ),
        "enriched",
    )
    emptied = _emptied_missions(missions, st.read("state_vectors"))
    st.replace_keys(enriched, "enriched_hours", "mission_name", cleared=emptied)
    st.report("enrich_hourly", "enriched_hours", obs.get.get("rows", 0))


def _replace_observations(st: Store, enriched: DataFrame) -> int:
    """Replace the stored rows of the observations in ``enriched``; returns its row count."""
    changed, obs = _counted(enriched, "changed_hours")
    st.replace_keys(changed, "enriched_hours", "mission_name", rows=[F.col(c) for c in band_join.OBSERVATION_KEYS])
    return obs.get.get("rows", 0)


def refresh_enriched_hours(st: Store) -> None:
    """Enrich only observations that are new or outdated and replace their stored rows."""
    enriched = enrich_changed_hours(st.read("state_vectors"), st.read("space_weather_events"), st.read("enriched_hours"))
    st.report("refresh_enriched_hours", "enriched_hours", _replace_observations(st, enriched))


def enrich_changed_hours(vectors_df: DataFrame, events_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Per-mission enrichment of the observations that ``stored`` lacks or holds outdated.

    They are found and written first, so no other observation meets the events.
    ``processed_at`` is never earlier than that of any row used: once the result has
    replaced the stored rows, another run finds nothing.
    """
    changed = band_join.changed_observations(vectors_df, events_df, stored)
    changed = store.written(changed, new_run_dir(vectors_df.sparkSession, "outdated-observations"))
    return band_join.enrich_groups(changed, events_df, by_mission=True)


def enrich_touched_stage(st: Store, missions: DataFrame, batch_id: str) -> None:
    """Enrich the observations that the batch's vectors and events touch; all of them at first."""
    if not st.done("first", "enrich_hourly"):
        enrich_stage(st, missions)
        st.mark_done("first", "enrich_hourly")
        return
    written = st.spark.read.parquet(st.batch_path("_event_changes", batch_id))
    times = written.select("event_time").union(written.select(F.explode("stored_times"))).distinct()
    runs = st.spark.read.parquet(f"{st.path('parsed_runs')}/batch_id={batch_id}").toDF("source_ingestion_run_id")
    touched = band_join.observations_touched(st.read("state_vectors"), runs, times)
    touched = store.written(touched, new_run_dir(st.spark, "touched-observations"))
    enriched = band_join.enrich_groups(touched, st.read("space_weather_events"))
    st.report("enrich_hourly", "enriched_hours", _replace_observations(st, enriched))


def timeline_stage(st: Store) -> None:
    """Build the mission timeline anew from all enriched hours."""
    hours = timeline.mission_timeline(st.read("enriched_hours"))
    store.replace_all_keys(hours, st.path("mission_timeline"), "mission_name", placed=True)
    st.report("build_timeline", "mission_timeline", st.read("mission_timeline").count())


def serving_stage(st: Store) -> None:
    """Replace the three reporting tables; the summary reads the serving timeline as written."""
    serving_tl, tl_obs = _counted(
        timeline.serving_timeline(st.read("mission_timeline")), "serving_timeline"
    )
    st.replace_current(serving_tl, "serving_timeline")
    serving_ev, ev_obs = _counted(
        timeline.serving_events(st.read("space_weather_events")), "serving_events"
    )
    st.replace_current(serving_ev, "serving_events")
    summary, sum_obs = _counted(
        timeline.daily_activity_summary(st.read_current("serving_timeline")), "summary"
    )
    st.replace_current(summary, "daily_activity_summary")
    st.report("build_serving_tables", "serving_timeline", tl_obs.get.get("rows", 0))
    st.report("build_serving_tables", "serving_events", ev_obs.get.get("rows", 0))
    st.report("build_serving_tables", "daily_activity_summary", sum_obs.get.get("rows", 0))


def _refuse_other_content(st: Store, fetches: DataFrame, batch_id: str) -> None:
    """Remember what a batch id stands for, and fail if it returns with other responses."""
    digest = fetches.agg(
        F.count(F.lit(1)).alias("responses"),
        F.coalesce(F.expr("bit_xor(xxhash64(fetch_id, request_url, response_body))"), F.lit(0)).alias("digest"),
    )
    path = st.batch_path("_batch_contents", batch_id)
    if not _exists(st.spark, f"{path}/_SUCCESS"):
        digest.write.mode("overwrite").parquet(path)
    elif st.spark.read.parquet(path).first() != digest.first():
        raise ValueError(f"batch {batch_id} was refreshed before with other responses")


def refresh_layers(
    st: Store,
    fetches: DataFrame,
    missions: DataFrame,
    batch_id: str,
    stop_after: str | None = None,
) -> list[StageReport]:
    """Run every stage in order for a batch, skipping stages already marked done for it.

    A later batch gets an id of its own; an id that comes back with other
    responses is refused.

    ``stop_after`` ends the run after that stage commits (a planned stop, as
    when a maintenance window closes); calling again resumes.
    """
    steps = {
        "land_responses": lambda: land_responses(st, fetches, missions, batch_id),
        "clean_vectors": lambda: clean_vectors_stage(st, batch_id),
        "clean_events": lambda: merge_events_stage(st, batch_id),
        "enrich_hourly": lambda: enrich_touched_stage(st, missions, batch_id),
        "build_timeline": lambda: timeline_stage(st),
        "build_serving_tables": lambda: serving_stage(st),
    }
    _refuse_other_content(st, fetches, batch_id)
    st.batch_id = batch_id
    for stage in STAGES:
        if st.done(batch_id, stage):
            continue
        steps[stage]()
        st.mark_done(batch_id, stage)
        if stage == stop_after:
            raise StopRequested(stage)
    return st.reports


def batches_in_order(fetches: DataFrame) -> list[str]:
    """Run ids of fetched batches, earliest first (one per landing run, so a short list)."""
    firsts = fetches.groupBy("ingestion_run_id").agg(F.min("fetched_at").alias("first"))
    return [r.ingestion_run_id for r in firsts.orderBy("first", "ingestion_run_id").collect()]


def fetch_and_land_responses(
    st: Store,
    missions: DataFrame,
    run_id: str | None = None,
    send: Callable[[DataFrame], DataFrame] = fetch.fetch_responses,
    max_days: int | None = None,
) -> DataFrame:
    """Send every mission's requests under one run id and land the answers that are new.

    Without ``run_id`` the run gets a new one; pass the same id to resume a run.
    ``max_days`` splits longer windows into several requests.

    ``send`` takes the request table and returns it with answers, by default from
    the real APIs.  Answers are written once before they land, so a restarted run
    sends nothing twice.  One row per request: ``landed``, ``known`` (answered, but
    the body was there or lands for an earlier mission) or ``unanswered``.
    """
    run_id = run_id or f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = st.batch_path("_fetched", run_id)
    if not _exists(st.spark, f"{path}/_SUCCESS"):
        # Ids sort like mission names, so of equal new bodies the first mission's lands.
        send(fetch.build_requests(missions, max_days=max_days)).select(
            F.concat_ws("\0", "mission_name", "source_endpoint", "request_url").alias("fetch_id"),
            F.lit(run_id).alias("ingestion_run_id"),
            "source_system", "source_endpoint", "event_type",
            F.coalesce("final_url", "request_url").alias("request_url"),
            "request_params", "response_status_code", "response_body", "fetched_at", "mission_name",
        ).write.mode("overwrite").parquet(path)
    fetches = st.spark.read.parquet(path)
    land_responses(st, fetches, missions, run_id)
    landed = st.spark.read.parquet(st.batch_path("_batches", run_id)).select("fetch_id", "_target")
    answered = F.col("response_status_code").isNotNull()
    return fetches.join(landed, "fetch_id", "left").select(
        "mission_name", "source_endpoint", "response_status_code",
        F.when(answered, content_hash(F.col("response_body"))).alias("response_hash"),
        F.when(~answered, "unanswered").when(F.col("_target").isNull(), "known").otherwise("landed").alias("outcome"),
    )


# --- named jobs ---------------------------------------------------------------


def seed_store(spark: SparkSession, base_dir: str, label: str) -> Store:
    """A new store in the shared work folder holding copies of the landed tables."""
    use_utc(spark)
    st = Store(spark, new_run_dir(spark, label))
    for name, schema in [("raw_vector_responses", RAW_VECTOR_RESPONSES),
                         ("raw_event_responses", RAW_EVENT_RESPONSES)]:
        df = store.read_table(spark, base_dir, name)
        store.append_by_name(df, st.path(name), schema)
    return st


def _report_frame(spark: SparkSession, reports: list[StageReport]) -> DataFrame:
    rows = [(r.stage, r.table_name, r.rows_written) for r in reports]
    return spark.createDataFrame(rows, "stage string, table_name string, rows_written bigint")


def refresh_all_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the fetched batch and rebuild every layer in a fresh store; rows per stage."""
    st = seed_store(spark, base_dir, "refresh")
    fetches = store.read_table(spark, base_dir, "api_fetches")
    missions = store.read_table(spark, base_dir, "missions")
    return _report_frame(spark, refresh_layers(st, fetches, missions, "batch"))


def ingestion_runs_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all fetched batches one after another; the audit rows of their landing runs."""
    st = seed_store(spark, base_dir, "audit")
    fetches = store.read_table(spark, base_dir, "fetch_batches")
    missions = store.read_table(spark, base_dir, "missions")
    for run_id in batches_in_order(fetches):
        land_responses(st, fetches.where(F.col("ingestion_run_id") == run_id), missions, run_id)
    return st.read("ingestion_runs").drop("response_statuses", "batch_id")


def refresh_after_each_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh one store after every fetched batch; the daily summary after the last one."""
    st = seed_store(spark, base_dir, "nightly")
    fetches = store.read_table(spark, base_dir, "fetch_batches")
    missions = store.read_table(spark, base_dir, "missions")
    for run_id in batches_in_order(fetches):
        refresh_layers(st, fetches.where(F.col("ingestion_run_id") == run_id), missions, run_id)
    return st.read_current("daily_activity_summary")


def summary_changes_after_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the reports with the fetched batch; the daily figures that it added, changed or removed."""
    st = seed_store(spark, base_dir, "summary-changes")
    fetches = store.read_table(spark, base_dir, "api_fetches")
    missions = store.read_table(spark, base_dir, "missions")
    day = ["mission_name", "observation_date", "space_weather_activity_level"]
    figures = {"timeline_hours": "timeline_hours", "event_count": "nearby_space_weather_event_count"}
    path = new_run_dir(spark, "summaries")
    for when, batch in (("old", fetches.where(F.lit(False))), ("new", fetches)):
        refresh_layers(st, batch, missions, when)
        summary = st.read_current("daily_activity_summary")
        # Kept, as the next refresh replaces the table.
        summary.select(*day, *[F.col(c).alias(f"{when}_{n}") for n, c in figures.items()]).write.parquet(f"{path}/{when}")
    both = spark.read.parquet(f"{path}/old").join(spark.read.parquet(f"{path}/new"), day, "full")
    same = [F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}")) for n in figures]
    change = F.when(F.col("old_timeline_hours").isNull(), "added").when(F.col("new_timeline_hours").isNull(), "removed")
    return both.where(~(same[0] & same[1])).select(
        *day, change.otherwise("changed").alias("change"), *[f"{when}_{n}" for n in figures for when in ("old", "new")]
    )


def build_serving_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the three reporting tables in a store; rows written to each.

    The timeline is derived from the enriched hours of ``base_dir``; each table
    is written as a new committed version, and the summary is computed from
    the serving timeline as written.
    """
    use_utc(spark)
    st = Store(spark, new_run_dir(spark, "serving"))
    enriched = store.read_table(spark, base_dir, "enriched_hours")
    events_df = store.read_table(spark, base_dir, "space_weather_events")
    serving_tl, tl_obs = _counted(
        timeline.serving_timeline(timeline.mission_timeline(enriched)), "serving_timeline"
    )
    st.replace_current(serving_tl, "serving_timeline")
    serving_ev, ev_obs = _counted(timeline.serving_events(events_df), "serving_events")
    st.replace_current(serving_ev, "serving_events")
    summary, sum_obs = _counted(
        timeline.daily_activity_summary(st.read_current("serving_timeline")), "summary"
    )
    st.replace_current(summary, "daily_activity_summary")
    rows = [
        ("serving_timeline", int(tl_obs.get.get("rows", 0))),
        ("serving_events", int(ev_obs.get.get("rows", 0))),
        ("daily_activity_summary", int(sum_obs.get.get("rows", 0))),
    ]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


LAYERS = [
    "raw_vector_responses", "raw_event_responses", "state_vectors", "space_weather_events",
    "enriched_hours", "mission_timeline",
]
VERSIONED = ["serving_timeline", "serving_events", "daily_activity_summary"]


def _compared(a: DataFrame, b: DataFrame) -> DataFrame:
    """Row counts of both and whether they hold the same multiset of rows, in one pass.

    ``processed_at`` plays no part.  Averages are sums of doubles whose last bits depend
    on the order in which partitions are combined, so floating-point columns are rounded
    to 6 decimals.  Rows are compared by 128 bits of hashes, so that they need not travel.
    """
    doubles = {f.name for f in a.schema.fields if f.dataType.typeName() in ("double", "float")}
    cols = [F.rint(F.col(c) * 1e6) if c in doubles else F.col(c) for c in a.columns if c != "processed_at"]
    # Hashes skip NULLs, so where they stand is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in a.columns if c != "processed_at"])
    digest = [F.xxhash64(nulls, *cols).alias("_h1"), F.xxhash64(*reversed(cols), nulls).alias("_h2")]
    sides = a.select(*digest, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*digest, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    rows = sides.groupBy("_h1", "_h2").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    return rows.agg(
        F.coalesce(F.sum("_a"), F.lit(0)), F.coalesce(F.sum("_b"), F.lit(0)),
        F.coalesce(F.bool_and(F.col("_a") == F.col("_b")), F.lit(True)),
    )


def resume_refresh_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop a refresh after event cleaning, resume it, and compare every layer.

    The same batch is also refreshed without a stop in a second store; the
    result has one row per layer with both row counts and whether the two
    stores hold the same rows (``processed_at`` aside).
    """
    fetches = store.read_table(spark, base_dir, "api_fetches")
    missions = store.read_table(spark, base_dir, "missions")
    resumed = seed_store(spark, base_dir, "resume")
    try:
        refresh_layers(resumed, fetches, missions, "batch", stop_after="clean_events")
    except StopRequested:
        pass
    refresh_layers(resumed, fetches, missions, "batch")
    straight = seed_store(spark, base_dir, "straight")
    refresh_layers(straight, fetches, missions, "batch")
    rows = []
    for name in LAYERS + VERSIONED:
        reader = Store.read_current if name in VERSIONED else Store.read
        rows.append((name, *_compared(reader(resumed, name), reader(straight, name)).first()))
    return spark.createDataFrame(
        rows, "table_name string, rows_after_resume bigint, rows_uninterrupted bigint, identical boolean"
    )


__all__ = [
    "STAGES", "Store", "StopRequested", "build_serving_tables", "refresh_layers",
    "refresh_all_layers",
    "resume_refresh_after_stop", "seed_store", "shared_work_dir",
]
