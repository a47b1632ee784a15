"""Landing fetched responses: envelopes, idempotent appends and run summaries.

A landing batch is a table of fetched responses.  Envelopes are computed
column-wise; newness is one left anti join of the batch against the keys
already landed (only the key columns of the landed table are read), plus a
``min(fetch_id)`` reduction that keeps the first copy within the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.functions.columns import (
    content_hash,
    default_mission,
    params_json,
    strip_json_members,
    strip_query_param,
)
from helioframe.functions.timeparse import utc_date
from helioframe.operators import events, vectors
from helioframe.sources.contracts import cast_to, RAW_EVENT_RESPONSES, RAW_VECTOR_RESPONSES

VECTOR_SOURCE_SYSTEM = "nasa_jpl_horizons"
VECTOR_ENDPOINT = "horizons_vectors"
EVENT_SOURCE_SYSTEM = "nasa_donki"
SECRET_PARAM = "api_key"


def response_envelopes(fetches: DataFrame, missions: DataFrame) -> DataFrame:
    """Wrap every fetched response in the landed envelope (repeats kept).

    The API key is removed from the URL and the parameter JSON; the body is
    kept byte for byte and hashed.  Mission dates come from the missions
    table by exact name (a left join on a table with one row per mission).
    """
    env = fetches.select(
        "fetch_id",
        "ingestion_run_id",
        "source_system",
        "source_endpoint",
        "event_type",
        strip_query_param(F.col("request_url"), SECRET_PARAM).alias("request_url"),
        params_json(F.col("request_params"), (SECRET_PARAM,)).alias("request_params_json"),
        "response_status_code",
        "response_body",
        content_hash(F.col("response_body")).alias("response_hash"),
        F.col("fetched_at").alias("ingested_at"),
        utc_date(F.col("fetched_at")).alias("ingested_date"),
        default_mission(F.col("mission_name")).alias("mission_name"),
    )
    windows = missions.select("mission_name", "mission_start_date", "mission_end_date")
    return env.join(windows, "mission_name", "left").select(
        "fetch_id", "ingestion_run_id", "source_system", "source_endpoint", "event_type",
        "request_url", "request_params_json", "response_status_code", "response_body",
        "response_hash", "ingested_at", "ingested_date", "mission_name", "mission_start_date",
        "mission_end_date",
    )


def _first_per_key(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the candidate with the smallest fetch_id for each key."""
    firsts = candidates.groupBy(*keys).agg(F.min("fetch_id").alias("fetch_id"))
    return candidates.join(firsts, [*keys, "fetch_id"], "left_semi")


def new_vector_responses(envelopes: DataFrame, landed: DataFrame) -> DataFrame:
    """Vector candidates whose hash is in no landed vector row, first copy per hash."""
    candidates = envelopes.where(F.col("source_endpoint") == VECTOR_ENDPOINT)
    known = landed.select("response_hash").distinct()
    fresh = candidates.join(known, "response_hash", "left_anti")
    return _first_per_key(fresh, ["response_hash"])


def new_event_responses(envelopes: DataFrame, landed: DataFrame) -> DataFrame:
    """Event candidates not yet landed for their type, first copy per (type, hash).

    A landed row counts only when both its event_type and source_endpoint
    equal the candidate's type, so legacy rows without a type never match.
    """
    candidates = envelopes.where(F.col("source_system") == EVENT_SOURCE_SYSTEM)
    known = landed.where(F.col("event_type") == F.col("source_endpoint")).select(
        "event_type", "response_hash"
    ).distinct()
    fresh = candidates.join(known, ["event_type", "response_hash"], "left_anti")
    return _first_per_key(fresh, ["event_type", "response_hash"])


def as_raw_vectors(df: DataFrame) -> DataFrame:
    return cast_to(df, RAW_VECTOR_RESPONSES)


def as_raw_events(df: DataFrame) -> DataFrame:
    return cast_to(df, RAW_EVENT_RESPONSES)


def run_summary(fetches: DataFrame, written: DataFrame) -> DataFrame:
    """Per (run, source system): requested, written, failed, span and statuses.

    ``written`` holds the fetch ids that landed.  Statuses are one element
    per response, sorted by endpoint then status; a run's responses are
    bounded by its request count (missions x 6 per run).
    """
    landed = written.select("fetch_id").withColumn("_landed", F.lit(True))
    rows = fetches.join(landed, "fetch_id", "left")
    out = rows.groupBy("ingestion_run_id", "source_system").agg(
        F.count(F.lit(1)).alias("records_requested"),
        F.count_if(F.col("_landed")).alias("records_written"),
        F.count_if(~F.col("response_status_code").eqNullSafe(200)).alias("failed_responses"),
        F.min("fetched_at").alias("run_started_at"),
        F.max("fetched_at").alias("run_finished_at"),
        F.array_sort(F.collect_list(F.struct("source_endpoint", "response_status_code"))).alias(
            "response_statuses"
        ),
    )
    return out


def spread_bodies(landed: DataFrame) -> DataFrame:
    """Landed responses dealt over all tasks, for work that parses their bodies.

    Bodies are long and few, so one stored file or row group may hold most of them, and
    its single task would parse them all.
    """
    return landed.repartition("response_hash", "ingestion_run_id", "mission_name", "ingested_at")


def redact_landed_keys(raw_events: DataFrame) -> DataFrame:
    """The raw event table with API keys removed from URL and parameter JSON."""
    return raw_events.withColumn(
        "request_url", strip_query_param(F.col("request_url"), SECRET_PARAM)
    ).withColumn(
        "request_params_json", strip_json_members(F.col("request_params_json"), (SECRET_PARAM,))
    ).select(*raw_events.columns)


def backfill_legacy_rows(raw_events: DataFrame) -> DataFrame:
    """Fill event_type from the endpoint and ingested_date from ingested_at where NULL."""
    return raw_events.withColumn(
        "event_type", F.coalesce(F.col("event_type"), F.col("source_endpoint"))
    ).withColumn(
        "ingested_date", F.coalesce(F.col("ingested_date"), utc_date(F.col("ingested_at")))
    ).select(*raw_events.columns)


def with_event_contract(raw_events: DataFrame) -> DataFrame:
    """Add ``event_type`` and ``ingested_date`` as NULL columns when a legacy table lacks them."""
    out = raw_events
    if "event_type" not in out.columns:
        out = out.withColumn("event_type", F.lit(None).cast("string"))
    if "ingested_date" not in out.columns:
        out = out.withColumn("ingested_date", F.lit(None).cast("date"))
    return as_raw_events(out)


def judged_answers(fetches: DataFrame) -> DataFrame:
    """Mission, endpoint and time of every answer, and whether later layers can use it.

    An ephemeris answer is usable when it gives at least one vector, an event
    answer when its status is 200 and its body a JSON array, an empty one included.
    """
    kept = ("mission_name", "source_endpoint", "fetched_at", "response_status_code")
    answers = fetches.select(
        default_mission(F.col("mission_name")).alias("mission_name"), *kept[1:], "response_body"
    )
    of_vectors = F.col("source_endpoint") == VECTOR_ENDPOINT
    parsed = vectors.response_parse_stats(answers.where(of_vectors), kept)
    usable_array = (F.col("response_status_code") == 200) & events.is_json_array(F.col("response_body"))
    return parsed.select(*kept[:3], (F.col("rows_parsed") > 0).alias("usable")).unionByName(
        answers.where(~of_vectors).select(*kept[:3], F.coalesce(usable_array, F.lit(False)).alias("usable"))
    )


def unanswered_since(fetches: DataFrame) -> DataFrame:
    """Per mission and endpoint whose latest answer was unusable: its times and failures since.

    Answers are reduced to one row per attempt time before they meet the time
    of the last usable one.
    """
    request = ["mission_name", "source_endpoint"]
    attempts = judged_answers(fetches).groupBy(*request, "fetched_at").agg(
        F.count(F.lit(1)).alias("answers"), F.bool_or("usable").alias("usable")
    )
    latest = attempts.groupBy(*request).agg(
        F.max("fetched_at").alias("last_attempt_at"),
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_usable_at"),
    )
    since = F.col("last_usable_at").isNull() | (F.col("fetched_at") > F.col("last_usable_at"))
    return (
        attempts.join(latest, request).where(since)
        .groupBy(*request, "last_attempt_at", "last_usable_at")
        .agg(F.sum("answers").alias("failed_attempts"))
    )


def incomplete_rows(landed: DataFrame, table_name: str) -> DataFrame:
    """Landed rows with NULL in any column but the body, with the names of those columns."""
    required = sorted(c for c in landed.columns if c != "response_body")
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return landed.select(
        F.lit(table_name).alias("table_name"), "ingestion_run_id", "response_hash", "ingested_at",
        missing.alias("missing_columns"),
    ).where(F.size("missing_columns") > 0)
