"""Landing runs, their follow-ups and incremental layers; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import threading
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from helioframe.operators import  landing
from helioframe.plans import publish, stages
from helioframe.session import use_utc
from helioframe.sources.contracts import (
    API_FETCHES,
    MISSIONS,
    RAW_EVENT_RESPONSES,
    RAW_VECTOR_RESPONSES,
)

LINE = "2462502.5, A.D. 2031-Jan-01 00:00:00.0000, 1.0E+05, 2.0E+05, 3.0E+05, 1.0E+00, 2.0E+00, 3.0E+00,"
VECTORS = f"$$SOE\n{LINE}\n$$EOE"
DAY = dt.datetime(2031, 1, 2)


def _at(hour: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=hour)


def _frame(spark, schema, *rows: dict):
    use_utc(spark)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _fetch(i: int, mission: str, endpoint: str, hour: int, status: int, body: str | None, run: str = "r1") -> dict:
    of_vectors = endpoint == landing.VECTOR_ENDPOINT
    return {
        "fetch_id": i, "ingestion_run_id": run, "source_endpoint": endpoint, "request_url": "http://x/a?api_key=S",
        "source_system": landing.VECTOR_SOURCE_SYSTEM if of_vectors else landing.EVENT_SOURCE_SYSTEM,
        "event_type": None if of_vectors else endpoint, "request_params": [("api_key", "S"), ("b", "1")],
        "response_status_code": status, "response_body": body, "fetched_at": _at(hour), "mission_name": mission,
    }


def _missions(spark, *names: str):
    day = DAY.date()
    return _frame(spark, MISSIONS, *[
        {"mission_name": n, "target_command": "301", "center_code": "500@399", "step_minutes": 60,
         "mission_start_date": day, "mission_end_date": day} for n in names
    ])


def test_requests_with_an_unusable_latest_answer_are_listed(spark):
    fetches = _frame(
        spark, API_FETCHES,
        _fetch(1, "a", "FLR", 1, 200, "[]"), _fetch(2, "a", "FLR", 2, 500, "[]"), _fetch(3, "a", "FLR", 3, 200, "{}"),
        _fetch(4, "b", "horizons_vectors", 1, 200, "no block"), _fetch(5, "b", "horizons_vectors", 2, 200, VECTORS),
        _fetch(6, "c", "horizons_vectors", 1, 200, "no block"), _fetch(7, "c", "horizons_vectors", 1, 200, None),
    )
    got = {tuple(r) for r in landing.unanswered_since(fetches).collect()}
    assert got == {("a", "FLR", _at(3), _at(1), 2), ("c", "horizons_vectors", _at(1), None, 2)}


def test_incomplete_rows_name_their_missing_columns(spark):
    whole = {f.name: "" for f in RAW_EVENT_RESPONSES.fields if f.dataType.typeName() == "string"} | {
        "response_status_code": 200, "ingested_at": DAY, "ingested_date": DAY.date(),
        "mission_start_date": DAY.date(), "mission_end_date": DAY.date(),
    }
    landed = _frame(spark, RAW_EVENT_RESPONSES, whole | {"response_body": None},
                    whole | {"ingested_date": None, "event_type": None})
    got = [r.missing_columns for r in landing.incomplete_rows(landed, "t").collect()]
    assert got == [["event_type", "ingested_date"]]


def _vector(hour: int, mission: str, written: int) -> dict:
    numbers = dict.fromkeys(["x_km", "y_km", "z_km", "vx_km_s", "vy_km_s", "vz_km_s", "observation_julian_date"], 1.0)
    return numbers | {
        "source_ingestion_run_id": "r", "source_response_hash": "h", "target_body": "moon", "center": "earth",
        "observation_timestamp_utc": _at(hour), "mission_name": mission, "bronze_ingested_at": DAY,
        "processed_at": _at(written),
    }


def _event(hour: int, mission: str, written: int) -> dict:
    return {"source_ingestion_run_id": "r", "source_response_hash": "h", "event_type": "FLR", "event_id": "f",
            "event_time": _at(hour), "class_type": "X1.0", "mission_name": mission, "bronze_ingested_at": DAY,
            "processed_at": _at(written)}


def test_each_batch_sees_what_earlier_ones_landed(spark, scratch_dir):
    st = stages.Store(spark, scratch_dir)
    fetches = _frame(
        spark, API_FETCHES,
        _fetch(1, "a", "FLR", 5, 200, "[]", "late"), _fetch(2, "a", "CME", 5, 500, "down", "late"),
        _fetch(3, "a", "FLR", 1, 200, "[]", "early"), _fetch(4, "b", "FLR", 2, 200, "[]", "early"),
    )
    runs = stages.batches_in_order(fetches)
    assert runs == ["early", "late"]
    for run in [*runs, "late"]:
        stages.land_responses(st, fetches.where(F.col("ingestion_run_id") == run), _missions(spark, "a", "b"), run)
    audit = {(r.ingestion_run_id, r.records_requested, r.records_written, r.failed_responses)
             for r in st.read("ingestion_runs").collect()}
    assert audit == {("early", 2, 1, 0), ("late", 2, 1, 1)}
    assert st.read("raw_event_responses").count() == 2


def test_a_small_batch_reads_only_the_hashes_it_may_match(spark, scratch_dir):
    """Made-up bodies; the second landing stops before its rows are indexed."""
    st = stages.Store(spark, scratch_dir)
    missions = _missions(spark, "a")

    def batch(name: str, *bodies: str):
        return _frame(spark, API_FETCHES, *[_fetch(i, "a", "FLR", 1, 200, b, name) for i, b in enumerate(bodies)])

    stages.land_responses(st, batch("first", *[f"[{i}]" for i in range(300)]), missions, "first")
    small = landing.response_envelopes(batch("next", "[7]"), missions)
    matches = stages.landed_matches(st, "raw_event_responses", small, "next")
    prefix = small.first().response_hash[:2]
    assert {r.response_hash[:2] for r in matches.collect()} == {prefix}
    stopped = batch("second", "[7]", "[1000]", "[1001]")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stages.landed_hashes, "add_hashes", Mock(side_effect=OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            stages.land_responses(st, stopped, missions, "second")
    stages.land_responses(st, batch("third", "[1000]", "[2000]"), missions, "third")
    for name, fetches in (("second", stopped), ("third", batch("third", "[1000]", "[2000]"))):
        stages.land_responses(st, fetches, missions, name)
    stages.land_responses(st, batch("fourth", "[1001]", "[2000]", "[3000]"), missions, "fourth")
    raw = st.read("raw_event_responses")
    assert (raw.count(), raw.select("response_hash").distinct().count()) == (304, 304)


def test_strict_writes_fail_on_a_missing_required_value(spark, scratch_dir):
    fetches = _frame(spark, API_FETCHES, _fetch(1, "unknown mission", "horizons_vectors", 1, 200, VECTORS))
    with pytest.raises(Exception, match="required column mission_start_date is NULL"):
        stages.land_responses(stages.Store(spark, scratch_dir, strict=True), fetches, _missions(spark, "a"), "r")


def test_published_tables_are_replaced_whole(spark):
    rows = _frame(spark, RAW_VECTOR_RESPONSES, {"ingestion_run_id": "r"}, {"ingestion_run_id": "s"})
    for expected in (rows, rows.limit(1)):
        name = publish.publish_table(expected, "bronze", "raw_vector_responses")
        found = publish.describe_table(spark, name)
        assert {(r[0], r[1], r[5]) for r in found} == {("raw_vector_responses", "bronze", expected.count())}
        assert [(r[2], r[3]) for r in found] == expected.dtypes and all(r[4] for r in found)


def test_readers_find_one_version_while_a_reporting_table_is_replaced(spark, scratch_dir):
    st = stages.Store(spark, scratch_dir, namespace="reports")

    def version(n):
        return spark.range(500).select(F.lit(f"version {n}").alias("event_id"), F.lit("m").alias("mission_name"))

    st.replace_current(version(0), "serving_events")
    found, errors, stop = [], [], threading.Event()

    def read():
        while not stop.is_set():
            try:
                found.append([tuple(r) for r in st.read_current("serving_events").groupBy("event_id").count().collect()])
            except Exception as error:
                errors.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 6):
        st.replace_current(version(n), "serving_events")
    stop.set()
    reader.join()
    assert not errors
    assert found and all(len(rows) == 1 and rows[0][1] == 500 for rows in found)
    assert [r.event_id for r in st.read_current("serving_events").distinct().collect()] == ["version 5"]
