"""Writers and landing stages: partition replacement, versions, idempotent landing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from helioframe.plans import stages
from helioframe.sources import tables
from helioframe.sources.contracts import RAW_EVENT_RESPONSES


def test_replace_partitions_touches_only_written_and_cleared_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.parquet")
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "m string, v int")
    tables.replace_partitions(df, path, "m")
    tables.replace_partitions(spark.createDataFrame([("a", 10)], "m string, v int"), path, "m",
                              cleared=["c"])
    got = sorted((r.m, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 10), ("b", 2)]


def test_empty_input_leaves_partitions_alone(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.parquet")
    tables.replace_partitions(spark.createDataFrame([("a", 1)], "m string, v int"), path, "m")
    tables.replace_partitions(spark.createDataFrame([], "m string, v int"), path, "m")
    assert spark.read.parquet(path).count() == 1


def test_whole_replacement_reads_the_newest_committed_version(spark, scratch_dir):
    path = os.path.join(scratch_dir, "serving")
    tables.replace_whole(spark.createDataFrame([(1,)], "v int"), path)
    tables.replace_whole(spark.createDataFrame([(2,), (3,)], "v int"), path)
    # A version folder without a commit marker (a failed write) is never read.
    os.makedirs(os.path.join(path, "version=99999999T000000000000-zzzzzzzz"))
    assert sorted(r.v for r in tables.read_current(spark, path).collect()) == [2, 3]


def test_append_by_name_ignores_column_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw.parquet")
    row = {f.name: None for f in RAW_EVENT_RESPONSES.fields}
    row.update(ingestion_run_id="r", source_endpoint="FLR", response_hash="h")
    df = spark.createDataFrame([row], RAW_EVENT_RESPONSES)
    reordered = df.select(*reversed(df.columns))
    tables.append_by_name(reordered, path, RAW_EVENT_RESPONSES)
    assert spark.read.parquet(path).columns == [f.name for f in RAW_EVENT_RESPONSES.fields]


def test_legacy_event_rows_read_with_new_columns_as_null(spark, scratch_dir):
    st = stages.Store(spark, scratch_dir)
    legacy = spark.createDataFrame(
        [("r", "nasa_donki", "FLR", "[]", "h", dt.datetime(2031, 1, 1))],
        "ingestion_run_id string, source_system string, source_endpoint string, "
        "response_body string, response_hash string, ingested_at timestamp",
    )
    legacy.write.parquet(st.path("raw_event_responses"))
    row = st.read("raw_event_responses").first()
    assert row.event_type is None and row.ingested_date is None


def test_landing_twice_lands_nothing_new_and_stores_no_key(spark, data_root):
    base = str(data_root / "sf0.01")
    st = stages.seed_store(spark, base, "landing-test")
    fetches = tables.read_table(spark, base, "api_fetches")
    missions = tables.read_table(spark, base, "missions")
    stages.land_responses(st, fetches, missions, "first")
    landed = {r.table_name: r.rows_written for r in st.reports}
    assert landed["raw_vector_responses"] + landed["raw_event_responses"] > 0
    st.reports.clear()
    stages.land_responses(st, fetches, missions, "second")
    assert all(r.rows_written == 0 for r in st.reports)
    keys = [p.value for r in fetches.collect() for p in r.request_params if p.name == "api_key"]
    new_rows = st.read("raw_event_responses").join(
        tables.read_table(spark, base, "raw_event_responses").select("response_hash", "event_type"),
        ["response_hash", "event_type"], "left_anti",
    )
    text = F.concat_ws("|", *[F.col(c).cast("string") for c in new_rows.columns])
    assert new_rows.count() > 0
    for key in set(keys):
        assert new_rows.where(text.contains(key)).count() == 0


def test_event_table_rewrites_switch_whole_tables(spark, data_root):
    base = str(data_root / "odd")
    st = stages.seed_store(spark, base, "rewrite-test")
    before = st.read("raw_event_responses").count()
    keys = {r[0] for r in st.read("raw_event_responses").select(
        F.get_json_object("request_params_json", "$.api_key")).collect() if r[0]}
    stages.redact_event_keys(st)
    after = st.read("raw_event_responses")
    assert after.count() == before
    text = F.concat_ws("|", *[F.col(c).cast("string") for c in after.columns])
    for key in keys:
        assert after.where(text.contains(key)).count() == 0
    stages.backfill_event_rows(st)
    filled = st.read("raw_event_responses")
    assert filled.count() == before
    assert filled.where(F.col("event_type").isNull() | F.col("ingested_date").isNull()).count() == 0


def test_new_vector_runs_are_appended_once(spark, data_root):
    base = str(data_root / "sf0.01")
    st = stages.seed_store(spark, base, "append-runs-test")
    stages.append_new_vector_runs(st)
    first = st.read("state_vectors").count()
    stages.append_new_vector_runs(st)
    assert st.read("state_vectors").count() == first
    assert st.reports[-1].rows_written == 0


def test_resumed_refresh_equals_uninterrupted_refresh(spark, data_root):
    result = stages.resume_refresh_after_stop(spark, str(data_root / "sf0.001")).collect()
    assert len(result) == len(stages.LAYERS) + len(stages.VERSIONED)
    for row in result:
        assert row.identical, row
        assert row.rows_after_resume == row.rows_uninterrupted


def test_replacing_keys_keeps_other_rows_in_a_fixed_number_of_folders(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    rows = {(str(k), v) for k in range(1_000) for v in (1, 2)} | {(None, 0)}

    def stored() -> list[tuple]:
        return sorted((tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()), key=repr)

    def frame(found):
        return spark.createDataFrame(list(found), "k string, v int")

    tables.replace_keys(frame(rows), path, "k", buckets=8)
    assert stored() == sorted(rows, key=repr)
    assert len([n for n in tables.folder_names(spark, path) if n.startswith("key_bucket=")]) == 8
    # Known keys are replaced, NULL too; a new one is added; a cleared one goes.
    tables.replace_keys(frame([("7", 9), (None, 5), ("new", 1)]), path, "k", frame([("8", 0)]), buckets=8)
    rows = {r for r in rows if r[0] not in ("7", "8", None)} | {("7", 9), (None, 5), ("new", 1)}
    assert stored() == sorted(rows, key=repr)
    tables.replace_keys(frame([("newer", 1)]), path, "k", buckets=8)
    assert stored() == sorted(rows | {("newer", 1)}, key=repr)
    tables.replace_keys(frame([]), path, "k", frame((k, 0) for k in {k for k, _ in rows}), buckets=8)
    assert stored() == [("newer", 1)]
    # Rows computed from the table itself.
    own = spark.read.parquet(path).select("k", (F.col("v") + 1).alias("v"))
    tables.replace_keys(own, path, "k", buckets=8)
    assert stored() == [("newer", 2)]


def test_no_rows_are_counted_as_none(spark, scratch_dir):
    counted = Observation("none")
    df = spark.range(5).where("id > 9").observe(counted, F.count(F.lit(1)).alias("rows"))
    tables.replace_keys(df, f"{scratch_dir}/t.parquet", "id")
    assert counted.get == {"rows": 0}


def test_rows_are_replaced_whatever_folder_holds_them(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"

    def put(found, **how):
        tables.replace_keys(spark.createDataFrame(found, "k string, v int, w int"), path, "k", **how)

    put([(str(k), v, 0) for k in range(50) for v in (1, 2)], buckets=16)
    # A table written with another number of folders goes on; only equal (k, v) make way.
    put([("7", 1, 5), ("7", 3, 5), ("new", 1, 5)], buckets=4, rows=[F.col("k"), F.col("v")])
    want = {(str(k), v): 0 for k in range(50) for v in (1, 2)} | {("7", 1): 5, ("7", 3): 5, ("new", 1): 5}
    got = [tuple(r) for r in spark.read.parquet(path).select("k", "v", "w").collect()]
    assert sorted(got) == sorted((*row, w) for row, w in want.items())


def test_replacing_the_whole_content_empties_folders_without_rows(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    tables.replace_all_keys(spark.range(100).selectExpr("id", "1 AS v"), path, "id", buckets=8)
    tables.replace_all_keys(spark.range(2).selectExpr("id", "2 AS v"), path, "id", buckets=8)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("id", "v").collect()) == [(0, 2), (1, 2)]


def test_rows_from_the_same_folders_are_replaced_without_a_shuffle(spark, scratch_dir):
    hours, path = f"{scratch_dir}/hours.parquet", f"{scratch_dir}/t.parquet"
    tables.replace_all_keys(spark.range(100).selectExpr("id", "1 AS v"), hours, "id", buckets=8)
    spark.sparkContext.setJobGroup("placed", "placed")
    try:
        tables.replace_all_keys(spark.read.parquet(hours).select("id", "v"), path, "id", buckets=8, placed=True)
    finally:
        spark.sparkContext.setJobGroup("other", "other")
    tracker = spark.sparkContext.statusTracker()
    jobs = tracker.getJobIdsForGroup("placed")
    assert jobs and all(len(tracker.getJobInfo(j).stageIds) == 1 for j in jobs)
    assert spark.read.parquet(path).count() == 100
    names = {n for n in tables.folder_names(spark, path) if n.startswith("key_bucket=")}
    assert all(len([f for f in tables.folder_names(spark, f"{path}/{n}") if f.startswith("part-")]) == 1 for n in names)


def test_marking_a_stage_done_takes_no_spark_job(spark, scratch_dir):
    st = stages.Store(spark, scratch_dir)
    spark.sparkContext.setJobGroup("marking", "marking")
    st.mark_done("batch", "stage")
    assert st.done("batch", "stage") and not st.done("batch", "other")
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("marking")) == []
