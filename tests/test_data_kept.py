"""Bodies, batches and partitions that must come through whole; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helioframe.functions.columns import strip_json_members, strip_query_param
from helioframe.functions.timeparse import parse_iso_instant
from helioframe.operators.series import exact_group_quantiles
from helioframe.plans import stages
from helioframe.sources import tables

LINE = "2462502.5, A.D. 2031-Jan-01 00:00:00.0000, 1.0E+05, 2.0E+05, 3.0E+05, 1.0E+00, 2.0E+00, 3.0E+00,"
NOON = dt.datetime(2031, 1, 2, 12)


def _landed(spark, schema, body: str, **values):
    row = {f.name: None for f in schema.fields} | {
        "ingestion_run_id": "r1", "source_endpoint": "FLR", "response_status_code": 200, "response_body": body,
        "response_hash": "h", "ingested_at": NOON, "mission_name": "007",
    } | values
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def test_fractions_of_any_length_are_read(spark):
    texts = ["2031-01-01T10:00:01.1234567Z", "2031-01-01T10:00:01.5", "2031-01-01T10:00.5Z"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in frame.select("i", F.unix_micros(parse_iso_instant("t")).alias("m")).collect()}
    base = int(dt.datetime(2031, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == {0: base + 1_123_456, 1: base + 1_500_000, 2: None}


def test_keys_are_removed_everywhere_and_values_keep_their_type(spark):
    urls = ["http://x/a?api_key=S1&b=1&api_key=S2", "http://x/a?api_key=S1&api_key=S2", "http://x/a?b=1&api_key=S1#c"]
    frame = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in frame.select(strip_query_param(F.col("u"))).collect()] == ["http://x/a?b=1", "http://x/a?", "http://x/a?b=1#c"]
    text = spark.createDataFrame([('{"n":1,"b":true,"api_key":"S","a":{"x":[1.5,null]}}',)], "t string")
    assert text.select(strip_json_members(F.col("t"))).first()[0] == '{"a":{"x":[1.5,null]},"b":true,"n":1}'


def test_partition_values_stay_text(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    tables.replace_partitions(spark.createDataFrame([(1, "007")], "v int, mission_name string"), path, "mission_name")
    assert tables.read_table(spark, scratch_dir, "t").first().mission_name == "007"


def test_any_reader_finds_one_version(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    for n in (3, 2):
        tables.replace_whole(spark.range(n), path)
        assert spark.read.parquet(path).count() == n == tables.read_current(spark, path).count()


def test_quantiles_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(2_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 2_000).cast("double").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.g: (r.points, r.q0) for r in exact_group_quantiles(rows, ["g"], "v", [0.5]).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    values = {g: sorted(i * 7919 % 2_000 for i in range(g, 2_000, 3)) for g in range(3)}
    middle = {g: (v[(len(v) - 1) // 2] + v[len(v) // 2]) / 2 for g, v in values.items()}
    assert got == {g: (len(v), middle[g]) for g, v in values.items()}


def test_two_batches_on_one_store_equal_one_batch(spark, data_root):
    base = str(data_root / "sf0.001")
    missions = tables.read_table(spark, base, "missions")
    fetches = tables.read_table(spark, base, "api_fetches")
    halves = [fetches.where(F.col("fetch_id") % 2 == i) for i in (0, 1)]
    split, whole = stages.seed_store(spark, base, "split"), stages.seed_store(spark, base, "whole")
    stages.refresh_layers(split, halves[0], missions, "night-1")
    stages.refresh_layers(split, halves[1], missions, "night-2")
    stages.refresh_layers(whole, fetches, missions, "both")
    with pytest.raises(ValueError, match="other responses"):
        stages.refresh_layers(split, halves[0], missions, "night-2")
    for name in ("raw_vector_responses", "raw_event_responses"):
        hashes = [sorted(r.response_hash for r in s.read(name).select("response_hash").collect()) for s in (split, whole)]
        assert hashes[0] == hashes[1]
    assert split.read("state_vectors").count() == whole.read("state_vectors").count()
    assert split.read_current("serving_timeline").count() == whole.read_current("serving_timeline").count()
