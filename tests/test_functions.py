"""Column functions: secrets in URLs and JSON, flare classes, text ordering, hashing."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from helioframe.functions import columns


# Made-up key and URLs for the test.
KEY = "TESTKEY123"


@pytest.mark.parametrize(
    "url,expected",
    [
        (f"https://h/api?api_key={KEY}&a=1", "https://h/api?a=1"),
        (f"https://h/api?a=1&api_key={KEY}&b=2", "https://h/api?a=1&b=2"),
        (f"https://h/api?a=1&api_key={KEY}", "https://h/api?a=1"),
        (f"https://h/api?api_key={KEY}", "https://h/api?"),
        ("https://h/api?a=1", "https://h/api?a=1"),
    ],
)
def test_api_key_pair_and_one_ampersand_are_removed(spark, url, expected):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(columns.strip_query_param(F.col("u"))).first()[0] == expected


def test_params_json_sorts_keys_and_drops_the_key(spark):
    df = spark.createDataFrame(
        [([("startDate", "2031-01-01"), ("api_key", KEY), ("endDate", "2031-01-02")],)],
        "p array<struct<name:string,value:string>>",
    )
    out = df.select(columns.params_json(F.col("p"))).first()[0]
    assert out == '{"endDate":"2031-01-02","startDate":"2031-01-01"}'


def test_stored_json_loses_only_the_key_member(spark):
    df = spark.createDataFrame([(f'{{"api_key": "{KEY}", "b": "2", "a": "1"}}',)], "j string")
    assert df.select(columns.strip_json_members(F.col("j"))).first()[0] == '{"a":"1","b":"2"}'


def test_content_hash_is_sha256_of_utf8_and_of_empty_text_for_null(spark):
    body = "café 日本"
    df = spark.createDataFrame([(body,), (None,)], "b string")
    got = [r[0] for r in df.select(columns.content_hash(F.col("b"))).collect()]
    assert got == [hashlib.sha256(body.encode()).hexdigest(), hashlib.sha256(b"").hexdigest()]


@pytest.mark.parametrize(
    "classes,strongest",
    [
        (["C5.3", "M1.0", "X1.0"], "X1.0"),
        (["M10.0", "M2.0"], "M10.0"),
        (["m2.0", "M2.0"], "M2.0"),
        (["B9.9", "junk", None], "B9.9"),
        (["junk"], None),
    ],
)
def test_strongest_flare_class(spark, classes, strongest):
    from helioframe.operators.catalog import strongest_class

    df = spark.createDataFrame([(c,) for c in classes], "c string")
    assert df.agg(strongest_class(F.col("c"))).first()[0] == strongest


def test_descending_text_reverses_code_point_order_with_null_first(spark):
    values = [None, "", "a", "ab", "b", "é", "Z"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ordered = [r.v for r in df.orderBy(columns.descending_text(F.col("v")).desc()).collect()]
    assert ordered == [None, "", "Z", "a", "ab", "b", "é"]


def test_natural_key_ignores_fallback_fields_when_an_id_exists(spark):
    df = spark.createDataFrame(
        [("e1", "2031-01-01", "C1"), ("e1", "2031-01-02", "M1"), (None, "2031-01-01", "C1")],
        "event_id string, event_time string, class_type string",
    ).withColumn("location", F.lit(None).cast("string")).withColumn(
        "source_location", F.lit(None).cast("string"))
    keys = df.select(*columns.natural_key_columns()).distinct().count()
    assert keys == 2
