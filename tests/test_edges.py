"""Edge cases of the enrichment, timeline, parsing and latest-copy rules on tiny made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helioframe.functions import timeparse
from helioframe.operators import  timeline
from helioframe.sources.contracts import (
    RAW_EVENT_RESPONSES,
    RAW_VECTOR_RESPONSES,
    SPACE_WEATHER_EVENTS,
    STATE_VECTORS,
)

T0 = dt.datetime(2031, 4, 1, 12, 0, 0)
INGESTED = dt.datetime(2031, 4, 20, 0, 0, 0)


def _vector(ts, mission="m1", x=1.0):
    return (
        "run1", "hash1", "moon", "earth", 2462958.0, ts, x, 2.0, 2.0, 0.0, 3.0, 4.0, mission,
        INGESTED, INGESTED,
    )


def _event(event_time, event_type="FLR", event_id="e1", class_type=None, mission="m1",
           ingested=INGESTED, run="run1", hash_="h1", version=1, location=None, note=None):
    return (
        run, hash_, event_type, event_id, "MAIN", event_time, None, None, None, None, version,
        location, None, None, class_type, None, None, None, None, note, mission, ingested, ingested,
    )


def _vectors(spark, rows):
    return spark.createDataFrame(rows, STATE_VECTORS)


def _events(spark, rows):
    return spark.createDataFrame(rows, SPACE_WEATHER_EVENTS)


def test_serving_date_and_hour_do_not_follow_the_session_zone(spark):
    ts = dt.datetime(2031, 4, 1, 23, 30)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(timeparse.utc_date(F.col("t")).alias("d"),
                        timeparse.utc_hour(F.col("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2031, 4, 1) and row.h == 23


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2031-04-01T04:05Z", dt.datetime(2031, 4, 1, 4, 5)),
        ("2031-04-01T04:05+02:00", dt.datetime(2031, 4, 1, 2, 5)),
        ("2031-04-01T04:05", dt.datetime(2031, 4, 1, 4, 5)),
        ("  2031-04-01T04:05:06Z ", dt.datetime(2031, 4, 1, 4, 5, 6)),
        ("", None),
        (None, None),
        ("2031-02-30T04:05Z", None),
        ("yesterday", None),
    ],
)
def test_iso_instants(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(timeparse.parse_iso_instant("s")).first()[0] == expected


LINE = "2462958.000000000, A.D. 2031-Apr-01 12:00:00.0000, 3.0E+03, -4.0E+03, 1.2E+04, 1.0E+00, 2.0E+00, -2.0E+00,"


def _raw_vectors(spark, bodies):
    rows = [
        ("run", "nasa_jpl_horizons", "horizons_vectors", "u", "{}", status, body, f"h{i}", INGESTED,
         INGESTED.date(), "m1", None, None)
        for i, (status, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, RAW_VECTOR_RESPONSES)


def _raw_events(spark, bodies, event_type="FLR"):
    rows = [
        ("run", "nasa_donki", event_type, event_type, "u", "{}", 200, body, f"h{i}", INGESTED,
         INGESTED.date(), "m1", None, None)
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, RAW_EVENT_RESPONSES)
