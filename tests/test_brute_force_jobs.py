"""Jobs without reference SQL, checked against plain Python or exact rank bounds."""

from __future__ import annotations

import bisect
import datetime as dt
import json
import math
import sys
from collections import defaultdict
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))
from comparison import differences
from helioframe.plans import event_reports, series_reports
from helioframe.sources.contracts import SPACE_WEATHER_EVENTS

FOLDERS = ["sf0.01", "odd"]


def _rows(folder: Path, name: str):
    rows = pq.read_table(folder / f"{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_linked_event_components_match_union_find(spark, data_root, folder_name):
    folder = data_root / folder_name
    edges = event_reports.linked_event_edges(spark, str(folder)).collect()
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for e in edges:
        ra, rb = find(e.event_id), find(e.linked_activity_id)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = pd.DataFrame(
        [(n, min(g), len(g)) for g in groups.values() for n in g],
        columns=["node_id", "component_id", "component_size"],
    )
    actual = event_reports.linked_event_components(spark, str(folder)).toPandas()
    assert not (problem := differences(expected, actual)), problem


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_distance_quantiles_stay_within_rank_bound(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    latest = series_reports.latest_vectors_per_hour(spark, folder).withColumn(
        "d", F.sqrt(F.col("x_km") ** 2 + F.col("y_km") ** 2 + F.col("z_km") ** 2)
    )
    exact = defaultdict(list)
    for r in latest.select("mission_name", "target_body", "center", "d").collect():
        exact[(r.mission_name, r.target_body, r.center)].append(r.d)
    approx = series_reports.approx_distance_quantiles(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        values = sorted(exact[(r.mission_name, r.target_body, r.center)])
        n = len(values)
        assert r.points == n
        for p, got in [(0.5, r.p50_distance_km), (0.9, r.p90_distance_km), (0.99, r.p99_distance_km)]:
            target = math.ceil(p * n)
            lo = bisect.bisect_left(values, got) + 1
            hi = bisect.bisect_right(values, got)
            assert got in values
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_distinct_events_daily_within_error(spark, data_root, folder_name):
    folder = data_root / folder_name
    exact = defaultdict(set)
    for r in _rows(folder, "space_weather_events"):
        if r["event_time"] is None:
            continue
        key = (r["event_id"],) if r["event_id"] is not None else (
            None, r["event_time"], r["class_type"], r["location"], r["source_location"])
        exact[r["event_time"].date()].add((r["event_type"], key))
    got = {r.day: r.approx_events for r in event_reports.approx_distinct_events_daily(spark, str(folder)).collect()}
    assert set(got) == set(exact)
    for day, keys in exact.items():
        e = len(keys)
        assert abs(got[day] - e) <= (5 if e < 100 else 0.05 * e)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_resample_matches_python_interpolation(spark, data_root, folder_name):
    folder = data_root / folder_name
    missions = {m["mission_name"]: m for m in _rows(folder, "missions")}
    latest = series_reports.latest_vectors_per_hour(spark, str(folder)).toPandas()
    comps = ["x_km", "y_km", "z_km", "vx_km_s", "vy_km_s", "vz_km_s"]
    out = []
    for (mission, body, center), g in latest.groupby(["mission_name", "target_body", "center"]):
        if mission not in missions:
            continue
        m = missions[mission]
        g = g.sort_values("observation_timestamp_utc")
        times = [pd.Timestamp(t).to_pydatetime() for t in g["observation_timestamp_utc"]]
        values = g[comps].values.tolist()
        start = dt.datetime.combine(m["mission_start_date"], dt.time())
        end = dt.datetime.combine(m["mission_end_date"], dt.time())
        step = dt.timedelta(minutes=m["step_minutes"])
        t = start
        while t <= end:
            if times[0] <= t <= times[-1]:
                i = bisect.bisect_left(times, t)
                if times[i] == t:
                    out.append((mission, body, center, t, *values[i], False))
                else:
                    t0, t1, v0, v1 = times[i - 1], times[i], values[i - 1], values[i]
                    f = (t - t0) / (t1 - t0)
                    out.append((mission, body, center, t, *[a + (b - a) * f for a, b in zip(v0, v1)], True))
            t += step
    expected = pd.DataFrame(out, columns=["mission_name", "target_body", "center",
                                          "observation_timestamp_utc", *comps, "interpolated"])
    actual = series_reports.resample_vectors_to_grid(spark, str(folder)).toPandas()
    assert not (problem := differences(expected, actual)), problem


def _chosen_copy_order(a, b):
    """Negative when copy ``a`` is chosen before ``b`` by the catalog rule."""
    for field in ["bronze_ingested_at", "source_ingestion_run_id", "source_response_hash"]:
        if a[field] != b[field]:
            return -1 if a[field] > b[field] else 1
    va, vb = a["version_id"], b["version_id"]
    if va != vb:
        if va is None or vb is None:
            return 1 if va is None else -1
        return -1 if va > vb else 1
    for field in ["class_type", "location", "note"]:
        x, y = a[field], b[field]
        if x != y:
            if x is None or y is None:
                return -1 if x is None else 1
            return -1 if x < y else 1
    return 0


_EVENT_COLUMNS = [f.name for f in SPACE_WEATHER_EVENTS.fields]


def _row_order(a, b):
    """Tie-break: the greatest instrument list wins, then the greatest row, column by column, NULL lowest."""
    for c in ["instruments_json", *_EVENT_COLUMNS]:
        x, y = a[c], b[c]
        if x != y:
            if x is None or y is None:
                return 1 if x is None else -1
            return -1 if x > y else 1
    return 0


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_instrument_usage_matches_python(spark, data_root, folder_name):
    import functools

    def order(a, b):
        return _chosen_copy_order(a, b) or _row_order(a, b)

    folder = str(data_root / folder_name)
    copies = defaultdict(list)
    for r in _rows(data_root / folder_name, "space_weather_events"):
        key = (r["event_type"],) + ((r["event_id"],) if r["event_id"] is not None else (
            None, r["event_time"], r["class_type"], r["location"], r["source_location"]))
        copies[key].append(r)
    counts = defaultdict(set)
    for key, rows in copies.items():
        r = sorted(rows, key=functools.cmp_to_key(order))[0]
        try:
            items = json.loads(r["instruments_json"]) if r["instruments_json"] else []
        except ValueError:
            items = []
        if not isinstance(items, list):
            continue
        for it in items:
            if isinstance(it, dict) and isinstance(it.get("displayName"), str):
                counts[(r["event_type"], it["displayName"])].add(key)
    expected = pd.DataFrame([(k[0], k[1], len(v)) for k, v in counts.items()],
                            columns=["event_type", "instrument", "events"])
    actual = event_reports.instrument_usage(spark, folder).toPandas()
    assert not (problem := differences(expected, actual)), problem


# --- band join against a nested loop ------------------------------------------------

_BASE = dt.datetime(2031, 1, 1)
minutes = st.one_of(st.integers(min_value=0, max_value=96 * 60), st.integers(min_value=0, max_value=96).map(lambda h: 60 * h))


def test_activity_forecast_matches_python(spark, data_root):
    from helioframe.plans import forecast

    folder = data_root / "sf0.01"
    hours = _rows(folder, "enriched_hours")
    events = [e for e in _rows(folder, "space_weather_events") if e["event_time"] is not None]
    origin = {}
    for h in hours:
        m = h["mission_name"]
        origin[m] = max(origin.get(m, h["observation_timestamp_utc"]), h["observation_timestamp_utc"])
    expected = {}
    six = dt.timedelta(hours=6)
    for m, t0 in origin.items():
        known = [e for e in events if e["mission_name"] == m and e["event_time"] <= t0]
        for k in range(1, forecast.FORECAST_HOURS + 1):
            t = t0 + dt.timedelta(hours=k)
            near = [e for e in known if abs(e["event_time"] - t) <= six]
            count = sum(e["event_id"] is not None for e in near)
            has_m = any((e["class_type"] or "").startswith("M") for e in near)
            has_x = any((e["class_type"] or "").startswith("X") for e in near)
            level = ("high" if has_x else "moderate" if has_m or count >= 3
                     else "low" if count > 0 else "none")
            expected[(m, k)] = (count, level)
    got = {(r.mission_name, r.horizon_hours): (r.known_nearby_event_count, r.forecast_level)
           for r in forecast.activity_level_forecast(spark, str(folder)).collect()}
    assert got == expected


def test_serving_tables_report_the_rows_they_wrote(spark, data_root):
    from helioframe.plans import gold, stages

    folder = str(data_root / "sf0.01")
    counts = {r.table_name: r.row_count for r in stages.build_serving_tables(spark, folder).collect()}
    assert counts == {
        "serving_timeline": gold.serving_timeline(spark, folder).count(),
        "serving_events": gold.serving_events(spark, folder).count(),
        "daily_activity_summary": gold.daily_activity_summary(spark, folder).count(),
    }
