"""Plain-Python versions of the event parsers, used as test oracles.

They follow the documented rules row by row with the standard library
(``json``, ``datetime.fromisoformat``), independently of the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import json

DEFAULT_MISSION = "longbaseline_survey"
TIME_KEYS = ["eventTime", "beginTime", "peakTime", "endTime", "submissionTime"]


def iso_instant(value):
    """ISO 8601 text to a naive UTC datetime; None for missing, empty or invalid."""
    if not isinstance(value, str) or not value.strip():
        return None
    text = value.strip()
    if text.endswith(("Z", "z")):
        text = text[:-1] + "+00:00"
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    return None


def _json(v):
    return None if v is None else json.dumps(v, sort_keys=True)


def flatten(rows):
    """Rows of (run, hash, type, endpoint, status, body, mission, ingested_at) to event dicts."""
    out = []
    for r in rows:
        if r["response_status_code"] != 200 or r["response_body"] is None:
            continue
        kind = r["event_type"] if r["event_type"] is not None else r["source_endpoint"]
        try:
            doc = json.loads(r["response_body"])
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        for pos, e in enumerate(doc):
            if not isinstance(e, dict):
                continue
            own = e.get(f"{kind.lower()}ID")
            event_id = own if own not in (None, "") else e.get("activityID")
            time_text = e.get("eventTime") if e.get("eventTime") not in (None, "") else e.get("beginTime")
            out.append({
                "source_ingestion_run_id": r["ingestion_run_id"],
                "source_response_hash": r["response_hash"],
                "array_position": pos,
                "event_type": kind,
                "event_id": _text(event_id),
                "catalog": _text(e.get("catalog")),
                "event_time": iso_instant(time_text),
                "event_start_time": iso_instant(e.get("beginTime")),
                "event_peak_time": iso_instant(e.get("peakTime")),
                "event_end_time": iso_instant(e.get("endTime")),
                "submission_time": iso_instant(e.get("submissionTime")),
                "version_id": _int(e.get("versionId")),
                "location": _text(e.get("location")),
                "source_location": _text(e.get("sourceLocation")),
                "active_region_number": _int(e.get("activeRegionNum")),
                "class_type": _text(e.get("classType")),
                "link": _text(e.get("link")),
                "instruments_json": _json(e.get("instruments")),
                "linked_events_json": _json(e.get("linkedEvents")),
                "sent_notifications_json": _json(e.get("sentNotifications")),
                "note": _text(e.get("note")),
                "mission_name": r["mission_name"] or DEFAULT_MISSION,
                "bronze_ingested_at": r["ingested_at"],
            })
    return out


def natural_key(e):
    if e["event_id"] is not None:
        return (e["event_id"],)
    return (None, e["event_time"], e["class_type"], e["location"], e["source_location"])


def latest_copies(flat):
    """One row per (mission, type, natural key): latest ingest, run, hash, position."""
    best = {}
    for e in flat:
        key = (e["mission_name"], e["event_type"], natural_key(e))
        order = (e["bronze_ingested_at"], e["source_ingestion_run_id"], e["source_response_hash"],
                 e["array_position"])
        if key not in best or order > best[key][0]:
            best[key] = (order, e)
    rows = []
    for _, e in best.values():
        e = dict(e)
        e.pop("array_position")
        rows.append(e)
    return rows


def parse_problems(rows):
    """(run, hash, type, position, field, reason) for every dropped or nulled piece."""
    out = []
    for r in rows:
        if r["response_status_code"] != 200:
            continue
        kind = r["event_type"] if r["event_type"] is not None else r["source_endpoint"]
        base = (r["ingestion_run_id"], r["response_hash"], kind)
        if r["response_body"] is None:
            out.append(base + (None, None, "null_body"))
            continue
        try:
            doc = json.loads(r["response_body"])
        except ValueError:
            out.append(base + (None, None, "invalid_json"))
            continue
        if not isinstance(doc, list):
            out.append(base + (None, None, "not_array"))
            continue
        for pos, e in enumerate(doc):
            if not isinstance(e, dict):
                out.append(base + (pos, None, "not_object"))
                continue
            for k in TIME_KEYS:
                v = e.get(k)
                if isinstance(v, str) and v.strip() and iso_instant(v) is None:
                    out.append(base + (pos, k, "invalid_time"))
    return out
