"""Physical plans have the intended shape at any scale."""

from __future__ import annotations

import contextlib
import io
from itertools import takewhile

import pytest

from helioframe.plans import event_reports, gold, series_reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [ gold.mission_daily_report,
     series_reports.nearby_event_pairs, series_reports.join_window_sensitivity],
)
def test_band_joins_use_equi_joins(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.01")))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job",
    [gold.build_timeline, gold.serving_timeline, event_reports.event_quiet_gaps,
     event_reports.rolling_24h_event_counts, series_reports.vector_continuity_check,
     series_reports.activity_episodes, series_reports.nearest_event_per_observation],
)
def test_no_window_runs_in_a_single_partition(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.01"))).splitlines()
    for i, line in enumerate(plan):
        if line.startswith("(") and line.split(") ", 1)[-1].strip() == "Window":
            arguments = next(a for a in plan[i:] if a.startswith("Arguments:"))
            order_spec = arguments.rsplit("], [", 1)[-1]
            if order_spec.startswith("_nv_bucket") and order_spec.count(",") == 0:
                # A per-day summary of a single series: one row per day of the record.
                continue
            # exprs, partition spec, order spec: a global window has no partition spec.
            assert arguments.count("], [") >= 2, arguments


@pytest.mark.parametrize(
    "job",
    [ gold.daily_activity_summary,
     event_reports.global_event_catalog, series_reports.latest_vectors_per_hour],
)
def test_no_python_runs_on_executors(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.01")))
    for marker in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert marker not in plan


def _below(plan: str, operator: str) -> list[str]:
    """The part of a plan below each ``operator``."""
    lines, found = plan.splitlines(), []
    for i, line in enumerate(lines):
        if f"- {operator}" in line:
            depth = line.index("- ")
            inner = takewhile(lambda x: "- " in x and x.index("- ") > depth, lines[i + 1:])
            found.append("\n".join(inner))
    return found


@pytest.mark.parametrize("job", [series_reports.mission_coverage_gaps, series_reports.resample_vectors_to_grid])
def test_an_unfolded_grid_is_not_sent_to_every_task(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.01")))
    assert "Generate" in plan
    # Aggregates of the grid are small again.
    assert not [p for p in _below(plan, "BroadcastExchange") if "Generate" in p and "Aggregate" not in p]


def test_copies_of_vectors_are_dealt_out_before_they_are_sorted(spark, data_root):
    plan = _plan(series_reports.latest_vectors_per_hour(spark, str(data_root / "sf0.01")))
    assert _below(plan, "Exchange")
    assert not [p for p in _below(plan, "Exchange") if "Sort" in p]


def test_window_sensitivity_shuffles_no_pairs(spark, data_root):
    plan = _plan(series_reports.join_window_sensitivity(spark, str(data_root / "sf0.01"))).splitlines()
    # Nodes are numbered from the leaves up: behind the join only the totals travel.
    nodes = [line.split(") ", 1)[1].strip() for line in plan if line.startswith("(") and ") " in line]
    join = next(i for i, node in enumerate(nodes) if "Join" in node)
    assert nodes[join:].count("Exchange") == 1
    assert nodes[:join].count("Exchange") <= 3
