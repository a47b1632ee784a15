"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes, over views named after the layer tables,
the same rows as the job of that name.  The test-suite runs both and compares
them; the SQL is a specification, never executed by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
