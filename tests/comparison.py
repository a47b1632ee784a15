"""Order-free comparison of two result tables after normalising values."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pandas as pd

# Columns stamped with the wall clock; never compared.
FREE_COLUMNS = {"processed_at"}


def _value(x):
    if x is None:
        return "None"
    if isinstance(x, (list, np.ndarray)):
        return str([_value(i) for i in x])
    if isinstance(x, dict):
        return str({k: _value(v) for k, v in x.items()})
    if hasattr(x, "asDict"):
        return _value(x.asDict())
    try:
        if pd.isna(x):
            return "None"
    except (TypeError, ValueError):
        pass
    if isinstance(x, pd.Timestamp):
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return str(x.to_datetime64().astype("datetime64[us]"))
    if isinstance(x, (dt.date, dt.datetime)):
        return _value(pd.Timestamp(x))
    if isinstance(x, (bool, np.bool_)):
        return str(bool(x))
    if isinstance(x, (int, np.integer)):
        return str(int(x))
    if isinstance(x, (float, np.floating)):
        if math.isfinite(x) and float(x).is_integer():
            return str(int(x))
        return f"{float(x):.9g}"
    if isinstance(x, str) and x[:1] in "{[":
        # JSON text is compared as a JSON value: key order and spacing are free.
        try:
            return json.dumps(json.loads(x), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        except ValueError:
            return x
    return str(x)


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df[[c for c in df.columns if c not in FREE_COLUMNS]].copy()
    for c in df.columns:
        df[c] = [_value(x) for x in df[c].astype(object).tolist()]
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def differences(expected: pd.DataFrame, actual: pd.DataFrame) -> str:
    """Empty text when both tables hold the same rows (as multisets)."""
    e, a = normalise(expected), normalise(actual)
    if list(e.columns) != list(a.columns):
        return f"columns differ: {list(e.columns)} vs {list(a.columns)}"
    if len(e) != len(a):
        return f"row counts differ: {len(e)} vs {len(a)}"
    bad = e.merge(a, how="outer", indicator=True)
    bad = bad[bad["_merge"] != "both"]
    if len(bad) or not e.equals(a):
        return bad.head(10).to_string()[:3000] or "row multiplicities differ"
    return ""
