"""Ordered-neighbour lookups within a key, without one task per key.

A window partitioned only by a key (a tracked body, a mission) sends all of
that key's rows to one task; a key holding a third of the data would then
run alone.  These helpers partition by (key, time bucket) instead:

* inside a bucket, ordinary windows find the nearest value before and after
  each row;
* a small per-(key, bucket) summary carries the last value of earlier
  buckets and the first value of later buckets across bucket borders.

The summary has one row per key and bucket, so its window partitions stay
tiny whatever the skew.  With no key at all (a single series such as the
distinct event times of the whole record) the summary window is global, over
one row per day of the record: its size follows the time span, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def bucket_of(ts: Column, bucket_micros: int = DAY_MICROS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_micros))


def nearest_values(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    order_cols: list[Column],
    value: Column,
    include_current: bool = True,
    bucket_micros: int = DAY_MICROS,
    prev_name: str = "_prev",
    next_name: str = "_next",
) -> DataFrame:
    """Add the nearest non-NULL ``value`` before and after each row.

    Rows are ordered by ``order_cols`` (which must start with ``time_col``)
    within ``keys``.  With ``include_current`` the row itself counts as its
    own neighbour when its value is not NULL.
    """
    d = df.withColumn("_nv_bucket", bucket_of(F.col(time_col), bucket_micros)).withColumn(
        "_nv_value", value
    ).withColumn("_nv_order", F.struct(*order_cols))
    part = [*keys, "_nv_bucket"]
    before_end = 0 if include_current else -1
    after_start = 0 if include_current else 1
    w_prev = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, before_end
    )
    w_next = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(
        after_start, Window.unboundedFollowing
    )
    d = d.withColumn("_nv_in_prev", F.last("_nv_value", ignorenulls=True).over(w_prev))
    d = d.withColumn("_nv_in_next", F.first("_nv_value", ignorenulls=True).over(w_next))

    order_if_value = F.when(F.col("_nv_value").isNotNull(), F.col("_nv_order"))
    summary = d.groupBy(*part).agg(
        F.max_by("_nv_value", order_if_value).alias("_nv_last"),
        F.min_by("_nv_value", order_if_value).alias("_nv_first"),
    )
    w_b_prev = Window.partitionBy(*keys).orderBy("_nv_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    w_b_next = Window.partitionBy(*keys).orderBy("_nv_bucket").rowsBetween(
        1, Window.unboundedFollowing
    )
    summary = summary.select(
        *part,
        F.last("_nv_last", ignorenulls=True).over(w_b_prev).alias("_nv_carry_prev"),
        F.first("_nv_first", ignorenulls=True).over(w_b_next).alias("_nv_carry_next"),
    )
    joined = d.join(summary, part, "left")
    return joined.withColumn(
        prev_name, F.coalesce(F.col("_nv_in_prev"), F.col("_nv_carry_prev"))
    ).withColumn(
        next_name, F.coalesce(F.col("_nv_in_next"), F.col("_nv_carry_next"))
    ).drop(
        "_nv_bucket", "_nv_value", "_nv_order", "_nv_in_prev", "_nv_in_next",
        "_nv_carry_prev", "_nv_carry_next",
    )


def successors(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    payload: list[str],
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """Add ``_succ``: the payload struct of the next row (by time) within ``keys``."""
    row = F.struct(*[F.col(c) for c in payload])
    return nearest_values(
        df, keys, time_col, [F.col(time_col)], row, include_current=False,
        bucket_micros=bucket_micros, next_name="_succ", prev_name="_pred",
    )
