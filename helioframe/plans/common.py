"""Shared plumbing for the named jobs: session setup and table access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helioframe.session import use_utc
from helioframe.sources.tables import read_table


def tables(spark: SparkSession, base_dir: str):
    """Pin UTC and return a reader ``t(name)`` over ``base_dir``."""
    use_utc(spark)

    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    return t
