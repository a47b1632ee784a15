"""Publishing the layer tables in the session's catalog, documented and readable by name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from helioframe.plans import gold
from helioframe.plans.common import tables
from helioframe.session import new_run_dir
from helioframe.sources.descriptions import COLUMN_COMMENTS, TABLE_COMMENTS

# Namespaces of the catalog and the tables they hold.
STORED_LAYERS = {
    "bronze": ["raw_vector_responses", "raw_event_responses"],
    "silver": ["state_vectors", "space_weather_events", "enriched_hours"],
}
GOLD_JOBS = {
    "mission_timeline": gold.build_timeline,
    "serving_timeline": gold.serving_timeline,
    "serving_events": gold.serving_events,
    "daily_activity_summary": gold.daily_activity_summary,
}


def _text(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(df: DataFrame, layer: str, name: str, path: str | None = None) -> str:
    """Make ``df`` the whole content of the catalog table ``layer.name``; returns that name.

    The rows are written to a new folder first (``path``, if given).  Pointing the table to it is one
    change in the catalog, so a reader finds the old rows or the new ones.  Columns
    that an existing table lacks are added to it.
    """
    spark = df.sparkSession
    path = path or new_run_dir(spark, f"published-{name}")
    df.write.parquet(path)
    table = f"{layer}.{name}"
    columns = {f.name: f"`{f.name}` {f.dataType.simpleString()} COMMENT {_text(COLUMN_COMMENTS[f.name])}" for f in df.schema}
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(columns.values())}) USING parquet "
        f"LOCATION {_text(path)} COMMENT {_text(TABLE_COMMENTS[name])} TBLPROPERTIES ('layer' = {_text(layer)})"
    )
    added = [column for c, column in columns.items() if c not in spark.table(table).columns]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_text(path)}")
    spark.catalog.refreshTable(table)
    return table


def describe_table(spark: SparkSession, table: str) -> list[tuple]:
    """Name, layer, column, type, comment and row count, as the catalog and a reader give them."""
    layer = spark.sql(f"SHOW TBLPROPERTIES {table} ('layer')").first()["value"]
    found = spark.table(table)
    rows = found.count()
    name = table.split(".")[-1]
    return [
        (name, layer, f.name, f.dataType.simpleString(), f.metadata.get("comment"), rows) for f in found.schema
    ]


def publish_layer_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish all nine layer tables; one row per table and column that a SQL reader finds."""
    stored = tables(spark, base_dir)
    sources = {(layer, name): partial(stored, name) for layer, names in STORED_LAYERS.items() for name in names}
    sources |= {("gold", name): partial(job, spark, base_dir) for name, job in GOLD_JOBS.items()}
    found = []
    for (layer, name), source in sources.items():
        found += describe_table(spark, publish_table(source(), layer, name))
    return spark.createDataFrame(
        found,
        "table_name string, layer string, column_name string, data_type string, comment string, row_count bigint",
    )
