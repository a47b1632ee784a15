"""Steps shared by the corpus operators: written intermediates, row keys, sized broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioframe.session import new_run_dir

# Largest intermediate table, in rows, that is broadcast.  Such tables hold a
# few narrow columns, so this stays below some tens of megabytes.
BROADCAST_ROWS = 200_000


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One corpus table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back.

    The lineage ends here: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if its counted size allows, else leave the join to Spark."""
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not their text; equal rows share a key."""
    return F.xxhash64(text)


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` (all columns, so that none can clash), ``doc_id``, ``text`` and ``text_key``."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{id_col}`").alias("doc_id"),
        F.col(f"`{text_col}`").alias("text"),
    ).withColumn("text_key", text_key(F.col("text")))


def with_fields(schema: T.StructType, **added: str) -> T.StructType:
    """A new schema with further columns, given by name and SQL type."""
    return T.StructType([*schema.fields, *(T.StructField(n, T.DataType.fromDDL(kind)) for n, kind in added.items())])
