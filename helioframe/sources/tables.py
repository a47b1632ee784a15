"""Reading and writing layer tables stored as Parquet under a base folder.

A layer table is ``<base_dir>/<name>.parquet`` (a file or a folder of part
files).  Writers never pass data through the driver:

* ``append_by_name``   appends through the contract's column list
* ``replace_partitions`` replaces only the partitions present in the frame
  (dynamic partition overwrite), optionally clearing listed partitions
* ``replace_keys``     replaces all rows of the keys present in the frame, in a
  table with a fixed number of folders
* ``replace_all_keys`` replaces the whole content of such a table
* ``replace_whole``    writes a complete new version next to the old ones
  and reads always pick the newest committed version, so readers never see
  a half-written table
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioframe.session import new_run_dir
from helioframe.sources.contracts import TABLES, cast_to, conform, require_non_null

_VERSION_PREFIX = "version="
# Spark reads no folder that begins with "_" and has no "=".
_HIDDEN_PREFIX = "_version-"
# Column that names the folders of a table written by ``replace_keys``, and their
# number; it has to stay the same for the life of a table.
BUCKET = "key_bucket"
KEY_BUCKETS = 32


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of Parquet files with partition values as text (a mission ``007`` stays ``007``)."""
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return spark.read.parquet(path)
    finally:
        spark.conf.set(key, before)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one layer table, cast to its contract when it has one."""
    df = read_partitioned(spark, table_path(base_dir, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    present = [f for f in schema.fields if f.name in df.columns]
    return cast_to(df, present)


def append_by_name(df: DataFrame, path: str, schema: T.StructType, required: list[str] | None = None) -> None:
    """Append ``df`` by column name; a NULL in a ``required`` column fails the write."""
    require_non_null(conform(df, schema), required or []).write.mode("append").parquet(path)


# Characters escaped in partition folder names (Hive convention), plus controls.
_PATH_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^')


def partition_folder(column: str, value: str) -> str:
    """Folder name of a partition value, escaped as Spark writes it."""
    escaped = "".join(
        f"%{ord(c):02X}" if c in _PATH_ESCAPES or ord(c) < 0x20 else c for c in value
    )
    return f"{column}={escaped}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return set()
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {status.getPath().getName() for status in fs.listStatus(folder)}


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a folder of its own and return it as read from there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty ``_SUCCESS`` file in a folder, as Spark does after a write."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file).close()


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_column: str | list[str],
    cleared: list[str] | None = None,
) -> None:
    """Replace the partitions of ``partition_column`` that ``df`` holds.

    Other partitions stay untouched (dynamic partition overwrite; an empty
    frame changes nothing).  ``cleared`` lists partition values for which
    ``df`` has no rows and which must end empty: their existing folders are
    overwritten with an empty file.
    """
    columns = [partition_column] if isinstance(partition_column, str) else list(partition_column)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )
    if cleared:
        _empty_partitions(df, path, partition_column, cleared)


def _empty_partitions(df: DataFrame, path: str, partition_column: str, values: list[str]) -> None:
    """Overwrite the existing folders of ``values`` with an empty file each."""
    spark = df.sparkSession
    empty = spark.createDataFrame([], df.drop(partition_column).schema)
    for value in values:
        folder = f"{path.rstrip('/')}/{partition_folder(partition_column, value)}"
        if path_exists(spark, folder):
            empty.write.mode("overwrite").parquet(folder)


def bucket_of(*keys: str, buckets: int) -> Column:
    """Number of the folder, out of ``buckets``, that holds the rows of these key values."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, path: str, mode: str, placed: bool = False) -> None:
    """Write rows to the folders that their ``BUCKET`` column names, in few files.

    Small folders share a task, large ones are split.  ``overwrite`` replaces only the
    folders that ``df`` has rows for.  Rows that are ``placed`` come from such folders by
    the same key, so each task holds few folders already and nothing is shuffled.
    """
    rows = df if placed else df.hint("rebalance", BUCKET)
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def _replaced(staged: DataFrame, cleared: DataFrame | None, rows: list[Column]) -> tuple[DataFrame, Column]:
    """What ``rows`` give for the written and cleared rows, and the condition under which a stored row equals it."""
    names = [f"_row_{i}" for i in range(len(rows))]
    replaced = staged.select(*[c.alias(n) for c, n in zip(rows, names)])
    if cleared is not None:
        replaced = replaced.union(cleared.select(*rows))
    return replaced, reduce(and_, [c.eqNullSafe(F.col(n)) for c, n in zip(rows, names)])


def replace_keys(
    df: DataFrame,
    path: str,
    key: str,
    cleared: DataFrame | None = None,
    buckets: int = KEY_BUCKETS,
    rows: list[Column] | None = None,
) -> None:
    """Replace all stored rows of the ``key`` values that ``df`` holds; remove those of ``cleared``.

    Rows lie in ``buckets`` folders by the hash of their key, however many keys there
    are.  Only folders of written or cleared keys are rewritten, with their other rows
    as they were; if none of the keys is stored yet, the rows are just added.
    ``df`` may be computed from the table itself.  With ``rows``, only stored rows that equal
    a row of ``df`` in these expressions (NULL equals NULL) make way, not all of its key; the
    key has to be one of them.
    """
    spark = df.sparkSession
    df = df.withColumn(BUCKET, bucket_of(key, buckets=buckets))
    # Staged as they come, so that rows counted on the way are counted even if there are none.
    staged = written(df, new_run_dir(spark, "replaced-keys"))
    if not path_exists(spark, path):
        write_buckets(staged, path, "append")
        return
    replaced, same = _replaced(staged, cleared, [F.col(key)])
    replaced = replaced.distinct()
    stored = spark.read.schema(df.schema).parquet(path)
    # At most one number per folder and side.  Keys are few next to rows, so they tell the folders.
    found = staged.select(BUCKET, F.lit(False).alias("old")).union(
        stored.join(replaced, same, "left_semi").select(BUCKET, F.lit(True))
    ).distinct().collect()
    if rows:
        replaced, same = _replaced(staged, cleared, rows)
    filled, touched = {r[0] for r in found if not r.old}, {r[0] for r in found if r.old}
    if not touched:
        write_buckets(staged, path, "append")
        return
    # The folders are replaced when all rows are written, so they can be read meanwhile.
    others = stored.where(F.col(BUCKET).isin(list(filled | touched))).join(replaced, same, "left_anti")
    if touched - filled:
        others = written(others, new_run_dir(spark, "kept-rows"))
        filled |= {r[0] for r in others.select(BUCKET).distinct().collect()}
    write_buckets(staged.unionByName(others), path, "overwrite")
    _empty_partitions(df, path, BUCKET, [str(b) for b in touched - filled])


def replace_all_keys(df: DataFrame, path: str, key: str, buckets: int = KEY_BUCKETS, placed: bool = False) -> None:
    """Make ``df`` the whole content of a table written by ``replace_keys``; not computed from it.

    ``placed``: ``df`` comes row by row from another such table with this ``key``.
    """
    spark = df.sparkSession
    df = df.withColumn(BUCKET, bucket_of(key, buckets=buckets))
    before = {n for n in folder_names(spark, path) if n.startswith(f"{BUCKET}=")}
    write_buckets(df, path, "overwrite", placed)
    if before:
        filled = {partition_folder(BUCKET, str(r[0])) for r in df.select(BUCKET).distinct().collect()}
        _empty_partitions(df, path, BUCKET, [n.split("=")[1] for n in before - filled])


def _new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def replace_whole(df: DataFrame, path: str) -> str:
    """Write ``df`` as the new current version of the table at ``path``.

    The version is written to a hidden folder first; a failed write leaves the
    previous version current.  Then the previous version is hidden and the new one
    shown, both by renaming, so any Parquet reader of ``path`` finds one version
    (and its name in the column ``version``).
    """
    version = _new_version()
    root = path.rstrip("/")
    df.write.mode("errorifexists").parquet(f"{root}/{_HIDDEN_PREFIX}{version}")
    for name in _committed_folders(df.sparkSession, path):
        if name.startswith(_VERSION_PREFIX):
            _rename(df.sparkSession, f"{root}/{name}", f"{root}/{_HIDDEN_PREFIX}{name[len(_VERSION_PREFIX):]}")
    _rename(df.sparkSession, f"{root}/{_HIDDEN_PREFIX}{version}", f"{root}/{_VERSION_PREFIX}{version}")
    return version


def _rename(spark: SparkSession, source: str, target: str) -> None:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = jvm_path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(jvm_path(source), jvm_path(target)):
        raise OSError(f"could not rename {source} to {target}")


def _committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of complete versions, hidden ones included, oldest first."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    versions = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith((_VERSION_PREFIX, _HIDDEN_PREFIX)) and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            versions.append(name)
    return sorted(versions, key=lambda name: name.lstrip("_")[len(_VERSION_PREFIX):])


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest committed version written by ``replace_whole``."""
    versions = _committed_folders(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")


def rewrite_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with ``df`` (computed from it) in one switch.

    ``df`` is first written completely to a sibling folder; only then is the
    current folder renamed aside (kept, as ``<path>.replaced-<id>``) and the
    new one renamed into place, so readers find either the old table or the
    new one, never a half-written one.  Returns the folder holding the old data.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    staged = f"{path.rstrip('/')}.rewrite-{token}"
    kept = f"{path.rstrip('/')}.replaced-{token}"
    df.write.mode("errorifexists").parquet(staged)
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    Path = jvm.org.apache.hadoop.fs.Path
    if fs.exists(Path(path)) and not fs.rename(Path(path), Path(kept)):
        raise OSError(f"could not move {path} aside")
    if not fs.rename(Path(staged), Path(path)):
        raise OSError(f"could not move {staged} into place")
    return kept
