"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Instants in every table are UTC; date, hour and text-without-zone parsing
# must not depend on where the driver happens to run.
UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC before any plan is analysed.

    Also lets the last value win where a JSON object repeats a key, instead of
    rejecting the whole document.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset (a
    local session) the warehouse folder is used and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        if current.isDefined():
            configured = current.get()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_helioframe_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder for one run."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"

