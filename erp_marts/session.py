"""Session defaults and the shared work area.

Every job runs on a session that a scheduler or a notebook hands in; these
helpers only fill in what the caller left unset.  Jobs that keep state between
runs (stored tables, stream checkpoints, batch logs) place it under the shared
folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC so that ``timestamp_ntz`` arithmetic is
#: zone-free, ANSI arithmetic so that overflows fail loudly, and adaptive
#: execution so that joins and partition counts are re-planned from runtime
#: statistics (broadcast only when a side is measured small, skew splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "erp_marts",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library defaults.

    ``master`` is only for local runs; on a cluster the launcher sets it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the session defaults that are safe to change at runtime."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``.

    When a local session names none (a laptop or a test), the SQL warehouse folder
    is used instead and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint`` writes to the same reliable place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_erp_marts_state")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of ``purpose``."""
    return posixpath.join(shared_root(spark), "erp_marts", purpose, uuid.uuid4().hex)
