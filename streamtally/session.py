"""Session settings and the shared working folder.

Streaming checkpoints, published state tables and replay spools must live on
storage every executor can reach, so the library places them under the
cluster's ``spark.checkpoint.dir``. It never invents a machine-local folder:
when the setting is missing it raises, and only callers that own a local
session (tests, local runs) set one first with :func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Settings a job of this library expects: UTC timestamps (hour buckets are UTC
# hours), adaptive execution for runtime broadcast and skew handling, and the
# RocksDB state store so that unbounded keyed state spills to disk.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "streamtally",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings of :data:`RECOMMENDED_CONF` to a running session.

    The state store provider is only applied while unset, because a streaming
    checkpoint keeps the provider it was created with.
    """
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the cluster names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming state and published "
            "tables need a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, make_local_dir: Callable[[], str]) -> str:
    """Name a checkpoint folder only where the session names none.

    ``make_local_dir`` is called only in that case; it is meant for local
    sessions such as tests, while a cluster names its own shared folder.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(make_local_dir())
        return checkpoint_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``.

    Every call gets its own folder, so two runs never share checkpoints or
    published tables unless the caller passes the same folder on purpose.
    """
    return f"{checkpoint_root(spark)}/streamtally/{job}/{uuid.uuid4().hex}"
