"""Session helpers: the shared work folder and a session builder for local use."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage (HDFS, object store) and is
    used as is. Only when a session has no such setting (a local session in a
    notebook or test) is a fresh local folder created and set as the
    checkpoint folder, so ``DataFrame.checkpoint()`` and run folders agree. On a
    cluster a local folder would not be shared, so the setting is required there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(path)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared folder for one job's files."""
    return f"{shared_dir(spark)}/quayside/{purpose}-{uuid.uuid4().hex[:12]}"


def runs_root(spark: SparkSession) -> str:
    """Default root under which run namespaces keep their Parquet tables."""
    return f"{shared_dir(spark)}/quayside/runs"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings that hold for what is defined and run inside the block."""
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def session_with(spark: SparkSession, settings: dict[str, str] | None = None) -> SparkSession:
    """A session of the same application with the caller's SQL settings, then the given ones.

    The caller's own session stays as it is.
    """
    session = spark.newSession()
    for setting in spark.sql("SET").collect():
        if setting["key"].startswith("spark.sql.") and session.conf.isModifiable(setting["key"]):
            session.conf.set(setting["key"], setting["value"])
    for key, value in (settings or {}).items():
        session.conf.set(key, value)
    return session


def even_session(spark: SparkSession) -> SparkSession:
    """A session in which the memory of one task doesn't grow with the tables.

    Scans take small splits. Shuffles begin with 200 partitions, which are then joined up to a fixed size; with more,
    writing them would sort rows in memory. A
    join whose smaller side has only small partitions hashes these instead of sorting both sides, so the rows of a
    frequent key pass through without being held.
    """
    return session_with(spark, {
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    })


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quayside") -> SparkSession:
    """A local session with the settings the jobs are written for.

    AQE stays on so joins switch to broadcast only after the real size of a
    side is measured, skewed join partitions are split, and small shuffle
    partitions are coalesced. Timestamps are read without a zone shift.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
