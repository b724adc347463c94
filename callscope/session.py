"""Spark session settings and the shared work folder used for staging."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every callscope job relies on: wall-clock UTC arithmetic, adaptive
# execution (partition coalescing and skew-join splitting), Arrow batches
# capped by bytes (a recording row can hold hundreds of megabytes, so a
# record-count cap alone could hand one Python worker gigabytes), and no
# web UI.
BASE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "callscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Limits for rows of up to some megabytes each, whose number alone says little.
_LARGE_ROWS = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
}

# A partition for every file.  Within one, Spark holds a file's last rows, with the
# page that they are from, until it has read the first ones of the next file.
_LONE_FILES = {"spark.sql.files.openCostInBytes": str(1 << 30)}


@contextmanager
def large_rows(spark: SparkSession, lone_files: bool = False
               ) -> Iterator[None]:
    """Let Spark read and hand over few rows at once in the jobs started here,
    whatever the session says.  Its own settings hold again afterwards.
    ``lone_files`` gives each file that is read a partition of its own."""
    settings = _LARGE_ROWS | (_LONE_FILES if lone_files else {})
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executor_count(spark: SparkSession) -> int:
    """The executors that run now; one in local mode."""
    known = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return max(1, len(known) - 1)  # Spark's driver is one of them


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Staged tables and lineage cuts go here, never to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; callscope stages intermediate "
            "tables in that shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/callscope-{purpose}-{uuid.uuid4().hex[:12]}"
