"""Session helpers: a session for command-line runs and the shared scratch folder.

Jobs cut lineage with ``DataFrame.checkpoint`` and write intermediate tables
into the folder the cluster names in ``spark.checkpoint.dir``. Those tables go
when the ``scratch_tables`` block ends that they were written in, or else with
the session. On a cluster that
folder must be shared storage (HDFS, object store). Only a local-mode session
without the setting gets a private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_open_block: ContextVar[list[str] | None] = ContextVar("scratch folders of the open block", default=None)


def build_session(master: str | None = None, app_name: str = "starloom") -> SparkSession:
    """A session with adaptive execution on and the web UI off, which deletes checkpoints out of use."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first if it is missing.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    Only a local-mode session may fall back to a fresh temporary folder; a
    cluster session without the setting is an error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage"
            )
        configured = tempfile.mkdtemp(prefix="starloom-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Have ``path``, a folder made by this session, deleted when the session's JVM ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``staged`` writes inside this block when it ends.

    Whatever reads them must be written or collected by then.
    """
    paths: list[str] = []
    outer = _open_block.set(paths)
    try:
        yield
    finally:
        _open_block.reset(outer)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def staged(df: DataFrame, label: str, *, keep: bool = False) -> DataFrame:
    """``df`` written once to shared scratch storage and read back.

    What follows can read the rows several times without computing them again,
    always sees the same values, and survives lost executors. With ``keep`` the
    rows outlast the open ``scratch_tables`` block.
    """
    path = scratch_path(df.sparkSession, label)
    block = None if keep else _open_block.get()
    if block is None:
        delete_at_end(df.sparkSession, path)
    else:
        block.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` itself if its rows come straight from files, so that reading them again costs little; else ``staged``.

    Rows that are shuffled, limited, made up or not the same each time are staged.
    """
    query = df._jdf.queryExecution()
    plan = query.executedPlan().toString()
    again = re.search(r"(?<!Broadcast)Exchange|Limit|Sample|ExistingRDD|InMemoryTableScan|Python|Arrow|Pandas", plan)
    return df if "FileScan" in plan and not again and query.optimizedPlan().deterministic() else staged(df, label)
