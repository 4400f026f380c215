"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tickwise") -> SparkSession:
    """A session for command-line runs and tests.

    On a cluster, submit with the cluster's own master and settings; the library
    only needs a UTC session time zone, ANSI arithmetic and adaptive execution.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        # small local inputs would otherwise be coalesced into one task per stage
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.serializer", "org.apache.spark.serializer.KryoSerializer")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only for local sessions.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting always
    wins.  A local session without it (a laptop, a test) gets a fresh local folder.
    On a cluster a local folder would scatter the data over the executors' disks, so
    a missing setting fails there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise RuntimeError(
            f"spark.checkpoint.dir is not set for master {master}; name a folder that the driver and all executors share"
        )
    local = tempfile.mkdtemp(prefix="tickwise-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    return local


_scratch: set[str] = set()  # folders named by this process
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)  # those of the innermost passing_tables block


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and continue from the stored copy.

    Used where an intermediate result feeds several branches of a plan: it is not
    recomputed per branch, a lost executor re-reads the stored copy instead of
    recomputing it, and each branch reads only the columns it needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run's tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    _scratch.add(path)
    if _passing.get() is not None:
        _passing.get().append(path)
    return path


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables made within, once the block ends; what it computes must be written elsewhere by then.

    Work that repeats, such as the micro-batches of a stream, would otherwise fill the shared folder.
    Only tables made in the same thread count, so jobs side by side keep theirs.
    """
    own: list[str] = []
    outer = _passing.set(own)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in own:
            discard(spark, path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder inside one that ``scratch_path`` named in this run; anything else is refused."""
    if not any(path.startswith(f"{own}/") or path == own for own in _scratch):
        raise ValueError(f"{path} was not made by this run")
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(found, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark can reach; other errors are raised."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
