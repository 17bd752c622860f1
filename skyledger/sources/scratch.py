"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.storage import Storage, qualify_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Reference count of active `shuffles_released` contexts per session.
_releasing, _releasing_lock = Counter(), Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without it."""
    return qualify_path(spark, _checkpoint_folder(spark))


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage."""
    return f"{shared_folder(spark)}/skyledger-{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = new_folder(spark, label)
    Storage(spark, folder).create_temporary(folder)
    return folder


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that all downstream readers see the same rows and partitions."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet folder, deleted on application exit, and read it back.

    Use this in iterative jobs: a checkpoint inherits its plan's size estimate, which every
    self-join squares, whereas a Parquet table reports its actual size.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    df.write.parquet(folder, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the session already configures it.

    Shuffle files otherwise accumulate until JVM garbage collection runs. This suits jobs that
    materialize each step's output and so never reuse a shuffle.
    """
    with _releasing_lock:
        if (
            manages_conf := _releasing[spark]
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        ):
            _releasing[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _releasing_lock:
            if manages_conf:
                _releasing[spark] -= 1
                if not _releasing[spark]:
                    del _releasing[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="skyledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder
