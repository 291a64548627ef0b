"""The shared working folder of a session.

The jobs rely on Spark's defaults for adaptive execution (runtime join choice,
partition coalescing and skewed-partition splitting) and ANSI mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Well compressed keys take many times their stored size in a task's memory.  Shuffled rows go
#: to many partitions, which adaptive execution joins up to the advisory size but never splits.
SMALL_TASKS = {
    "spark.sql.shuffle.partitions": "1000",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, every executor
    runs on this machine, so a fresh folder here is shared by all of them; it
    becomes the context's checkpoint folder for the rest of the session.  On a
    cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/bunkhouse/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's reliable checkpoints at the shared folder if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/bunkhouse/checkpoints")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run the block with these session settings.  They reach only what is computed inside it."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def computed_in_small_tasks(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept as a reliable checkpoint, each task taking a few MB of files or shuffled rows."""
    ensure_checkpoint_dir(df.sparkSession)
    with settings(df.sparkSession, SMALL_TASKS):
        return df.checkpoint()
