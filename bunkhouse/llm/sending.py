"""Send models and rows to tasks.

Workers need not have this package.  Spark pickles what it broadcasts by reference
to its classes; here the value is pickled together with its classes first and
broadcast as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle
from pyspark.core.broadcast import Broadcast
from pyspark.sql import SparkSession


def send(spark: SparkSession, value: Any) -> Broadcast[bytes]:
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def received(sent: Broadcast[bytes]) -> Any:
    """What :func:`send` was given; call it once per task."""
    return cloudpickle.loads(sent.value)


@contextmanager
def batches_of(spark: SparkSession, size: str) -> Iterator[None]:
    """Hand rows to Python tasks in batches of about ``size`` while the block runs.

    Texts differ widely in length, so a fixed number of rows may take very much memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
