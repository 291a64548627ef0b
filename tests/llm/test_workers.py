"""The corpus jobs run on workers that cannot import the library."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest

# Workers start in an empty folder, and only the first process knows where the library is.
JOB = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.executorEnv.PYTHONPATH", "")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp")).getOrCreate())
def alone(batches):
    import importlib.util
    assert importlib.util.find_spec("bunkhouse") is None
    yield from batches
assert spark.range(2).mapInArrow(alone, "id long").count() == 2
from bunkhouse.llm import jobs
for name in sys.argv[3:]:
    assert getattr(jobs, name)(spark, sys.argv[2]).collect(), name
"""


@pytest.mark.parametrize("names", [["page_texts", "language_scores", "toxicity_scores"], ["vector_codes", "exact_duplicate_groups", "simhash_components"]])
def test_workers_need_not_have_the_library(data_root, names):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    settings = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", JOB, root, os.path.join(data_root, "sf0.001"), *names],
        cwd=folder, env=settings, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-3000:]
