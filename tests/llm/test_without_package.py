"""Tests that the corpus jobs run on workers that cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

import quarterlight

SCRIPT = """
import importlib.util
import sys

sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from quarterlight.cli import jobs_in
from quarterlight.llm import jobs
from quarterlight.session import build_session

spark = build_session(settings={"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"})
probe = spark.sparkContext.parallelize(["quarterlight"], 1).map(importlib.util.find_spec)
assert probe.collect() == [None], "The workers can import the package."
for job in [*jobs_in([jobs]).values(), corpus_pipeline.run]:
    assert job(spark, sys.argv[2]).collect(), job.__name__
"""


def test_all_jobs_run_without_package_on_workers(small_data, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        Path(quarterlight.__file__).parents[1],
        small_data,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, timeout=900
    )
    assert result.returncode == 0, result.stderr.decode()[-3_000:]
