"""Jobs that run Python on the workers ship it by value: the workers need no copy of the package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", {ckpt!r}).getOrCreate())
from ratingtide.plans import reviews
row = reviews.count_ratings_within_time_limit(spark, {data!r}, timeout_ms=600000).first()
exact = reviews.count_ratings(spark, {data!r}).first()["count"]
print("COUNTS", row["count"], exact)
from ratingtide.operators import bootstrap, levels
day = "date'2013-01-01' + cast(id as int) as date"
made = spark.range(60).selectExpr("'acme' as company", "'rating' as series", day, "double(id >= 30) as value")
print("RUNS", levels.level_runs(made).count())
pairs = made.selectExpr("company", "date", "value as avgRating", "value * 2 as close")
print("INTERVAL", *bootstrap.correlation_intervals(pairs).first()[1:])
spark.stop()
"""


def test_time_limited_count_runs_where_the_package_is_not_installed(sf_tiny):
    workdir = tempfile.mkdtemp(prefix="workers-")
    script = SCRIPT.format(repo=REPO, ckpt=os.path.join(workdir, "ckpt"), data=sf_tiny)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=workdir, env=env, capture_output=True, text=True, timeout=600
    )
    lines = [line for line in done.stdout.splitlines() if line.startswith("COUNTS")]
    assert lines, done.stderr[-2000:]
    _, approx, exact = lines[0].split()
    assert approx == exact
    assert "RUNS 2" in done.stdout and "INTERVAL 1.0 1.0" in done.stdout
