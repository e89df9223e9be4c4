import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
if sys.argv[3]:
    builder = builder.config("spark.checkpoint.dir", sys.argv[3])
spark = builder.getOrCreate()
from emberlens.plans import jobs, study
from emberlens.session import job_dir
if sys.argv[1] == "run":
    jobs.impact_study_run(spark, sys.argv[2]).collect()
elif sys.argv[1] == "find":
    assert spark.read.parquet(jobs.study_outputs(spark, job_dir(spark, "impact_study", sys.argv[2]))["pairs"]).count() > 0
else:
    study.prepost_event_features(spark, sys.argv[2]).collect()
"""


def application(step, data_dir, shared):
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT, step, data_dir, shared], cwd=here, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]


FREED = """
import sys, time
from pathlib import Path
from pyspark.sql import SparkSession
from emberlens.session import settled
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.local.dir", sys.argv[1]).config("spark.sql.shuffle.partitions", "4").getOrCreate()
left = lambda: len(list(Path(sys.argv[1]).rglob("shuffle_*.data")))
counts = spark.range(10_000).selectExpr("id % 100 AS k").groupBy("k").count()
stored = settled(counts)
until = time.time() + 20
while left() and time.time() < until:
    time.sleep(0.2)
assert left() == 0, left()
assert stored.count() == counts.count() == 100
"""


def test_stored_rows_free_their_shuffle_files(tmp_path):
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", FREED, str(tmp_path)], cwd=here, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
