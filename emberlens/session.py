"""Where jobs keep their durable intermediate files.

Jobs that write tables, checkpoints or stream progress put them under the shared
folder the cluster names in `spark.checkpoint.dir`.  The setting is read from the
session; only a local session without it gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job files, taken from `spark.checkpoint.dir`.

    It is the same for every application with that setting, so a job finds what earlier runs wrote.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="emberlens-checkpoints-"))
    # Spark's own checkpoints go to a new folder for each application, just below the one that was set.
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


#: Lets Spark delete a query's shuffle files as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """The rows of `df`, stored once in the shared checkpoint folder.

    Later steps read the stored rows, so generated values stay as they are and a lost executor costs
    no recomputation of what came before.  Nothing reads the shuffle files behind them again, so these
    are freed at once; a job of many steps needs disk for its largest step, not for all of them.
    """
    spark = df.sparkSession
    work_root(spark)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a query of its own, as each keeps the setting it began with
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def job_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A stable folder for one named job under the work root.

    With `source` (the input folder), each input gets its own folder, so running a
    job over two inputs never mixes their tables or logs.
    """
    parts = [work_root(spark), "emberlens", name]
    if source is not None:
        parts.append(hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12])
    return "/".join(parts)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under the job folder."""
    return f"{job_dir(spark, name)}/{uuid.uuid4().hex}"
