"""Session settings and the shared work folder of jobs that write tables.

Jobs that store tables (entries, texts, songs, snapshots, stream state) write
below one shared folder.  On a cluster that is the folder named by the
``spark.checkpoint.dir`` setting, which every executor can reach; a
cluster session without the setting is refused.  A local session then uses its
warehouse folder, registered as the checkpoint folder, so that
``DataFrame.checkpoint`` works as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Small shuffles that feed a large join expansion (songs against their
    # tokens) are not packed into a single task; large shuffles are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "hitlex", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Without ``master`` and ``shuffle_partitions`` those given to
    ``spark-submit`` or in Spark's configuration hold.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    if master:
        conf["spark.master"] = master
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_hitlex_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Frees the shuffle files of each table stored inside as soon as it is complete.

    Spark otherwise keeps them until its driver collects garbage, so a job of many steps
    fills the disks with data that no later step reads.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost nothing."""
    work_root(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint()  # planned anew, as a plan keeps the setting it was made with


def source_key(source: str) -> str:
    """A short stable name for a source folder, so outputs of different inputs never mix."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_folder(spark: SparkSession, source: str, *parts: str) -> str:
    """Default output location of a job reading ``source``."""
    return "/".join([work_root(spark), "hitlex", source_key(source), *parts])
