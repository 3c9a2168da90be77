"""Spark session construction and the shared working folder.

Jobs that cut lineage or keep streaming progress write into the folder the
cluster names in ``spark.checkpoint.dir``.  Library code only reads that
setting; callers that run without a cluster (tests, a laptop) may set it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Defaults for large inputs: adaptive execution re-plans joins from measured
# sizes, coalesces small shuffle partitions towards the advisory size and
# splits skewed ones; scans cut files into 256 MB splits.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Spark deletes the checkpoint files it wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "statlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on and UTC timestamps.

    On a cluster leave ``master`` unset so the launcher decides; pass
    ``shuffle_partitions`` sized so one shuffle partition stays around
    100-200 MB at the target data volume (for example 20000 for tens of
    terabytes of shuffled data); adaptive execution coalesces the partitions
    of smaller stages.  Running totals and ranks cut their value axis into
    as many buckets as there are shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster an unset folder is an error: jobs that must survive
    executor loss never fall back to a machine-local folder.  A ``local``
    master is a single machine, so there a private temporary folder is
    created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jsc_dir = sc._jsc.sc().getCheckpointDir()
        if jsc_dir.isDefined():
            root = jsc_dir.get()
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="statlake-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc._jsc.sc().getCheckpointDir().get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and job state")
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark).rstrip("/"),
                        f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written
    copy.

    Used where a costly intermediate (a shuffle aggregation, a text parse)
    feeds more than one pass: every pass reads the written copy instead of
    recomputing it, and a lost executor costs a re-read, not a
    recomputation of the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
