"""Spark session defaults and shared scratch locations.

Jobs that must cut lineage or write intermediate tables put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local temporary folder.  The folder is read from the session; callers
that run without one (unit tests, a laptop) set it themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale.  AQE re-plans joins from runtime sizes
# (broadcasting only sides measured under the threshold), coalesces small
# shuffle partitions and splits skewed join partitions, e.g. the very active
# customer or the hot product.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "kirana",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``SparkContext.setCheckpointDir`` takes precedence over the
    ``spark.checkpoint.dir`` setting because Spark appends a unique sub-folder
    to the setting and records the result on the context.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach.")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/kirana/{label}-{uuid.uuid4().hex[:12]}"
