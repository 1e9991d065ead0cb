"""Session construction and the shared work folder.

Every job that writes a table (bronze appends, silver versions, gold
replacements, stream checkpoints) writes under one shared root: the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be on
shared storage (HDFS, S3, ABFS ...) so that a lost executor or a restarted
driver still finds what was written. Only a local session without that setting
(tests, a laptop) gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "strata",
    shuffle_partitions: int = 8,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time zone: all table times are UTC instants and calendar days
    are UTC days. AQE on: joins and aggregations re-plan at run time (skew
    splitting, partition coalescing). The web UI stays off.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write tables and checkpoints under.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). A local session without one gets a fresh temporary
    folder; any other session without one is refused, because a folder on the
    driver's own disk is not visible to executors or to a restarted driver.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a shared folder for "
                "tables, checkpoints and stream state"
            )
        root = tempfile.mkdtemp(prefix="strata-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work root for one table or checkpoint."""
    root = work_root(spark).rstrip("/")
    return f"{root}/strata/{name}-{uuid.uuid4().hex[:12]}"
