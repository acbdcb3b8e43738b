"""Spark session helpers and the location of the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "starwright",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for warehouse loads.

    AQE stays on so joins switch between broadcast and sort-merge by their
    measured sizes and skewed join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written work tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own, which is then also
    registered as the checkpoint directory.
    """
    conf_value = spark.conf.get(CHECKPOINT_KEY, None)
    if not conf_value:
        conf_value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not conf_value:
        option = spark.sparkContext._jsc.sc().getCheckpointDir()
        if option.isDefined():
            conf_value = option.get()
    if conf_value:
        return conf_value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder all executors share")
    folder = tempfile.mkdtemp(prefix="starwright-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder below the shared folder."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
