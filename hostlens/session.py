"""Spark session helpers and the shared work folder.

Jobs that must persist intermediate or final tables write them under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage; the library only invents a folder
when Spark runs in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
}


CLUSTER_DEFAULTS = {
    # adaptive execution: coalesce small shuffle partitions, split skewed
    # ones (a hot host or plugin), and turn joins with a small measured side
    # into broadcast joins at run time
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # broadcast only sides measured below this size
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # start with enough shuffle partitions for the largest stage; adaptive
    # execution coalesces them for smaller ones
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}
"""Settings for a large cluster reading tens of terabytes of scan data."""


def local_session(app_name: str = "hostlens", cores: int | str = "*",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(_LOCAL_DEFAULTS)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and snapshots.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  When neither is set and Spark runs in local mode, a
    fresh folder is created and registered; on a cluster an unset value is
    an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="hostlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint root; writers create the folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
