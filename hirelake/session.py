"""Session settings the jobs rely on, applied at run time to a caller's session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall-clock semantics for hire times, and
# adaptive execution so shuffle partitions coalesce and skewed joins split.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``REQUIRED_CONF`` to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Lineage is cut by writing to this folder (``DataFrame.checkpoint``), never
    to a machine-local temporary folder, so a lost executor only costs a
    recomputation from durable data.
    """
    try:
        context = spark.sparkContext
    except Exception:
        # A Spark Connect session has no SparkContext; the server applies the setting.
        context = None
    path = context.getCheckpointDir() if context is not None else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path and context is not None:
            context.setCheckpointDir(path)
            path = context.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return path
