"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

# Settings that every job in the package assumes: zoneless timestamps are read as
# wall-clock values, adaptive execution re-plans joins and skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "ordersight",
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings.

    On a cluster, leave ``master`` to spark-submit and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB of the largest fact table.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.master"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and streaming checkpoints.

    It is the folder named by ``spark.checkpoint.dir``; a session without that setting
    uses its warehouse folder (``spark.sql.warehouse.dir``), where Spark keeps managed
    tables. Both are shared locations on a cluster, so every executor and a restarted
    driver see what the jobs stored.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir")
    return value.rstrip("/")


def use_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Give the session a checkpoint folder when it has none, and return the folder used.

    ``spark.checkpoint.dir`` cannot change on a running session, so the folder is set
    through ``SparkContext.setCheckpointDir``. A session that already names one keeps it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def output_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """Folder for one job's stored tables, keyed by the job and the input folder.

    The input folder's name plus a short digest of its full path keeps two inputs with
    the same name apart while staying readable.
    """
    path = base_dir.rstrip("/")
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:8]
    source = f"{posixpath.basename(path) or 'input'}-{digest}"
    return posixpath.join(shared_dir(spark), "ordersight", source, job)
