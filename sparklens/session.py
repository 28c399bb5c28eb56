"""Session helpers: the shared work folder and a local session for development."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their marts, stream outputs and checkpoints under it.  When the
    setting is missing on a local session a fresh temporary folder is set
    (development and tests only); on a cluster it must be configured.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="sparklens-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over ``source`` inside the shared folder.

    The same job over the same input always maps to the same folder, so a
    restarted run replaces (or resumes) its own earlier output.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{job}-{tag}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution, for development runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sparklens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
