"""Session helpers: a local builder and the shared scratch location for lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "panelforge") -> SparkSession:
    """Build (or reuse) a local session with the settings the operators expect.

    On a cluster, build the session with the cluster's own settings instead; the
    operators only rely on ``spark.sql.session.timeZone`` being set, and on
    ``spark.checkpoint.dir`` naming a shared folder when a sink needs scratch space.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local master, a fresh folder is created and
    registered as the checkpoint directory, so local runs work out of the box. On a
    cluster a missing setting is an error: a machine-local folder would not be seen
    by the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="panelforge-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root (not created yet)."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(spark: SparkSession, df: DataFrame, label: str = "step") -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it with a short plan.

    Used by iterative operators so that each round's plan does not grow with the
    number of rounds. The data is written reliably (not to executor-local storage),
    so a lost executor does not lose it.
    """
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
