"""Session construction and shared-storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analyses are written for: adaptive execution re-plans joins and partition counts
# from runtime sizes and splits skewed join partitions; UTC keeps date arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "podiumcart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming progress, result tables of the registered jobs and lineage cuts live under it.
    Only a local session without the setting gets a fresh folder of its own (recorded as the
    context's checkpoint folder so later calls agree); on a cluster the setting is required,
    since a machine-local folder would not survive the loss of an executor or the driver host.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="podiumcart-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/podiumcart/{job}/{uuid.uuid4().hex}"
