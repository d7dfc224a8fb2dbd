"""Session defaults and the shared work folder for tables and checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: AQE re-plans joins and coalesces small shuffles,
# splits skewed join partitions (one communal account holds a large share of rows),
# and results never depend on the session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "viewscope", **conf) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables, stream checkpoints and lineage cuts live under it so they survive the loss
    of any executor. It must be set by whoever creates the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "viewscope", *parts])


def source_tag(source_dir: str) -> str:
    """A short, stable folder name for an input folder: its last part plus a hash."""
    import re
    import zlib

    clean = source_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1])
    return f"{tail}-{zlib.crc32(clean.encode()):08x}"
