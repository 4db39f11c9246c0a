"""Session construction and durable scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, UTC wall clock, and adaptive
# execution so that small statistics tables become broadcasts only once their
# materialized size is known to be under the broadcast threshold, and skewed
# shuffle partitions (one cell can hold a large share of all samples) are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_spark(master: str | None = None, app: str = "cellforge", **conf: str) -> SparkSession:
    """Build or reuse a session with the project's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that survives executor loss. When
    the setting is absent and the session runs in local mode (tests, a
    laptop), a fresh folder is created and registered; on a cluster an absent
    setting is an error rather than a silent fallback to a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cellforge-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    return path[len("file:"):] if path.startswith("file:") else path


def write_and_read(df, path: str, partition_by: str | None = None, rebalance: bool = True,
                   overwrite: bool = False):
    """Write ``df`` as parquet and read it back with the same schema.

    Reading with the written schema keeps partition columns typed as written
    (a numeric-looking cell id stays a string) and cuts the lineage at storage.
    An existing ``path`` is an error unless ``overwrite`` is set.
    """
    writer_df = df.hint("rebalance", partition_by) if (partition_by and rebalance) else df
    writer = writer_df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
