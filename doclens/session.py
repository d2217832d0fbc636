"""Session construction and the few cluster-wide settings the library relies on."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job wants: adaptive execution re-plans joins and coalesces
# partitions at run time, and splits skewed join partitions (a hot term or a
# hot section can hold a large share of all rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "doclens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and durable job state.

    Uses the context's checkpoint directory or ``spark.checkpoint.dir``. Only a
    local-mode session without either gets a fresh folder under the system
    temporary directory; on a cluster the setting is required, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for iterative jobs")
        configured = tempfile.mkdtemp(prefix="doclens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_scratch_paths: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    _scratch_paths.add(path)
    return path


def discard_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_path`` named in this run; any other path is refused."""
    if path not in _scratch_paths:
        raise ValueError(f"not a scratch folder of this run: {path}")
    _scratch_paths.remove(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of an iteration's state (never a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_finished(spark: SparkSession) -> None:
    """Let Spark delete shuffle and checkpoint files that nothing refers to any more.

    It does so only when the driver's garbage is collected, which a loop with many rounds
    of small jobs may not cause for long, while its files pile up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def broadcast_if_small(df: DataFrame, estimated_bytes: int,
                       limit_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Hint a broadcast only when the caller's size estimate is below the limit.

    Above it the plain frame is returned and the planner picks a shuffle join
    (adaptive execution can still convert it once real sizes are known).
    """
    return F.broadcast(df) if estimated_bytes <= limit_bytes else df
