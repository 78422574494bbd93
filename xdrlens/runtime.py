"""Session-level helpers: reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a derived side may have to be broadcast. Sides that are
# bounded by construction (one row per column, per cluster, per file) are
# broadcast directly; sides whose size grows with the data are counted first.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Taken from the SparkContext or ``spark.checkpoint.dir``. Only a local
    master without either setting gets a fresh temporary folder; a cluster
    must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        conf = tempfile.mkdtemp(prefix="xdrlens-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable checkpoint storage and cut its lineage.

    Used where a result is read by several later jobs and recomputing it
    could give a different physical layout (range partitioning, sampling).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for ``df`` when it has at most ``limit`` rows.

    Counting is one cheap job over an already small, derived frame; above the
    limit the join falls back to a shuffle join on its keys.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for intermediate tables."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
