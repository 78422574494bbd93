"""Dense 0-based row positions in a sort order, without a global window.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Here the rows are range-partitioned and sorted once, each task
numbers its own rows, and a table with one count per partition supplies the
offsets. The sorted frame is checkpointed first so that the counts and the
numbered rows come from the same physical layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xdrlens.runtime import materialize

_LOCAL_MASK = (1 << 33) - 1


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: the row's 0-based position when sorted by ``order``.

    ``order`` should be unique per row for a deterministic result.
    """
    tagged = materialize(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    # One row per partition: a window without partitioning is cheap here.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )
