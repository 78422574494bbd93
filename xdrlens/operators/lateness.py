"""How far records arrive behind the event-time clock of a stream.

A stream that reads records in arrival order keeps, as its clock, the latest
event time seen so far; a record whose event time lies behind that clock is
late by the difference. Sizing a watermark needs the distribution of these
lags. The running maximum in arrival order is computed without a global
window: arrival positions are cut into chunks of ``chunk_rows`` consecutive
records, each chunk runs its own running maximum in one task, and the
maximum of all earlier chunks (one row per chunk) is added on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Records per chunk: one task sorts at most this many rows.
CHUNK_ROWS = 1 << 22


def with_arrival_lag(df: DataFrame, order_col: str, time_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``df`` with the clock before each record, whether it is late, and its lag.

    ``order_col`` is the arrival position (unique, increasing); rows without
    an event time in ``time_col`` have no place on the clock and are left
    out. Adds ``clock_before`` (latest earlier event time, NULL for the
    first record), ``late`` and ``lag_seconds`` (0 when not late).
    """
    timed = df.where(F.col(time_col).isNotNull()).withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk_rows)))
    chunk_max = timed.groupBy("_chunk").agg(F.max(time_col).alias("_chunk_max"))
    # One row per chunk; the ordered window over chunks is small by construction.
    # It is joined on the chunk, the key the running maximum below is
    # partitioned by, so the rows are shuffled once for both.
    before = chunk_max.select(
        "_chunk", F.max("_chunk_max").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior")
    )
    within = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    clock = F.greatest(F.col("_prior"), F.max(time_col).over(within))
    t = F.col(time_col)
    return (
        timed.join(before, "_chunk", "left")
        .withColumn("clock_before", clock)
        .withColumn("late", F.coalesce(t < F.col("clock_before"), F.lit(False)))
        .withColumn(
            "lag_seconds",
            F.when(F.col("late"), F.expr(f"timestampdiff(SECOND, `{time_col}`, clock_before)")).otherwise(F.lit(0)).cast("long"),
        )
        .drop("_chunk", "_prior")
    )


def lateness_by_clock_hour(df: DataFrame, order_col: str, time_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per hour of the stream clock at arrival: records, late records, their
    share and the largest lag in seconds."""
    lagged = with_arrival_lag(df, order_col, time_col, chunk_rows)
    now = F.greatest(F.coalesce(F.col("clock_before"), F.col(time_col)), F.col(time_col))
    # Wall-clock hour, independent of the session time zone.
    hour = F.make_timestamp_ntz(F.year(now), F.month(now), F.dayofmonth(now), F.hour(now), F.lit(0), F.lit(0))
    return lagged.groupBy(hour.alias("clock_hour")).agg(
        F.count("*").alias("records"),
        F.count_if("late").alias("late_records"),
        (F.count_if("late") / F.count("*")).alias("late_share"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )
