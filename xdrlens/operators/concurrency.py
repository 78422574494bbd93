"""How many intervals are open at the same time, per clock hour.

Openings and closings are first summed per moment, so an hour has at most as
many rows as the clock has ticks in it, however many intervals there are.
Each hour is then swept by itself, starting from the number of intervals that
earlier hours left open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def hourly_peaks(intervals: DataFrame) -> DataFrame:
    """Per hour with an open interval: ``hour``, ``opened``, ``peak`` and ``peak_at``.

    ``intervals`` holds ``opens`` and ``closes`` in microseconds, the close
    excluded. ``peak_at`` is the earliest moment of the hour at which ``peak``
    intervals are open.
    """
    ends = intervals.select(F.explode(F.array(
        F.struct(F.col("opens").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("opened")),
        F.struct(F.col("closes").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("opened")))).alias("e")).select("e.*")
    moments = ends.groupBy("at").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened")).withColumn(
        "hour", F.expr(f"at - pmod(at, {HOUR_MICROS})"))
    # One row per hour: a window over all of them is small, whatever the number of intervals.
    by_hour = moments.groupBy("hour").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    in_order = Window.orderBy("hour")
    carried = by_hour.select(
        "hour", "opened", F.sum("change").over(in_order).alias("after"),
        F.coalesce(F.lead("hour").over(in_order), F.col("hour") + HOUR_MICROS).alias("next"))
    # Hours in which nothing opens or closes still have what was left open. Every hour starts with a moment of its own.
    starts = carried.select(F.col("opened"), F.col("after"), F.posexplode(F.expr(f"sequence(hour, next - {HOUR_MICROS}, {HOUR_MICROS})")).alias("n", "hour"))
    before = F.coalesce(F.lag("after").over(in_order), F.lit(0))
    hours = starts.select("hour", F.when(F.col("n") == 0, F.col("opened")).otherwise(0).alias("opened_in_hour"), before.alias("before"))
    swept = moments.select("hour", "at", "change").unionByName(hours.select("hour", F.col("hour").alias("at"), F.lit(0).cast("long").alias("change")))
    so_far = Window.partitionBy("hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = swept.withColumn("open", F.sum("change").over(so_far)).groupBy("hour").agg(
        F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("p"))
    return peaks.join(hours, "hour").select(
        "hour", F.col("opened_in_hour").alias("opened"), (F.col("before") + F.col("p.open")).alias("peak"), (-F.col("p.earliest")).alias("peak_at"),
    ).where("peak > 0")
