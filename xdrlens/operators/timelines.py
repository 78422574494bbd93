"""Merging a key's records along time: overlapping intervals, and runs of an unchanged value.

Both are done in two steps: first within each clock hour of a key, then over
the hours. Merged pieces merge again to the same result, so a key that holds
much of the table is spread over many tasks, and only its pieces meet in one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xdrlens.operators.concurrency import HOUR_MICROS


def _by_hour_then_all(rows: DataFrame, key: str, time: str, merge: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    hourly = merge(rows.withColumn("hour", F.floor(F.col(time) / HOUR_MICROS)), [key, "hour"])
    return merge(hourly.drop("hour"), [key])


def merge_intervals(intervals: DataFrame, key: str, sums: list[str]) -> DataFrame:
    """Longest stretches covered by a key's intervals: ``key``, ``opens``, ``closes`` and the totals of ``sums``.

    An interval that opens exactly when another closes continues it.
    """

    def merge(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("opens", "closes")
        reached = F.max("closes").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.when(F.col("opens") <= reached, 0).otherwise(1)
        numbered = rows.withColumn("begins", begins).withColumn(
            "stretch", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        return numbered.groupBy(*keys, "stretch").agg(
            F.min("opens").alias("opens"), F.max("closes").alias("closes"), *[F.sum(c).alias(c) for c in sums]).drop("stretch")

    return _by_hour_then_all(intervals, key, "opens", merge)


def unchanged_runs(records: DataFrame, key: str, value: str) -> DataFrame:
    """Longest runs of a key's successive records with the same ``value``: ``key``, ``value``, ``at``, ``tie``, ``records``.

    Records are ordered by ``at`` (microseconds) and ``tie``, which are those
    of a run's first record in the result. Keys and values are not null.
    """

    def merge(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("at", "tie")
        begins = F.when(F.lag(value).over(order) == F.col(value), 0).otherwise(1)
        numbered = rows.withColumn("begins", begins).withColumn(
            "run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        return numbered.groupBy(*keys, "run", value).agg(
            F.min(F.struct("at", "tie")).alias("first"), F.sum("records").alias("records")).select(*keys, value, "first.*", "records")

    return _by_hour_then_all(records.withColumn("records", F.lit(1).cast("long")), key, "at", merge)
