"""Top-k, per-group top-k and modes.

Global top-k compiles to ``TakeOrderedAndProject`` (a map-side top-k); per
group top-k filters ``row_number`` so Spark inserts a partial
``WindowGroupLimit`` before the shuffle and each group's final window sees at
most k rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank column."""
    head = df.orderBy(*order).limit(n)
    # At most n rows remain, so one window over them is cheap.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` with a 1-based rank."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def count_top(df: DataFrame, key: str, n: int, count_col: str = "sessions") -> DataFrame:
    """The ``n`` most frequent non-null values of ``key`` (ties to the smaller value)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(count_col))
    return top_n(counts, [F.desc(count_col), F.asc(key)], n).select("rank", key, count_col)


def unpivot_strings(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Long frame (*ids, column, value) of the non-null values of text columns."""
    if len(columns) == 1:
        long = df.select(*ids, F.lit(columns[0]).alias("column"), F.col(columns[0]).alias("value"))
    else:
        long = df.select(*ids, *[F.col(c).cast("string") for c in columns]).unpivot(
            list(ids), list(columns), "column", "value"
        )
    return long.where(F.col("value").isNotNull())


def mode_per_group(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Most frequent non-null ``value`` per group, ties to the smallest value.

    Counting is a partial-plus-final aggregate, so a hot group is combined
    map-side; only one row per (group, value) reaches the final ranking.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count("*").alias("_n"))
    best = top_n_per_group(counts, group_cols, [F.desc("_n"), F.asc(value)], 1, "_r")
    return best.select(*group_cols, value)
