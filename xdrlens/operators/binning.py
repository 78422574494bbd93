"""Quantile bins, equal-width histograms and box-plot statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.operators.quantiles import SortedValues
from xdrlens.operators.ranks import quantiles


def quantile_edges(df: DataFrame, column: str, bins: int, accuracy: int | None = None) -> list[float]:
    """Edges at 0, 1/bins, ..., 1 of ``column`` (exact interpolated by default)."""
    probs = [i / bins for i in range(bins + 1)]
    if accuracy:
        from xdrlens.operators.quantiles import approx_column_quantiles

        qs = approx_column_quantiles(df, [column], probs, accuracy)
    else:
        qs = quantiles(df, [column], probs)
    if column not in qs:
        return []
    return [qs[column][p] for p in probs]


def right_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """1 + number of inner edges strictly below the value."""
    b = F.lit(1)
    for e in edges[1:-1]:
        b = b + F.when(value > F.lit(e), 1).otherwise(0)
    return b.cast("int")


def quantile_bins(
    df: DataFrame, column: str, bins: int, bin_col: str, labels: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Label rows with right-closed quantile bins of ``column``.

    Repeated edges make the bins ambiguous, so they raise an error.
    """
    edges = quantile_edges(df, column, bins)
    if len(set(edges)) != len(edges):
        raise ValueError(f"bin edges of {column} are not unique: {edges}")
    b = right_closed_bin(F.col(column), edges) if edges else F.lit(None).cast("int")
    label_map = F.create_map(*[x for i, lab in enumerate(labels, 1) for x in (F.lit(i), F.lit(lab))])
    return df.withColumn(bin_col, b).withColumn(label_col, F.element_at(label_map, F.col(bin_col)))


def histogram(df: DataFrame, column: str, bins: int, metric: str) -> DataFrame:
    """Equal-width histogram of non-null values over [min, max], empty bins kept.

    Bin i covers [lower, upper); the last bin also holds the maximum. A
    constant column gives a single bin.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "metric string, bin int, lower double, upper double, count bigint"
    if stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        n = values.count()
        return spark.createDataFrame([(metric, 1, lo, hi, n)], schema)
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = values.groupBy(b.alias("bin")).agg(F.count("*").alias("count"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.join(counts, "bin", "left")
        .select(
            F.lit(metric).alias("metric"),
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def box_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Per group quartiles, whiskers (furthest values within 1.5·IQR) and outlier count."""
    sv = SortedValues(df.where(F.col(group_col).isNotNull()), [value_col], [group_col])
    q = sv.quantiles([0.25, 0.5, 0.75])
    wide = q.groupBy(group_col).agg(
        F.first(F.col("n")).alias("users"),
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    limits = wide.select(
        "*",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    # One row per group, read after its aggregation stage: adaptive execution
    # broadcasts it only when its measured size is under the threshold and
    # shuffle-joins it otherwise, so many groups cannot flood the executors.
    v = F.col(value_col)
    joined = df.select(group_col, v.cast("double").alias("_v")).where(F.col("_v").isNotNull()).join(
        limits.select(group_col, "_lo", "_hi"), group_col
    )
    whiskers = joined.groupBy(group_col).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("outliers"),
    )
    return wide.join(whiskers, group_col).select(
        group_col, F.col("users").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("long"),
    )
