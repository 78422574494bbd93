"""Imputation and outlier handling over session columns.

Each operator computes its statistics in one aggregation (or one sorted pass
for quantiles), brings only those few numbers to the driver, and applies them
as literal expressions, so the per-row work stays in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.operators.quantiles import approx_column_quantiles
from xdrlens.operators.ranking import mode_per_group, unpivot_strings
from xdrlens.operators.ranks import quantiles, values_at_ranks


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.withColumns(exprs) if exprs else df


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL cells take the mean of their column; all-NULL columns stay NULL."""
    means = column_means(df, columns)
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(m)) for c, m in means.items() if m is not None})


def impute_median(df: DataFrame, columns: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """NULL cells take the exact median of their column (approximate if ``accuracy``)."""
    qs = _quantiles(df, columns, [0.5], accuracy)
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(q[0.5])) for c, q in qs.items()})


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per text column, ties to the smallest."""
    long = unpivot_strings(df, columns)
    modes = mode_per_group(long, ["column"], "value").collect()
    found = {r["column"]: r["value"] for r in modes}
    return {c: found.get(c) for c in columns}


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL cells take their column's most frequent value (ties to the smallest)."""
    modes = column_modes(df, columns)
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(m)) for c, m in modes.items() if m is not None})


def _quantiles(df, columns, probs, accuracy):
    """{column: {p: value}}: approximate with ``accuracy``, else exact.

    Exact values are found by narrowing brackets, without a sort.
    """
    return approx_column_quantiles(df, columns, probs, accuracy) if accuracy else quantiles(df, columns, probs)


def iqr_fences(
    df: DataFrame, columns: Sequence[str], accuracy: int | None = None, k: float = 1.5
) -> dict[str, tuple[float, float]]:
    """{column: (q1 - k*IQR, q3 + k*IQR)} for columns with values."""
    qs = _quantiles(df, columns, [0.25, 0.75], accuracy)
    out = {}
    for c, q in qs.items():
        iqr = q[0.75] - q[0.25]
        out[c] = (q[0.25] - k * iqr, q[0.75] + k * iqr)
    return out


def clip(c: str, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL."""
    x = F.col(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def outliers_clip_iqr(df: DataFrame, columns: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """Clip each column to its interquartile fences."""
    fences = iqr_fences(df, columns, accuracy)
    return _replace(df, {c: clip(c, lo, hi) for c, (lo, hi) in fences.items()})


def outliers_replace_iqr(df: DataFrame, columns: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """Values outside the interquartile fences become the column mean."""
    fences = iqr_fences(df, columns, accuracy)
    means = column_means(df, list(fences))
    exprs = {}
    for c, (lo, hi) in fences.items():
        x = F.col(c)
        exprs[c] = F.when((x < lo) | (x > hi), F.lit(means[c])).otherwise(x)
    return _replace(df, exprs)


def outliers_replace_zscore(df: DataFrame, columns: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Values more than ``threshold`` sample deviations from the mean become the mean.

    One pass with statistics computed once; a column with no deviation is left as is.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_samp(c).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    exprs = {}
    for c in columns:
        m, s = row[f"{c}__m"], row[f"{c}__s"]
        if m is None or s is None or s == 0 or s != s:
            continue
        x = F.col(c)
        exprs[c] = F.when(F.abs(x - F.lit(m)) > threshold * s, F.lit(m)).otherwise(x)
    return _replace(df, exprs)


def median_fill_fences(
    df: DataFrame, columns: Sequence[str], k_iqr: float = 1.5
) -> tuple[dict[str, float], dict[str, tuple[float, float]]]:
    """Exact medians, and the interquartile fences of the median-filled columns.

    Filling the k NULLs of a column with its median puts k copies of it after
    the values below it. So the value at rank i of the filled column is the
    one at rank i or i - k of the column as it is, or the median, and all of
    them are looked up at once.
    """
    row = df.agg(F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in columns]).first()
    rows, counts = row["_rows"], {c: row[c] for c in columns if row[c]}
    quartiles = [p * (rows - 1) for p in (0.25, 0.75)]
    filled_ranks = {int(x) + step for x in quartiles for step in (0, 1)}
    ranks = {}
    for c, n in counts.items():
        shifted = {i - missing for i in filled_ranks for missing in (0, rows - n)}
        ranks[c] = {(n - 1) // 2, n // 2, *(i for i in shifted if 0 <= i < n)}
    found = values_at_ranks(df, ranks)
    medians, fences = {}, {}
    for c, n in counts.items():
        at, missing = found[c], rows - n
        low, high = at[(n - 1) // 2], at[n // 2]
        median = medians[c] = low.value + (high.value - low.value) * 0.5
        below = low.smaller if low.value == median else high.smaller

        def filled(i: int) -> float:
            if below <= i < below + missing:
                return median
            return at[i if i < below else i - missing].value

        q1, q3 = [filled(int(x)) + ((filled(int(x) + 1) - filled(int(x))) * (x - int(x)) if x > int(x) else 0.0) for x in quartiles]
        fences[c] = (q1 - k_iqr * (q3 - q1), q3 + k_iqr * (q3 - q1))
    return medians, fences


def clean_for_overview(df: DataFrame, columns: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """Median fill, then clip to the interquartile fences of the filled column.

    Exact statistics come from ``median_fill_fences``, without a sort; with
    ``accuracy`` both steps use one-pass approximate quantiles instead.
    """
    if accuracy:
        filled = impute_median(df, columns, accuracy)
        return outliers_clip_iqr(filled, columns, accuracy)
    medians, fences = median_fill_fences(df, columns)
    exprs = {}
    for c, m in medians.items():
        lo, hi = fences[c]
        x = F.coalesce(F.col(c), F.lit(m))
        exprs[c] = F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
    return _replace(df, exprs)
