"""Pearson correlation matrices in one aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None,
    row_col: str = "row_measure", col_col: str = "col_measure",
) -> DataFrame:
    """Long matrix (row, col, corr) of pairwise-complete Pearson correlations.

    ``regr_*`` aggregates skip rows where either value is NULL; a constant
    column or fewer than two rows gives NULL. One aggregation computes every
    pair, merged map-side.
    """
    names = list(names or columns)
    aggs = []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            y, x = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
                F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
                F.regr_count(y, x).alias(f"n_{i}_{j}"),
            ]
    stats = df.agg(*aggs)
    entries = []
    for i in range(len(columns)):
        for j in range(len(columns)):
            lo, hi = min(i, j), max(i, j)
            sxy, sxx, syy, n = (F.col(f"{k}_{lo}_{hi}") for k in ("sxy", "sxx", "syy", "n"))
            valid = (n >= 2) & (sxx > 0) & (syy > 0)
            if i == j:
                value = F.when(valid, F.lit(1.0))
            else:
                value = F.when(valid, F.try_divide(sxy, F.sqrt(sxx * syy)))
            entries.append(F.struct(F.lit(names[i]).alias(row_col), F.lit(names[j]).alias(col_col), value.alias("corr")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
