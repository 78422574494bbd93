"""Keyed reconciliation of two tables of figures.

Used to check a stored summary (a mart) against the same figures recomputed
from the session table: both sides are summed per key, joined on the key with
one full outer shuffle join, and only the keys whose figures disagree, or
that one side lacks, are returned.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _same(a: Column, b: Column, rel_tol: float) -> Column:
    """Both NULL, or equal within ``rel_tol`` of the larger magnitude."""
    close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() & b.isNull()) | F.coalesce(close, F.lit(False))


def reconcile(
    stored: DataFrame,
    fresh: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    rel_tol: float = 1e-9,
    stored_prefix: str = "stored_",
    fresh_prefix: str = "fresh_",
) -> DataFrame:
    """Keys whose summed ``measures`` differ between ``stored`` and ``fresh``.

    Each side is first summed per key (map-side partial aggregation, so a key
    repeated on many rows, or one holding a third of them, is reduced before
    the shuffle), which also folds repeated stored rows of one key together.
    The join is a plain equi-join on the keys, so it reuses the hash
    partitioning of both aggregations and adds no shuffle of its own; as in
    SQL, a NULL key matches nothing and is listed as missing on the other
    side. Sums of floating-point figures depend on the order of addition, so
    figures count as equal within ``rel_tol``.

    Columns: the keys, ``<stored_prefix><m>`` and ``<fresh_prefix><m>`` per
    measure, and ``status``: ``only_stored``, ``only_fresh`` or ``differs``.
    """
    keys, measures = list(keys), list(measures)

    def side(df: DataFrame, prefix: str, flag: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(m).alias(prefix + m) for m in measures], F.lit(True).alias(flag)
        )

    joined = side(stored, stored_prefix, "_in_stored").join(side(fresh, fresh_prefix, "_in_fresh"), keys, "full")
    in_s = F.coalesce(F.col("_in_stored"), F.lit(False))
    in_f = F.coalesce(F.col("_in_fresh"), F.lit(False))
    agree = F.lit(True)
    for m in measures:
        agree = agree & _same(F.col(stored_prefix + m), F.col(fresh_prefix + m), rel_tol)
    status = (
        F.when(~in_f, F.lit("only_stored"))
        .when(~in_s, F.lit("only_fresh"))
        .when(~agree, F.lit("differs"))
    )
    out = joined.select(
        *keys,
        *[F.col(stored_prefix + m) for m in measures],
        *[F.col(fresh_prefix + m) for m in measures],
        status.alias("status"),
    )
    return out.where(F.col("status").isNotNull())
