"""Values at given ranks of whole columns, found by narrowing brackets instead of sorting.

Values are counted in buckets that keep their order. The counts tell which
bucket holds a wanted rank, and only the values of these buckets are looked at
again, in finer buckets. A bracket is settled once all its values are equal, so
a value that fills a third of a column costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.operators.quantiles import unpivot_values
from xdrlens.runtime import materialize

# Buckets for each factor of e in the first pass; a double spans 709 such factors.
BUCKETS_PER_E = 64
# Buckets of a bracket in every further pass.
SPLITS = 4096


@dataclass(frozen=True)
class Ranked:
    value: float
    smaller: int  # values of the column below this one


def _first_bucket(v: Column) -> Column:
    """A number that grows with ``v``, in steps of about equal ratio."""
    # An infinite value has a bucket of its own.
    return (F.signum(v) * F.floor(F.least(F.log1p(F.abs(v)) * BUCKETS_PER_E, F.lit(1e6)))).cast("long")


def column_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Non-null values of each column."""
    row = df.agg(*[F.count(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def values_at_ranks(df: DataFrame, ranks: Mapping[str, Iterable[int]]) -> dict[str, dict[int, Ranked]]:
    """{column: {rank: value}} for 0-based ranks among the non-null values of each column.

    The driver holds bucket counts only, whose number does not depend on the
    rows. ``df`` is read twice; the values near the wanted ranks are kept
    between the further passes.
    """
    wanted = {c: sorted(set(r)) for c, r in ranks.items() if r}
    found: dict[str, dict[int, Ranked]] = {c: {} for c in wanted}
    if not wanted:
        return found
    values = unpivot_values(df, list(wanted)).select("column", "v", F.lit(0).alias("bracket"), _first_bucket(F.col("v")).alias("bucket"))
    before = {(c, 0): 0 for c in wanted}
    while True:
        buckets = values.groupBy("column", "bracket", "bucket").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
        brackets = []
        for row in sorted(buckets, key=lambda r: (r["column"], r["bracket"], r["bucket"])):
            c, start = row["column"], before[row["column"], row["bracket"]]
            before[c, row["bracket"]] = end = start + row["n"]
            inside = [r for r in wanted[c] if start <= r < end and r not in found[c]]
            if inside and row["lo"] == row["hi"]:
                found[c] |= {r: Ranked(row["lo"], start) for r in inside}
            elif inside:
                brackets.append((c, row["bracket"], row["bucket"], len(brackets) + 1, row["lo"], row["hi"], start))
        if not brackets:
            return found
        # At most one bracket for each wanted rank.
        table = df.sparkSession.createDataFrame(
            [b[:6] for b in brackets], "column string, bracket int, bucket long, _next int, _lo double, _hi double")
        before = {(b[0], b[3]): b[6] for b in brackets}
        near = materialize(values.join(F.broadcast(table), ["column", "bracket", "bucket"]).select("column", "v", "_next", "_lo", "_hi"))
        # Halves first, so that the width of the widest bracket is still a number.
        share = F.try_divide(F.col("v") / 2 - F.col("_lo") / 2, F.col("_hi") / 2 - F.col("_lo") / 2)
        split = F.when(F.col("v") == F.col("_hi"), SPLITS).otherwise(F.least(F.floor(share * SPLITS), F.lit(SPLITS - 1)))
        values = near.select("column", "v", F.col("_next").alias("bracket"), split.cast("long").alias("bucket"))


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float]]:
    """{column: {p: value}}, interpolated at the 0-based position p·(n−1). Columns without a value are absent."""
    counts = {c: n for c, n in column_counts(df, columns).items() if n}
    places = {c: {float(p): float(p) * (n - 1) for p in probs} for c, n in counts.items()}
    found = values_at_ranks(df, {c: [r for x in at.values() for r in (int(x), min(int(x) + 1, counts[c] - 1))] for c, at in places.items()})
    out: dict[str, dict[float, float]] = {}
    for c, at in places.items():
        value = lambda r: found[c][min(r, counts[c] - 1)].value
        out[c] = {p: value(int(x)) + (value(int(x) + 1) - value(int(x))) * (x - int(x)) for p, x in at.items()}
    return out
