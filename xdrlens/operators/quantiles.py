"""Exact and approximate quantiles that hold up on skewed, very large inputs.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task, which breaks when one subscriber or one column holds a large share of
billions of rows. ``SortedValues`` instead sorts the values once with a range
shuffle (a random tie-breaker splits runs of equal values across tasks),
materializes the result, and finds each wanted rank through per-partition
counts. Exact order statistics then cost one sort plus small aggregates,
whatever the skew.

Quantiles are interpolated: with n sorted values the p-quantile lies at the
0-based position p·(n−1), linear between neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xdrlens.runtime import broadcast_if_small, materialize

_LOCAL_MASK = (1 << 33) - 1


def unpivot_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Long frame (*group_cols, column, v) of the non-null values of ``columns``."""
    g = list(group_cols)
    if len(columns) == 1:
        long = df.select(*g, F.lit(columns[0]).alias("column"), F.col(columns[0]).cast("double").alias("v"))
    else:
        typed = df.select(*g, *[F.col(c).cast("double").alias(c) for c in columns])
        long = typed.unpivot(g, list(columns), "column", "v")
    return long.where(F.col("v").isNotNull())


class SortedValues:
    """Non-null values of some columns, sorted per (group, column), with ranks.

    ``counts`` has one row per (group..., column) with ``n``; ``values_at``
    and ``quantiles`` read order statistics without another sort.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()):
        self.group_cols = list(group_cols)
        self.columns = list(columns)
        self.keys = [*self.group_cols, "column"]
        long = unpivot_values(df, columns, group_cols).withColumn("_tie", F.rand(17))
        ordered = long.orderBy(*self.keys, "v", "_tie")
        ranked = ordered.select(
            *self.keys,
            "v",
            F.spark_partition_id().alias("_pid"),
            (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))).alias("_local"),
        )
        self.ranked = materialize(ranked)
        per_part = self.ranked.groupBy(*self.keys, "_pid").agg(
            F.count("*").alias("_cnt"), F.min("_local").alias("_base")
        )
        before = Window.partitionBy(*self.keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy(*self.keys)
        self.parts = per_part.select(
            *self.keys,
            "_pid",
            "_base",
            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
            F.sum("_cnt").over(whole).alias("n"),
        ).cache()
        self.counts = self.parts.select(*self.keys, "n").distinct()

    def _ranked_where(self, wanted) -> DataFrame:
        """Values whose rank is in the per-(group, column) array ``wanted``.

        ``wanted`` is an expression of ``n``. The per-partition table is
        joined back by (group, column, partition); it is broadcast when small
        and otherwise shuffled on keys that split hot groups by partition.
        """
        parts = self.parts.withColumn("_wanted", wanted)
        joined = self.ranked.join(broadcast_if_small(parts), [*self.keys, "_pid"])
        rank = F.col("_offset") + F.col("_local") - F.col("_base")
        return joined.where(F.array_contains("_wanted", rank)).select(*self.keys, "n", rank.alias("rank"), "v")

    def quantiles(self, probs: Sequence[float]) -> DataFrame:
        """Long frame (*group_cols, column, p, value, n) of interpolated quantiles."""
        probs = [float(p) for p in probs]
        pos = [F.lit(p) * (F.col("n") - 1) for p in probs]
        wanted = F.array_distinct(
            F.array(*[F.floor(x).cast("long") for x in pos], *[F.ceil(x).cast("long") for x in pos])
        )
        picks = self._ranked_where(wanted)
        # At most 2 * len(probs) values per (group, column).
        by_rank = picks.groupBy(*self.keys, "n").agg(
            F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("_m")
        )
        rows = []
        for p in probs:
            x = F.lit(p) * (F.col("n") - 1)
            lo = F.element_at("_m", F.floor(x).cast("long"))
            hi = F.element_at("_m", F.ceil(x).cast("long"))
            frac = x - F.floor(x)
            rows.append(F.struct(F.lit(p).alias("p"), (lo + (hi - lo) * frac).alias("value")))
        return by_rank.select(*self.keys, "n", F.explode(F.array(*rows)).alias("_q")).select(
            *self.keys, F.col("_q.p").alias("p"), F.col("_q.value").alias("value"), "n"
        )

    def values_at(self, ranks: dict[str, list[int]]) -> dict[tuple[str, int], float]:
        """Driver-side {(column, rank): value} of 0-based ranks, ungrouped only.

        Reads only the rows at those ranks: one join of the sorted values with
        the per-partition table, no new sort.
        """
        wanted_by_column = {c: sorted(set(r)) for c, r in ranks.items() if r}
        if not wanted_by_column:
            return {}
        entries = []
        for c, rs in wanted_by_column.items():
            entries += [F.lit(c), F.array(*[F.lit(int(r)).cast("long") for r in rs])]
        wanted = F.element_at(F.create_map(*entries), F.col("column"))
        picks = self._ranked_where(F.coalesce(wanted, F.array().cast("array<bigint>")))
        return {(r["column"], r["rank"]): r["v"] for r in picks.collect()}

    def quantile_map(self, probs: Sequence[float]) -> dict[tuple, dict[float, float | None]]:
        """Driver-side {(group..., column): {p: value}} for ungrouped or few groups."""
        out: dict[tuple, dict[float, float | None]] = {}
        for r in self.quantiles(probs).collect():
            key = tuple(r[k] for k in self.keys)
            out.setdefault(key, {})[r["p"]] = r["value"]
        return out

    def release(self) -> None:
        self.parts.unpersist()


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Exact interpolated quantiles, long form (*group_cols, column, p, value, n)."""
    return SortedValues(df, columns, group_cols).quantiles(probs)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float]]:
    """{column: {p: value}} of exact quantiles over the whole frame.

    Columns without a non-null value are absent from the result.
    """
    sv = SortedValues(df, columns)
    result = {key[0]: qs for key, qs in sv.quantile_map(probs).items()}
    sv.release()
    return result


def approx_column_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10000
) -> dict[str, dict[float, float]]:
    """{column: {p: value}} from ``percentile_approx`` in one pass.

    Each value is an actual column value whose rank is within n/accuracy of
    the exact position; the sketches merge map-side, so this costs a single
    scan with no sort.
    """
    probs = [float(p) for p in probs]
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), F.array(*[F.lit(p) for p in probs]), accuracy).alias(c)
        for c in columns
    ]
    row = df.agg(*aggs).first()
    out: dict[str, dict[float, float]] = {}
    for c in columns:
        values = row[c]
        if values is not None:
            out[c] = dict(zip(probs, values))
    return out


# Below this many values (rows times columns) one full sort is cheaper than
# the three passes of the bracketed method.
SORT_BELOW = 50_000_000


def bracketed_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = 10000,
    sort_below: int = SORT_BELOW,
    values: int | None = None,
) -> DataFrame:
    """Exact interpolated quantiles that sort only the values near each one.

    Same result as ``exact_quantiles``, long form (*group_cols, column, p,
    value, n), without sorting every value:

    1. one pass builds a ``percentile_approx`` sketch per (group, column)
       and reads values ``lo`` and ``hi`` a little below and above each
       wanted position, so the exact quantile lies between them;
    2. one pass counts, per bracket, the values below ``lo``, equal to
       ``lo``, equal to ``hi`` and strictly between, and keeps only the
       strictly-between values, about 4/accuracy of the rows per quantile
       (equal values are counted, never carried, so a value repeated on a
       third of all rows adds nothing to the sort);
    3. those few values are ranked with ``SortedValues``, offset by the
       counts below them.

    The sketch's rank bound is checked on the counts; should a bracket miss
    its position, the whole call falls back to the full sort, so the result
    is exact either way.

    Each pass re-reads ``df``, which only pays off once a full sort would
    move a large shuffle: inputs of at most ``sort_below`` values (rows times
    columns, from one row count) take the full sort directly. A caller that
    already knows the number of non-null values passes it as ``values``.
    """
    if (values if values is not None else df.count() * len(columns)) <= sort_below:
        return exact_quantiles(df, columns, probs, group_cols)
    g = list(group_cols)
    keys = [*g, "column"]
    probs = [float(p) for p in probs]
    k = len(probs)
    long = unpivot_values(df, columns, g)
    d = 2.0 / accuracy
    marks = [max(0.0, p - d) for p in probs] + [min(1.0, p + d) for p in probs]
    sketch = long.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.percentile_approx("v", F.array(*[F.lit(q) for q in marks]), accuracy).alias("_b")
    )
    # One row per (group, column), kept so the size check and the joins do
    # not rebuild it: broadcast when small, else a shuffle join.
    sketch = materialize(sketch)
    tagged = long.join(broadcast_if_small(sketch), keys)
    v, b = F.col("v"), F.col("_b")
    counts = tagged.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        F.first("_b").alias("_b"),
        *[F.count_if(v < b[i]).alias(f"_below{i}") for i in range(k)],
        *[F.count_if(v == b[i]).alias(f"_eqlo{i}") for i in range(k)],
        *[F.count_if((v > b[i]) & (v < b[k + i])).alias(f"_mid{i}") for i in range(k)],
        *[F.count_if(v == b[k + i]).alias(f"_eqhi{i}") for i in range(k)],
    )
    brackets = counts.select(
        *keys,
        "_n",
        F.explode(F.array(*[
            F.struct(
                F.lit(i).alias("_i"), F.lit(probs[i]).alias("p"), b[i].alias("lo"), b[k + i].alias("hi"),
                F.col(f"_below{i}").alias("below"), F.col(f"_eqlo{i}").alias("eq_lo"),
                F.col(f"_mid{i}").alias("mid"), F.col(f"_eqhi{i}").alias("eq_hi"),
            )
            for i in range(k)
        ])).alias("_e"),
    ).select(*keys, "_n", "_e.*").withColumnRenamed("column", "_col")
    brackets = materialize(brackets)

    inside = tagged.select(
        *keys, "v",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: (v > b[i]) & (v < b[i + k]))).alias("_i"),
    ).withColumnRenamed("column", "_col")
    offsets = brackets.select(*g, "_col", "_i", "_n", (F.col("below") + F.col("eq_lo")).alias("_off"))
    mid_rows = inside.join(broadcast_if_small(offsets), [*g, "_col", "_i"])
    sv = SortedValues(mid_rows, ["v"], [*g, "_col", "_i", "_off", "_n"])
    p_of = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1)
    x = p_of * (F.col("_n") - 1)
    local = F.array_distinct(F.array(F.floor(x).cast("long") - F.col("_off"), F.ceil(x).cast("long") - F.col("_off")))
    picks = sv._ranked_where(local).groupBy(*g, "_col", "_i").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("_m")
    )

    joined = brackets.join(picks, [*g, "_col", "_i"], "left")
    pos = F.col("p") * (F.col("_n") - 1)
    off = F.col("below") + F.col("eq_lo")

    def value_at(r):
        return (
            F.when((r >= F.col("below")) & (r < off), F.col("lo"))
            .when((r >= off) & (r < off + F.col("mid")), F.element_at("_m", r - off))
            .when(
                (F.col("lo") != F.col("hi")) & (r >= off + F.col("mid")) & (r < off + F.col("mid") + F.col("eq_hi")),
                F.col("hi"),
            )
        )

    lo_v, hi_v = value_at(F.floor(pos).cast("long")), value_at(F.ceil(pos).cast("long"))
    result = materialize(joined.select(
        *g, F.col("_col").alias("column"), "p",
        (lo_v + (hi_v - lo_v) * (pos - F.floor(pos))).alias("value"),
        F.col("_n").cast("long").alias("n"),
        (lo_v.isNotNull() & hi_v.isNotNull()).alias("_ok"),
    ))
    sv.release()
    if result.where(~F.col("_ok")).limit(1).count():
        return exact_quantiles(df, columns, probs, group_cols)
    return result.drop("_ok")
