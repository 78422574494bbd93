"""Operators against brute-force versions over small tables built here,
with nulls, ties, repeated rows and one hot group."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from xdrlens.operators import clean, correlation, ml, ranking
from xdrlens.operators.quantiles import SortedValues


def interp_quantile(values, p):
    xs = sorted(values)
    if not xs:
        return None
    x = p * (len(xs) - 1)
    lo, hi = math.floor(x), math.ceil(x)
    return xs[lo] + (xs[hi] - xs[lo]) * (x - lo)


@pytest.fixture(scope="module")
def grouped(spark):
    rng = random.Random(7)
    rows = []
    # Group "hot" holds most rows; values repeat; some are NULL.
    for i in range(3000):
        g = "hot" if i % 4 else rng.choice(["a", "b", "c"])
        v = None if i % 37 == 0 else float(rng.randint(0, 50))
        rows.append((g, v))
    rows.append(("single", 5.0))
    rows.append(("only_null", None))
    return spark.createDataFrame(rows, "g string, v double")


def test_exact_quantiles_per_group(grouped):
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in SortedValues(grouped, ["v"], ["g"]).quantiles(probs).collect()}
    local = {}
    for r in grouped.collect():
        if r["v"] is not None:
            local.setdefault(r["g"], []).append(r["v"])
    for g, vals in local.items():
        for p in probs:
            assert got[(g, p)] == pytest.approx(interp_quantile(vals, p)), (g, p)
    assert not any(k[0] == "only_null" and v is not None for k, v in got.items())


def test_top_n_per_group_matches_sort(grouped):
    df = grouped.where(F.col("v").isNotNull()).withColumn("id", F.monotonically_increasing_id())
    got = ranking.top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 5).collect()
    local = {}
    for r in df.collect():
        local.setdefault(r["g"], []).append((-r["v"], r["id"]))
    expected = {(g, i + 1, -v, id_) for g, xs in local.items() for i, (v, id_) in enumerate(sorted(xs)[:5])}
    assert {(r["g"], r["rank"], r["v"], r["id"]) for r in got} == expected


def test_count_top_breaks_ties_to_smaller_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (None,), (None,)], "k string")
    got = [(r["k"], r["sessions"]) for r in ranking.count_top(df, "k", 2).orderBy("rank").collect()]
    assert got == [("c", 2), ("a", 1)]


def test_mode_per_group(spark):
    df = spark.createDataFrame(
        [("u", "x"), ("u", "y"), ("u", "y"), ("u", "x"), ("u", None), ("u", None), ("u", None), ("w", "z")],
        "u string, h string")
    got = {r["u"]: r["h"] for r in ranking.mode_per_group(df, ["u"], "h").collect()}
    assert got == {"u": "x", "w": "z"}


def test_impute_mean_and_median(spark):
    vals = [1.0, None, 4.0, 4.0, None, 10.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, v double")
    known = [v for v in vals if v is not None]
    mean = sum(known) / len(known)
    got = [r["v"] for r in clean.impute_mean(df, ["v"]).orderBy("i").collect()]
    assert got == pytest.approx([v if v is not None else mean for v in vals])
    med = interp_quantile(known, 0.5)
    got = [r["v"] for r in clean.impute_median(df, ["v"]).orderBy("i").collect()]
    assert got == pytest.approx([v if v is not None else med for v in vals])


def test_clip_to_iqr_fences(spark):
    rng = random.Random(3)
    vals = [rng.lognormvariate(0, 2) for _ in range(500)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, v double")
    known = [v for v in vals if v is not None]
    q1, q3 = interp_quantile(known, 0.25), interp_quantile(known, 0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    got = {r["i"]: r["v"] for r in clean.outliers_clip_iqr(df, ["v"]).collect()}
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(min(max(v, lo), hi))


def test_zscore_replacement(spark):
    vals = [10.0] * 30 + [11.0] * 30 + [1000.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, v double")
    mean, sd = float(np.mean(vals)), float(np.std(vals, ddof=1))
    got = {r["i"]: r["v"] for r in clean.outliers_replace_zscore(df, ["v"]).collect()}
    for i, v in enumerate(vals):
        assert got[i] == pytest.approx(mean if abs(v - mean) > 3 * sd else v)


def test_correlation_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=300)
    y = 2 * x + rng.normal(size=300)
    z = rng.normal(size=300)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x, y, z)], "x double, y double, z double")
    got = correlation.correlation_matrix(df, ["x", "y", "z"]).collect()
    expected = np.corrcoef(np.vstack([x, y, z]))
    names = ["x", "y", "z"]
    assert len(got) == 9
    for r in got:
        i, j = names.index(r["row_measure"]), names.index(r["col_measure"])
        assert r["corr"] == pytest.approx(expected[i, j], abs=1e-9)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (None, 3.0)], "x double, c double")
    got = {(r["row_measure"], r["col_measure"]): r["corr"] for r in correlation.correlation_matrix(df, ["x", "c"]).collect()}
    assert got[("x", "x")] == 1.0 and got[("x", "c")] is None and got[("c", "c")] is None


def test_kmeans_finds_separated_groups(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0.0, 0.0], [10.0, 10.0], [-10.0, 10.0]])
    pts = [(int(i), float(c[0] + rng.normal(scale=0.3)), float(c[1] + rng.normal(scale=0.3)))
           for i, c in enumerate(np.repeat(centres, 60, axis=0))]
    df = spark.createDataFrame(pts, "id long, a double, b double")
    result = ml.kmeans(df, ["a", "b"], 3)
    labels = {r["id"]: r["cluster"] for r in result.assigned.collect()}
    for block in range(3):
        assert len({labels[i] for i in range(block * 60, block * 60 + 60)}) == 1
    assert len(set(labels.values())) == 3


def test_kmeans_starts_from_all_rows(spark):
    far = {7: (1000.0, 0.0), 30011: (0.0, 1000.0)}
    place = lambda axis: F.coalesce(*[F.when(F.col("id") == i, p[axis]) for i, p in far.items()], F.rand(axis))
    df = spark.range(60000).select("id", place(0).alias("a"), place(1).alias("b"))
    for seed in (1, 2, 3):
        assert sorted(ml.kmeans(df, ["a", "b"], 3, seed=seed).sizes) == [1, 1, 59998]


def test_elbow_of_a_knee_curve():
    ks = list(range(1, 11))
    inertias = [1000, 400, 120, 100, 90, 82, 76, 71, 67, 64]
    assert ml.find_elbow(ks, inertias) == 3


def test_principal_components_match_numpy(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 1))
    data = np.hstack([base + 0.1 * rng.normal(size=(400, 1)), 2 * base, rng.normal(size=(400, 1))])
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double")
    variances, vectors = ml.principal_components(df, ["a", "b", "c"])
    cov = np.cov(data, rowvar=False, ddof=0)
    expected = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert np.allclose(variances, expected, rtol=1e-6)
    for j in range(3):
        assert np.allclose(cov @ vectors[:, j], variances[j] * vectors[:, j], atol=1e-6)


def _fill_then_clip(vals):
    known = [v for v in vals if v is not None]
    if not known:
        return list(vals)
    m = interp_quantile(known, 0.5)
    filled = [m if v is None else v for v in vals]
    q1, q3 = interp_quantile(filled, 0.25), interp_quantile(filled, 0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return [min(max(v, lo), hi) for v in filled]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_overview_cleaning_matches_fill_then_clip(spark, seed):
    rng = random.Random(seed)
    n = 401
    cols = {
        # Many NULLs and heavy ties around the median.
        "ties": [None if rng.random() < 0.4 else float(rng.randint(0, 5)) for _ in range(n)],
        # Heavy tail, some NULLs, median between two values.
        "tail": [None if rng.random() < 0.1 else rng.lognormvariate(0, 3) for _ in range(n)],
        # No NULLs.
        "full": [rng.uniform(-5, 5) for _ in range(n)],
        # Only NULLs.
        "empty": [None] * n,
        # Mostly NULL.
        "sparse": [float(i) if i % 50 == 0 else None for i in range(n)],
    }
    names = list(cols)
    rows = [(i, *[cols[c][i] for c in names]) for i in range(n)]
    df = spark.createDataFrame(rows, "i long, " + ", ".join(f"{c} double" for c in names))
    got = clean.clean_for_overview(df, names).orderBy("i").collect()
    for c in names:
        expected = _fill_then_clip(cols[c])
        actual = [r[c] for r in got]
        assert actual == pytest.approx(expected, nan_ok=False) if c != "empty" else actual == expected, c


def test_values_at_ranks_equal_a_sort(spark, monkeypatch):
    from xdrlens.operators import ranks

    monkeypatch.setattr(ranks, "SPLITS", 7)
    rng = random.Random(8)
    columns = {
        "spread": [rng.uniform(-1e300, 1e300) for _ in range(900)],
        "close": [1e9 + rng.randint(0, 300) * 1e-6 for _ in range(900)],
        "ties": [rng.choice([0.0, 0.0, 0.0, -1.5, 5e-324, 1e-323, None]) for _ in range(900)],
        "edges": [rng.choice([float("inf"), float("-inf"), 1.7e308, -1.7e308, 3.0]) for _ in range(900)],
        "one": [7.0] + [None] * 899,
        "none": [None] * 900,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(5)
    values = {c: sorted(v for v in column if v is not None) for c, column in columns.items()}
    found = ranks.values_at_ranks(df, {c: range(len(v)) for c, v in values.items()})
    for c, v in values.items():
        assert [found.get(c, {})[i] for i in range(len(v))] == [ranks.Ranked(x, v.index(x)) for x in v], c
    probs = [0.0, 0.1, 0.5, 0.77, 1.0]
    got = ranks.quantiles(df.drop("edges"), ["close", "ties", "one", "none"], probs)
    assert got == {c: {p: pytest.approx(interp_quantile(values[c], p)) for p in probs} for c in ("close", "ties", "one")}


def test_box_stats_per_group(spark):
    from xdrlens.operators import binning

    rng = random.Random(11)
    rows = []
    # "hot" holds most rows, with far outliers on both sides; NULLs and ties throughout.
    for i in range(2000):
        g = "hot" if i % 3 else rng.choice(["a", "b"])
        v = None if i % 29 == 0 else float(rng.randint(10, 30))
        rows.append((g, v))
    rows += [("hot", -500.0), ("hot", 900.0), ("a", 1000.0), ("single", 4.0), ("only_null", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in binning.box_stats(df, "g", "v").collect()}
    groups = {}
    for g, v in rows:
        if g is not None and v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        q1, med, q3 = (interp_quantile(vals, p) for p in (0.25, 0.5, 0.75))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert r["users"] == len(vals), g
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3)), g
        assert r["whisker_low"] == min(v for v in vals if v >= lo), g
        assert r["whisker_high"] == max(v for v in vals if v <= hi), g
        assert r["outliers"] == sum(1 for v in vals if v < lo or v > hi), g


def _brute_reconcile(stored, fresh, tol=1e-9):
    def sums(rows):
        out = {}
        for k, a, b in rows:
            if k is None:
                continue
            acc = out.setdefault(k, [None, None])
            for i, v in enumerate((a, b)):
                if v is not None:
                    acc[i] = v if acc[i] is None else acc[i] + v
        return out

    s, f = sums(stored), sums(fresh)

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol * max(abs(a), abs(b)))

    out = {}
    for k in set(s) | set(f):
        if k not in f:
            out[k] = "only_stored"
        elif k not in s:
            out[k] = "only_fresh"
        elif not all(same(x, y) for x, y in zip(s[k], f[k])):
            out[k] = "differs"
    nulls = [("only_stored", r) for r in stored if r[0] is None] + [("only_fresh", r) for r in fresh if r[0] is None]
    return out, nulls


def test_reconcile_against_brute_force(spark):
    from xdrlens.operators.reconcile import reconcile

    rng = random.Random(5)
    stored, fresh = [], []
    for i in range(400):
        k = f"u{i % 120}"
        stored.append((k, rng.choice([None, 1, 2]), rng.choice([None, 1.5, 2.25])))
    for i in range(500):
        k = f"u{(i % 150) + 20}"
        fresh.append((k, rng.choice([1, 2]), rng.choice([None, 1.5])))
    # One hot key on both sides, equal in total; a repeated stored key that
    # only matches once summed; float sums in another order; NULL keys.
    stored += [("hot", 1, 0.1)] * 300 + [("rep", 2, 1.0), ("rep", 3, 2.0), (None, 1, 1.0)]
    fresh += [("hot", 300, 0.1 * 300)] + [("rep", 5, 3.0), (None, 1, 1.0)]
    schema = "k string, n long, v double"
    got = reconcile(spark.createDataFrame(stored, schema), spark.createDataFrame(fresh, schema), ["k"], ["n", "v"])
    rows = got.collect()
    expected, nulls = _brute_reconcile(stored, fresh)
    assert {r["k"]: r["status"] for r in rows if r["k"] is not None} == expected
    assert sorted(r["status"] for r in rows if r["k"] is None) == sorted(s for s, _ in nulls)
    assert "hot" not in expected and "rep" not in expected
    assert set(got.columns) == {"k", "stored_n", "stored_v", "fresh_n", "fresh_v", "status"}


def test_lateness_by_clock_hour_against_brute_force(spark):
    import datetime as dt

    from xdrlens.operators.lateness import lateness_by_clock_hour

    rng = random.Random(9)
    base = dt.datetime(2026, 4, 1)
    rows, t = [], base
    for i in range(600):
        # Mostly forward in time, often behind, sometimes far behind; repeated
        # times and missing times included.
        step = rng.choice([0, 60, 600, 3600, -1800, -7200, -86400 * 2])
        t = t + dt.timedelta(seconds=step)
        rows.append((i, None if i % 53 == 0 else t))
    df = spark.createDataFrame(rows, "pos long, ts timestamp_ntz")
    got = {r["clock_hour"]: r for r in lateness_by_clock_hour(df, "pos", "ts", chunk_rows=37).collect()}

    expected, clock = {}, None
    for _, ts in rows:
        if ts is None:
            continue
        late = clock is not None and ts < clock
        lag = int((clock - ts).total_seconds()) if late else 0
        clock = ts if clock is None else max(clock, ts)
        e = expected.setdefault(clock.replace(minute=0, second=0, microsecond=0), [0, 0, 0])
        e[0] += 1
        e[1] += late
        e[2] = max(e[2], lag)
    assert set(got) == set(expected)
    for h, (n, late, lag) in expected.items():
        r = got[h]
        assert (r["records"], r["late_records"], r["max_lag_seconds"]) == (n, late, lag), h
        assert r["late_share"] == pytest.approx(late / n)


@pytest.mark.parametrize("accuracy", [20, 10000])
def test_bracketed_quantiles_match_brute_force(spark, grouped, accuracy):
    from xdrlens.operators.quantiles import bracketed_quantiles

    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["g"], r["column"], r["p"]): (r["value"], r["n"])
           for r in bracketed_quantiles(grouped, ["v"], probs, ["g"], accuracy, sort_below=0).collect()}
    by_group = {}
    for r in grouped.collect():
        if r["v"] is not None:
            by_group.setdefault(r["g"], []).append(r["v"])
    assert {(g, p) for g, _, p in got} == {(g, p) for g in by_group for p in probs}
    for g, vals in by_group.items():
        for p in probs:
            value, n = got[(g, "v", p)]
            assert n == len(vals)
            assert value == pytest.approx(interp_quantile(vals, p)), (g, p)


def test_bracketed_quantiles_ungrouped_with_hot_value(spark):
    from xdrlens.operators.quantiles import bracketed_quantiles

    rng = random.Random(3)
    # Column "a": one value on a third of the rows; "b": continuous; "c": constant; "d": all NULL.
    rows = [(7.0 if i % 3 == 0 else rng.uniform(0, 100), rng.gauss(0, 1), 1.0, None) for i in range(5000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    probs = [0.25, 0.5, 0.75]
    got = {(r["column"], r["p"]): r["value"] for r in bracketed_quantiles(df, ["a", "b", "c", "d"], probs, accuracy=500, sort_below=0).collect()}
    assert {c for c, _ in got} == {"a", "b", "c"}
    for i, c in enumerate("abc"):
        vals = [r[i] for r in rows]
        for p in probs:
            assert got[(c, p)] == pytest.approx(interp_quantile(vals, p)), (c, p)


def test_bracketed_quantiles_degenerate_inputs(spark):
    from xdrlens.operators.quantiles import bracketed_quantiles

    # Constant columns leave nothing strictly inside any bracket.
    const = spark.createDataFrame([(1.0, None), (1.0, 2.0), (1.0, 2.0)] * 50, "a double, b double")
    got = sorted(tuple(r) for r in bracketed_quantiles(const, ["a", "b"], [0.0, 0.5, 1.0], sort_below=0).collect())
    assert got == [("a", p, 1.0, 150) for p in (0.0, 0.5, 1.0)] + [("b", p, 2.0, 100) for p in (0.0, 0.5, 1.0)]
    one = spark.createDataFrame([(5.0,)], "a double")
    assert sorted(tuple(r) for r in bracketed_quantiles(one, ["a"], [0.25, 0.5], sort_below=0).collect()) == [
        ("a", 0.25, 5.0, 1), ("a", 0.5, 5.0, 1)]
    empty = spark.createDataFrame([], "a double")
    assert bracketed_quantiles(empty, ["a"], [0.5], sort_below=0).collect() == []
