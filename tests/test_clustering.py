"""k-means and silhouettes against restarts and all pairs in numpy."""

import numpy as np
import pytest

from xdrlens.operators import ml

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def x():
    """Heavy-tailed points with repeats and a few far outliers, as subscriber totals are."""
    draw = np.random.default_rng(0)
    x = draw.lognormal(0, 1.2, (6000, 3)).round(2)
    x[:500] = x[0]
    x[500:503] = [[900, 800, 0], [850, 900, 10], [0, 0, 700]]
    return x


@pytest.fixture(scope="module")
def df(spark, x):
    return spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double").repartition(8)


def squared(x, centres):
    return ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)


def restarts(x, k, n=40):
    """Lowest inertia of ``n`` random starts, each refined by Lloyd's algorithm."""
    draw, best = np.random.default_rng(1), np.inf
    for _ in range(n):
        centres = x[draw.choice(len(x), 1)]
        while len(centres) < k:
            d = squared(x, centres).min(axis=1)
            centres = np.vstack([centres, x[draw.choice(len(x), p=d / d.sum())]])
        for _ in range(100):
            member = squared(x, centres).argmin(axis=1)
            new = np.array([x[member == j].mean(axis=0) if (member == j).any() else centres[j] for j in range(k)])
            if np.allclose(new, centres):
                break
            centres = new
        best = min(best, squared(x, centres).min(axis=1).sum())
    return best


@pytest.mark.parametrize("rows", [1500, ml.CORESET_ROWS])
def test_no_restart_is_better_by_one_percent(df, x, monkeypatch, rows):
    monkeypatch.setattr(ml.coreset, "__defaults__", (rows, 42))
    for k, found in ml.kmeans_sweep(df, FEATURES, range(1, 11)).items():
        assert found.inertia <= 1.01 * restarts(x, k), k
        member = squared(x, found.centres).argmin(axis=1)
        assert np.bincount(member).tolist() == found.sizes
        assert np.allclose(found.centres, [x[member == j].mean(axis=0) for j in range(k)])


def test_silhouettes_equal_those_of_all_pairs(df, x, monkeypatch):
    monkeypatch.setattr(ml, "SILHOUETTE_BLOCK", 700)
    fitted = ml.kmeans_sweep(df, FEATURES, [1, 2, 7])
    found = ml.silhouettes(df, FEATURES, fitted)
    assert set(found) == {2, 7}
    distance = np.sqrt(squared(x, x))
    for k, value in found.items():
        member = squared(x, fitted[k].centres).argmin(axis=1)
        size = np.bincount(member)
        means = np.stack([distance[:, member == j].sum(axis=1) for j in range(k)], axis=1)
        rows = np.arange(len(x))
        inside = means[rows, member] / np.maximum(size[member] - 1, 1)
        means = means / size
        means[rows, member] = np.inf
        outside = means.min(axis=1)
        s = np.where(size[member] > 1, (outside - inside) / np.maximum(inside, outside), 0)
        assert value == pytest.approx(s.mean(), rel=1e-9)


def test_far_points_are_summed_through_fewer_ones():
    draw = np.random.default_rng(2)
    x = np.column_stack([draw.integers(1, 4, 3000), draw.lognormal(0, 0.5, (3000, 2))])
    weights = draw.integers(1, 5, 3000).astype(float)
    far = draw.normal([60, -20, 5], 3, (50, 3))
    nodes = ml.nodes_needed(x, np.stack([far.min(axis=0), x.min(axis=0)]), np.stack([far.max(axis=0), x.max(axis=0)]))
    assert nodes[0].all() and not nodes[1].any()
    fewer, shares = ml.stand_ins(x, weights, nodes[0])
    assert len(fewer) < len(x) / 10
    distance = lambda points: np.sqrt(((far[:, None, :] - points) ** 2).sum(axis=2))
    assert distance(fewer) @ shares == pytest.approx(distance(x) @ weights, rel=1e-10)


def test_silhouettes_of_far_groups_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    x = np.concatenate([draw.normal(m, 1, (1500, 3)) for m in ([0, 0, 0], [90, 0, 0], [0, 70, 50])]).round(3)
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double")
    fitted = ml.kmeans_sweep(df, FEATURES, [2, 3])
    found = ml.silhouettes(df, FEATURES, fitted)
    distance = np.sqrt(squared(x, x))
    for k in (2, 3):
        member = squared(x, fitted[k].centres).argmin(axis=1)
        size, rows = np.bincount(member), np.arange(len(x))
        sums = np.stack([distance[:, member == j].sum(axis=1) for j in range(k)], axis=1)
        inside, means = sums[rows, member] / (size[member] - 1), sums / size
        means[rows, member] = np.inf
        outside = means.min(axis=1)
        assert found[k] == pytest.approx(((outside - inside) / np.maximum(inside, outside)).mean(), rel=1e-9)


def test_nearest_rows_and_ties():
    x = np.random.default_rng(4).integers(0, 6, (5000, 3)).astype(float)
    centres = np.array([[1, 1, 1], [3, 1, 1], [3, 1, 1], [5, 5, 0]], dtype=float)
    member, best = ml._nearest_rows(np.ascontiguousarray(x.T), centres)
    assert (member == squared(x, centres).argmin(axis=1)).all() and (best == squared(x, centres).min(axis=1)).all()


def test_partial_sums_over_blocks_of_points(spark, x):
    points = spark.createDataFrame(np.tile(x, (3, 1)).tolist(), "a double, b double, c double")
    blocks = ml._packed(points.coalesce(1), FEATURES)
    assert 1 < blocks.count() < 10
    models = {2: x[[0, 600]], 5: x[600:603]}
    for m, found in ml._partial_sums(blocks, 3, models).items():
        member = squared(x, models[m]).argmin(axis=1)
        for c, (n, inertia, total) in found.items():
            assert n == 3 * (member == c).sum()
            assert inertia == pytest.approx(3 * squared(x, models[m]).min(axis=1)[member == c].sum(), rel=1e-12)
            assert total == pytest.approx(3 * x[member == c].sum(axis=0), rel=1e-12)


def test_distances_to_other_points_as_matrix_products():
    draw = np.random.default_rng(5)
    # Both groups lie far from the origin and touch each other.
    x, others = draw.normal(0, 1, (300, 3)) + 1e4, draw.normal(1, 1, (1300, 3)) + 1e4
    weights = draw.integers(1, 5, 1300).astype(float)
    expected = np.sqrt(squared(x, others)) @ weights
    assert ml._distance_sums_apart(x, others, weights) == pytest.approx(expected, rel=1e-11)
