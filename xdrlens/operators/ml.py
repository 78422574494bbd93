"""Standardisation, k-means, silhouettes, elbow detection and PCA.

Statistics (means, deviations, centres, covariance) are small and come back
to the driver; every pass over rows runs as a Spark job. Centres are applied
as literal expressions, so assigning billions of rows to clusters stays in
whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.runtime import materialize


def population_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in columns}


def standardize(df: DataFrame, columns: Sequence[str], out_cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Population z-scores; a constant column (deviation 0) gives 0."""
    stats = population_stats(df, columns)
    exprs = []
    for c, o in zip(columns, out_cols):
        m, s = stats[c]
        x = F.col(c).cast("double")
        if m is None:
            exprs.append(F.lit(None).cast("double").alias(o))
        elif not s:
            exprs.append(F.when(x.isNotNull(), F.lit(0.0)).alias(o))
        else:
            exprs.append(((x - F.lit(m)) / F.lit(s)).alias(o))
    return df.select(*keep, *exprs)


def squared_distances(features: Sequence[str], centres: np.ndarray) -> list[Column]:
    out = []
    for c in centres:
        d = None
        for f, v in zip(features, c):
            term = (F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v)))
            d = term if d is None else d + term
        out.append(d)
    return out


def nearest(features: Sequence[str], centres: np.ndarray) -> tuple[Column, Column]:
    """(cluster index, squared distance) of the nearest centre; ties to the lower index."""
    d = F.array(*squared_distances(features, centres))
    best = F.array_min(d)
    return (F.array_position(d, best) - 1).cast("int"), best


def feature_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The feature columns, materialized and cached for iterative fits."""
    return materialize(df.select(*features)).cache()


# Rows that stand for all points while starting centres are searched.
CORESET_ROWS = 20_000
# Searches for every k on these rows: from scratch, from the best k - 1 centres
# plus one, and by moving single centres of the best solution.
FRESH_STARTS, GROWN_STARTS, MOVED_CENTRES = 6, 3, 12


@dataclass
class Clustering:
    assigned: DataFrame  # input rows plus ``cluster``
    centres: np.ndarray  # k x d, row j is cluster j
    inertia: float
    sizes: list[int]


def coreset(points: DataFrame, features: Sequence[str], rows: int = CORESET_ROWS, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """About ``rows`` weighted points whose clusterings cost what they cost on all points (Bachem et al., 2018).

    Half of the sample is drawn evenly and half by squared distance from the
    mean, so far outliers are in it for certain. A point drawn with
    probability p weighs 1 / p.
    """
    stats = points.agg(F.count("*").alias("n"), *[f(c).alias(f"{name}_{c}") for c in features for name, f in (("m", F.avg), ("v", F.var_pop))]).first()
    n, spread = stats["n"], sum(stats[f"v_{c}"] or 0.0 for c in features)
    if n == 0:
        return np.zeros((0, len(features))), np.zeros(0)
    _, distance = nearest(features, np.array([[stats[f"m_{c}"] for c in features]], dtype=float))
    share = F.lit(0.5 / n) + (distance * (0.5 / (n * spread)) if spread > 0 else F.lit(0.5 / n))
    drawn = points.select(*features, F.least(share * rows, F.lit(1.0)).alias("_p")).where(F.rand(seed) < F.col("_p")).toPandas()
    return drawn[list(features)].to_numpy(dtype=float), 1.0 / drawn["_p"].to_numpy(dtype=float)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((x[:, j:j + 1] - centres[None, :, j]) ** 2 for j in range(x.shape[1]))


def _settle(x: np.ndarray, w: np.ndarray, centres: np.ndarray, steps: int = 100) -> tuple[float, np.ndarray]:
    """Weighted Lloyd steps on a few points: (inertia, centres)."""
    cost = np.inf
    for _ in range(steps):
        d = _distances(x, centres)
        member = d.argmin(axis=1)
        now = float(w @ d[np.arange(len(x)), member])
        if now >= cost * (1 - 1e-6):
            break
        cost = now
        weight = np.bincount(member, weights=w, minlength=len(centres))
        sums = np.stack([np.bincount(member, weights=w * x[:, j], minlength=len(centres)) for j in range(x.shape[1])], axis=1)
        centres = np.where(weight[:, None] > 0, sums / np.maximum(weight, 1e-300)[:, None], centres)
    return cost, centres


def _spread_out(x: np.ndarray, w: np.ndarray, centres: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """``centres`` and further ones up to ``k``, drawn by squared distance (Arthur and Vassilvitskii, 2007)."""
    while len(centres) < k:
        mass = w * (_distances(x, centres).min(axis=1) if len(centres) else 1.0)
        if mass.sum() <= 0:
            break
        centres = np.vstack([centres, x[draw.choice(len(x), p=mass / mass.sum())]])
    return centres


def starting_centres(points: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 42) -> dict[int, np.ndarray]:
    """Centres for every k that are close to the best on all points.

    They are searched on a coreset of all points, whatever their number. Each
    k tries fresh starts and the best k - 1 centres plus one more, then takes
    centres away from where they help least. There are fewer than k centres if
    there are fewer distinct points.
    """
    x, w = coreset(points, features, seed=seed)
    draw = np.random.default_rng(seed)
    found: dict[int, np.ndarray] = {}
    last = np.zeros((0, len(features)))
    for k in range(1, max(ks, default=0) + 1):
        starts = [np.zeros((0, len(features)))] * FRESH_STARTS + [last] * GROWN_STARTS
        cost, last = min((_settle(x, w, _spread_out(x, w, c, k, draw)) for c in starts), key=lambda s: s[0])
        for _ in range(MOVED_CENTRES if len(last) > 2 else 0):
            two = np.partition(_distances(x, last), 1, axis=1)[:, :2]
            loss = np.bincount(_distances(x, last).argmin(axis=1), weights=w * (two[:, 1] - two[:, 0]), minlength=len(last))
            # Mostly the centre whose loss costs least, now and then another.
            away = draw.choice(np.argsort(loss)[:3])
            moved = _settle(x, w, _spread_out(x, w, np.delete(last, away, axis=0), len(last), draw))
            cost, last = min((cost, last), moved, key=lambda s: s[0])
        found[k] = last
    return {k: found[k] for k in ks}


def _nearest_rows(columns: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the centre nearest to each point, ties to the lower number.

    Points are given column by column, so that every step runs over contiguous values.
    """
    member, best = np.zeros(columns.shape[1], dtype=np.intp), np.full(columns.shape[1], np.inf)
    for number, centre in enumerate(centres):
        distance = np.zeros(len(best))
        for column, value in zip(columns, centre):
            step = column - value
            step *= step
            distance += step
        closer = distance < best
        np.copyto(member, number, where=closer)
        np.copyto(best, distance, where=closer)
    return member, best


def _packed(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """The feature columns in blocks of a few thousand points, one binary value each, for passes that read them often."""

    def pack(batches):
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                block = np.stack([column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns])
                yield pa.RecordBatch.from_pydict({"block": pa.array([block.tobytes()], pa.binary())})

    return points.select(*features).mapInArrow(pack, "block binary")


def _partial_sums(blocks: DataFrame, dims: int, models: dict[int, np.ndarray]) -> dict:
    """Per (model, cluster): member count, summed squared distance and summed features.

    Each task assigns the points of its ``_packed`` blocks to the nearest
    centre of every model with vectorised numpy (ties go to the lower index)
    and emits only models x k partial sums; the final merge is a small aggregation.
    """
    payload = {m: np.asarray(c, dtype=float) for m, c in models.items()}

    def partial(batches):
        import pyarrow as pa

        sums = {m: np.zeros((dims + 2, len(centres))) for m, centres in payload.items()}
        for batch in batches:
            for block in batch.column(0):
                columns = np.frombuffer(block.as_py(), dtype=float).reshape(dims, -1)
                for m, centres in payload.items():
                    c, best = _nearest_rows(columns, centres)
                    sums[m] += [np.bincount(c, weights=w, minlength=len(centres)) for w in (None, best, *columns)]
        numbers = np.concatenate([np.arange(len(c)) for c in payload.values()]).astype(np.int32)
        owners = np.repeat(np.array(list(payload), dtype=np.int32), [len(c) for c in payload.values()])
        n, *rest = np.concatenate(list(sums.values()), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (owners, numbers, n.astype(np.int64), *rest)], names=names)

    names = ["m", "c", "n", "s", *[f"f{j}" for j in range(dims)]]
    schema = "m int, c int, n long, s double, " + ", ".join(f"f{j} double" for j in range(dims))
    rows = blocks.mapInArrow(partial, schema).groupBy("m", "c").agg(*[F.sum(v).alias(v) for v in names[2:]]).collect()
    out: dict = {}
    for r in rows:
        out.setdefault(r["m"], {})[r["c"]] = (r["n"], r["s"], np.array([r[f"f{j}"] for j in range(dims)]))
    return out


def lloyd_many(
    points: DataFrame, features: Sequence[str], starts: list[np.ndarray], tol: float = 1e-9,
) -> list[tuple[np.ndarray, float, list[int]]]:
    """Run Lloyd's algorithm for many models at once.

    Each step is ONE pass over the points: every task assigns its rows to
    the nearest centre of every still-moving model and emits partial sums,
    merged by a small aggregation. A model stops when no centre moves by
    more than ``tol`` (relative to the centre scale). An empty cluster keeps
    its centre. Returns (centres, inertia, sizes) per model.
    """
    state = [np.asarray(c, dtype=float).copy() for c in starts]
    active = list(range(len(starts)))
    if not active:
        return []
    blocks, dims = _packed(points, features).cache(), len(features)
    while active:
        sums = _partial_sums(blocks, dims, {i: state[i] for i in active})
        still = []
        for i in active:
            new = state[i].copy()
            for c, (n, _, total) in sums.get(i, {}).items():
                if n > 0:
                    new[c] = total / n
            shift = np.abs(new - state[i]).max()
            state[i] = new
            if shift > tol * (1.0 + np.abs(new).max()):
                still.append(i)
        active = still
    final = _partial_sums(blocks, dims, dict(enumerate(state)))
    blocks.unpersist()
    out = []
    for i, centres in enumerate(state):
        per = final.get(i, {})
        sizes = [int(per[c][0]) if c in per else 0 for c in range(len(centres))]
        inertia = float(sum(v[1] for v in per.values()))
        out.append((centres, inertia, sizes))
    return out


def kmeans_sweep(
    df: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 42, points: DataFrame | None = None,
) -> dict[int, "Clustering"]:
    """k-means for every k, fitted together: good starts, then Lloyd over all rows to a fixed point.

    A k with more clusters than distinct points is left out. Clusters are
    numbered by ascending sum of centre coordinates.
    """
    points = points if points is not None else feature_points(df, features)
    n = points.count()
    ks = [k for k in ks if k <= n]
    starts = starting_centres(points, features, ks, seed)
    out = {}
    for k, (centres, inertia, sizes) in zip(ks, lloyd_many(points, features, [starts[k] for k in ks])):
        if len(sizes) < k or min(sizes) == 0:
            continue
        order = np.argsort(centres.sum(axis=1), kind="stable")
        centres = centres[order]
        cluster, _ = nearest(features, centres)
        out[k] = Clustering(df.withColumn("cluster", cluster), centres, float(inertia), [sizes[i] for i in order])
    return out


def kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 42, points: DataFrame | None = None) -> "Clustering":
    """k-means refined over all rows to a fixed point (see ``kmeans_sweep``).

    Every row ends in the cluster of its nearest centre (ties to the lower
    number), each centre is the mean of its members, no cluster is empty.
    """
    found = kmeans_sweep(df, features, [k], seed, points)
    if k not in found:
        raise ValueError(f"k-means found no {k} non-empty clusters")
    return found[k]


def total_sum_of_squares(df: DataFrame, features: Sequence[str]) -> float:
    """Inertia of a single cluster: squared distances to the overall mean."""
    row = df.agg(*[F.avg(f).alias(f) for f in features]).first()
    centre = np.array([[row[f] for f in features]], dtype=float)
    _, d = nearest(features, centre)
    return float(df.agg(F.sum(d)).first()[0] or 0.0)


def find_elbow(ks: Sequence[int], inertias: Sequence[float]) -> int | None:
    """Knee of a convex decreasing curve (Kneedle, Satopää et al. 2011).

    Both axes are scaled to [0, 1] and d = (1 - y) - x. The knee is the first
    local maximum of d after which d drops by more than the mean x step
    before the next local maximum; None if there is no such point.
    """
    n = len(ks)
    if n < 3:
        return None
    x = np.asarray(ks, dtype=float)
    y = np.asarray(inertias, dtype=float)
    if x.max() == x.min() or y.max() == y.min():
        return None
    xn = (x - x.min()) / (x.max() - x.min())
    yn = (y - y.min()) / (y.max() - y.min())
    d = (1 - yn) - xn
    maxima = [i for i in range(n) if d[i] >= d[max(i - 1, 0)] and d[i] >= d[min(i + 1, n - 1)]]
    threshold_step = float(np.mean(np.diff(xn)))
    for idx, i in enumerate(maxima):
        nxt = maxima[idx + 1] if idx + 1 < len(maxima) else n
        threshold = d[i] - threshold_step
        for j in range(i + 1, nxt):
            if d[j] < threshold:
                return int(ks[i])
    return None


# Points that are replaced together, at most, where their distances to far points are summed.
SILHOUETTE_BLOCK = 4096
# Digits to which a far point's distance survives that.
SILHOUETTE_DIGITS = 10


def boxes(x: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers of ``x`` in boxes of at most ``most`` distinct points, halved across their longest side."""
    todo, out = [np.arange(len(x))], []
    while todo:
        rows = todo.pop()
        low, high = x[rows].min(axis=0), x[rows].max(axis=0)
        side = (high - low).argmax()
        upper = x[rows, side] > (low[side] + high[side]) / 2
        if len(rows) <= most or not upper.any():
            out.append(rows)
        else:
            todo += [rows[upper], rows[~upper]]
    return out


def nodes_needed(x: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Nodes in each dimension that stand for ``x`` as seen from boxes (lows, highs): one row per box, 0 if none can."""
    low, high = x.min(axis=0), x.max(axis=0)
    apart = np.sqrt((np.maximum(np.maximum(lows - high, low - highs), 0) ** 2).sum(axis=1))
    # Interpolation errors shrink by exp(arcsinh(distance / half the width)) with every node.
    with np.errstate(divide="ignore", invalid="ignore"):
        nodes = np.ceil(SILHOUETTE_DIGITS * np.log(10) / np.arcsinh(apart[:, None] / ((high - low) / 2)))
    values = [len(np.unique(column)) for column in x.T]
    nodes = np.clip(np.nan_to_num(nodes, nan=1), 1, values)
    return np.where(((apart > 0) & (nodes.prod(axis=1) < len(x)))[:, None], nodes, 0).astype(int)


def stand_ins(x: np.ndarray, weights: np.ndarray, nodes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """A grid of weighted points whose summed distances to far points are those of ``x``.

    The distance to a far point is a smooth function, so it is interpolated
    between Chebyshev nodes, or between the values themselves if they are few
    (Fong and Darve, 2009). Each point's weight is spread over the grid.
    """
    grid, shares = [], []
    for column, count in zip(x.T, nodes):
        at = np.unique(column)
        if len(at) > count:
            middle, half = (at[0] + at[-1]) / 2, (at[-1] - at[0]) / 2
            angles, order = np.pi * (np.arange(count) + 0.5) / count, np.arange(count)
            at = middle + half * np.cos(angles)
            waves = np.cos(order * np.arccos(np.clip((column - middle) / half, -1, 1))[:, None])
            shares.append(waves @ (np.where(order, 2, 1)[:, None] * np.cos(order[:, None] * angles)) / count)
        else:
            shares.append((column[:, None] == at).astype(float))
        grid.append(at)
    spread = weights[:, None]
    for share in shares[:-1]:
        spread = (spread[:, :, None] * share[:, None, :]).reshape(len(x), -1)
    return np.stack(np.meshgrid(*grid, indexing="ij"), axis=-1).reshape(-1, x.shape[1]), (spread.T @ shares[-1]).ravel()


def _distance_sums(x: np.ndarray, others: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sum of the distances from every row of ``x`` to ``others``, in pieces that fit a processor's cache."""
    out = np.zeros(len(x))
    x, others = np.ascontiguousarray(x.T), np.ascontiguousarray(others.T)
    for first in range(0, len(weights), 1024):
        far, weight = others[:, first:first + 1024], np.ascontiguousarray(weights[first:first + 1024])
        squares, step = np.empty((2, 64, len(weight)))
        for at in range(0, len(out), 64):
            near = x[:, at:at + 64]
            total, part = squares[:near.shape[1]], step[:near.shape[1]]
            total[:] = 0
            for a, b in zip(near, far):
                np.subtract(a[:, None], b, out=part)
                np.multiply(part, part, out=part)
                np.add(total, part, out=total)
            out[at:at + 64] += np.sqrt(total, out=total) @ weight
    return out


def _distance_sums_apart(x: np.ndarray, others: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``_distance_sums`` for points of which none is in ``x``, with squared distances as matrix products.

    Lengths are taken from the middle of ``x``, so that they are no larger than the distances need.
    """
    middle = x.mean(axis=0)
    x, others = x - middle, others - middle
    near = np.column_stack([-2 * x, (x ** 2).sum(axis=1), np.ones(len(x))])
    far = np.vstack([others.T, np.ones(len(others)), (others ** 2).sum(axis=1)])
    out = np.zeros(len(x))
    for first in range(0, len(weights), 512):
        block, weight = np.ascontiguousarray(far[:, first:first + 512]), weights[first:first + 512]
        squares = np.empty((128, len(weight)))
        for at in range(0, len(out), 128):
            rows = near[at:at + 128]
            part = np.matmul(rows, block, out=squares[:len(rows)])
            # Rounding can leave a tiny negative square.
            np.sqrt(np.abs(part, out=part), out=part)
            out[at:at + 128] += part @ weight
    return out


def silhouettes(df: DataFrame, features: Sequence[str], fitted: dict[int, Clustering]) -> dict[int, float]:
    """Mean Euclidean silhouette of all rows for every clustering in ``fitted``.

    A silhouette needs the distances between all points. Equal points are
    counted once and dealt to cells of near ones. Every cell sends its points to
    all cells: one by one to near cells, and to far ones as fewer weighted points
    with the same summed distances, to about ten digits. With the square root of
    the number of points as cells, work and traffic grow with its power of 1.5.
    """
    labels = {k: f"c{k}" for k, c in fitted.items() if k > 1}
    if not labels:
        return {}
    feats, names = list(features), list(labels.values())
    placed = df.select(*feats, *[nearest(feats, fitted[k].centres)[0].alias(c) for k, c in labels.items()])
    points = materialize(placed.groupBy(*feats, *names).agg(F.count("*").alias("n")))
    total = points.count()
    if total == 0:
        return {}
    # Every cell lies around one point. Far outliers are among these, so they do not stretch the cells of others.
    middles = np.vstack([np.zeros(len(feats)), coreset(points, feats, rows=int(total ** 0.5 / 2) + 1)[0]])
    sizes = [np.array(fitted[k].sizes, dtype=float) for k in labels]
    starts = np.cumsum([0, *map(len, sizes)])
    dims = len(feats)

    def cell_of(*columns):
        import pyarrow as pa

        x = np.stack([np.asarray(c, dtype=float) for c in columns], axis=1)
        return pa.array(np.concatenate([_distances(x[i:i + 1024], middles).argmin(axis=1) for i in range(0, len(x), 1024)] or [[]]).astype(np.int32))

    celled = materialize(points.withColumn("cell", F.arrow_udf(cell_of, "int")(*feats)))
    edges = celled.groupBy("cell").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in feats]).toPandas()
    cells, lows, highs = edges["cell"].to_numpy(), edges.iloc[:, 1:dims + 1].to_numpy(float), edges.iloc[:, dims + 1:].to_numpy(float)

    def send(table):
        """The points of one cell as every cell needs them, by their clusters."""
        import pyarrow as pa

        read = lambda columns, kind: np.stack([np.asarray(table[c], dtype=kind) for c in columns], axis=1)
        x, member, n = read(feats, float), read(names, np.int32), np.asarray(table["n"], dtype=float)
        out = []
        kinds, kind = np.unique(member, axis=0, return_inverse=True)
        for i, clusters in enumerate(kinds):
            alike = np.flatnonzero(kind.ravel() == i)
            parts = [[] for _ in cells]
            for rows in boxes(x[alike], SILHOUETTE_BLOCK):
                rows = alike[rows]
                needs, need = np.unique(nodes_needed(x[rows], lows, highs), axis=0, return_inverse=True)
                shown = [np.column_stack(stand_ins(x[rows], n[rows], c) if c.all() else (x[rows], n[rows])).tobytes() for c in needs]
                for to, which in zip(parts, need.ravel()):
                    to.append(shown[which])
            out += [(cell, clusters, b"".join(to)) for cell, to in zip(cells, parts)]
        to, clusters, sent = zip(*out)
        return pa.table({"to": pa.array(to, pa.int32()), "sender": pa.array([table["cell"][0].as_py()] * len(to), pa.int32()),
                         "clusters": pa.array(clusters, pa.list_(pa.int32())), "points": pa.array(sent, pa.binary())})

    def score(table):
        """Sum of the silhouettes of one cell's points, for each clustering."""
        import pyarrow as pa

        sent = [np.frombuffer(p.as_py(), dtype=float).reshape(-1, dims + 1) for p in table["points"]]
        clusters = np.array(table["clusters"].to_pylist())
        mine = np.flatnonzero(np.asarray(table["sender"]) == table["to"][0].as_py())
        own, member = np.concatenate([sent[i] for i in mine]), np.repeat(clusters[mine], [len(sent[i]) for i in mine], axis=0)
        sums = np.zeros((len(own), starts[-1]))
        inside = set(mine)
        for i, (others, at) in enumerate(zip(sent, clusters)):
            add = _distance_sums if i in inside else _distance_sums_apart
            sums[:, starts[:-1] + at] += add(own[:, :dims], others[:, :dims], others[:, dims])[:, None]
        out, rows = [], np.arange(len(own))
        for size, first, c in zip(sizes, starts, member.T):
            means = sums[:, first:first + len(size)]
            a = means[rows, c] / np.maximum(size[c] - 1, 1)
            means = means / size
            means[rows, c] = np.inf
            b, alone = means.min(axis=1), size[c] <= 1
            most = np.where(alone, 1.0, np.maximum(a, b))
            s = np.where(alone | (most == 0), 0.0, (b - a) / np.where(most == 0, 1.0, most))
            out.append(float(s @ own[:, dims]))
        return pa.table({"s": pa.array([out], pa.list_(pa.float64()))})

    # A fixed number of partitions, as cells are few and small but take long.
    spread = lambda rows, key: rows.repartition(min(len(cells), 10_000), key).groupBy(key)
    sent = spread(celled, "cell").applyInArrow(send, "to int, sender int, clusters array<int>, points binary")
    scored = spread(sent, "to").applyInArrow(score, "s array<double>")
    mean = scored.agg(*[F.sum(F.col("s")[i]).alias(c) for i, c in enumerate(names)]).first()
    return {k: mean[c] / sum(fitted[k].sizes) for k, c in labels.items()}


def principal_components(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues descending, unit eigenvectors as columns) of the covariance.

    The covariance of the (already centred) features comes from one
    aggregation of co-moments; each eigenvector is signed so its
    largest-magnitude entry is positive.
    """
    d = len(features)
    aggs = []
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(F.col(features[i]), F.col(features[j])).alias(f"c_{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for j in range(d):
        if vectors[np.argmax(np.abs(vectors[:, j])), j] < 0:
            vectors[:, j] = -vectors[:, j]
    values = np.clip(values, 0.0, None)
    return values, vectors


def project(df: DataFrame, features: Sequence[str], vectors: np.ndarray, n: int, keep: Sequence[str]) -> DataFrame:
    """Dot products of each row with the first ``n`` component vectors."""
    cols = []
    for j in range(n):
        expr = None
        for i, f in enumerate(features):
            term = F.col(f) * F.lit(float(vectors[i, j]))
            expr = term if expr is None else expr + term
        cols.append(expr.alias(f"pc{j + 1}"))
    return df.select(*keep, *cols)


