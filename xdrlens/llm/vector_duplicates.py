"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms, and hashed to
the nearest signed axis (Andoni et al. 2015). Two rotations make the bucket of
a table; further buckets come from the next-nearest axes. All pairs of a
bucket are compared exactly, inside the task that holds it, and only sums and
local groups leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.llm.components import connected_components
from xdrlens.runtime import materialize

TABLES = 10
PROBES = 3
# Members of a bucket that are compared at once; larger buckets are split into
# blocks of this size, and every pair of blocks is compared.
BLOCK = 1024


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and Hadamard transform of each row, padded to a power of two."""
    n, width = len(x), 1 << max(x.shape[1] - 1, 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, width))
    y = np.zeros((n, width))
    y[:, :x.shape[1]] = x
    for s in signs:
        y = y * s
        half = 1
        while half < width:
            pairs = y.reshape(n, -1, 2, half)
            y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        y /= np.sqrt(width)
    return y


def bucket_codes(x: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Bucket numbers (rows, tables, probes) of unit vectors.

    The first probe is the nearest axis of both rotations. The others replace
    one of the two by its second-nearest axis, the less certain one first.
    """
    out = np.empty((len(x), tables, probes), dtype=np.int64)
    row = np.arange(len(x))
    for t in range(tables):
        best, second, gap = [], [], []
        for part in (0, 1):
            y = rotate(x, 2 * t + part)
            axes = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
            size = np.abs(y[row[:, None], axes])
            swap = size[:, 0] < size[:, 1]
            axes[swap], size[swap] = axes[swap][:, ::-1], size[swap][:, ::-1]
            codes = 2 * axes + (y[row[:, None], axes] < 0)
            best.append(codes[:, 0])
            second.append(codes[:, 1])
            gap.append(size[:, 0] - size[:, 1])
        join = lambda a, b: (a * 4 * y.shape[1] + b) * tables + t
        options = [join(best[0], best[1]), join(second[0], best[1]), join(best[0], second[1])]
        first = gap[0] <= gap[1]
        near, far = np.where(first, options[1], options[2]), np.where(first, options[2], options[1])
        out[:, t] = np.stack([options[0], near, far, join(second[0], second[1])], axis=1)[:, :probes]
    return out


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)


def _codes(vectors: pa.Array) -> pa.Array:
    """Bucket numbers of each vector, by table; vectors of other lengths get other buckets."""
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), TABLES * PROBES), dtype=np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        x = _matrix(vectors.take(pa.array(rows)))
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        out[rows] = bucket_codes(x).reshape(len(rows), -1) * 65536 + length
    return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * out.shape[1]), pa.array(out.ravel()))


def _local_groups(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each row of a symmetric link matrix."""
    order = np.argsort(nodes)
    linked = linked[np.ix_(order, order)]
    np.fill_diagonal(linked, True)
    label = linked.argmax(axis=1)
    while True:
        new = np.array([label[row].min() for row in linked])
        new = np.minimum(new, new[new])
        if (new == label).all():
            break
        label = new
    out = np.empty(len(nodes), dtype=nodes.dtype)
    out[order] = nodes[order][label]
    return out


def _compare(cosine: float):
    """Per member of a unit: copies linked here first, and its local group."""

    def unit(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        x = _matrix(table["vector"].combine_chunks())
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= cosine
        np.fill_diagonal(linked, False)
        side = np.asarray(table["block"])
        if (side != side[0]).any():
            # Two blocks of a large bucket: pairs within a block have their own unit.
            linked &= side[:, None] != side[None, :]
        a, b = np.nonzero(np.triu(linked))
        if not len(a):
            return None
        nodes, copies = np.asarray(table["node"]), np.asarray(table["copies"])
        groups = _local_groups(linked, nodes)
        # A pair may meet in several buckets; it counts in the one with the smallest number.
        codes = np.asarray(table["codes"].combine_chunks().flatten()).reshape(-1, TABLES, PROBES)
        here = np.asarray(table["bucket"])[0]
        counted = np.zeros(len(nodes), dtype=np.int64)
        for first in range(0, len(a), 200_000):
            p, q = a[first:first + 200_000], b[first:first + 200_000]
            new = np.ones(len(p), dtype=bool)
            for t in range(TABLES):
                for i in range(PROBES):
                    for j in range(PROBES):
                        new &= (codes[p, t, i] != codes[q, t, j]) | (codes[p, t, i] >= here)
            p, q = p[new], q[new]
            np.add.at(counted, p, copies[q])
            np.add.at(counted, q, copies[p])
        return nodes, groups, counted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by unit; a unit may go on in the next batch."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            units = np.asarray(table["unit"])
            cuts = np.concatenate([[0], np.flatnonzero(units[1:] != units[:-1]) + 1])
            yield from _results(unit, table, cuts)
            rest = table.slice(cuts[-1]) if len(units) else None
        if rest is not None:
            yield from _results(unit, rest, np.array([0, rest.num_rows]))

    return run


def _results(unit, table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    found = [r for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1 and (r := unit(table.slice(a, b - a))) is not None]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["node", "local", "links"])


def group_near_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Direct links and groups of vectors with a cosine of ``cosine`` or more.

    One row per input row: ``id_column``, ``n_links`` (other rows linked
    directly) and ``component_id`` (the smallest id reachable, itself included).
    Cosines are computed in double precision. Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing, as do
    vectors of different lengths. Equal vectors are compared once and counted
    as often as they occur. Other columns are not read.
    """
    vector = F.col("vector")
    usable = F.coalesce(
        F.exists(vector, lambda v: v != 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))), F.lit(False))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).withColumn(
        "node", F.when(usable, F.xxhash64("vector")))
    distinct = rows.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.min("vector").alias("vector"))
    coded = materialize(distinct.withColumn("codes", F.arrow_udf(_codes, "array<long>")("vector")))
    placed = coded.select("*", F.explode("codes").alias("bucket"))
    blocks = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int")
    units = (
        placed.join(blocks, "bucket").withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("unit", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
        .select("unit", "bucket", "block", "node", "copies", "vector", "codes")
    )
    found = materialize(
        units.repartition("unit").sortWithinPartitions("unit").mapInArrow(_compare(cosine), "node long, local long, links long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("local").alias("b")))
    labelled = (
        rows.drop("vector").join(coded.select("node", "copies"), "node", "left").join(links, "node", "left").join(groups, "node", "left")
        .withColumn("label", F.coalesce("component", "node")))
    first = labelled.where("label IS NOT NULL").groupBy("label").agg(F.min("id").alias("first_id"))
    return labelled.join(first, "label", "left").select(
        F.col("id").alias(id_column), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("first_id", "id").alias("component_id"))


def embedding_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return group_near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
