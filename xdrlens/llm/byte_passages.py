"""Removal of repeated byte strings by suffix arrays.

A string of 400 bytes that starts at two places anywhere in the corpus is
removed. Texts are first cut into runs of windows with a common anchor (see
``repeats``), which settles all runs that are unique or copied as a whole. The
other runs are sorted by anchor into shards of bounded size. Each shard gets a
suffix array, and common prefixes of neighbours show the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.llm import repeats
from xdrlens.llm import textscan as ts
from xdrlens.llm.suffix_arrays import repeated_starts
from xdrlens.runtime import materialize

WINDOW_BYTES = 400
GRAM_BYTES = 32

# Distinct runs of one anchor in a shard; an anchor with more has several shards.
SHARD_RUNS = 2048
SHARD_BYTES = 1_500_000

_FOUND = "_k1 long, _k2 int, start int, size int, part long, windows binary"
_WINDOW = np.dtype([("hash", "<u8"), ("_k1", "<i8"), ("_k2", "<i4"), ("start", "<i4"), ("open", "?")])


def _slices(width: int) -> object:
    """The bytes of the listed runs of each text."""

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        row, start, size = repeats.span_arrays(runs)
        parts = []
        for chunk in ts.chunks(texts):
            here = (row >= chunk.first) & (row < chunk.first + chunk.rows)
            raw = chunk.data.tobytes()
            first = start[here] + chunk.offsets[row[here] - chunk.first]
            parts += [raw[a:b] for a, b in zip(first.tolist(), (first + size[here] - 1 + width).tolist())]
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(runs)))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(parts, pa.binary()))

    return F.arrow_udf(cut, "array<binary>")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole shards, about ``SHARD_BYTES`` each, from rows sorted by shard."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rest.append(batch)
        if sum(b.column("data").nbytes for b in rest) < SHARD_BYTES:
            continue
        table = pa.Table.from_batches(rest).combine_chunks()
        shard = np.asarray(table["shard"])
        cuts = np.append(np.flatnonzero(shard[1:] != shard[:-1]) + 1, len(shard))
        sizes = np.cumsum(np.asarray(pa.compute.binary_length(table["data"])))
        first = 0
        while first < len(shard):
            base = sizes[first - 1] if first else 0
            enough = int(np.searchsorted(sizes, base + SHARD_BYTES))
            cut = int(cuts[min(np.searchsorted(cuts, enough, side="right"), len(cuts) - 1)])
            if cut == len(shard):
                break
            yield table.slice(first, cut - first)
            first = cut
        rest = table.slice(first).to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def _search(width: int):
    """Repeated starts of the runs of each shard, and lists for merging shards of one anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches):
            if table.num_rows == 0:
                continue
            table = table.combine_chunks()
            chunk = next(ts.chunks(table["data"].combine_chunks().cast(pa.large_binary()), 1 << 40, 1 << 40))
            again = repeated_starts(chunk.data, chunk.offsets, width)
            ids = [np.asarray(table[c]) for c in ("_k1", "_k2", "start", "size")]
            alone = np.asarray(table["copies"]) == 1
            # Runs of repeated starts; separators between texts end them.
            row = ts.owner(chunk.offsets)
            again &= alone[row]
            opens = again & ~np.append(False, again[:-1] & (row[1:] == row[:-1]))
            closes = again & ~np.append(again[1:] & (row[1:] == row[:-1]), False)
            at, end = np.flatnonzero(opens), np.flatnonzero(closes)
            r = row[at]
            yield _found(ids[0][r], ids[1][r], ids[2][r] + at - chunk.offsets[r], end - at + 1)
            anchors = np.asarray(table["anchor"])
            parts = np.asarray(table["shards"])
            for anchor in np.unique(anchors[parts > 1]):
                yield from _for_merging(chunk, ids, alone, np.flatnonzero(anchors == anchor), int(anchor), int(parts[anchors == anchor][0]), width)

    return search


def _for_merging(chunk, ids, alone, runs, anchor: int, parts: int, width: int) -> Iterator[pa.RecordBatch]:
    """The distinct windows of one shard of a large anchor, sorted and dealt to parts by hash."""
    sizes = ids[3][runs].astype(np.int64)
    at, r = ts.ranges(chunk.offsets[runs], sizes), np.repeat(runs, sizes)
    hashes, first, counts = np.unique(ts.rolling_hashes(ts.BYTE_CODES[chunk.data], width)[at], return_index=True, return_counts=True)
    at, r = at[first], r[first]
    windows = np.empty(len(hashes), dtype=_WINDOW)
    windows["hash"], windows["_k1"], windows["_k2"] = hashes, ids[0][r], ids[1][r]
    windows["start"] = ids[2][r] + at - chunk.offsets[r]
    windows["open"] = alone[r] & (counts == 1)  # else the window is known to be repeated
    part = ts.mix(hashes) % np.uint64(parts)
    names = ts.signed(ts.mix(np.arange(parts, dtype=np.uint64) + np.uint64(anchor % (1 << 64))))
    none = np.zeros(parts, dtype=np.int32)
    yield _found(none, none, none, none, names, [windows[part == p].tobytes() for p in range(parts)])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows found in several shards: each shard's list is looked up in all of them by binary search."""
    rest: dict[int, list[bytes]] = {}
    for batch in batches:
        for name, windows in zip(batch.column("part").to_pylist(), batch.column("windows").to_pylist()):
            if rest and name not in rest:
                yield from _merged(rest.popitem()[1])
            rest.setdefault(name, []).append(windows)
    if rest:
        yield from _merged(rest.popitem()[1])


def _merged(shards: list[bytes]) -> Iterator[pa.RecordBatch]:
    lists = [np.frombuffer(s, dtype=_WINDOW) for s in shards]
    everything = np.sort(np.concatenate([w["hash"] for w in lists]))
    for windows in lists:
        found = np.searchsorted(everything, windows["hash"], side="right") - np.searchsorted(everything, windows["hash"]) > 1
        new = windows[found & windows["open"]]
        yield _found(new["_k1"], new["_k2"], new["start"], np.ones(len(new)))


def _found(k1, k2, start, size, part=None, windows=None) -> pa.RecordBatch:
    n = len(k1)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(x).astype(kind)) for x, kind in ((k1, np.int64), (k2, np.int32), (start, np.int32), (size, np.int32))]
        + [pa.nulls(n, pa.int64()) if part is None else pa.array(part), pa.array([None] * n if windows is None else windows, pa.binary())],
        names=["_k1", "_k2", "start", "size", "part", "windows"])


def repeated_strings(texts: DataFrame, shared: DataFrame, width: int, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """Starts (``_k1, _k2, start, size``) of repeated strings among the undecided runs."""
    runs = repeats.undecided_runs(shared)
    anchors = runs.groupBy("anchor").agg(F.ceil(F.count("*") / shard_runs).cast("int").alias("shards"))
    placed = runs.join(anchors, "anchor").withColumn("shard", F.xxhash64("anchor", F.pmod("content", "shards")))
    wanted = placed.groupBy("_k1", "_k2").agg(F.collect_list(F.struct("start", "size", "copies", "anchor", "shards", "shard")).alias("_runs"))
    cut = texts.dropDuplicates(["_k1", "_k2"]).join(wanted, ["_k1", "_k2"]).select(
        "_k1", "_k2", F.explode(F.arrays_zip(F.col("_runs").alias("run"), _slices(width)("_text", "_runs").alias("data"))).alias("r"))
    found = materialize(
        cut.select("_k1", "_k2", "r.run.*", "r.data").repartition("shard").sortWithinPartitions("shard")
        .mapInArrow(_search(width), _FOUND))
    merged = found.where("part IS NOT NULL").repartition("part").sortWithinPartitions("part").mapInArrow(_merge, _FOUND)
    return found.where("part IS NULL").union(merged).select("_k1", "_k2", "start", "size")


def _kept_bytes(width: int) -> object:
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        row, start, size = repeats.span_arrays(spans)
        lengths, removed, pieces, kept = [], [], [], []
        for chunk in ts.chunks(texts):
            here = (row >= chunk.first) & (row < chunk.first + chunk.rows)
            first = start[here] + chunk.offsets[row[here] - chunk.first]
            gone = ts.covered(len(chunk.data), first, first + size[here] - 1 + width)
            opens = gone & ~np.append(False, gone[:-1])
            heads = chunk.offsets[:-1][chunk.offsets[:-1] < len(gone)]
            opens[heads] = gone[heads]
            places = np.flatnonzero(~gone)
            raw = chunk.data[places].tobytes()
            ends = np.searchsorted(places, chunk.offsets)
            kept += [raw[a:b] for a, b in zip(ends[:-1], ends[1:])]
            lengths.append(np.diff(chunk.offsets))
            removed.append(np.diff(chunk.offsets) - np.diff(ends))
            pieces.append(np.diff(np.searchsorted(np.flatnonzero(opens), chunk.offsets)))
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64), pa.int64())
        return pa.StructArray.from_arrays(
            [join(lengths), join(removed), join(pieces), pa.array(kept, pa.binary())], names=["n_bytes", "n_removed", "n_spans", "data"])

    return F.arrow_udf(keep, "n_bytes long, n_removed long, n_spans long, data binary")


def remove_repeated_strings(
    docs: DataFrame, width: int = WINDOW_BYTES, gram: int = GRAM_BYTES, id_column: str = "doc_id", text_column: str = "text",
    shard_runs: int = SHARD_RUNS,
) -> DataFrame:
    """``id_column`` plus ``_strings`` (n_bytes, n_removed, n_spans, data) for every row.

    A byte goes if it lies in a string of ``width`` bytes that also starts at
    another place, in the same or another row; strings are judged on the input
    and never cross rows. ``data`` is what remains, which may cut characters
    in two. Null and empty texts have no bytes. Repeated rows are copies of
    each other, so texts of ``width`` bytes or more go whole.
    """
    texts = docs.select(
        F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"),
        *repeats.document_keys(id_column, text_column))
    runs = texts.select("_k1", "_k2", F.explode(repeats.runs_column(F.col("_text"), repeats.byte_items, width, gram)).alias("r"))
    shared = materialize(repeats.shared_runs(runs.select("_k1", "_k2", "r.*")))
    spans = repeats.repeated_run_spans(shared).union(repeated_strings(texts, shared, width, shard_runs))
    return texts.join(repeats.spans_by_document(spans), ["_k1", "_k2"], "left").select(
        F.col("_id").alias(id_column), _kept_bytes(width)("_text", "_spans").alias("_strings"))


def document_strings(spark, data_dir: str) -> DataFrame:
    """Bytes removed from every document as parts of repeated 400-byte strings."""
    s = F.col("_strings")
    return remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", s["n_bytes"].alias("n_bytes"), s["n_removed"].alias("n_removed"), s["n_spans"].alias("n_spans"),
        F.sha2(s["data"], 256).alias("kept_sha256"))
