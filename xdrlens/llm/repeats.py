"""Candidates for repeated windows: runs of windows under a common anchor.

Two equal windows contain the same short grams, so the smallest gram hash of a
window (its anchor; Schleimer et al. 2003, winnowing) is the same in both. A
text is cut into runs of consecutive window starts with one anchor. A window
whose anchor occurs in a single run of the whole corpus cannot occur again, so
only runs with a common anchor need their windows compared. Runs are about
``(width - gram) / 2`` starts long, and so many times fewer than windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.llm import textscan as ts

RUN_TYPE = "array<struct<anchor: long, content: long, start: int, size: int, loops: boolean>>"

# codes and item offsets of a chunk of texts: its words, or its bytes
Items = Callable[[ts.Chunk], tuple[np.ndarray, np.ndarray]]


def word_items(chunk: ts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    words = ts.words(chunk)
    return words.hashes, words.offsets


def byte_items(chunk: ts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    return ts.BYTE_CODES[chunk.data], chunk.offsets


def _looped_windows(grams: np.ndarray, anchors: np.ndarray, reach: int) -> np.ndarray:
    """Starts of windows in runs that can hold equal windows: their anchor gram has two places.

    A gram is an anchor if it equals the largest anchor among the windows it
    lies in. Text that repeats itself has equal anchors next to each other. At
    a distance of ``reach`` no window holds both, but the windows of the first
    are followed at once by those of the second, in the same run.
    """
    padding = np.zeros(reach - 1, dtype=np.uint64)
    largest = ~ts.sliding_min(~np.concatenate([padding, anchors, padding]), reach)
    places = np.flatnonzero(grams == largest)
    near = (grams[places[1:]] == grams[places[:-1]]) & (np.diff(places) <= reach)
    return places[1:][near] - reach + 1


def _runs(codes: np.ndarray, offsets: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """(row, first start, number of starts, loops, anchor, content hash) of every run."""
    lengths = np.maximum(np.diff(offsets) - width + 1, 0)
    at = ts.ranges(offsets[:-1], lengths)
    if len(at) == 0:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=bool),) + (np.zeros(0, dtype=np.uint64),) * 2
    grams, reach = ts.rolling_hashes(codes, gram), width - gram + 1
    everywhere = ts.sliding_min(grams, reach)
    anchors = everywhere[at]
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = (at[1:] != at[:-1] + 1) | (anchors[1:] != anchors[:-1])
    # Periodic text keeps one anchor for long; such runs are cut into equal pieces.
    heads = np.flatnonzero(opens)
    since = np.arange(len(at)) - np.repeat(heads, np.diff(np.append(heads, len(at))))
    heads = np.flatnonzero(since % (2 * width) == 0)
    sizes = np.diff(np.append(heads, len(at)))
    starts = at[heads]
    content = ts.span_hashes(ts.prefix_hashes(codes), starts, starts + sizes - 1 + width)
    row = np.searchsorted(offsets, starts, side="right") - 1
    looped = _looped_windows(grams, everywhere, reach)
    looped = np.maximum(looped, offsets[np.searchsorted(offsets, looped + reach - 1, side="right") - 1])
    loops = np.zeros(len(heads), dtype=bool)
    loops[np.maximum(np.searchsorted(starts, looped, side="right") - 1, 0)] = True
    # A cut run goes on in the next one, which has the same anchor and is found by it.
    return row, starts - offsets[row], sizes, loops, anchors[heads], content


def runs_column(text: Column, items: Items, width: int, gram: int) -> Column:
    """The runs of a text column, as an array per text."""

    def find(texts: pa.Array) -> pa.Array:
        ends, parts = [np.zeros(1, dtype=np.int64)], []
        for chunk in ts.chunks(texts):
            codes, offsets = items(chunk)
            row, start, size, loops, anchor, content = _runs(codes, offsets, width, gram)
            ends.append(ends[-1][-1] + np.searchsorted(row, np.arange(chunk.rows), side="right"))
            parts.append((ts.signed(anchor), ts.signed(content), start.astype(np.int32), size.astype(np.int32), loops))
        kinds = (np.int64, np.int64, np.int32, np.int32, bool)
        fields = [np.concatenate([p[i] for p in parts] or [np.zeros(0, dtype=kinds[i])]) for i in range(5)]
        rows = pa.StructArray.from_arrays([pa.array(f) for f in fields], names=["anchor", "content", "start", "size", "loops"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), rows)

    return F.arrow_udf(find, RUN_TYPE)(text)


def document_keys(id_column: str, text_column: str) -> list[Column]:
    """96 bits that name a row by its content: never null, the same in every
    run of a task, and equal only for repeated rows."""
    return [F.xxhash64(id_column, text_column).alias("_k1"), F.hash(text_column).alias("_k2")]


def shared_runs(runs: DataFrame) -> DataFrame:
    """Runs (``_k1, _k2, anchor, content, start, size``) whose anchor occurs twice
    or more, with ``whole``: there are several runs of the anchor and all have
    equal content, so every window of them is repeated."""
    anchors = (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"),
             F.max("loops").alias("loops"))
        .where("n > 1 OR loops").select("anchor", F.expr("n > 1 AND low = high").alias("whole"))
    )
    return runs.drop("loops").join(anchors, "anchor")


def undecided_runs(shared: DataFrame) -> DataFrame:
    """One occurrence of every distinct run content under anchors with several.

    ``copies`` is the number of occurrences. With two or more, the windows of
    the run are known to be repeated, but other contents must still be
    compared with it; with one, the occurrence is the run to decide on.
    """
    return (
        shared.where("NOT whole").groupBy("anchor", "content")
        .agg(F.count("*").alias("copies"), F.min(F.struct("_k1", "_k2", "start", "size")).alias("at"))
        .select("anchor", "content", "copies", "at.*")
    )


def repeated_run_spans(shared: DataFrame) -> DataFrame:
    """Runs (``_k1, _k2, start, size``) whose whole content occurs twice or more."""
    mixed = shared.where("NOT whole")
    twice = mixed.groupBy("anchor", "content").agg(F.count("*").alias("copies")).where("copies > 1").drop("copies")
    columns = ["_k1", "_k2", "start", "size"]
    return shared.where("whole").select(columns).union(mixed.join(twice, ["anchor", "content"]).select(columns))


def spans_by_document(spans: DataFrame) -> DataFrame:
    """The distinct runs of each document as one array, bounded by its length."""
    return spans.groupBy("_k1", "_k2").agg(F.collect_set(F.struct("start", "size")).alias("_spans"))


def span_arrays(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, size) of the entries of an array<struct<start, size, ...>> column."""
    counts = np.asarray(spans.value_lengths().fill_null(0))
    flat = spans.flatten()
    return (np.repeat(np.arange(len(spans)), counts), np.asarray(flat.field("start")).astype(np.int64),
            np.asarray(flat.field("size")).astype(np.int64))
