"""Removal of repeated passages, measured in words.

Every window of 35 consecutive words is identified by its Rabin-Karp hash, and
windows that start at two places anywhere in the corpus are removed. Windows
whose anchor (see ``repeats``) occurs once are known to be unique, so Spark
counts only the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xdrlens.llm import repeats
from xdrlens.llm import textscan as ts
from xdrlens.runtime import materialize

WINDOW_WORDS = 35
GRAM_WORDS = 8


def _window_hashes(width: int):
    """Hashes of the windows of the listed runs of each text."""

    def hash_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
        row, start, size = repeats.span_arrays(runs)
        parts = []
        for chunk in ts.chunks(texts):
            words = ts.words(chunk)
            rolled = ts.rolling_hashes(words.hashes, width)
            here = (row >= chunk.first) & (row < chunk.first + chunk.rows)
            first = start[here] + words.offsets[row[here] - chunk.first]
            parts.append(rolled[ts.ranges(first, size[here])])
        hashes = ts.signed(np.concatenate(parts)) if parts else np.zeros(0, dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        inner = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes))
        counts = np.bincount(row, minlength=len(runs))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), inner)

    return F.arrow_udf(hash_runs, "array<array<long>>")


def repeated_windows(texts: DataFrame, shared: DataFrame, width: int) -> DataFrame:
    """Window starts (``_k1, _k2, start, size`` = 1) found twice among the undecided runs."""
    wanted = repeats.undecided_runs(shared).groupBy("_k1", "_k2").agg(
        F.collect_list(F.struct("start", "size", "copies")).alias("_runs"))
    # Joined like the texts of the final result, so that Spark shuffles them once for both.
    hashed = texts.join(wanted, ["_k1", "_k2"], "left").where("_runs IS NOT NULL").dropDuplicates(["_k1", "_k2", "_id"]).select(
        "_k1", "_k2", F.explode(F.arrays_zip(F.col("_runs").alias("run"), _window_hashes(width)("_text", "_runs").alias("hashes"))).alias("r"))
    windows = hashed.select(
        "_k1", "_k2", F.col("r.run.start").alias("first"), (F.col("r.run.copies") == 1).alias("open"),
        F.posexplode("r.hashes").alias("nth", "window"))
    return (
        windows.withColumn("n", F.count("*").over(Window.partitionBy("window")))
        .where("n > 1 AND open").select("_k1", "_k2", (F.col("first") + F.col("nth")).alias("start"), F.lit(1).alias("size"))
    )


def _kept_words(width: int):
    """Word count, removed words and the remaining text of each row."""

    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        row, start, size = repeats.span_arrays(spans)
        n_words, n_removed, kept = [], [], []
        for chunk in ts.chunks(texts):
            words = ts.words(chunk)
            here = (row >= chunk.first) & (row < chunk.first + chunk.rows)
            first = start[here] + words.offsets[row[here] - chunk.first]
            gone = ts.covered(len(words.starts), first, first + size[here] - 1 + width)
            stay = np.flatnonzero(~gone)
            # Each kept word is copied with the separator before it, which then becomes a space.
            lengths = words.ends[stay] - words.starts[stay] + 1
            at = ts.ranges(words.starts[stay] - 1, lengths)
            data = chunk.data[np.maximum(at, 0)]
            heads = np.cumsum(lengths) - lengths
            data[heads] = 0x20
            ends = np.append(heads, len(data))[np.searchsorted(stay, words.offsets)]
            raw = data.tobytes()
            kept += [raw[a + 1:b] for a, b in zip(ends[:-1], ends[1:])]
            n_words.append(words.counts)
            n_removed.append(words.counts - np.diff(np.searchsorted(stay, words.offsets)))
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64), pa.int64())
        return pa.StructArray.from_arrays(
            [join(n_words), join(n_removed), pa.array(kept, pa.binary()).cast(pa.string())], names=["n_words", "n_removed", "text"])

    return F.arrow_udf(keep, "n_words long, n_removed long, text string")


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, gram: int = GRAM_WORDS, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``id_column`` plus ``_passages`` (n_words, n_removed, text) for every row.

    A word goes if it lies in a window of ``width`` words that also starts at
    another place, in the same or another row; windows are judged on the
    input. The rest is joined by single spaces. Null and empty texts have no
    words and give an empty text. Repeated rows are copies of each other, so
    all their windows repeat. Other columns are not read.
    """
    texts = docs.select(
        F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"),
        *repeats.document_keys(id_column, text_column))
    runs = texts.select("_k1", "_k2", F.explode(repeats.runs_column(F.col("_text"), repeats.word_items, width, gram)).alias("r"))
    shared = materialize(repeats.shared_runs(runs.select("_k1", "_k2", "r.*")))
    spans = repeats.repeated_run_spans(shared).union(repeated_windows(texts, shared, width))
    return texts.join(repeats.spans_by_document(spans), ["_k1", "_k2"], "left").select(
        F.col("_id").alias(id_column), _kept_words(width)("_text", "_spans").alias("_passages"))


def document_passages(spark, data_dir: str) -> DataFrame:
    """Words removed from every document as parts of repeated 35-word passages."""
    p = F.col("_passages")
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", p["n_words"].alias("n_words"), p["n_removed"].alias("n_removed"), F.sha2(p["text"], 256).alias("kept_sha256"))
