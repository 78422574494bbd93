"""Runs of periodic text: words that repeat themselves back to back.

A run is a stretch of words in which words ``q`` apart are equal, at least two
periods and ``MIN_WORDS`` words long. Every word of a run occurs twice within
it. So words that occur once in a segment cut it, the pieces are cut again by
the words that occur once in them, and so on; ordinary prose soon falls apart.
Only what survives is compared with itself at all lags.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.llm import textscan as ts

MIN_WORDS = 12

# Lags below this are compared word by word, longer ones by grams of words.
DIRECT_LAGS = 16

# Rounds of cutting. Further rounds would save work but not change the runs.
CUT_ROUNDS = 100

_RUN = "start long, length long, period long"


def surviving_segments(words: np.ndarray, segment: np.ndarray, least: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that may lie in runs, and the segment of each.

    ``segment`` is the text of each word. A word that occurs once in its
    segment cuts it, and pieces of fewer than ``least`` words go; this repeats
    until no segment changes.
    """
    order = np.argsort(words, kind="stable")  # equal words together, by position
    segment = segment.copy()
    alive = np.ones(len(words), dtype=bool)
    for _ in range(CUT_ROUNDS):
        if len(order) == 0:
            break
        same = (words[order[1:]] == words[order[:-1]]) & (segment[order[1:]] == segment[order[:-1]])
        single = order[~(np.append(same, False) | np.append(False, same))]
        alive[single] = False
        places = np.flatnonzero(alive)
        opens = np.append(True, (np.diff(places) > 1) | (np.diff(segment[places]) != 0))[:len(places)]
        piece = np.cumsum(opens) - 1
        short = np.bincount(piece)[piece] < least if len(piece) else np.zeros(0, dtype=bool)
        alive[places[short]] = False
        segment[places] = piece
        if len(single) == 0 and not short.any():
            break
        order = order[alive[order]]
    places = np.flatnonzero(alive)
    return places, segment[places]


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], equal.view(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _near_lags(words: np.ndarray, segment: np.ndarray, least: int) -> list[np.ndarray]:
    found = []
    for lag in range(1, min(DIRECT_LAGS, len(words))):
        start, end = _stretches((words[lag:] == words[:-lag]) & (segment[lag:] == segment[:-lag]))
        long = end - start >= max(least - lag, lag)
        found.append(np.stack([start[long], end[long] + lag, np.full(long.sum(), lag)]))
    return found


def _grown(prefix: np.ndarray, at: np.ndarray, lag: np.ndarray, room: np.ndarray, gram: int, forward: bool) -> np.ndarray:
    """Words, fewer than ``gram``, by which equality at ``lag`` goes on from ``at``."""
    grown = np.zeros(len(at), dtype=np.int64)
    step = gram // 2
    while step:
        more = grown + step
        fits = np.flatnonzero(more <= room)
        start, end = (at[fits], at[fits] + more[fits]) if forward else (at[fits] - more[fits], at[fits])
        same = ts.span_hashes(prefix, start, end) == ts.span_hashes(prefix, start + lag[fits], end + lag[fits])
        grown[fits[same]] = more[fits[same]]
        step //= 2
    return grown


def _far_lags(words: np.ndarray, segment: np.ndarray, gram: int) -> np.ndarray:
    """Runs with periods from 2 to below 4 ``gram``.

    Their words equal those one period on over at least 2 ``gram`` words, so
    a gram at a multiple of ``gram`` recurs at that lag. There are at most
    2 ``gram`` lags for each of these grams, so the work stays in proportion
    to the words, however often they repeat.
    """
    n = len(words)
    first = np.searchsorted(segment, segment, side="left")
    last = np.searchsorted(segment, segment, side="right")
    hashes = ts.rolling_hashes(words, gram)
    whole = np.flatnonzero(last[:len(hashes)] - np.arange(len(hashes)) >= gram)
    order = whole[np.argsort(hashes[whole], kind="stable")]
    kind = np.cumsum(np.append(0, hashes[order[1:]] != hashes[order[:-1]]))[:len(order)]
    keys = kind * (n + 4 * gram) + order
    anchors = np.flatnonzero(order % gram == 0)
    at = order[anchors]
    low = np.searchsorted(keys, keys[anchors] + 2 * gram)
    counts = np.searchsorted(keys, keys[anchors] + np.minimum(4 * gram, last[at] - at)) - low
    counts = np.maximum(counts, 0)
    start = np.repeat(at, counts)
    lag = order[ts.ranges(low, counts)] - start
    if len(start) == 0:
        return np.zeros((3, 0), dtype=np.int64)
    by_lag = np.lexsort((start, lag))
    start, lag = start[by_lag], lag[by_lag]
    new = np.append(True, (np.diff(lag) != 0) | (np.diff(start) != gram) | (segment[start[1:]] != segment[start[:-1]]))
    heads = np.flatnonzero(new)
    end = start[np.append(heads[1:], len(start)) - 1] + gram
    start, lag = start[heads], lag[heads]
    prefix = ts.prefix_hashes(words)
    right = _grown(prefix, end, lag, last[start] - end - lag, gram, True)
    left = _grown(prefix, start, lag, start - first[start], gram, False)
    start, end = start - left, end + right
    long = end - start >= lag
    return np.stack([start[long], end[long] + lag[long], lag[long]])


def find_runs(words: np.ndarray, offsets: np.ndarray, least: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, ordered by start, then period.

    ``words`` holds the hashes of the words of all texts, ``offsets`` the word
    range of each text. Runs never cross texts.
    """
    places, segment = surviving_segments(words, ts.owner(offsets), least)
    found = [np.zeros((3, 0), dtype=np.int64)]
    if len(places):
        rest, gram = words[places], DIRECT_LAGS // 2
        found += _near_lags(rest, segment, least)
        kept = np.arange(len(rest))
        while True:
            # Two periods must fit into the segment.
            kept = kept[np.bincount(segment[kept])[segment[kept]] >= 4 * gram]
            if len(kept) == 0:
                break
            start, end, period = _far_lags(rest[kept], segment[kept], gram)
            found.append(np.stack([kept[start], kept[end - 1] + 1, period]))
            gram *= 2
    start, end, period = np.concatenate(found, axis=1).astype(np.int64)
    if len(start):
        # Multiples of a period give the same stretch.
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        new = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))
        start, end, period = places[start[new]], places[end[new] - 1] + 1, period[new]
        order = np.lexsort((period, start))
        start, end, period = start[order], end[order], period[order]
    return start, end, period


def _scan(least: int):
    def scan(texts: pa.Array) -> pa.Array:
        runs, counts, kept = [], [], []
        for chunk in ts.chunks(texts):
            words = ts.words(chunk)
            start, end, period = find_runs(words.hashes, words.offsets, least)
            row = np.searchsorted(words.offsets, start, side="right") - 1
            runs.append(np.stack([start - words.offsets[row], end - start, period]))
            counts.append(np.bincount(row, minlength=chunk.rows))
            kept += ts.joined_words(chunk, words, ~ts.covered(len(words.starts), start + period, end))
        fields = np.concatenate(runs, axis=1) if runs else np.zeros((3, 0), dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1)
        items = pa.StructArray.from_arrays([pa.array(f) for f in fields], names=["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), items), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["runs", "text"])

    return F.arrow_udf(scan, f"runs array<struct<{_RUN.replace(' long', ': long')}>>, text string")


def periodic_runs(text: Column, least: int = MIN_WORDS) -> Column:
    """Runs of a text (start and length in words, smallest period) and the text without their repeats.

    Of every run the first period stays; words that also lie in the later part
    of another run go. The words left are joined by single spaces. Null and
    empty texts have no runs and give an empty text. Texts are judged one by
    one, so repeated rows have equal results.
    """
    return _scan(least)(F.coalesce(text, F.lit("")))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the longest of them, and the text without repeats as digests."""
    longest = F.array_max(F.transform("_p.runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("_p.runs", lambda r: F.concat(F.concat_ws(",", *[r[f].cast("string") for f in ("start", "length", "period")]), F.lit("\n")))
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("_p")).withColumn("_l", longest)
    return found.select(
        "doc_id", F.size("_p.runs").cast("long").alias("n_runs"), (-F.col("_l.s")).alias("start"), F.col("_l.length").alias("length"),
        (-F.col("_l.p")).alias("period"), F.expr("1000 * _l.length div -_l.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col("_p.text"), 256).alias("collapsed_sha256"))
