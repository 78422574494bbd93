"""Quality rules for documents: text statistics and a learned decision list.

Sequential covering learns short conjunctions of thresholds ("many symbols per
character and few distinct words") from labelled statistics. The learned list
is a plain Spark conditional expression: readable, and evaluated in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.llm import textscan as ts
from xdrlens.llm.columns import free_name

# Labelled rows used to learn the rules; the first ones by hash of their id.
TRAINING_ROWS = 20_000

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_punctuation", "n_digits", "n_distinct_words",
]

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_DIGITS = np.zeros(256, dtype=bool)
_DIGITS[48:58] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"!?.,;:'\"()-")] = True
# UTF-8 continuation bytes do not start a code point.
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80


def _sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=running[1:])
    return running[offsets[1:]] - running[offsets[:-1]]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(mask of keys that occur twice or more, mask of all but one of each key)."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    later[order[1:][same]] = True
    return twice, later


def _chunk_counts(chunk: ts.Chunk) -> np.ndarray:
    data, offsets = chunk.data, chunk.offsets
    words = ts.words(chunk)
    row = ts.owner(words.offsets)
    salt = ts.mix(np.arange(1, chunk.rows + 1, dtype=np.uint64))
    out = np.zeros((len(COUNTS), chunk.rows), dtype=np.int64)
    out[0] = words.counts
    out[1] = _sums(_FIRST_BYTES[data] & ~ts.SEPARATORS[data], offsets)
    out[2] = _sums(_SYMBOLS[data], offsets)
    # Lines: a line ends before each line feed and at the end of its text.
    breaks = np.flatnonzero(data == 0x0A)
    begins = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    begins = begins[begins < len(data)]
    if len(begins):
        ends = np.append(begins[1:], len(data))
        ends = ends - (data[ends - 1] == 0x0A)
        filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
        begins, ends = begins[filled], ends[filled]
        line_row = np.searchsorted(offsets, begins, side="right") - 1
        keys = ts.mix(ts.span_hashes(ts.prefix_hashes(ts.BYTE_CODES[data]), begins, ends) ^ salt[line_row])
        out[3] = np.bincount(line_row[_repeats(keys)[1]], minlength=chunk.rows)
        out[5] = np.bincount(line_row, minlength=chunk.rows)
    # Three-word windows that occur again in the same text.
    if len(words.hashes) >= 3:
        keys = ts.mix(ts.rolling_hashes(words.hashes, 3) ^ salt[row[:-2]])
        within = np.flatnonzero(row[:-2] == row[2:])
        hits = within[_repeats(keys[within])[0]]
        out[4] = np.bincount(row[ts.covered(len(row), hits, hits + 3)], minlength=chunk.rows)
    out[6] = _sums(_UPPER[data], offsets)
    out[7] = _sums(_PUNCTUATION[data], offsets)
    out[8] = _sums(_DIGITS[data], offsets)
    if len(words.hashes):
        later = _repeats(ts.mix(words.hashes ^ salt[row]))[1]
        out[9] = words.counts - np.bincount(row[later], minlength=chunk.rows)
    return out


def _count_texts(texts: pa.Array) -> pa.Array:
    parts = [_chunk_counts(c) for c in ts.chunks(texts)]
    values = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0), dtype=np.int64)
    return pa.StructArray.from_arrays([pa.array(v) for v in values], names=COUNTS)


def text_statistics(text: Column) -> Column:
    """Struct of the counts in ``COUNTS`` for a text column.

    Words are runs of characters other than ASCII white space. A repeated word
    lies in a three-word window found twice or more in the same text, the
    first time included; a duplicated line equals an earlier line with a word.
    Null and empty texts have zero everywhere.
    """
    return F.arrow_udf(_count_texts, ", ".join(f"{c} long" for c in COUNTS))(text)


# Shares that the rules may put thresholds on: name -> (count, per count).
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_upper", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
}


def share(stats: Column, name: str) -> Column:
    top, bottom = SHARES[name]
    return stats[top] / F.greatest(stats[bottom], F.lit(1))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return x > self.threshold if self.above else x <= self.threshold


Rule = tuple[Condition, ...]


def _matches(rule: Rule, x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), dtype=bool)
    for c in rule:
        out &= c.holds(x[c.feature])
    return out


def _best_condition(x: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the highest information gain in the sense of FOIL."""
    p0, n0 = int(bad[inside].sum()), int((~bad[inside]).sum())
    before = np.log2(p0 / (p0 + n0))
    best: tuple[float, Condition | None] = (0.0, None)
    for name, values in x.items():
        order = np.argsort(values[inside], kind="stable")
        v, b = values[inside][order], bad[inside][order]
        cuts = np.flatnonzero(v[1:] > v[:-1])
        if not len(cuts):
            continue
        p_low = np.cumsum(b)[cuts]
        n_low = cuts + 1 - p_low
        for above, p, n in ((False, p_low, n_low), (True, p0 - p_low, n0 - n_low)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(p + n, 1)) - before), 0.0)
            i = int(gain.argmax())
            if gain[i] > best[0]:
                best = (float(gain[i]), Condition(name, above, float((v[cuts[i]] + v[cuts[i] + 1]) / 2)))
    return best


def learn_rules(
    x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, max_rules: int = 12, max_conditions: int = 4,
) -> list[Rule]:
    """Ordered rules for rows with ``bad`` set, by sequential covering.

    Each rule grows on two thirds of the rows still uncovered and is pruned on
    the rest: trailing conditions go while that does not lower (p - n) / (p + n).
    Learning stops at the first rule under ``precision`` on all uncovered rows,
    so that good rows are left alone. Without rows of both kinds the list is empty.
    """
    rules: list[Rule] = []
    open_rows = np.ones(len(bad), dtype=bool)
    pruning = np.arange(len(bad)) % 3 == 2
    while len(rules) < max_rules and bad[open_rows].any() and not bad[open_rows].all():
        inside = open_rows & ~pruning
        rule: Rule = ()
        while len(rule) < max_conditions and bad[inside].any() and not bad[inside].all():
            _, condition = _best_condition(x, bad, inside)
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.holds(x[condition.feature])
        if not rule:
            break

        def worth(r: Rule) -> float:
            hit = _matches(r, x) & open_rows & pruning
            return (2 * bad[hit].sum() - hit.sum()) / max(hit.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _matches(rule, x) & open_rows
        if hit.sum() < 3 or bad[hit].mean() < precision:
            break
        rules.append(rule)
        open_rows &= ~hit
    return rules


def rejecting_rule(rules: list[Rule], stats: Column) -> Column:
    """Number (from 1) of the first rule that rejects a row, 0 if none does."""
    out = None
    for number, rule in enumerate(rules, 1):
        test = F.lit(True)
        for c in rule:
            value = share(stats, c.feature)
            test = test & (value > c.threshold if c.above else value <= c.threshold)
        out = F.when(test, number) if out is None else out.when(test, number)
    return F.lit(0) if out is None else out.otherwise(0)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules for documents labelled ``quality`` = 0.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality. At most
    ``rows`` labelled ids (the first by hash) are used, with all their texts'
    statistics; rows without a label or id are ignored.
    """
    picked = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    stats = F.col("stats")
    table = (
        docs.select("doc_id", "text").join(picked, "doc_id")
        .select("doc_id", "quality", text_statistics(F.col("text")).alias("stats"))
        .select("doc_id", "quality", *[share(stats, s).alias(s) for s in SHARES])
        .orderBy(F.xxhash64("doc_id"), "doc_id", *SHARES).limit(rows).toPandas()
    )
    return learn_rules({s: table[s].to_numpy(dtype=float) for s in SHARES}, table["quality"].to_numpy() == 0)


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` plus a struct ``_quality`` (see ``free_name``): the counts, ``base_failed``, ``rule``, ``kept``.

    ``base_failed`` marks fewer than 50 words, or more than half of the words
    in repeated three-word windows. ``rule`` is the learned rule that rejects
    the document, 0 if none. Null and empty texts fail the base test. Every
    row is judged by itself, so repeated rows get equal verdicts.
    """
    name = free_name(docs, "_quality")
    counts = F.col(name)
    base_failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    rule = rejecting_rule(rules, counts)
    return (
        docs.withColumn(name, text_statistics(F.col("text")))
        .withColumn(name, F.struct(
            *[counts[c].alias(c) for c in COUNTS],
            base_failed.alias("base_failed"), rule.alias("rule"), (~base_failed & (rule == 0)).alias("kept")))
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base test and every learned rule, with their own columns."""
    kept = F.col(free_name(docs, "_quality"))["kept"]
    return judge_documents(docs, fit_quality_rules(docs, labels)).where(kept).select(*docs.columns)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    q = F.col("_quality")
    return judge_documents(docs.select("doc_id", "text"), fit_quality_rules(docs, labels)).select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        q["base_failed"].alias("base_failed"), q["kept"].alias("kept"), q["rule"].alias("rule"))
