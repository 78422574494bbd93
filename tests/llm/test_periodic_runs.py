"""Periodic runs against a search through all lags."""

import hashlib
import random

import numpy as np

from xdrlens.llm import textscan as ts
from xdrlens.llm.periodic_runs import find_runs, run_digests


def runs_by_all_lags(words, least=12):
    """(start, length, smallest period) of every maximal run, ordered by start, then period."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            j = i
            while j + lag < len(words) and words[j] == words[j + lag]:
                j += 1
            if j - i + lag >= max(least, 2 * lag):
                found.setdefault((i, j + lag - i), lag)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(draw):
    """Random words of a small vocabulary, with stretches repeated back to back."""
    kinds = draw.choice([1, 2, 3, 5, 30])
    words = [draw.randrange(kinds) for _ in range(draw.choice([0, 5, 20, 60, 150]))]
    for _ in range(draw.randint(0, 3)):
        period, at = draw.randint(1, 60), draw.randint(0, len(words))
        block = [draw.randrange(kinds * 3) for _ in range(period)]
        words[at:at] = (block * 5)[:draw.randint(period, period * 5)]
    return words


def test_runs_equal_those_of_all_lags():
    draw = random.Random(1)
    for _ in range(300):
        texts = [repetitive_words(draw) for _ in range(draw.randint(1, 4))]
        offsets = np.concatenate([[0], np.cumsum([len(w) for w in texts])])
        start, end, period = find_runs(ts.mix(np.array(sum(texts, []), dtype=np.uint64) + np.uint64(1)), offsets)
        expected = [(s + o, s + o + n, q) for w, o in zip(texts, offsets.tolist()) for s, n, q in runs_by_all_lags(w)]
        assert list(zip(start.tolist(), end.tolist(), period.tolist())) == expected


def expected_row(doc_id, text):
    words = (text or "").split()
    runs = runs_by_all_lags(words)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    s, n, q = max(runs, key=lambda r: (r[1], -r[0], -r[2])) if runs else (None, None, None)
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    return (doc_id, len(runs), s, n, q, 1000 * n // q if runs else None,
            sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))


def test_digests_of_odd_texts(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\t ", "one", "é " * 12, "é " * 11, "\n".join(["one line of text that comes again"] * 3), "a b c d e f " * 2]
    texts += [" ".join(f"w{x}" for x in repetitive_words(draw)) for _ in range(60)]
    # Longer than a chunk: 300,000 words of which the last third repeats.
    long = [f"w{i}é" for i in range(100_000)]
    texts += [" ".join(long + long[-5000:] * 20), texts[6]]
    table = spark.createDataFrame(list(enumerate(texts)) + [(None, texts[7])], "doc_id long, text string").selectExpr("*", "1 AS _p", "2 AS _l")
    found = {r["doc_id"]: tuple(r) for r in run_digests(table).collect()}
    short = {i: t for i, t in [*enumerate(texts), (None, texts[7])] if len(t or "") < 100_000}
    assert {i: found.pop(i) for i in short} == {i: expected_row(i, t) for i, t in short.items()}
    [(_, n_runs, start, length, period, exponent, _, collapsed)] = found.values()
    assert (n_runs, start, length, period, exponent) == (1, 95_000, 105_000, 5000, 21_000)
    assert collapsed == hashlib.sha256(" ".join(long).encode()).hexdigest()
    assert run_digests(table.limit(0)).count() == 0
