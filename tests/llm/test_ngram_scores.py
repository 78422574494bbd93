"""Language-model scores against exact counts."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from xdrlens.llm import ngram_scores as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def tokens(text):
    return WORD.findall((text or "").translate(LOWER)) + [None]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    # Each word is mostly followed by the next two of a fixed order.
    texts = [None, "", " \n", "É é Word word WORD", "unseen9 Unseen9 É"]
    for _ in range(400):
        at, words = draw.randrange(200), []
        for _ in range(draw.randrange(60)):
            words.append(f"w{at}é")
            at = (at + draw.choice([1, 1, 1, 2])) % 200
        texts.append(" ".join(words))
    return [(i, t, i % 7 != 4) for i, t in enumerate(texts)] + [(None, texts[5], True), (9, texts[9], True)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, learn boolean").selectExpr("*", "1 AS row", "'x' AS word", "0D AS levels")


def test_base_scores_follow_exact_counts(docs, rows):
    counts = collections.Counter(t for _, text, learn in rows if learn for t in tokens(text))
    n, v = counts.total(), len(counts)
    expected = collections.Counter()
    for doc_id, text, _ in rows:
        score = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens(text))
        expected[doc_id, len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), n, round(score, 6)] += 1
    for share in (lm.COMMON_SHARE, 0.005, 2.0):  # all words, some and none of them broadcast
        found = lm.score_documents(docs, F.col("learn"), common_share=share).select("doc_id", "_lm.*").collect()
        assert collections.Counter((*tuple(r)[:4], round(r["base_score"], 6)) for r in found) == expected


def test_model_knows_the_order_of_words(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(lm, "SEGMENT_TEXT_BYTES", 20_000)
    draw = random.Random(5)
    held = [(i, t) for i, t, learn in rows if not learn and t and len(t) > 100]
    shuffled = [(1000 + i, " ".join(draw.sample(t.split(), len(t.split()))), False) for i, t in held]
    both = docs.select("doc_id", "text", "learn").union(spark.createDataFrame(shuffled, "doc_id long, text string, learn boolean"))
    score = lambda size: {r["doc_id"]: r["_lm"]["score"] for r in lm.score_documents(both, F.col("learn"), broadcast_bytes=size).collect()}
    scores = score(lm.BROADCAST_BYTES)
    assert len(held) > 20 and all(scores[i] > scores[1000 + i] for i, _ in held)
    assert all(s <= 0 for s in scores.values())
    assert score(1) == scores  # one pass for each segment


def test_levels_tell_counts_to_a_factor_of_two(spark):
    texts = spark.createDataFrame([(" ".join(f"w{i}" for i in range(3000) for _ in range(i % 9 + 1)),)], "text string")
    [part] = lm._parts(lm.frequency_filter(texts), lm.BROADCAST_BYTES)
    words = lambda text: lm._tokens(next(lm.ts.chunks(lm.pa.array([text]))))[0][:-1]
    found = part.levels(words(" ".join(f"w{i}" for i in range(3000))))
    exact = [(i % 9 + 1).bit_length() for i in range(3000)]
    assert all(f >= e for f, e in zip(found.tolist(), exact))
    assert sum(f > e for f, e in zip(found.tolist(), exact)) < 90
    assert (part.levels(words(" ".join(f"v{i}" for i in range(3000)))) > 0).sum() < 90


def test_nothing_to_learn_from(docs):
    assert lm.score_documents(docs.limit(0), F.col("learn")).count() == 0
    found = lm.score_documents(docs.limit(10), F.lit(False)).select("_lm.*").collect()
    assert {(r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in found} == {(0, 0, 0.0, 0.0)}
