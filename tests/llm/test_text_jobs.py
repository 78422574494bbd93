"""Operators over documents against brute-force versions on small odd tables."""

import collections
import itertools
import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from xdrlens import runtime
from xdrlens.llm import bpe, byte_passages, mixing, near_duplicates, passages, quality, secrets, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"

LINE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", "   \n ", "one", LINE, LINE, LINE + " tail", "head " + LINE, "Same " * 300,
    "é日本 🎉 don't we'll  's\n\n <|endoftext|> x", " ".join(f"w{i % 97}é" for i in range(3000)),
]


@pytest.fixture(scope="module")
def rows():
    ids = [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    table = [(i, t, "en", "a" if n % 3 else None, len(t or ""), n) for n, (i, t) in enumerate(zip(ids, TEXTS))]
    return table + [table[8], table[0]]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(values):
    return sorted(values, key=lambda v: tuple((x is None, x if x is not None else 0) for x in v))


def windows_removed(items, width):
    counts = collections.Counter(tuple(x[i:i + width]) for x in items for i in range(len(x) - width + 1))
    out = []
    for x in items:
        gone = [False] * len(x)
        for i in range(len(x) - width + 1):
            if counts[tuple(x[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        out.append(gone)
    return out


def test_repeated_passages(docs, nothing, rows):
    words = [WORD.findall(r[1] or "") for r in rows]
    expected = [(r[0], len(w), sum(g), " ".join(x for x, y in zip(w, g) if not y))
                for r, w, g in zip(rows, words, windows_removed(words, 35))]
    p = F.col("_passages")
    found = passages.remove_repeated_passages(docs).select("doc_id", p["n_words"], p["n_removed"], p["text"]).collect()
    assert ordered(map(tuple, found)) == ordered(expected)
    assert passages.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("shard_runs", [1, 2048])
def test_repeated_strings(docs, nothing, rows, shard_runs):
    raw = [(r[1] or "").encode() for r in rows]
    expected = []
    for r, b, gone in zip(rows, raw, windows_removed(raw, 50)):
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        expected.append((r[0], len(b), sum(gone), spans, bytes(x for x, y in zip(b, gone) if not y)))
    s = F.col("_strings")
    found = byte_passages.remove_repeated_strings(docs, width=50, gram=12, shard_runs=shard_runs).select(
        "doc_id", s["n_bytes"], s["n_removed"], s["n_spans"], s["data"]).collect()
    assert ordered((*tuple(f)[:4], bytes(f[4])) for f in found) == ordered(expected)
    assert byte_passages.remove_repeated_strings(nothing).count() == 0


def test_every_period_of_text_that_repeats_itself(spark):
    texts = []
    for period in range(1, 52):
        line = " ".join(f"p{period}w{i}" for i in range(period))
        texts.append(" ".join([line] * max(3, 70 // period)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [t.split() for t in texts]
    expected = {i: sum(gone) for i, gone in enumerate(windows_removed(words, 35))}
    assert expected[27] == 84
    found = passages.remove_repeated_passages(table).select("doc_id", F.col("_passages")["n_removed"]).collect()
    assert dict(map(tuple, found)) == expected

    draw = random.Random(3)
    raw = [bytes(draw.choices(range(33, 127), k=period)) * max(3, 100 // period) for period in range(1, 52)]
    table = spark.createDataFrame([(i, b.decode()) for i, b in enumerate(raw)], "doc_id long, text string")
    expected = {i: sum(gone) for i, gone in enumerate(windows_removed(raw, 50))}
    found = byte_passages.remove_repeated_strings(table, width=50, gram=12).select("doc_id", F.col("_strings")["n_removed"]).collect()
    assert dict(map(tuple, found)) == expected


def test_near_duplicates_follow_the_jaccard_similarity(spark, nothing):
    base = [f"v{i}" for i in range(40)]
    texts = [" ".join(base), " ".join(base[:39]), " ".join(base[:30]), "X", "x", "", None, " ".join(base).upper()]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(table, shingle=2).collect()
    groups = collections.defaultdict(set)
    for row in found:
        groups[row["label"]].add(row["doc_id"])
    assert groups.pop(None) == {5, 6}
    assert sorted(map(sorted, groups.values())) == [[0, 1, 7], [2], [3, 4]]
    kept = near_duplicates.drop_near_duplicates(table, shingle=2)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 5, 6]
    assert near_duplicates.drop_near_duplicates(nothing).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    draw = random.Random(5)
    # Variants of one text: most pairs lie a little below or above the wanted similarity.
    texts = []
    for i in range(120):
        words = [f"v{j}" for j in range(80)]
        for j in draw.sample(range(80), draw.randint(2, 7)):
            words[j] = f"x{i}y{j}"
        texts.append(" ".join(words))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    assert len(set(group)) > 10
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["label"] for r in near_duplicates.group_near_duplicates(table, shingle=2).collect()}
    parts = lambda labels: sorted(sorted(i for i, x in enumerate(labels) if x == label) for label in set(labels))
    assert parts([found[i] for i in range(len(texts))]) == parts(group)


def test_similar_sets_in_small_buckets_become_no_pairs_unless_linked(spark, monkeypatch):
    pairs = []

    def materialize(df):
        out = runtime.materialize(df)
        if out.columns == ["a", "b"]:
            pairs.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "materialize", materialize)
    draw = random.Random(7)
    # Variants of one text: most pairs lie just below the wanted similarity, a few above it.
    texts = []
    for i in range(24):
        changed = draw.sample(range(80), 2 if i % 6 == 0 else 3)
        texts.append(" ".join(f"x{i}y{j}" if j in changed else f"v{j}" for j in range(80)))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    assert 5 < len(set(group)) < len(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["label"] for r in near_duplicates.group_near_duplicates(table, shingle=2).collect()}
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert (found[a] == found[b]) == (group[a] == group[b])
    assert pairs and max(pairs) < 2 * len(texts)


def test_sets_in_many_large_buckets_are_stored_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    stored = []

    def materialize(df):
        out = runtime.materialize(df)
        if "items" in out.columns:
            stored.append(sorted(r["node"] for r in out.select("node").collect()))
        return out

    monkeypatch.setattr(near_duplicates, "materialize", materialize)
    # Half of the texts differ in words 0 to 9, half in words 10 to 19, so that buckets hold several groups.
    texts = [" ".join(f"x{i}" if j in (i % 10, 10 + i % 7, 20 + i % 9) else f"v{j}" for j in range(50)) for i in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    near_duplicates.group_near_duplicates(table, shingle=2)
    assert stored and stored[0]
    assert all(len(nodes) == len(set(nodes)) for nodes in stored)


def test_encoding_holds_its_result_once(spark, monkeypatch):
    monkeypatch.setattr(bpe, "ENCODING_CHUNK", 20_000)
    monkeypatch.setattr(bpe.F, "arrow_udf", lambda function, kind: lambda column: function)
    encode = bpe.encode(None, spark, bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    texts = pa.array(["a b c d " * 250] * 2000)
    encode(texts.slice(0, 10))
    tracemalloc.start()
    try:
        ids = encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * ids.nbytes


def test_tokens_equal_those_of_the_tokenizers_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    found = bpe.tokenize_documents(docs, path).select("size", "_ids", "_decoded").collect()
    for size, ids, decoded in found:
        text = TEXTS[size] or ""
        expected = reference.encode(text, add_special_tokens=False).ids
        assert bytes(ids) == b"".join(i.to_bytes(4, "little") for i in expected)
        assert decoded == text


def test_statistics_and_rules(docs, nothing, spark):
    counts = {r["size"]: r["s"] for r in docs.select("size", quality.text_statistics(F.col("text")).alias("s")).collect()}
    assert (counts[8]["n_words"], counts[8]["n_repeat_words"], counts[8]["n_distinct_words"]) == (300, 300, 1)
    assert counts[0]["n_words"] == counts[1]["n_words"] == counts[2]["n_words"] == 0
    good = [(i, " ".join(f"w{i}x{j}" for j in range(80)), 1) for i in range(60)]
    bad = [(100 + i, " ".join(f"w{i}x{j}###" for j in range(80)), 0) for i in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    kept = quality.keep_good_documents(table.drop("quality"), table)
    assert {r["doc_id"] for r in kept.collect()} == {g[0] for g in good}
    assert quality.keep_good_documents(nothing, table).count() == 0


def test_secrets_are_found_and_masked(spark, nothing):
    # Made-up credentials for this test.
    secret, key, noise = "api_key = 'Zx81kQp0'", "AKIA" + "Q7" * 10, "q9Zt4Xw7Lk2Pv8Rb3Ny6Hd1"
    texts = [f"é {secret} and {key}", f"token: ab {noise} end", "internationalisation of ordinaryidentifiernames", None, ""]
    words = [f"{c}ebracrossingsandthequickbrownfoxjumpsoverlazydogs" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    texts.append(" ".join(words))
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ratios = secrets.train_ratios(table)
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(table, ratios).select(
        "doc_id", secrets.span_text(F.col("_secrets")).alias("spans")).collect()}
    start = texts[0].index(key)
    assert found[0] == f"assign:2:{2 + len(secret) - 1},access:{start}:{start + len(key)}"
    assert found[1].startswith("random:") and found[2] == found[3] == found[4] == found[5] == ""
    masked = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(table, ratios).collect()}
    assert masked[0] == "é [SECRET]' and [SECRET]" and masked[1] == "token: ab [SECRET] end" and masked[3] is None
    assert secrets.redact_secrets(nothing, secrets.train_ratios(nothing)).count() == 0


def test_identifiers_are_ordinary_and_random_strings_are_not(spark, sf_dir):
    ordinary = """get_user_profile_by_identifier how-to-bake-bread-at-home-today /usr/local/share/applications
        MAX_CONNECTION_RETRY_COUNT getUserProfileByIdentifier AbstractSingletonProxyFactoryBean /var/log/nginx/access_log
        src/main/java/org/apache/spark/sql ubuntu-22-04-lts-amd64-server DEFAULT_BUFFER_SIZE_BYTES
        why-python-3-is-10-times-faster kubernetes-dashboard-proxy -------------------------- 12345678901234567890""".split()
    # Random strings made up for this test, as keys and tokens have them.
    draw = random.Random(11)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [upper + "234567", lower + digits, upper + lower + digits, upper + lower + digits + "+/", upper + lower + digits + "_-"]
    noise = [(n, "".join(draw.choices(a, k=32))) for n, a in enumerate(alphabets) for _ in range(300)]
    ratios = secrets.train_ratios(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    table = spark.createDataFrame([(-1, t) for t in ordinary] + noise, "kind int, text string").coalesce(8)
    found = table.where(F.size(secrets.random_string_spans(F.col("text"), ratios)) > 0).collect()
    assert [r["text"] for r in found if r["kind"] == -1] == []
    counts = collections.Counter(r["kind"] for r in found)
    assert all(counts[n] >= 285 for n in range(len(alphabets))), counts


def test_mixing_meets_the_weights(spark, nothing):
    table = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = mixing.mix_sources(table, {"small": 1.0, "large": 1.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(c - 10000) < 500 for c in counts.values())
    again = mixing.mix_sources(table.repartition(7), {"small": 1.0, "large": 1.0})
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    assert mixing.mix_sources(nothing).count() == 0


def test_toxicity_learns_words_and_reads_disguises(spark):
    # Invented insults stand for toxic words.
    text = lambda i, word: " ".join(f"t{i * 7 % 13}x{j}" for j in range(20)) + f" you {word} " * (word != "")
    rows = [(i, text(i, "grumblefrog" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    labels = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fresh = spark.createDataFrame([(1000, text(5, "grumbl3fr0g")), (1001, text(5, "")), (1002, None)], "doc_id long, text string")
    scored = toxicity.score_toxicity(labels.drop("toxic").union(fresh), labels)
    scores = {r["doc_id"]: r["_toxicity"] for r in scored.where("doc_id >= 1000").collect()}
    assert scores[1000] > 0.5 > scores[1001] and 0 <= scores[1002] <= 1
