"""The Merkle manifest against a tree built in one piece."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from xdrlens.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the siblings' digests from the leaf up."""
    proofs, nodes, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at - at % 3
            proofs[i] += [n for j, n in enumerate(nodes[run:run + 3], run) if j != at]
            places[i] = at // 3
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected_rows(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source = {}
    for doc_id, text, lang, source, n_chars in rows:
        leaf = sha("".join(map(field, (doc_id, source, lang, n_chars, text))))
        by_source.setdefault(source, []).append(((doc_id is not None, doc_id or 0), leaf, doc_id))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([leaf for _, leaf, _ in sorted(by_source[s])]) for s in sources}
    root, upper = tree([built[s][0] for s in sources])
    return [(doc_id, leaf, built[s][0], root, sha("".join(proof + upper[i])))
            for i, s in enumerate(sources) for (_, leaf, doc_id), proof in zip(sorted(by_source[s]), built[s][1])]


@pytest.mark.parametrize("block_levels", [1, 6])
def test_manifest_equals_one_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    draw = random.Random(block_levels)
    sizes = {None: 2, "a": 1, "b": 3, "é": 4, "hot": 88, "z": 10, "": 27}
    rows = [(i, draw.choice(["", None, "é\n日本", "x" * 3000, f"text {i}\n"]), draw.choice(["en", None]), s, draw.choice([None, i]))
            for s, n in sizes.items() for i in draw.sample(range(1000), n)]
    rows += [rows[5], (None, None, None, None, None), (rows[7][0], "same id", "en", rows[7][3], 1)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", "'own' AS tree", "concat(doc_id, '!') AS leaf", "1 AS block")
    m = F.col("_merkle")
    found = manifest.merkle_manifest(docs, own=["leaf"]).select(
        "doc_id", m["leaf"], m["subroot"], m["root"], manifest.proof_digest(m["proof"]),
        manifest.fold_proof(m["leaf"], m["proof"]), "leaf").collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(expected_rows(rows), key=key)
    assert all(r[5] == r[3] for r in found)
    assert all(r[6] == (None if r[0] is None else f"{r[0]}!") for r in found)


def test_changed_rows_and_empty_tables(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'en' AS lang", "'s' AS source", "id AS n_chars")
    text = F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text"))
    received = docs.withColumn("received", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text))
    assert [r["doc_id"] for r in manifest.verified_rows(received, "received").where("NOT verified").collect()] == [7]
    assert manifest.merkle_manifest(docs.limit(0)).count() == 0
