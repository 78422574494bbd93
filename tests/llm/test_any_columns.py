"""Jobs over documents that have columns of their own under any name, and the whole pipeline on such rows."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from xdrlens.llm import bpe, mixing, quality, secrets, toxicity

NAMES = [
    "_k1", "_k2", "_text", "_row", "_copy", "_copies", "_order", "_uniform", "_source", "_rate", "_cdf", "_quality", "_base",
    "_Secrets", "_ids", "_decoded", "_features", "_chance", "_class", "_raw", "_probability", "_toxicity", "label", "node", "size"]


def prose(i, words=80):
    return " ".join(f"w{i}x{j}" for j in range(words))


# A credential made up for this test.
SECRET = "password = 'n0tAreal0ne'"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), "en", "web" if i % 2 else "books") for i in range(12)]
    rows += [(20, prose(1) + " tail", None, "web"), (21, f"{prose(21)} {SECRET}", "en", None)]
    rows += [(22, None, None, None), (23, "", "en", "web"), (None, prose(24), "en", "web"), (25, prose(25, 300_000), "en", "books")]
    rows += [rows[3], rows[14]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    table = table.withColumn("n_chars", F.length("text").cast("long"))
    return table.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in NAMES]).persist()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(12)], "doc_id long, quality int, toxic int")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_columns_of_the_documents_come_back_unchanged(docs, labels):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for done in [
        quality.judge_documents(docs, []), secrets.find_secrets(docs, secrets.train_ratios(docs)),
        bpe.tokenize_documents(docs, path), toxicity.score_toxicity(docs, labels),
    ]:
        assert done.columns[:len(docs.columns)] == docs.columns
        assert len({c.lower() for c in done.columns}) == len(done.columns) > len(docs.columns)
        assert same_rows(done.select(*docs.columns), docs)
    good = quality.keep_good_documents(docs, labels)
    assert good.columns == docs.columns and good.exceptAll(docs).isEmpty()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "__copy"]
    assert mixed.select(*docs.columns).distinct().exceptAll(docs.distinct()).isEmpty()


def test_pipeline_stages_on_odd_rows(spark, docs, labels, scratch_dir):
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    stage = dict(corpus_pipeline.STAGES)
    good = stage["quality rules"](spark, docs, scratch_dir)
    ids = lambda table: sorted((r["doc_id"] for r in table.select("doc_id").collect()), key=lambda i: (i is None, i or 0))
    assert ids(good) == [*range(4), 3, *range(4, 12), 20, 21, 25, None]
    single = stage["near-duplicates"](spark, good, scratch_dir)
    assert ids(single) == [*range(12), 21, 25, None]
    assert single.columns == docs.columns and single.exceptAll(good).isEmpty()
    masked = stage["secrets"](spark, single, scratch_dir)
    assert masked.columns == docs.columns and ids(masked) == ids(single)
    (changed,) = masked.exceptAll(single).collect()
    assert changed["text"] == f"{prose(21)} [SECRET]'" and changed["n_chars"] == len(changed["text"])
    mixed = stage["mixing"](spark, masked, scratch_dir)
    assert mixed.columns == docs.columns and mixed.distinct().exceptAll(masked).isEmpty()
    tokens = stage["tokens"](spark, masked, scratch_dir).collect()
    assert len(tokens) == 15 and all(t["reversible"] and t["n_tokens"] * 4 == len(t["ids"]) for t in tokens)


def test_pipeline_from_files_and_without_rows(spark, docs, labels, scratch_dir):
    labels.write.parquet(f"{scratch_dir}/full/labels.parquet")
    docs.write.parquet(f"{scratch_dir}/full/documents.parquet")
    columns = ["doc_id", "lang", "source", "n_tokens", "ids", "reversible"]
    full = corpus_pipeline.run(spark, f"{scratch_dir}/full")
    assert full.columns == columns and full.where("NOT reversible").isEmpty() and not full.isEmpty()
    labels.limit(0).write.parquet(f"{scratch_dir}/none/labels.parquet")
    docs.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    none = corpus_pipeline.run(spark, f"{scratch_dir}/none")
    assert none.columns == columns and none.isEmpty()
