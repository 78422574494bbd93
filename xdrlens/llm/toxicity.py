"""Toxicity scores: boosted trees over a few dense features, calibrated.

The lexicon is learned: words found far more often in documents labelled toxic.
Digits and signs that stand for letters are read as those letters, so spellings
like "1d10t" match too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.llm import textscan as ts
from xdrlens.llm.columns import free_name

# Labelled documents used for training: the first by hash of their id.
TRAINING_ROWS = 20_000
LEXICON_WORDS = 200
SEED = 7

FEATURES = [
    "lexicon_density", "lexicon_words", "lexicon_near_person", "person_density",
    "capital_share", "exclamation_share", "punctuation_share", "obfuscated_share", "log_words",
]

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes vous votre usted ustedes ti tus".split()
PERSON_REACH = 5

# Characters that stand for letters in disguised words.
DISGUISES = dict(zip("013457@$", "oieastas"))

_letters = np.arange(256)
_letters[65:91] += 32
for _sign, _letter in DISGUISES.items():
    _letters[ord(_sign)] = ord(_letter)
_CODES = ts.BYTE_CODES[_letters]
_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), ord("@"), ord("$")]] = False
_SIGNS = np.isin(np.arange(256), [ord(c) for c in DISGUISES])
_PLAIN = ~_GAPS & ~_SIGNS


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([0] + [len(w.encode()) for w in words])
    return np.sort(ts.span_hashes(ts.prefix_hashes(_CODES[data]), ends[:-1], ends[1:]))


def _among(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(hashes), dtype=bool)
    return table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes


def _chunk_features(chunk: ts.Chunk, lexicon: np.ndarray, person: np.ndarray) -> np.ndarray:
    data, offsets = chunk.data, chunk.offsets
    words = ts.words(chunk, codes=_CODES, gaps=_GAPS)
    count = np.maximum(words.counts, 1)

    def per_row(mask: np.ndarray, ends: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(mask)])
        return running[ends[1:]] - running[ends[:-1]]

    row = ts.owner(words.offsets)
    hit, you = _among(words.hashes, lexicon), _among(words.hashes, person)
    running = np.concatenate([[0], np.cumsum(you)])
    at = np.arange(len(row))
    low = np.maximum(at - PERSON_REACH, words.offsets[row])
    high = np.minimum(at + PERSON_REACH + 1, words.offsets[row + 1])
    near = running[high] > running[low]
    signs, plain = (np.concatenate([[0], np.cumsum(m[data])]) for m in (_SIGNS, _PLAIN))
    disguised = (signs[words.ends] > signs[words.starts]) & (plain[words.ends] > plain[words.starts])
    size = np.maximum(np.diff(offsets), 1)
    hits = per_row(hit, words.offsets)
    return np.stack([
        hits / count, hits, per_row(hit & near, words.offsets) / count, per_row(you, words.offsets) / count,
        per_row((data >= 65) & (data < 91), offsets) / size, per_row(data == 33, offsets) / size,
        per_row(_GAPS[data] & (data > 32), offsets) / size, per_row(disguised, words.offsets) / count, np.log1p(words.counts)], axis=1)


def feature_column(text: Column, lexicon: list[str]) -> Column:
    """The values of ``FEATURES`` for a text column; null reads as empty."""
    known, person = _hashes(lexicon), _hashes(SECOND_PERSON)

    def run(texts: pa.Array) -> pa.Array:
        values = np.concatenate([_chunk_features(c, known, person) for c in ts.chunks(texts)] or [np.zeros((0, len(FEATURES)))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)), pa.array(values.ravel()))

    return F.arrow_udf(run, "array<double>")(text)


def learn_lexicon(labelled: DataFrame, words: int = LEXICON_WORDS) -> list[str]:
    """Words whose documents are toxic far more often than others (``text``, ``toxic``).

    A word needs five toxic documents and four times the odds; the words with
    the highest smoothed odds come first.
    """
    total = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic = total["toxic"] or 0
    clean = (total["n"] or 0) - toxic
    tokens = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"))
    odds = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("n") - F.col("bad") + 0.5) / (clean + 1))
    rows = (
        labelled.select("toxic", F.explode(tokens).alias("word")).where("word <> ''")
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
        .withColumn("odds", odds).where("bad >= 5 AND odds >= 4")
        .orderBy(F.desc(F.col("odds") * F.col("bad")), "word").limit(words).collect()
    )
    return [r["word"] for r in rows]


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` plus ``_toxicity`` (see ``free_name``), the calibrated probability of the label ``toxic``.

    ``labels`` (doc_id, toxic) are the rows to learn from, at most ``rows`` of
    them. One in five of those calibrates the trees' probabilities by isotonic
    regression. Null and empty texts are scored like any other. With no label
    of one kind, every document gets the share of toxic labels (0 without any).
    """
    picked = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    labelled = docs.select("doc_id", "text").join(picked, "doc_id").persist()
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if share in (0.0, 1.0):
        labelled.unpersist()
        return docs.withColumn(free_name(docs, "_toxicity"), F.lit(float(share)))
    lexicon = learn_lexicon(labelled)
    features = lambda df, text: df.withColumn("_features", array_to_vector(feature_column(F.col(text), lexicon)))
    table = features(labelled, "text").select(
        "_features", F.col("toxic").cast("double").alias("toxic"), (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(5)) == 0).alias("held")).persist()
    trees = GBTClassifier(
        featuresCol="_features", labelCol="toxic", predictionCol="_class", maxIter=20, maxDepth=4, seed=SEED,
    ).setProbabilityCol("_probability").setRawPredictionCol("_raw").fit(table.where("NOT held"))
    apply = lambda df: trees.transform(df).withColumn("_chance", vector_to_array("_probability")[1])
    held = apply(table.where("held"))
    curve = IsotonicRegression(featuresCol="_chance", labelCol="toxic", predictionCol="_toxicity").fit(
        held if not held.isEmpty() else apply(table))
    labelled.unpersist()
    table.unpersist()
    scored = curve.transform(apply(features(docs.select(F.struct("*").alias("_row")), "_row.text")))
    return scored.select("_row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_toxicity")).alias(free_name(docs, "_toxicity")))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth of the ids held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    return score_toxicity(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), F.col("_toxicity").alias("score"), (F.col("_toxicity") >= 0.5).cast("int").alias("predicted"))
