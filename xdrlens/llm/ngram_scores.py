"""Language-model scores of documents.

The model is a bigram model whose counts stand in a log-frequency Bloom filter
(Talbot and Osborne, 2007): an n-gram that occurs c times is entered once for
each level from 1 to 1 + floor(log2 c). A lookup asks for level 1, 2, ... until
the filter says no, so a count is known to a factor of two, and the filter needs
no keys. An absent n-gram passes a level by chance about once in a hundred.

The filter is built in segments, one task each, and broadcast to the workers.
It grows with the corpus. Beyond ``BROADCAST_BYTES`` it is broadcast in several
parts, with a pass over the texts for each, so a worker never holds more.

Exact word counts are kept beside the model (``word_counts``), for a plain
unigram score and for words the corpus does not know.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.llm import textscan as ts
from xdrlens.runtime import materialize

# Text for which a segment of the filter is planned; a segment then holds some million n-grams.
SEGMENT_TEXT_BYTES = 16_000_000
BITS_PER_ENTRY = 10
PROBES = 4
BROADCAST_BYTES = 256_000_000

# N-grams that a task gathers before it sends their counts on.
GATHERED_GRAMS = 2_000_000

# Words that make up at least this share of all tokens are broadcast. There
# are at most 1 / COMMON_SHARE of them; others meet their counts in a join,
# where none of them can be a hot key.
COMMON_SHARE = 1 / 4_000_000

# The word after the last one of a text; it also stands before the first.
END = np.uint64(0xA0761D6478BD642F)

# Pseudo-counts with which a word's probability after any word enters that after a given one.
BACKOFF_WEIGHT = 4.0

_WORD = np.dtype([("word", "<i8"), ("count", "<i8")])


def _tokens(chunk: ts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes (lower-cased words, then one end) of all texts, and the range of each text."""
    words = ts.words(chunk, ts.BYTE_CODES_LOWER)
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(chunk.rows + 1)


def _bigrams(tokens: np.ndarray) -> np.ndarray:
    """The bigram that ends in each token. The token before the first of a text is the end of the one before."""
    before = np.append(END, tokens[:-1]) if len(tokens) else tokens
    return ts.mix(before * np.uint64(3) + ts.mix(tokens))


# --- exact word counts ----------------------------------------------------------------

def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        training = np.asarray(batch.column("training").cast(pa.int8()))
        for chunk in ts.chunks(batch.column("text")):
            tokens, offsets = _tokens(chunk)
            learned = training[chunk.first:chunk.first + chunk.rows].astype(bool)[ts.owner(offsets)]
            words, place, seen = np.unique(tokens, return_inverse=True, return_counts=True)
            train = np.bincount(place[learned], minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(ts.signed(words)), pa.array(train), pa.array(seen)], names=["word", "count", "seen"])


def word_counts(texts: DataFrame) -> DataFrame:
    """Per token (``word``, a hash): its count in the training texts, and in all texts (``seen``)."""
    return texts.mapInArrow(_count_words, "word long, count long, seen long").groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("seen").alias("seen"))


# --- the filter -------------------------------------------------------------------------

def _name(grams: np.ndarray) -> np.ndarray:
    """32-bit names within a segment. Of some million n-grams one in a thousand shares its name, less than the filter errs."""
    return (grams >> np.uint64(32)).astype(np.uint32)


def _bits(names: np.ndarray, level: int, sizes: int | np.ndarray) -> Iterator[np.ndarray]:
    """The bits of (n-gram, level) entries in segments of ``sizes`` bits."""
    mixed = ts.mix((names.astype(np.uint64) << np.uint64(8)) + np.uint64(level))
    first, step = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield ((first + np.uint64(i) * step & np.uint64(0xFFFFFFFF)) * np.asarray(sizes, dtype=np.uint64)) >> np.uint64(32)


def _gather(segments: int):
    """Counted n-grams of each task's texts, one row for each segment of the filter."""

    def send(parts: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(parts), return_counts=True)
        segment = grams % np.uint64(segments)
        order = np.argsort(segment, kind="stable")
        edges = np.searchsorted(segment[order], np.arange(segments + 1, dtype=np.uint64))
        names, counts = _name(grams[order]), counts[order].astype(np.uint32)
        cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(np.arange(segments)), cut(names), cut(counts)], names=["segment", "names", "counts"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for chunk in ts.chunks(batch.column("text")):
                tokens, _ = _tokens(chunk)
                parts += [tokens, _bigrams(tokens)]
                size += 2 * len(tokens)
                if size >= GATHERED_GRAMS:
                    yield send(parts)
                    parts, size = [], 0
        if parts:
            yield send(parts)

    return gather


def _segment(rows: pa.Table) -> pa.Table:
    join = lambda column: np.frombuffer(b"".join(rows[column].to_pylist()), dtype=np.uint32)
    names, place = np.unique(join("names"), return_inverse=True)
    counts = np.bincount(place, weights=join("counts"), minlength=len(names))
    levels = np.frexp(counts)[1]
    size = -(-max(int(levels.sum()) * BITS_PER_ENTRY, 8) // 8) * 8
    bits = np.zeros(size, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in _bits(names[levels >= level], level, size):
            bits[at] = True
    return pa.table({"segment": rows["segment"].slice(0, 1), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def frequency_filter(texts: DataFrame) -> DataFrame:
    """The filter of all words and bigrams of ``text``: ``segment`` and ``bits``, in a number of segments that grows with the texts."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = 1 + size // SEGMENT_TEXT_BYTES
    gathered = texts.select("text").mapInArrow(_gather(segments), "segment long, names binary, counts binary")
    return gathered.groupBy("segment").applyInArrow(_segment, "segment long, bits binary")


class _Part:
    """Consecutive segments of the filter, as the workers hold them."""

    def __init__(self, segments: int, first: int, sizes: list[int], bits: Iterable[bytes]):
        self.segments, self.first = segments, first
        self.sizes = np.array(sizes, dtype=np.uint64) * np.uint64(8)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.empty(sum(sizes), dtype=np.uint8)
        for at, data in zip(self.starts.tolist(), bits):
            self.data[at // 8:at // 8 + len(data)] = np.frombuffer(data, dtype=np.uint8)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram; 0 if it is absent or in another part."""
        found, place = np.unique(grams, return_inverse=True)
        levels = np.zeros(len(found), dtype=np.uint8)
        segment = (found % np.uint64(self.segments)).astype(np.int64) - self.first
        left = np.flatnonzero((segment >= 0) & (segment < len(self.sizes)))
        names, level = _name(found), 0
        while len(left):
            level += 1
            start, passed = self.starts[segment[left]], np.ones(len(left), dtype=bool)
            for at in _bits(names[left], level, self.sizes[segment[left]]):
                at = at + start
                passed &= (self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left = left[passed]
            levels[left] = level
        return levels[place]


def _parts(model: DataFrame, limit: int) -> Iterator[_Part]:
    """The filter in parts of at most ``limit`` bytes (or one segment), each read when it is needed. Without texts it is one empty part."""
    sizes = [r["size"] for r in model.select("segment", F.octet_length("bits").alias("size")).orderBy("segment").collect()]
    if not sizes:
        yield _Part(1, 0, [], [])
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(np.cumsum(sizes[first:]), limit, side="right")) + first)
        # Read piece by piece: the driver holds a part once, and not also as a query result.
        rows = model.where(F.col("segment").between(first, last - 1)).orderBy("segment").toLocalIterator()
        yield _Part(len(sizes), first, sizes[first:last], (r["bits"] for r in rows))
        first = last


# --- scores -----------------------------------------------------------------------------

def _probe(part) -> object:
    """Levels of each text's words and bigrams (two bytes a token), added to those of the earlier parts."""

    def probe(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for chunk in ts.chunks(texts):
            tokens, offsets = _tokens(chunk)
            levels = np.stack([part.value.levels(tokens), part.value.levels(_bigrams(tokens))], axis=1)
            raw = levels.tobytes()
            out += [raw[2 * a:2 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        if earlier.null_count < len(earlier):
            add = lambda a, b: (np.frombuffer(a, np.uint8) + np.frombuffer(b, np.uint8)).tobytes()
            out = [add(a, b) for a, b in zip(out, earlier.to_pylist())]
        return pa.array(out, pa.binary())

    return F.arrow_udf(probe, "binary")


def _log_probability(tokens: int, vocabulary: int) -> object:
    """Sum over a text's tokens of log10 P(token | token before).

    Counts are read as the least of their level. They are smoothed towards the
    probability after any word, which in turn leaves room for unknown words.
    """

    def score(levels: pa.Array) -> pa.Array:
        sizes = np.asarray(pa.compute.binary_length(levels)) // 2
        flat = np.frombuffer(b"".join(levels.to_pylist()), dtype=np.uint8).reshape(-1, 2)
        counts = np.where(flat > 0, np.exp2(flat.astype(np.float64) - 1), 0.0)
        word, pair = counts[:, 0], counts[:, 1]
        ends = np.cumsum(sizes)
        before = np.append(0.0, word[:-1])
        before[ends - sizes] = word[ends - 1]  # before the first word stands an end
        anywhere = (np.minimum(word, tokens) + 1) / (tokens + vocabulary + 1)
        logs = np.log10((np.minimum(pair, before) + BACKOFF_WEIGHT * anywhere) / (before + BACKOFF_WEIGHT))
        return pa.array(np.add.reduceat(logs, ends - sizes) if len(sizes) else np.zeros(0))

    return F.arrow_udf(score, "double")


def _look_up(common) -> object:
    """Tokens of each text, those among the common words with the logs of their counts, and the other ones."""

    def look_up(texts: pa.Array) -> pa.Array:
        table = np.frombuffer(common.value, dtype=_WORD)
        known, logs = table["count"] > 0, np.log10(table["count"] + 1.0)
        sizes, found, sums, rare, ends = [], [], [], [], [0]
        for chunk in ts.chunks(texts):
            tokens, offsets = _tokens(chunk)
            words = ts.signed(tokens)
            at = np.minimum(np.searchsorted(table["word"], words), max(len(table) - 1, 0))
            hit = table["word"][at] == words if len(table) else np.zeros(len(words), dtype=bool)
            row = ts.owner(offsets)
            sizes.append(np.diff(offsets))
            found.append(np.bincount(row[hit], weights=known[at[hit]], minlength=chunk.rows).astype(np.int64))
            sums.append(np.bincount(row[hit], weights=logs[at[hit]], minlength=chunk.rows))
            rare.append(words[~hit])
            ends += (ends[-1] + np.cumsum(np.bincount(row[~hit], minlength=chunk.rows))).tolist()
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else np.zeros(0, dtype=kind))
        others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), join(rare, np.int64))
        return pa.StructArray.from_arrays(
            [join(sizes, np.int64), join(found, np.int64), join(sums, np.float64), others], names=["n_tokens", "n_known", "logs", "rare"])

    return F.arrow_udf(look_up, "n_tokens long, n_known long, logs double, rare array<long>")


def score_documents(
    docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", broadcast_bytes: int = BROADCAST_BYTES,
    common_share: float = COMMON_SHARE,
) -> DataFrame:
    """``id_column`` plus ``_lm`` for every row, from a model of the rows where ``training`` holds.

    ``_lm`` has ``n_tokens`` (words and one end), ``n_known`` (tokens that the
    training texts hold), ``train_tokens``, ``base_score`` (log10 probability by
    exact word counts plus one) and ``score`` (log10 probability by the bigram
    model). Null and empty texts are a single end. Without training texts all
    words are unknown and equally likely. Repeated rows count as often as they
    come and get equal scores.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = materialize(word_counts(texts.select("text", "training")))
    sizes = counts.agg(F.sum("count").alias("n"), F.count_if(F.col("count") > 0).alias("v"), F.sum("seen").alias("seen")).first()
    tokens, vocabulary, seen = sizes["n"] or 0, sizes["v"], sizes["seen"] or 0
    common = counts.where(F.col("seen") >= common_share * seen).select("word", "count").toPandas()
    table = np.empty(len(common), dtype=_WORD)
    table["word"], table["count"] = common["word"], common["count"]
    held = [spark.sparkContext.broadcast(np.sort(table, order="word").tobytes())]

    model = materialize(frequency_filter(texts.where("training")))
    scored = texts.select("id", "text", F.lit(None).cast("binary").alias("levels"))
    for part in _parts(model, broadcast_bytes):
        if part.first:
            scored = materialize(scored)
            held.pop().unpersist()
        held.append(spark.sparkContext.broadcast(part))
        scored = scored.select("id", "text", _probe(held[-1])("text", "levels").alias("levels"))
    # The row's own name lets the rare words' counts find their way back.
    scored = materialize(scored.select(
        F.monotonically_increasing_id().alias("row"), "id", _look_up(held[0])("text").alias("words"),
        _log_probability(tokens, vocabulary)("levels").alias("score")))
    for table in held:
        table.unpersist()
    rare = scored.select("row", F.explode("words.rare").alias("word")).join(counts.where("count > 0").select("word", "count"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_known"), F.sum(F.log10(F.col("count") + 1.0)).alias("logs"))
    known = lambda field: F.col(f"words.{field}") + F.coalesce(rare[field], F.lit(0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column), F.struct(
            F.col("words.n_tokens").alias("n_tokens"), known("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
            (known("logs") - F.col("words.n_tokens") * F.lit(float(np.log10(tokens + vocabulary + 1)))).alias("base_score"),
            "score").alias("_lm"))


def document_scores(spark, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that leaves a seventh of them out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "_lm.*")
