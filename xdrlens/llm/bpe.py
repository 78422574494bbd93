"""Byte-level BPE encoding and decoding of text columns.

Encoding speculates and verifies. Greedy longest matches propose the tokens of
every distinct word; two neighbours are right if merging could never have
joined them in another way, which is checked for all pairs at once; only words
with a wrong pair are merged step by step.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm import textscan as ts
from xdrlens.llm.columns import free_name

NEVER = np.int64(1 << 40)

# Distinct words whose tokens a worker keeps between batches.
REMEMBERED_WORDS = 400_000

# Bytes of text encoded together; equal words within them are encoded once.
ENCODING_CHUNK = 500_000
OTHER, LETTER, NUMBER, SPACE = range(4)

# Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class TokenTable:
    """The bytes of all tokens, which is all that decoding needs."""

    def __init__(self, spec: dict):
        symbols = byte_symbols()
        ids = spec["model"]["vocab"]
        self.added = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.added.values()]) + 1)
        for text, i in ids.items():
            self.tokens[i] = bytes(symbols[c] for c in text)
        for text, i in self.added.items():
            self.tokens[i] = text
        self.data = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
        self.lengths = np.array([len(t) for t in self.tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths


class Vocabulary:
    """Merges and a trie of the tokens as arrays, built from a tokenizer file's JSON."""

    def __init__(self, source: bytes):
        spec = json.loads(source)
        table = TokenTable(spec)
        ids, tokens, self.added = spec["model"]["vocab"], table.tokens, table.added
        size = len(tokens)
        plain = {tokens[i]: i for i in ids.values() if i not in self.added.values()}
        self.of_byte = np.array([plain[bytes([b])] for b in range(256)])
        # Merges: the rank at which each token arises, and its two parts.
        self.rank = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for pair in spec["model"]["merges"]:
            a, b = (ids[p] for p in (pair.split(" ") if isinstance(pair, str) else pair))
            joined = plain[tokens[a] + tokens[b]]
            rank = len(self.merges)
            self.merges.setdefault((a, b), (rank, joined))
            if self.rank[joined] < 0:
                self.rank[joined], self.left[joined], self.right[joined] = rank, a, b
        self.joined = np.array([t for _, t in sorted(self.merges.values())])
        keys = np.array([(a << 32) | b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()], dtype=np.int64)[order], NEVER)
        self._build_trie(plain)
        # A token that merging never builds from its own bytes must not be proposed unchecked.
        made = np.flatnonzero(self.rank >= 0)
        good = self.compatible(self.left[made], self.right[made], self.rank[made])
        self.sound = np.ones(size, dtype=bool)
        for token, fine in sorted(zip(made.tolist(), good.tolist()), key=lambda x: self.rank[x[0]]):
            self.sound[token] = fine and self.sound[self.left[token]] and self.sound[self.right[token]]

        self._forget()

    def _forget(self) -> None:
        self.seen = np.full(1, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.heads, self.counts = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def look_up(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in ``pool`` and number of the tokens of distinct words, given with sorted hashes."""
        new = self.seen[np.searchsorted(self.seen, hashes)] != hashes
        if len(self.seen) + new.sum() > REMEMBERED_WORDS:
            self._forget()
            new[:] = True
        if new.any():
            tokens, counts = self.encode_words(data, starts[new], ends[new])
            seen = np.concatenate([self.seen, hashes[new]])
            order = np.argsort(seen, kind="stable")
            self.seen = seen[order]
            self.heads = np.concatenate([self.heads, len(self.pool) + np.cumsum(counts) - counts])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
            self.pool = np.concatenate([self.pool, tokens.astype(np.uint32)])
        at = np.searchsorted(self.seen, hashes)
        return self.heads[at], self.counts[at]

    def _build_trie(self, tokens: dict[bytes, int]) -> None:
        """Transitions as sorted keys (node and next byte); leaves are numbered after inner nodes."""
        children: dict[bytes, set[bytes]] = {b"": set()}
        for token in tokens:
            for end in range(1, len(token) + 1):
                children.setdefault(token[:end - 1], set()).add(token[:end])
        nodes = {prefix: i for i, prefix in enumerate([*children, *(t for t in tokens if t not in children)])}
        self.inner = len(children)
        steps = np.array([(nodes[p] * 256 + c[-1], nodes[c]) for p, longer in children.items() for c in longer])
        steps = steps[np.argsort(steps[:, 0])]
        self.step_keys = np.append(steps[:, 0], np.iinfo(np.int64).max)
        self.step_nodes = np.append(steps[:, 1], -1)
        self.accepts = np.full(len(nodes), -1, dtype=np.int32)
        for token, i in tokens.items():
            self.accepts[nodes[token]] = i

    def _ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = (a.astype(np.int64) << 32) | b
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the bytes of both tokens leaves the border between them.

        Looks back in time: undoing the later of the two tokens' last merges
        shows the neighbours at the border before it. If those could have merged
        with a lower rank (or an equal one further left), they would have.
        ``limit`` is the rank at which the two tokens themselves merge, if any.
        """
        fine = np.ones(len(a), dtype=bool)
        live = np.arange(len(a))
        limit = np.full(len(a), NEVER) if limit is None else limit
        while len(live):
            clash = self._ranks_of(a, b) < limit
            fine[live[clash]] = False
            go = ~clash & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            live, a, b = live[go], a[go], b[go]
            undo_left = self.rank[a] > self.rank[b]
            limit = np.where(undo_left, self.rank[a], self.rank[b] + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return fine

    def propose(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches of all words at once: (word, token), by word."""
        words, tokens = [], []
        live, at = np.arange(len(starts)), starts.copy()
        while len(live):
            node = np.zeros(len(live), dtype=np.int64)
            best = np.zeros(len(live), dtype=np.int64)
            reach, going, place = at.copy(), np.arange(len(live)), at.copy()
            while len(going):
                keys = node * 256 + data[place]
                step = np.searchsorted(self.step_keys, keys)
                node = np.where(self.step_keys[step] == keys, self.step_nodes[step], -1)
                place = place + 1
                on = node >= 0
                going, node, place = going[on], node[on], place[on]
                token = self.accepts[node]
                hit = token >= 0
                best[going[hit]], reach[going[hit]] = token[hit], place[hit]
                on = (node < self.inner) & (place < ends[live[going]])
                going, node, place = going[on], node[on], place[on]
            words.append(live)
            tokens.append(best)
            more = reach < ends[live]
            live, at = live[more], reach[more]
        if not words:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        word = np.concatenate(words)
        order = np.argsort(word, kind="stable")
        return word[order], np.concatenate(tokens)[order]

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: always the pair of lowest rank, the leftmost first."""
        tokens = [int(self.of_byte[b]) for b in word]
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        heap = [(m[0], i, p) for i, p in enumerate(zip(tokens, tokens[1:])) if (m := self.merges.get(p))]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j] = self.merges[pair][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (m := self.merges.get(p := (tokens[k], tokens[after[k]]))):
                    heapq.heappush(heap, (m[0], k, p))
        return [t for t in tokens if t >= 0]

    def merge_many(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many words in step, one merge of each per turn: (flat tokens, counts)."""
        n, width = len(starts), int((ends - starts).max())
        place = starts[:, None] + np.arange(width)
        inside = place < ends[:, None]
        tokens = np.where(inside, self.of_byte[data[np.where(inside, place, starts[:, None])]], -1)
        # Neighbours as columns; column ``width`` stands for none.
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        after[np.arange(n), ends - starts - 1] = width
        ranks = np.full((n, width), NEVER)
        near = np.nonzero(inside[:, 1:])
        ranks[near] = self._ranks_of(tokens[near], tokens[near[0], near[1] + 1])
        live = np.arange(n)
        while len(live):
            at = ranks[live].argmin(axis=1)
            rank = ranks[live, at]
            live, at, rank = live[rank < NEVER], at[rank < NEVER], rank[rank < NEVER]
            gone = after[live, at]
            rest = after[live, gone]
            tokens[live, at], tokens[live, gone], ranks[live, gone] = self.joined[rank], -1, NEVER
            after[live, at] = rest
            before[live, rest] = at
            ranks[live, at] = NEVER
            more = rest < width
            ranks[live[more], at[more]] = self._ranks_of(tokens[live[more], at[more]], tokens[live[more], rest[more]])
            previous = before[live, at]
            more = previous >= 0
            ranks[live[more], previous[more]] = self._ranks_of(tokens[live[more], previous[more]], tokens[live[more], at[more]])
        return tokens[tokens >= 0], (tokens >= 0).sum(axis=1)

    def merge_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of words: (index of the word, token) in order within each word."""
        words, tokens = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        lengths = ends - starts
        for low, high in ((0, 12), (12, 24), (24, 64)):
            some = np.flatnonzero((lengths > low) & (lengths <= high))
            if len(some):
                flat, counts = self.merge_many(data, starts[some], ends[some])
                words.append(np.repeat(some, counts))
                tokens.append(flat)
        for w in np.flatnonzero(lengths > 64):
            tokens.append(np.array(self.merge(data[starts[w]:ends[w]].tobytes())))
            words.append(np.full(len(tokens[-1]), w))
        return np.concatenate(words), np.concatenate(tokens)

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of distinct words: (flat tokens, number of tokens of each word)."""
        word, token = self.propose(data, starts, ends)
        wrong = ~self.sound[token]
        inside = np.flatnonzero(word[1:] == word[:-1])
        wrong[inside[~self.compatible(token[inside], token[inside + 1])]] = True
        redo = np.unique(word[wrong])
        redone, exact = self.merge_words(data, starts[redo], ends[redo])
        stay = np.ones(len(starts), dtype=bool)
        stay[redo] = False
        word, token = np.concatenate([word[stay[word]], redo[redone]]), np.concatenate([token[stay[word]], exact])
        order = np.argsort(word, kind="stable")
        return token[order], np.bincount(word, minlength=len(starts))


def _added_spans(raw: bytes, added: dict[bytes, int], offsets: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of added tokens, leftmost first and the longest at one place."""
    if not any(a in raw for a in added):
        return []
    import re

    pattern = re.compile(b"|".join(re.escape(a) for a in sorted(added, key=len, reverse=True)))
    return [(int(a) + m.start(), int(a) + m.end()) for a, b in zip(offsets[:-1], offsets[1:]) for m in pattern.finditer(raw[a:b])]


def split_words(data: np.ndarray, offsets: np.ndarray, added: list[tuple[int, int]]) -> np.ndarray:
    """Byte positions at which a word starts, in UTF-8 texts laid end to end.

    Words are runs of letters, of numbers or of other characters, each with one
    space before it if there is one; the English endings 's 't 'm 'd 're 've 'll;
    and other white space, whose last character stands alone before a word.
    ``added`` are the ranges of added tokens, which are words of their own.
    """
    places = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    n = len(codes)
    kind = character_classes()[codes]
    edges = np.concatenate([offsets, np.array(added, dtype=np.int64).ravel()])
    edges = np.searchsorted(places, edges)
    first = np.zeros(n + 1, dtype=bool)
    first[edges] = True
    first[[0, n]] = True
    space = kind == SPACE
    change = first[:-1].copy()
    change[1:] |= kind[1:] != kind[:-1]
    starts = change.copy()
    # The last white space before a word starts anew; a plain space takes the word with it.
    before_word = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:-1])
    starts[before_word] = True
    starts[before_word[codes[before_word] == 0x20] + 1] = False
    quotes = np.flatnonzero(starts & (codes == 0x27))
    if len(quotes):
        padded = np.append(codes, [0, 0]).astype(np.uint32)
        one, two = padded[quotes + 1], padded[quotes + 2]
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        long &= ~first[np.minimum(quotes + 1, n)] & ~first[np.minimum(quotes + 2, n)]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[np.minimum(quotes + 1, n)]
        starts[quotes[long | short] + 1] = False
        ends = np.concatenate([quotes[long] + 3, quotes[short] + 2])
        starts[ends[ends < n]] = True
    for a, b in np.searchsorted(places, np.array(added, dtype=np.int64).reshape(-1, 2)):
        starts[a + 1:b] = False
    return places[starts]


def _encode_chunk(vocab: Vocabulary, chunk: ts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(flat ids, ids per text)"""
    if len(chunk.data) == 0:
        return np.zeros(0, dtype=np.uint32), np.zeros(chunk.rows, dtype=np.int64)
    added = _added_spans(chunk.data.tobytes(), vocab.added, chunk.offsets)
    starts = split_words(chunk.data, chunk.offsets, added)
    ends = np.append(starts[1:], len(chunk.data))
    hashes = ts.span_hashes(ts.prefix_hashes(ts.BYTE_CODES[chunk.data]), starts, ends)
    distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    heads, counts = vocab.look_up(distinct, chunk.data, starts[sample], ends[sample])
    sizes = counts[which]
    ids = vocab.pool[ts.ranges(heads[which], sizes)]
    if added:
        # Added tokens were encoded like other words; one id takes the place of each.
        words = np.searchsorted(starts, [a for a, _ in added])
        keep = np.ones(len(ids), dtype=bool)
        first = (np.cumsum(sizes) - sizes)[words]
        keep[ts.ranges(first + 1, sizes[words] - 1)] = False
        ids[first] = [vocab.added[chunk.data[a:b].tobytes()] for a, b in added]
        ids, sizes[words] = ids[keep], 1
    running = np.concatenate([[0], np.cumsum(sizes)])
    return ids, np.diff(running[np.searchsorted(starts, chunk.offsets)])


def _packed(chunks: Iterable[tuple[bytes, np.ndarray]], kind: pa.DataType) -> pa.Array:
    """An array from chunks of values: their bytes end to end, and the length of each.

    Chunks are made one after another, so that a worker holds the result once.
    """
    data, lengths = bytearray(), [np.zeros(1, dtype=np.int64)]
    for values, sizes in chunks:
        data += values
        lengths.append(sizes)
    ends = np.concatenate(lengths).cumsum()
    return pa.Array.from_buffers(kind, len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def read_vocabulary(path: str) -> bytes:
    """A tokenizer file as bytes."""
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, spark: SparkSession, source: bytes) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Strings of added tokens inside a text
    become those tokens.
    """
    # Workers drop a broadcast vocabulary, and the words remembered in it, with their next job.
    shipped = spark.sparkContext.broadcast(Vocabulary(source))

    def run(texts: pa.Array) -> pa.Array:
        encoded = (_encode_chunk(shipped.value, c) for c in ts.chunks(texts, ENCODING_CHUNK))
        return _packed(((ids.astype("<u4").tobytes(), counts * 4) for ids, counts in encoded), pa.binary())

    return F.arrow_udf(run, "binary")(text)


def decode(ids: Column, spark: SparkSession, source: bytes) -> Column:
    """The text of packed token ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
    shipped = spark.sparkContext.broadcast(TokenTable(json.loads(source)))

    def texts(packed: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
        vocab = shipped.value
        for chunk in ts.chunks(packed):
            tokens = np.frombuffer(chunk.data.tobytes(), dtype="<u4").astype(np.int64)
            known = tokens < len(vocab.lengths)
            lengths = np.where(known, vocab.lengths[np.where(known, tokens, 0)], 0)
            data = vocab.data[ts.ranges(vocab.starts[np.where(known, tokens, 0)], lengths)].tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths)])[chunk.offsets // 4]
            out = [data[a:b].decode("utf-8", "replace").encode() for a, b in zip(ends[:-1], ends[1:])]
            yield b"".join(out), np.array([len(x) for x in out], dtype=np.int64)

    def run(packed: pa.Array) -> pa.Array:
        return _packed(texts(packed), pa.string())

    return F.arrow_udf(run, "string")(ids)


def tokenize_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` plus ``_ids`` (packed token ids) and ``_decoded`` (their text); see ``free_name``."""
    source, spark = read_vocabulary(vocabulary_path), docs.sparkSession
    ids, decoded = free_name(docs, "_ids"), free_name(docs, "_decoded")
    return docs.withColumn(ids, encode(F.col("text"), spark, source)).withColumn(decoded, decode(F.col(ids), spark, source))


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded and decoded again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return tokenize_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).select(
        "doc_id", (F.octet_length("_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("_ids", 256).alias("ids_sha256"), F.sha2("_decoded", 256).alias("decoded_sha256"))
