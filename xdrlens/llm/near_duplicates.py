"""Near-duplicate documents by SetSketch registers over word shingles.

Every register holds the smallest of exponentially distributed values of the
set's elements, rounded to powers of a base (Ertl 2021). Registers of a union
are the maxima of the registers, and two sets agree in a register with a
probability close to their Jaccard similarity. Documents that agree in a band
of registers are candidates; a maximum-likelihood estimate from all registers
drops the hopeless ones, and the full sets decide on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.llm import textscan as ts
from xdrlens.llm.components import connected_components
from xdrlens.llm.repeats import document_keys
from xdrlens.runtime import broadcast_if_small, materialize

BASE = 1.2
RATE = 20.0
BAND_ROWS = 6
BANDS = 42
REGISTERS = BANDS * BAND_ROWS

# In buckets up to this size all sets are compared where they lie together, the registers
# of ESTIMATED_PAIRS pairs at a time. In larger ones each member first meets leaders that
# differ from bucket to bucket; what they leave in different groups is compared in blocks
# of about BLOCK_SETS sets.
SMALL_BUCKET = 24
ESTIMATED_PAIRS = 8192
BLOCK_SETS = 256
# Shingles of a block, and columns of its membership matrix held at a time.
BLOCK_ITEMS = 500_000
BLOCK_COLUMNS = 8192

# The texts to compare are found by broadcasting up to this many keys of 20 bytes;
# for more keys the texts are shuffled.
BROADCAST_KEYS = 200_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(chunk: ts.Chunk, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles, letters A-Z in lower case: (sorted keys, items of each row).

    A key is the row number (12 bits) and 52 bits of the shingle's hash. A text
    with fewer words than a shingle has one item, its whole word sequence.
    """
    words = ts.words(chunk, codes=ts.BYTE_CODES_LOWER)
    counts = words.counts
    full = counts >= shingle
    at = ts.ranges(words.offsets[:-1][full], counts[full] - shingle + 1)
    rows = np.repeat(np.flatnonzero(full), counts[full] - shingle + 1)
    hashes = ts.rolling_hashes(words.hashes, shingle)[at] if len(at) else np.zeros(0, dtype=np.uint64)
    short = np.flatnonzero(~full & (counts > 0))
    whole = ts.span_hashes(ts.prefix_hashes(words.hashes), words.offsets[short], words.offsets[short + 1])
    keys = np.concatenate([(rows.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)),
                           (short.astype(np.uint64) << np.uint64(52)) | (whole >> np.uint64(12))])
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys, np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=chunk.rows)


def set_sketches(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Registers of every row's set.

    Each element sends a stream of values with exponential gaps, each to a
    random register, which is the same as one exponential value per register.
    Values are drawn in order only up to the point at which the row's registers
    are full, so large sets cost little more than one value per element.
    """
    rows = (keys >> np.uint64(52)).astype(np.int64)
    filled = sizes > 0
    least = np.full((len(sizes), REGISTERS), np.inf)
    flat = least.ravel()
    horizon = (np.log(REGISTERS) + 3) / np.maximum(sizes, 1)
    state = ts.mix((keys & np.uint64((1 << 52) - 1)) * _GOLDEN + np.uint64(1))
    gap = lambda z: -np.log1p(-(z >> np.uint64(11)).astype(np.float64) * 2.0 ** -53) / REGISTERS
    time = gap(state)
    live = np.arange(len(keys))
    while len(live):
        live = live[time[live] <= horizon[rows[live]]]
        while len(live):
            z = state[live]
            np.minimum.at(flat, rows[live] * REGISTERS + (ts.mix(z ^ _GOLDEN) % np.uint64(REGISTERS)).astype(np.int64), time[live])
            state[live] = z = ts.mix(z + _GOLDEN)
            time[live] += gap(z)
            live = live[time[live] <= horizon[rows[live]]]
        open_rows = filled & np.isinf(least).any(axis=1)
        horizon[open_rows] *= 2
        live = np.flatnonzero(open_rows[rows])
    with np.errstate(divide="ignore"):
        levels = np.floor(1 - np.log(least / RATE) / np.log(BASE))
    return np.clip(np.where(filled[:, None], levels, 0), 0, 255).astype(np.uint8)


def sketch_column(text: Column, shingle: int) -> Column:
    """Struct of ``size`` (distinct shingles), ``node`` (hash of the set) and ``registers``."""

    def sketch(texts: pa.Array) -> pa.Array:
        sizes, nodes, registers = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
        for chunk in ts.chunks(texts):
            keys, size = shingle_sets(chunk, shingle)
            running = np.zeros(len(keys) + 1, dtype=np.uint64)
            np.cumsum(ts.mix((keys & np.uint64((1 << 52) - 1)) + _GOLDEN), out=running[1:])
            ends = np.concatenate([[0], np.cumsum(size)])
            sizes.append(size)
            nodes.append(ts.mix(running[ends[1:]] - running[ends[:-1]] + size.astype(np.uint64)))
            registers += [r.tobytes() for r in set_sketches(keys, size)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes)), pa.array(ts.signed(np.concatenate(nodes))), pa.array(registers, pa.binary())],
            names=["size", "node", "registers"])

    return F.arrow_udf(sketch, "size long, node long, registers binary")(text)


def joint_estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from two matrices of registers.

    Given both set sizes, the numbers of registers that are larger, smaller
    and equal follow from the similarity; the best of 101 values is taken.
    """
    larger, smaller = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)[:, None]
    part = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)
    over, under = part(u[:, None] - v[:, None] * similarity), part(v[:, None] - u[:, None] * similarity)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    likelihood = larger[:, None] * log(over) + smaller[:, None] * log(under) + (REGISTERS - larger - smaller)[:, None] * log(1 - over - under)
    return similarity[np.arange(len(a)), likelihood.argmax(axis=1)]


def _register_matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)


def _estimated(size_a: pa.Array, size_b: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(joint_estimate(
        _register_matrix(a), _register_matrix(b), np.asarray(size_a).astype(float), np.asarray(size_b).astype(float)))


def _least_estimate(percent: int) -> float:
    """Pairs with a lower estimate are hopeless: it lies six standard errors below ``percent``."""
    return percent / 100 - 6 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5


def _pairs_within(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of members of one bucket, for buckets of ``counts`` members end to end."""
    places = np.arange(int(counts.sum()))
    later = np.repeat(np.cumsum(counts), counts) - places - 1
    return np.repeat(places, later), ts.ranges(places + 1, later)


def _likely_members(percent: int) -> object:
    """The members of each bucket that may be linked with a member of another group.

    A pair that shares several small buckets is looked at in the first of them only.
    """

    def search(buckets: pa.Array) -> pa.Array:
        counts, members = np.asarray(buckets.value_lengths()).astype(np.int64), buckets.flatten()
        part, size, index, small = (np.asarray(members.field(c)) for c in ("part", "size", "index", "small"))
        registers = _register_matrix(members.field("registers"))
        x, y = _pairs_within(counts)
        near = (part[x] != part[y]) & (100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y]))
        x, y = x[near], y[near]
        likely = np.zeros(len(part), dtype=bool)
        for first in range(0, len(x), ESTIMATED_PAIRS):
            i, j = x[first:first + ESTIMATED_PAIRS], y[first:first + ESTIMATED_PAIRS]
            equal = (registers[i] == registers[j]).reshape(-1, BANDS, BAND_ROWS).all(axis=2)
            here = (equal & ((small[i, None] >> np.arange(BANDS)) & 1 == 1)).argmax(axis=1) == index[i]
            i, j = i[here], j[here]
            estimate = joint_estimate(registers[i], registers[j], size[i].astype(float), size[j].astype(float))
            likely[i[estimate >= _least_estimate(percent)]] = True
            likely[j[estimate >= _least_estimate(percent)]] = True
        ends = np.append(0, np.cumsum(likely))[np.append(0, np.cumsum(counts))]
        found = pa.StructArray.from_arrays([members.field(c).filter(pa.array(likely)) for c in ("node", "part")], names=["node", "part"])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found)

    return F.arrow_udf(search, "array<struct<node: long, part: long>>")


def _linked(shingle: int, percent: int) -> object:
    """Whether the full sets of two texts are similar enough."""

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for first in range(0, len(a), 256):
            pair = [shingle_sets(next(ts.chunks(x.slice(first, 256), 1 << 40)), shingle) for x in (a, b)]
            common = np.intersect1d(pair[0][0], pair[1][0], assume_unique=True)
            common = np.bincount((common >> np.uint64(52)).astype(np.int64), minlength=len(pair[0][1]))
            out.append(100 * common >= percent * (pair[0][1] + pair[1][1] - common))
        return pa.array(np.concatenate(out) if out else np.zeros(0, dtype=bool))

    return F.arrow_udf(compare, "boolean")


def _texts_of(nodes: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, _text) with one text for each of the distinct ``nodes``."""
    keys = materialize(sets.join(nodes, "node").select("node", "_k1", "_k2"))
    return texts.join(broadcast_if_small(keys, BROADCAST_KEYS), ["_k1", "_k2"]).dropDuplicates(["node"]).select("node", "_text")


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that may be linked, by their sizes and registers."""
    side = lambda s: sets.select(F.col("node").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("size", "registers")])
    estimate = F.arrow_udf(_estimated, "double")("size_a", "size_b", "registers_a", "registers_b")
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        .withColumn("estimate", estimate).where(F.col("estimate") >= _least_estimate(percent)).select("a", "b"))


def _confirmed(likely: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are linked, by their whole texts."""
    likely = materialize(likely)
    needed = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
    read = _texts_of(needed, sets, texts)
    return (
        likely.join(read.withColumnsRenamed({"node": "b", "_text": "text_b"}), "b")
        .join(read.withColumnsRenamed({"node": "a", "_text": "text_a"}), "a")
        .where(_linked(shingle, percent)("text_a", "text_b")).select("a", "b")
    )


def _buckets(sets: DataFrame) -> DataFrame:
    """(node, size, index, band) for every band of registers of every set; ``band`` names the bucket."""
    key = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * BAND_ROWS + 1, F.lit(BAND_ROWS))))
    return sets.select("node", "size", F.posexplode(key).alias("index", "band"))


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """(band, node, size, index, first, n) for buckets with several sets; ``first`` is the smallest of the ``n``."""
    buckets = _buckets(sets)
    several = buckets.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    return buckets.join(several, "band")


def _first_pairs(shared: DataFrame) -> DataFrame:
    """Every set with the smallest one it shares a bucket with: at most one pair per set."""
    return shared.groupBy(F.col("node").alias("b")).agg(F.min("first").alias("a")).where("a <> b").select("a", "b")


def _unsettled(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of all buckets that hold several groups so far, with the bucket's smallest set as ``leader``."""
    members = shared.join(groups, "node", "left").select("band", "index", "node", "size", "n", F.coalesce("component", "node").alias("part"))
    mixed = members.groupBy("band").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.min(F.struct("node", "part")).alias("leader")).where("low <> high").select("band", "leader")
    return members.join(mixed, "band")


def _led_pairs(unsettled: DataFrame) -> DataFrame:
    """Each set of a large bucket with the bucket's smallest, if they are in different groups."""
    return unsettled.where((F.col("n") > SMALL_BUCKET) & (F.col("part") != F.col("leader.part"))).select(
        F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct()


def _set_bytes(shingle: int) -> object:
    """All shingle hashes of a text, eight bytes each, in rising order."""

    def pack(texts: pa.Array) -> pa.Array:
        out = []
        for chunk in ts.chunks(texts):
            keys, sizes = shingle_sets(chunk, shingle)
            out += [part.tobytes() for part in np.split(keys & np.uint64((1 << 52) - 1), np.cumsum(sizes)[:-1])]
        return pa.array(out, pa.binary())

    return F.arrow_udf(pack, "binary")


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole buckets from rows sorted by ``band``."""
    rest = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        band = table["band"].to_numpy()
        last = int(np.searchsorted(band, band[-1]))
        yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None:
        yield rest


def _bucket_links(percent: int) -> object:
    """Linked pairs of sets of one bucket that are in different groups, from rows sorted by bucket."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            node, part = table["node"].to_numpy(), table["part"].to_numpy()
            items = [np.frombuffer(x, np.uint64) for x in table["items"].to_pylist()]
            size = np.array([len(x) for x in items], dtype=np.int64)
            x, y = _pairs_within(np.unique(table["band"].to_numpy(), return_counts=True)[1])
            near = (part[x] != part[y]) & (100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y]))
            x, y = x[near], y[near]
            for first in range(0, len(x), 256):
                i, j = x[first:first + 256], y[first:first + 256]
                tagged = [np.concatenate([items[m] | np.uint64(at << 52) for at, m in enumerate(side)]) for side in (i, j)]
                common = np.bincount((np.intersect1d(*tagged, assume_unique=True) >> np.uint64(52)).astype(np.int64), minlength=len(i))
                linked = 100 * common >= percent * (size[i] + size[j] - common)
                yield pa.RecordBatch.from_arrays([pa.array(node[i[linked]]), pa.array(node[j[linked]])], names=["a", "b"])

    return compare


def _small_bucket_links(unsettled: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between different groups in small buckets: registers first, then full sets.

    Rows are sets in buckets, never pairs of sets, until links are found.
    """
    members = (
        unsettled.where(F.col("n") <= SMALL_BUCKET).groupBy("node", "part", "size")
        .agg(F.collect_list(F.struct("band", "index")).alias("buckets"), F.expr("bit_or(shiftleft(1L, index))").alias("small"))
        .join(sets.select("node", "registers"), "node").select("node", "part", "size", "small", "registers", F.inline("buckets")))
    likely = materialize(
        members.groupBy("band").agg(F.collect_list(F.struct("node", "part", "size", "index", "small", "registers")).alias("members"))
        .select("band", F.inline(_likely_members(percent)("members"))))
    items = _texts_of(likely.select("node").distinct(), sets, texts).select("node", _set_bytes(shingle)("_text").alias("items"))
    return (
        likely.join(items, "node").select("band", "node", "part", "items").repartition("band").sortWithinPartitions("band")
        .mapInArrow(_bucket_links(percent), "a long, b long").distinct())


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of every set in ``a`` with every set in ``b``, as products of membership matrices."""
    common = np.intersect1d(np.concatenate(a), np.concatenate(b))
    places = [[np.searchsorted(common, s[np.isin(s, common, assume_unique=True)]) for s in side] for side in (a, b)]
    out = np.zeros((len(a), len(b)))
    for first in range(0, len(common), BLOCK_COLUMNS):
        matrices = []
        for side in places:
            matrix = np.zeros((len(side), BLOCK_COLUMNS), dtype=np.float32)
            for row, at in enumerate(side):
                matrix[row, at[slice(*np.searchsorted(at, [first, first + BLOCK_COLUMNS]))] - first] = 1
            matrices.append(matrix)
        out += matrices[0] @ matrices[1].T
    return out


def _block_links(percent: int) -> object:
    """Linked pairs between two blocks of sets, one for each pair of groups."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        sets = [[np.frombuffer(x, np.uint64) for x in t["items"].to_pylist()] for t in (left, right)]
        links = []
        if sets[0] and sets[1]:
            common = _overlaps(*sets)
            either = np.array([len(x) for x in sets[0]])[:, None] + np.array([len(x) for x in sets[1]]) - common
            parts = [t["part"].to_numpy() for t in (left, right)]
            x, y = np.nonzero((100 * common >= percent * either) & (parts[0][:, None] != parts[1]))
            first = np.unique(np.stack([parts[0][x], parts[1][y]]), axis=1, return_index=True)[1]
            links = [left["node"].to_numpy()[x[first]], right["node"].to_numpy()[y[first]]]
        return pa.table(links or [pa.array([], pa.int64())] * 2, names=["a", "b"])

    return compare


def _crowded_links(shared: DataFrame, groups: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between different groups in large buckets, found on full sets.

    Every set outside a bucket's main group is compared with the whole bucket.
    Both sides are cut into blocks of bounded size, and each pair of blocks is a
    group of its own, so that a bucket with very many sets is spread over many tasks.
    """
    members = shared.where(F.col("n") > SMALL_BUCKET).join(groups, "node", "left").select(
        "band", "node", "size", F.coalesce("component", "node").alias("part"))
    blocks = lambda sets, items: F.greatest(F.ceil(sets / BLOCK_SETS), F.ceil(items / BLOCK_ITEMS))
    mixed = (
        members.groupBy("band", "part").agg(F.count("*").alias("sets"), F.sum("size").alias("items")).groupBy("band")
        .agg(F.max(F.struct("sets", "items", "part")).alias("main"), F.sum("sets").alias("sets"), F.sum("items").alias("items"))
        .where("main.sets < sets")
        .select("band", F.col("main.part").alias("main"), blocks(F.col("sets"), F.col("items")).alias("all_blocks"),
                blocks(F.col("sets") - F.col("main.sets"), F.col("items") - F.col("main.items")).alias("other_blocks")))
    # One row per set with its buckets, at most one per band, so that its shingles are joined and stored once.
    crowded = materialize(
        members.join(mixed, "band").groupBy("node", "part")
        .agg(F.collect_list(F.struct("band", "main", "all_blocks", "other_blocks")).alias("buckets")))
    items = _texts_of(crowded.select("node"), sets, texts).select("node", _set_bytes(shingle)("_text").alias("items"))
    filled = materialize(crowded.join(items, "node")).select("node", "part", "items", F.inline("buckets"))
    own = lambda n: F.pmod(F.xxhash64("node"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    others = filled.where("part <> main").select("band", "node", "part", "items", own("other_blocks").alias("other"), each("all_blocks").alias("block"))
    everyone = filled.select("band", "node", "part", "items", each("other_blocks").alias("other"), own("all_blocks").alias("block"))
    key = ["band", "other", "block"]
    return others.groupBy(*key).cogroup(everyone.groupBy(*key)).applyInArrow(_block_links(percent), "a long, b long").distinct()


def group_near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    One row per input row: ``id_column``, ``_k1`` and ``_k2`` (see
    ``document_keys``), ``size`` of its shingle set, and ``label``, equal within
    a group. Documents with equal sets count as one until the end, however many
    there are. Null and empty texts have size 0 and a null label: they are
    linked with nothing. Other columns are not read.
    """
    texts = docs.select(*document_keys(id_column, text_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    sketches = materialize(
        docs.select(id_column, *document_keys(id_column, text_column), sketch_column(F.col(text_column), shingle).alias("s"))
        .select(id_column, "_k1", "_k2", "s.*"))
    sets = materialize(
        sketches.where("size > 0").groupBy("node")
        .agg(F.min(F.struct("_k1", "_k2", "size", "registers")).alias("one")).select("node", "one.*"))
    shared = materialize(_shared_buckets(sets))
    links = materialize(_confirmed(_likely(_first_pairs(shared), sets, percent), sets, texts, shingle, percent))
    groups = connected_components(links)
    unsettled = materialize(_unsettled(shared, groups))
    more = materialize(
        _confirmed(_likely(_led_pairs(unsettled), sets, percent), sets, texts, shingle, percent)
        .union(_small_bucket_links(unsettled, sets, texts, shingle, percent)))
    if not more.isEmpty():
        groups = connected_components(groups.union(more).toDF("a", "b"))
    rest = materialize(_crowded_links(shared, groups, sets, texts, shingle, percent))
    if not rest.isEmpty():
        groups = connected_components(groups.union(rest).toDF("a", "b"))
    return sketches.drop("registers").join(groups, "node", "left").select(
        id_column, "_k1", "_k2", "size", F.when(F.col("size") > 0, F.coalesce("component", "node")).alias("label"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    Of repeated rows one stays; documents without words all stay.
    """
    grouped = group_near_duplicates(docs, shingle, percent)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_k1", "_k2")
    winners = grouped.where("label IS NOT NULL").groupBy("label").agg(F.min(order).alias("first")).select("first._k1", "first._k2")
    keyed = docs.select(F.struct("*").alias("_row"), *document_keys("doc_id", "text"))
    wordless = lambda text: ~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    chosen = keyed.where(~wordless("_row.text")).join(winners, ["_k1", "_k2"]).dropDuplicates(["_k1", "_k2"])
    return chosen.select("_row.*").union(docs.where(wordless("text")))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over two-word shingles."""
    grouped = group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=2)
    first = grouped.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("first_id"))
    component = F.coalesce("first_id", "doc_id")
    return grouped.join(first, "label", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
