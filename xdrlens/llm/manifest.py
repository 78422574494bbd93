"""A Merkle manifest of a table of documents: one root for all, one proof for each.

Every source is a tree over its documents, and the roots of the sources are
the leaves of a last tree. Whoever holds the root can check a single document
against it with the document's proof.

Trees are cut into aligned blocks of ``FANOUT ** BLOCK_LEVELS`` leaves. A task
hashes a block's own levels. Above them blocks exchange their roots in a
butterfly: in round r, the blocks whose numbers differ in digit r alone meet,
and each learns the roots beside its own and hashes the common parent itself.
So after the last round every block holds the root and its upper proof, and
nothing is sent down again. A round moves one row for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from xdrlens.operators.positions import with_position
from xdrlens.runtime import broadcast_if_small, materialize

FANOUT = 3
BLOCK_LEVELS = 6

_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as ``length:value`` in UTF-8, null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _powers() -> Column:
    return F.array(*[F.lit(FANOUT ** i) for i in range(39)])


def _levels(leaves: Column) -> Column:
    """Levels above this many leaves."""
    return F.size(F.filter(_powers(), lambda p: p < leaves))


def _subtree(leaves: list[str], levels: int) -> list[list[str]]:
    tree = [leaves]
    for _ in range(levels):
        nodes = tree[-1]
        tree.append([hashlib.sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)])
    return tree


def _block_root(leaves: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("index")
    top = _subtree(leaves["leaf"].to_pylist(), leaves["levels"][0].as_py())[-1]
    return leaves.slice(0, 1).select(["tree", "block", "blocks"]).append_column("node", pa.array(top))


def _block_proofs(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    """The proofs of a block's leaves: siblings within the block, then the block's upper proof."""
    leaves = leaves.sort_by("index")
    tree = _subtree(leaves["leaf"].to_pylist(), leaves["levels"][0].as_py())
    before, after, steps = [], [], []
    for level, nodes in enumerate(tree[:-1]):
        steps.append(len(before) + np.arange(len(leaves)) // FANOUT ** level)
        for i in range(len(nodes)):
            run = i - i % FANOUT
            before.append("".join(nodes[run:i]))
            after.append("".join(nodes[i + 1:run + FANOUT]))
    for step in blocks["proof"][0].as_py():
        steps.append(np.full(len(leaves), len(before)))
        before.append(step["before"])
        after.append(step["after"])
    places = np.stack(steps, axis=1).ravel() if steps else np.zeros(0, dtype=np.int64)
    items = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"]).take(pa.array(places))
    proof = pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1, dtype=np.int32) * len(steps)), items)
    roots = [pa.array([blocks[c][0].as_py()] * len(leaves), pa.string()) for c in ("subroot", "root")]
    return pa.Table.from_arrays(
        [leaves["id"], leaves["own"], leaves["leaf"], *roots, proof], names=["id", "own", "leaf", "subroot", "root", "proof"])


def exchange_roots(nodes: DataFrame) -> DataFrame:
    """The root of every tree and the proof of each of its nodes, by butterfly exchange.

    ``nodes`` holds ``tree``, ``block`` (0-based number within the tree),
    ``blocks`` (their count) and ``node``, a digest. Numbers up to the next
    power of the fanout are filled with empty places, so that all partners exist.
    """
    sized = nodes.withColumn("rounds", _levels(F.col("blocks")))
    rounds = sized.agg(F.max("rounds")).first()[0] or 0
    numbers = F.expr(f"sequence(block, block + {FANOUT - 1} * blocks, blocks)")
    places = F.filter(numbers, lambda b: b < F.element_at(_powers(), F.col("rounds") + 1))
    state = sized.withColumn("place", F.explode(places)).select(
        "tree", "blocks", "rounds", F.col("place").alias("block"), F.when(F.col("place") == F.col("block"), F.col("node")).alias("node"),
        F.array().cast(_PROOF).alias("proof"))
    for r in range(rounds):
        low, high = FANOUT ** r, FANOUT ** (r + 1)
        # Trees that are complete already stay as they are, each node by itself.
        going = F.col("rounds") > r
        digit = F.expr(f"block div {low} % {FANOUT}")
        partners = Window.partitionBy("tree", F.when(going, F.expr(f"block div {high}")).otherwise(F.col("block")), F.expr(f"block % {low}"))
        met = state.withColumn("digit", digit).withColumn("met", F.collect_list(F.struct("digit", "node")).over(partners))
        joined = lambda side: F.array_join(F.transform(F.array_sort(F.filter("met", side)), lambda m: m["node"]), "")
        whole = joined(lambda m: m["node"].isNotNull())
        step = F.struct(joined(lambda m: m["digit"] < F.col("digit")).alias("before"), joined(lambda m: m["digit"] > F.col("digit")).alias("after"))
        state = met.select(
            "tree", "blocks", "rounds", "block",
            F.when(~going, F.col("node")).when(whole != "", F.sha2(whole, 256)).alias("node"),
            F.when(going, F.array_append("proof", step)).otherwise(F.col("proof")).alias("proof"))
    return state.where("block < blocks").select("tree", "block", "node", "proof")


def merkle_manifest(
    docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_column: str = "doc_id",
    source_column: str = "source", own: Sequence[str] = (),
) -> DataFrame:
    """``id_column``, the columns named by ``own``, and ``_merkle`` (leaf, subroot, root, proof) for every row.

    The leaf is the digest of ``columns``. Within a source leaves are ordered
    by id (null first), then by digest, so repeated rows and repeated ids
    have a fixed place as well. Sources are ordered by name; a null source is
    the first. An empty table has no root and gives no rows.
    """
    leaves = materialize(docs.select(
        F.col(id_column).alias("id"), F.struct(F.lit(0).alias("_"), *own).alias("own"), F.col(source_column).alias("source"),
        row_digest(*[F.col(c) for c in columns]).alias("leaf")))
    placed = with_position(leaves, ["source", "id", "leaf"])
    # A tree is named by the position of its first leaf, which also orders the trees.
    trees = placed.groupBy(F.col("source").alias("_source")).agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    size = FANOUT ** BLOCK_LEVELS
    dealt = placed.join(broadcast_if_small(trees), F.col("source").eqNullSafe(F.col("_source"))).select(
        "id", "own", "leaf", "tree", (F.col("position") - F.col("tree")).alias("index"),
        F.least(_levels(F.col("size")), F.lit(BLOCK_LEVELS)).alias("levels"), F.expr(f"(position - tree) div {size}").alias("block"),
        F.expr(f"(size + {size - 1}) div {size}").alias("blocks"))
    roots = materialize(
        dealt.select("tree", "block", "blocks", "index", "levels", "leaf").groupBy("tree", "block")
        .applyInArrow(_block_root, "tree long, block long, blocks long, node string"))
    blocks = materialize(exchange_roots(roots))
    sources = with_position(blocks.where("block = 0").select(F.col("tree").alias("source_tree"), "node"), ["source_tree"], "block")
    last = materialize(sources.select("source_tree", F.lit(0).alias("tree"), "block", F.lit(trees.count()).alias("blocks"), "node"))
    top = exchange_roots(last).select("block", F.col("node").alias("root"), F.col("proof").alias("last")).join(
        last.select("block", F.col("source_tree").alias("tree")), "block").drop("block")
    upper = blocks.join(broadcast_if_small(materialize(top)), "tree").select(
        "tree", "block", F.col("node").alias("subroot"), "root", F.concat("proof", "last").alias("proof"))
    proven = StructType([leaves.schema["id"], leaves.schema["own"]]).add("leaf", "string").add("subroot", "string").add("root", "string").add(
        "proof", StructType.fromDDL(f"proof {_PROOF}")["proof"].dataType)
    found = dealt.select("id", "own", "leaf", "tree", "block", "index", "levels").groupBy("tree", "block").cogroup(
        upper.groupBy("tree", "block")).applyInArrow(_block_proofs, proven)
    return found.select(
        F.col("id").alias(id_column), *[F.col("own")[c].alias(c) for c in own],
        F.struct("leaf", "subroot", "root", "proof").alias("_merkle"))


def verified_rows(docs: DataFrame, received: str) -> DataFrame:
    """Each document's place in the manifest, and whether the row received for it still leads to the root.

    ``received`` names the column with the digest (``row_digest``) of the received row.
    """
    m, digest = F.col("_merkle"), F.col(received)
    return merkle_manifest(docs, own=[received]).withColumn("_folded", fold_proof(digest, m["proof"])).select(
        "doc_id", m["leaf"].alias("leaf"), m["subroot"].alias("subroot"), m["root"].alias("root"),
        proof_digest(m["proof"]).alias("proof_sha256"), F.col("_folded").alias("folded_root"), (F.col("_folded") == m["root"]).alias("verified"))
