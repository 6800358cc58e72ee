"""Merkle manifest of a table, with hash states kept in front of every child.

Each row is a leaf.  Per tree, every eight consecutive nodes become the SHA-256
of their digests until one is left, and the trees' roots are joined the same
way.  A parent keeps a copy of its hash state before each child slot, so a
changed row is folded up to the root by resuming that state with the new digest
and the siblings to its right; nothing to its left is hashed again.

Leaves are cut into blocks that one task can hold.  A block gives one digest to
the tree above it and gets back the states and siblings on its way to the root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.storage import stored

FANOUT = 8
_STEPS = "array<struct<left:string,right:string>>"


def field_text(value: Column) -> Column:
    """A value as its UTF-8 length, a colon and the value; ``-`` for null."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the values of a row."""
    return F.sha2(F.concat(*map(field_text, values)), 256)


def _height(nodes: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // FANOUT), height + 1
    return height


class Parent:
    """A parent of up to eight digests that keeps its hash state before each."""

    def __init__(self, children: list[bytes]):
        self.children = children
        self.states = []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self.right = [b"".join(children[k + 1:]) for k in range(len(children))]

    def folded(self, slot: int, digest: bytes) -> bytes:
        """The parent's digest with another child in ``slot``."""
        return _resumed(self.states[slot], digest, self.right[slot])


def _resumed(state, digest: bytes, right: bytes) -> bytes:
    state = state.copy()
    state.update(digest + right)
    return state.hexdigest().encode()


def _levels(digests: list[bytes], height: int) -> list[list[Parent]]:
    """Parents of each level above ``digests``, the lowest first."""
    levels = []
    for _ in range(height):
        levels.append([Parent(digests[k:k + FANOUT]) for k in range(0, len(digests), FANOUT)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def _tree_of(table: pa.Table, block_levels: int) -> tuple[pa.Table, list[bytes], list[list[Parent]]]:
    """Rows of a block by place, their digests, and the parents above them."""
    table = table.sort_by("place")
    digests = [x.encode() for x in table["digest"].to_pylist()]
    return table, digests, _levels(digests, min(block_levels, _height(table["nodes"][0].as_py())))


def _block_top(block_levels: int):
    def run(table: pa.Table) -> pa.Table:
        _, digests, levels = _tree_of(table, block_levels)
        nodes = -(-table["nodes"][0].as_py() // FANOUT ** block_levels)
        return pa.table({"tree": table["tree"][:1], "place": table["block"][:1], "nodes": pa.array([nodes], pa.int64()),
                         "digest": [(levels[-1][0].digest if levels else digests[0]).decode()]})
    return run


def _block_steps(block_levels: int):
    """For each node of a block its way to the top of the block."""
    def run(table: pa.Table) -> pa.Table:
        table, digests, levels = _tree_of(table, block_levels)
        steps = []
        for k in range(len(digests)):
            steps.append([])
            for level in levels:
                slot, k = k % FANOUT, k // FANOUT
                steps[-1].append({"left": b"".join(level[k].children[:slot]).decode(), "right": level[k].right[slot].decode()})
        top = (levels[-1][0].digest if levels else digests[0]).decode()
        return pa.table({"tree": table["tree"], "place": table["place"], "block": table["block"], "root": [top] * len(digests),
                         "steps": pa.array(steps, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))})
    return run


def _blocks(nodes: DataFrame, block_levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {FANOUT ** block_levels}"))


def tops(nodes: DataFrame, block_levels: int) -> DataFrame:
    """(tree, place, nodes, digest) of the blocks of ``nodes`` (same columns;
    ``nodes`` is the number of nodes of the tree)."""
    return _blocks(nodes.select("tree", "place", "nodes", "digest"), block_levels).groupBy("tree", "block").applyInArrow(
        _block_top(block_levels), "tree int, place bigint, nodes bigint, digest string")


def ways_up(nodes: DataFrame, block_levels: int) -> DataFrame:
    """(tree, place, root, steps): each node's way to the root of its tree, as
    the digests to its left and right on every level."""
    found = _blocks(nodes, block_levels).groupBy("tree", "block").applyInArrow(
        _block_steps(block_levels), f"tree int, place bigint, block bigint, root string, steps {_STEPS}")
    if not nodes.where(F.col("nodes") > FANOUT ** block_levels).limit(1).count():
        return found.drop("block")
    above = ways_up(stored(tops(nodes, block_levels), "manifest-tops"), block_levels).select(
        "tree", F.col("place").alias("block"), F.col("root").alias("top"), F.col("steps").alias("more"))
    return found.join(above, ["tree", "block"]).select(
        "tree", "place", F.col("top").alias("root"), F.concat("steps", "more").alias("steps"))


def _proofs(block_levels: int):
    """Proof and folded root of each leaf of a block."""
    def run(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves, digests, levels = _tree_of(leaves, block_levels)
        way = above.to_pylist()[0]
        upper = [(hashlib.sha256(step["left"].encode()), step["right"].encode()) for step in way["steps"]]
        siblings = "".join(step["left"] + step["right"] for step in way["steps"]).encode()
        proofs, folded = [], []
        for k, (digest, changed) in enumerate(zip(digests, leaves["changed"].to_pylist())):
            proof, digest = hashlib.sha256(), changed.encode() if changed else digest
            for level in levels:
                slot, k = k % FANOUT, k // FANOUT
                parent = level[k]
                proof.update(b"".join(parent.children[:slot]) + parent.right[slot])
                digest = parent.folded(slot, digest)
            proof.update(siblings)
            for state, right in upper:
                digest = _resumed(state, digest, right)
            proofs.append(proof.hexdigest())
            folded.append(digest.decode())
        n = len(digests)
        return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": [way["subroot"]] * n, "root": [way["root"]] * n,
                         "proof_sha256": proofs, "folded_root": folded})
    return run


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (lang, doc_id, digest, ...) with ``tree``, the rank of the
    language, ``place`` in it by doc_id, and the tree's number of ``nodes``.

    Rows are sorted across tasks; only the number of rows that each task holds
    of each language is summed up in order.
    """
    ordered = stored(leaves.repartitionByRange("lang", "doc_id", "digest").sortWithinPartitions("lang", "doc_id", "digest")
                     .withColumn("row", F.monotonically_increasing_id()), "manifest-leaves").withColumn("part", F.shiftright("row", 33))
    held = ordered.groupBy("lang", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    totals = held.groupBy("lang").agg(F.sum("n").alias("nodes")).selectExpr(
        "lang as name", "nodes", "cast(row_number() over (order by lang nulls first) - 1 as int) as tree")
    starts = held.selectExpr("lang as name", "part", "first", "sum(n) over (partition by lang order by part) - n as before").join(
        totals.withColumnRenamed("name", "known"), F.expr("name <=> known")).drop("known").withColumnRenamed("part", "of_part")
    return ordered.join(starts, F.expr("lang <=> name and part = of_part")).withColumn(
        "place", F.expr("before + row - first")).drop("name", "of_part", "first", "before", "row", "part")


def dataset_manifest(docs: DataFrame, changed_text: Column | None = None, block_levels: int = 4) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for
    each row of ``docs`` (doc_id, source, lang, n_chars, text; other columns
    are ignored).

    There is one tree for each language, null first.  ``proof_sha256`` is the
    digest of all siblings on the way from the leaf to the root.
    ``folded_root`` is the root that the row gives with ``changed_text`` in
    place of its text, and ``verified`` whether that is still the root; without
    ``changed_text`` it always is.  Nulls differ from empty values; repeated
    rows are leaves of their own, ordered by digest; an empty table gives no
    rows.  One task holds up to 8 to the power of ``block_levels`` leaves.
    """
    text = F.col("text")
    known = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.lit(None).cast("string") if changed_text is None else F.when(
        ~changed_text.eqNullSafe(text), row_digest(*known, changed_text))
    leaves = placed(stored(docs.select("lang", "doc_id", row_digest(*known, text).alias("digest"), changed.alias("changed")),
                           "manifest-digests"))
    tree_tops = stored(tops(leaves, block_levels), "manifest-tops")
    in_tree = stored(ways_up(tree_tops, block_levels), "manifest-ways")
    roots = in_tree.where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"), F.col("root").alias("digest"))
    # One row for each language.
    over_trees = ways_up(stored(roots.withColumn("nodes", F.expr("count(*) over (partition by tree)")), "manifest-roots"), block_levels).select(
        F.col("place").cast("int").alias("tree"), F.col("root").alias("all"), F.col("steps").alias("more"))
    above = in_tree.join(over_trees, "tree").select(
        "tree", F.col("place").alias("block"), F.col("root").alias("subroot"), F.col("all").alias("root"), F.concat("steps", "more").alias("steps"))
    return (_blocks(leaves, block_levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        _proofs(block_levels), "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
        .withColumn("verified", F.col("folded_root") == F.col("root")))
