"""Merkle manifests against a tree built in plain Python over made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tickwright.llm import manifests

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, digest string, tree int"


def _h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def _root(nodes, slot):
    """Root over ``nodes`` and the siblings of the node at ``slot``."""
    siblings = []
    while len(nodes) > 1:
        start = slot - slot % 8
        siblings += [x for k, x in enumerate(nodes[start:start + 8], start) if k != slot]
        nodes, slot = [_h(nodes[k:k + 8]) for k in range(0, len(nodes), 8)], slot // 8
    return nodes[0], siblings


def _rows(counts, seed=1):
    """Invented rows for each language; the last columns clash with names used inside."""
    rng = random.Random(seed)
    rows = [(i * 7 + len(lang or ""), rng.choice(["s", None, ""]), lang, rng.choice([None, 3]),
             rng.choice([None, "", "ÄB", "No Change?", "lower"]), "x", 1)
            for lang, n in counts.items() for i in range(n)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("counts", [{}, {"de": 1}, {None: 9}, {None: 3, "": 64, "de": 65, "é": 700, "z": 1}, {k: 2 for k in "abcdefghijk"}],
                         ids=["empty", "one row", "one tree", "several trees", "many trees"])
@pytest.mark.parametrize("block_levels", [1, 4])
def test_manifest_equals_a_plain_tree(spark, counts, block_levels):
    rows = _rows(counts)
    got = {(r.doc_id, r.leaf): r for r in manifests.dataset_manifest(
        spark.createDataFrame(rows, SCHEMA), F.when(F.col("doc_id") % 3 == 0, F.translate("text", "ABNC", "abnc")).otherwise(F.col("text")),
        block_levels).collect()}
    assert len(got) == len(rows)
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
             for lang in sorted(counts, key=lambda x: (x is not None, (x or "").encode()))}
    subroots = [_root([_leaf(r) for r in own], 0)[0] for own in trees.values()]
    for place, (lang, own) in enumerate(trees.items()):
        leaves = [_leaf(r) for r in own]
        root, above = _root(subroots, place)
        for k, row in enumerate(own):
            found = got[row[0], leaves[k]]
            assert (found.subroot, found.root) == (subroots[place], root)
            assert found.proof_sha256 == _h(_root(leaves, k)[1] + above)
            changed = row[:4] + (row[4].translate(str.maketrans("ABNC", "abnc")),) if row[4] and row[0] % 3 == 0 else row
            again = [*leaves[:k], _leaf(changed), *leaves[k + 1:]]
            again = _root([*subroots[:place], _root(again, 0)[0], *subroots[place + 1:]], 0)[0]
            assert (found.folded_root, found.verified) == (again, again == root)
    assert not rows or {r.verified for r in got.values()} >= {True}


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(None, "s", "de", 1, "A", None, None)] * 3 + [(5, "s", "de", 1, "a" * 100_000, None, None), (5, "s", "de", 1, "b", None, None)]
    got = manifests.dataset_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    leaves = [_leaf(rows[0])] * 3 + sorted(map(_leaf, rows[3:]))
    assert sorted(r.leaf for r in got) == sorted(leaves) and {r.root for r in got} == {_h(leaves)} and all(r.verified for r in got)
