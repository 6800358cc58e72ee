"""Nearest vectors by inner product, found in a forest of hash prefixes.

In each tree a vector has a string of bits, one for each random plane it may
lie above.  Sorted by these strings, the vectors that share a prefix are
neighbours in the array, and a longer prefix means a smaller angle.  A query
descends to the longest prefix that it shares with others and ascends in all
trees together, one bit at a time, until enough vectors share its prefixes.

How many are enough is measured: a bounded sample of queries is compared with
every vector, and the smallest number that finds the wanted share of their
nearest vectors is used for all queries.  Where no prefix does, queries ascend
to the root and meet every vector.

The sorted arrays are not held in one place.  A directory counts the vectors
below each prefix of up to ``DEPTH`` bits, which is enough to choose the prefix
of each query; vectors and queries then meet by prefix, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.running_totals import uniform
from tickwright.llm.storage import stored
from tickwright.llm.vectors import is_finite, matrix_of

TREES = 8
DEPTH = 16
#: Queries that are compared with every vector to measure how far to ascend.
SAMPLE = 256
#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 50_000

_MET = "ask bigint, vec_id bigint, score double"


def inner(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of rows at the same place, summed from the first
    component on, so that equal vectors get equal scores."""
    total = np.zeros(len(left))
    for k in range(left.shape[1]):
        total += left[:, k] * right[:, k]
    return total


def best_pairs(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of the ``k`` nearest vectors of each query."""
    if not len(queries) or not len(vectors):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    rough = queries @ vectors.T
    if len(vectors) > k:
        # The products above are rounded in another order; leave room for that.
        room = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
        least = np.partition(rough, len(vectors) - k, axis=1)[:, len(vectors) - k] - room
        q, v = np.nonzero(rough >= least[:, None])
    else:
        q, v = (x.ravel() for x in np.indices(rough.shape))
    scores = inner(queries[q], vectors[v])
    order = np.lexsort((ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    first = np.searchsorted(q, np.arange(len(queries)))
    near = np.arange(len(q)) - first[q] < k
    return q[near], v[near], scores[near]


class Forest:
    """Hash strings, and how many vectors share each prefix."""

    def __init__(self, dims: int, longest: float, k: int, seed: int = 7):
        self.longest, self.k = longest, k
        self.planes = np.random.default_rng(seed).standard_normal((dims + 1, TREES * DEPTH))
        self.before = np.zeros((TREES, 2 ** DEPTH + 1), np.int64)
        self.enough = 1

    def strings(self, vectors: np.ndarray, asked: bool = False) -> np.ndarray:
        """Bit string of each vector in each tree.  One more component makes all
        vectors equally long, so that a larger inner product with a query means
        a smaller angle; queries have a 0 there."""
        rest = np.zeros(len(vectors)) if asked else np.sqrt(np.maximum(0, self.longest ** 2 - np.einsum("ij,ij->i", vectors, vectors)))
        above = np.column_stack([vectors, rest]) @ self.planes > 0
        return above.reshape(-1, TREES, DEPTH) @ (1 << np.arange(DEPTH - 1, -1, -1))

    def count(self, tree: np.ndarray | int, bits: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        """Vectors of a tree that share a prefix of so many bits."""
        return self.before[tree, (prefix + 1) << (DEPTH - bits)] - self.before[tree, prefix << (DEPTH - bits)]

    def shared(self, strings: np.ndarray) -> np.ndarray:
        """For each query and prefix length, the vectors found in all trees; 0
        where no tree alone holds ``k`` others."""
        bits = np.arange(DEPTH + 1)
        counts = np.stack([self.count(t, bits, strings[:, t, None] >> (DEPTH - bits)) for t in range(TREES)])
        return np.where(counts.max(axis=0) > self.k, counts.sum(axis=0), 0)

    def bits(self, strings: np.ndarray) -> np.ndarray:
        """Longest prefix at which each query finds enough vectors; 0 is the root."""
        reached = self.shared(strings) >= self.enough
        return np.where(reached.any(axis=1), DEPTH - reached[:, ::-1].argmax(axis=1), 0)

    def learn(self, strings: np.ndarray, shares: np.ndarray, recall: float) -> None:
        """Sets how many vectors are enough, from sampled queries and the share
        of their nearest vectors that lies below each prefix length."""
        found = np.unique(np.maximum(1, self.shared(strings)))
        low, high = 0, len(found)
        while low < high:
            middle = (low + high) // 2
            self.enough = found[middle]
            if shares[np.arange(len(strings)), self.bits(strings)].mean() >= recall:
                high = middle
            else:
                low = middle + 1
        self.enough = found[low] if low < len(found) else np.iinfo(np.int64).max


def _node(tree, bits, prefix):
    """One number for a prefix of a tree."""
    return (np.int64(tree) * (DEPTH + 1) + bits << 32) + prefix


def _with_strings(forest: Forest, dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = forest.strings(matrix_of(batch.column("embedding"), dims).astype(float))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.FixedSizeListArray.from_arrays(
                pa.array(strings.ravel(), pa.int32()), TREES).cast(pa.list_(pa.int32()))], ["vec_id", "embedding", "strings"])
    return run


def _compared(asks: np.ndarray, queries: np.ndarray, k: int):
    """The vectors of a task that are nearest to a few queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            q, v, scores = best_pairs(queries, matrix_of(batch.column("embedding"), queries.shape[1]).astype(float), ids, k)
            yield pa.RecordBatch.from_arrays([pa.array(asks[q], pa.int64()), pa.array(ids[v], pa.int64()), pa.array(scores),
                                              batch.column("strings").take(pa.array(v))], ["ask", "vec_id", "score", "strings"])
    return run


def _learned(forest: Forest, index: DataFrame, asked: DataFrame, dims: int, k: int, recall: float) -> None:
    """Measures on a sample of ``asked`` how many vectors a query has to meet."""
    share = 2 * SAMPLE / max(1, asked.count())
    sample = asked.where(uniform(F.col("ask")) < share).limit(SAMPLE).toArrow()
    if not len(sample):
        return
    asks, queries = sample["ask"].to_numpy(), matrix_of(sample["embedding"], dims).astype(float)
    nearest = (index.mapInArrow(_compared(asks, queries, k + 1), _MET + ", strings array<int>").where("ask <> vec_id")
               .withColumn("rank", F.expr("row_number() over (partition by ask order by score desc, vec_id)")).where(F.col("rank") <= k).toArrow())
    if not len(nearest):
        return
    order = np.argsort(asks)
    of = order[np.searchsorted(asks[order], nearest["ask"].to_numpy())]
    strings = forest.strings(queries, asked=True)
    differ = strings[of] ^ matrix_of(nearest["strings"], TREES)
    longest = (DEPTH - np.frexp(differ)[1]).max(axis=1)
    shares = np.ones((len(asks), DEPTH + 1))
    for query in np.unique(of):
        shares[query] = (longest[of == query, None] >= np.arange(DEPTH + 1)).mean(axis=0)
    forest.learn(strings, shares, recall)


def _sent_queries(forest: Forest, dims: int):
    """Each query once for each prefix that it looks below."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = forest.strings(matrix_of(batch.column("embedding"), dims).astype(float), asked=True)
            bits = forest.bits(strings)
            for tree in range(TREES):
                # All trees have the same root.
                rows = np.flatnonzero((bits > 0) | (tree == 0))
                prefix = strings[rows, tree] >> (DEPTH - bits[rows])
                some = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_node(tree, bits[rows], prefix)), pa.array(-(-forest.count(tree, bits[rows], prefix) // BLOCK_VECTORS)),
                     some.column("ask"), some.column("embedding")], ["node", "blocks", "ask", "embedding"])
    return run


def _sent_vectors(nodes: np.ndarray, blocks: np.ndarray, parts: np.ndarray, dims: int):
    """Each vector once for each prefix of its strings that queries look below,
    and once more for every further part of these queries."""
    levels = np.unique(nodes >> 32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings, ids = matrix_of(batch.column("strings"), TREES), batch.column("vec_id").to_numpy()
            for level in levels:
                tree, bits = divmod(int(level), DEPTH + 1)
                wanted = _node(tree, bits, strings[:, tree].astype(np.int64) >> (DEPTH - bits))
                at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                rows = np.flatnonzero(nodes[at] == wanted)
                at = at[rows]
                block = _spread(ids[rows]) % np.maximum(1, blocks[at])
                for part in range(parts[at].max() if len(at) else 0):
                    more = parts[at] > part
                    some = batch.take(pa.array(rows[more]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(wanted[rows[more]]), pa.array(block[more]), pa.array(np.full(more.sum(), part)),
                         some.column("vec_id"), some.column("embedding")], ["node", "block", "part", "vec_id", "embedding"])
    return run


def _spread(ids: np.ndarray) -> np.ndarray:
    """Evenly spread numbers from ids."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


def _met(k: int, dims: int):
    """Nearest vectors of a block for each query that looks into it."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        asks, ids = queries["ask"].to_numpy(), vectors["vec_id"].to_numpy()
        asked, known = matrix_of(queries["embedding"], dims).astype(float), matrix_of(vectors["embedding"], dims).astype(float)
        found = []
        for start in range(0, len(asks), 500):
            q, v, scores = best_pairs(asked[start:start + 500], known, ids, k)
            found.append((asks[start + q], ids[v], scores))
        ask, vec_id, score = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table({"ask": ask, "vec_id": vec_id, "score": score})
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, dims: int, k: int = 20, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id,
    embedding; other columns are ignored) with ``is_query``, the ``k`` other
    rows found with the largest inner product, nearest first, ties to the
    smaller vec_id.

    ``recall`` is the share of the truly nearest vectors to be found, as
    measured on a sample.  Scores are computed in double precision from the
    vectors themselves.  Vectors take no part if they are null or zero, do not
    have ``dims`` components, or have one that is null or not finite.  Equal
    vectors are each found; a query never finds itself.  With ``k`` or fewer
    others, all of them are returned.
    """
    spark, kind = vectors.sparkSession, vectors.schema["embedding"].dataType.simpleString()
    usable = vectors.where(is_finite("embedding", dims)).where(F.exists("embedding", lambda x: x != 0))
    # Of equal vectors no query can need more than the k + 1 smallest ids.
    index = usable.select("vec_id", "embedding").withColumn("copy", F.expr(
        "row_number() over (partition by embedding order by vec_id)")).where(F.col("copy") <= k + 1).drop("copy")
    longest = usable.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))).first()[0]
    forest = Forest(dims, np.sqrt(longest or 0.0), k)
    index = stored(index.mapInArrow(_with_strings(forest, dims), f"vec_id bigint, embedding {kind}, strings array<int>"), "hash-forest")
    counts = index.select(F.posexplode("strings")).groupBy("pos", "col").count().toArrow()
    forest.before[counts["pos"].to_numpy(), counts["col"].to_numpy() + 1] = counts["count"].to_numpy()
    forest.before = forest.before.cumsum(axis=1)

    queries = usable.where(is_query).select("vec_id", "embedding")
    asked = stored(queries.groupBy("embedding").agg(F.min("vec_id").alias("ask")), "queries")
    _learned(forest, index, asked, dims, k, recall)
    sent = stored(asked.mapInArrow(_sent_queries(forest, dims), f"node bigint, blocks bigint, ask bigint, embedding {kind}"), "sent-queries")
    nodes = sent.groupBy("node").agg(F.max("blocks").alias("blocks"), F.count("*").alias("n")).orderBy("node").toArrow()
    if not len(nodes):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    parts = -(-nodes["n"].to_numpy() // BLOCK_QUERIES)
    shares = spark.createDataFrame(pa.table({"node": nodes["node"], "parts": pa.array(parts)}))
    placed = sent.join(shares, "node").where("blocks > 0").select(
        "node", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), F.expr("pmod(xxhash64(ask), parts)").alias("part"), "ask", "embedding")
    moved = index.mapInArrow(_sent_vectors(nodes["node"].to_numpy(), nodes["blocks"].to_numpy(), parts, dims),
                             f"node bigint, block bigint, part bigint, vec_id bigint, embedding {kind}")
    key = ["node", "block", "part"]
    met = placed.groupBy(*key).cogroup(moved.groupBy(*key)).applyInArrow(_met(k + 1, dims), _MET)
    found = met.groupBy("ask").agg(F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k + 1).alias("found"))
    return (queries.join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "ask").join(found, "ask")
            .select("query_id", F.posexplode(F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.far")).alias("score")))
