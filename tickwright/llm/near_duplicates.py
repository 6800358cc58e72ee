"""Near-duplicate documents by SetSketch registers.

Each text becomes its set of five-word shingles.  A SetSketch keeps, for every
register, an exponentially spaced and truncated minimum over the set; registers
of two sets are equal with a probability that rises with their similarity.

1. Equal word sequences collapse to one representative.
2. Bands of registers put representatives into buckets; within a bucket each
   is tied to the smallest one, so a bucket of any size gives no more ties than
   members.  The sketches of each tie are compared by joint maximum likelihood;
   ties clearly below the wanted similarity are dropped, the rest gather
   representatives into families.
3. The smallest one of a bucket may be only loosely like two others that are
   near copies of each other.  So where a bucket holds several families, all of
   its members from different families are compared inside tasks, in blocks of
   bounded size; only ties that join two families leave a task.
4. Within a family every pair is compared on the full shingle sets, by blocked
   matrix products.  Only a spanning set of the links leaves the task.

Buckets are dealt out by ranges of their sorted rows, so one that holds a large
part of all documents spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.components import connected_components
from tickwright.llm.storage import stored
from tickwright.llm.words import shingle_set

REGISTERS = 256
BASE, RATE, TOP = 1.001, 20.0, 2 ** 16 - 1
BANDS, BAND_WIDTH = 64, 8
#: Ties estimated this far below the wanted similarity are dropped; it is five
#: standard deviations of the estimate.
TIE_MARGIN = 0.12
#: Sketches of a part of a large bucket, and pairs of them compared at once.
BLOCK_SKETCHES, PAIRS = 8192, 1 << 15
#: Documents and shingles that one comparison task holds of a large family.
BLOCK_DOCS, BLOCK_SHINGLES = 768, 1_500_000

_RNG = np.random.default_rng(20240517)
_FACTORS = _RNG.integers(0, 2 ** 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RNG.integers(0, 2 ** 32, REGISTERS, dtype=np.uint32)
_BAND_REGISTERS = np.stack([_RNG.choice(REGISTERS, BAND_WIDTH, replace=False) for _ in range(BANDS)])
_BAND_FACTORS = _RNG.integers(0, 2 ** 63, BAND_WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes."""
    keys = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    low = np.full(REGISTERS, 2 ** 32 - 1, np.uint32)
    for i in range(0, len(keys), 512):
        np.minimum(low, (keys[i:i + 512, None] * _FACTORS + _OFFSETS).min(axis=0), out=low)
    # The smallest of n uniform values gives the smallest of n exponential ones.
    smallest = -np.log1p(-(low + 0.5) / 2 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.uint16)


def _spacing(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)


def _likelihood(one: np.ndarray, two: np.ndarray, n_one: np.ndarray,
                n_two: np.ndarray) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
    """Log-likelihood of a Jaccard similarity for each pair of sketches (rows) of
    sets of known sizes, from how many registers are larger, smaller and equal;
    and the greatest similarity that the sizes allow."""
    above, below = (one > two).sum(axis=1), (one < two).sum(axis=1)
    equal = one.shape[1] - above - below
    share = n_one / (n_one + n_two)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more = _spacing(np.maximum(share - (1 - share) * j, 0))
        less = _spacing(np.maximum(1 - share - share * j, 0))
        logs = [np.log(np.maximum(p, 1e-12)) for p in (more, less, 1 - more - less)]
        return above * logs[0] + below * logs[1] + equal * logs[2]

    return likelihood, np.minimum(share / (1 - share), (1 - share) / share)


def estimate_similarity(one: np.ndarray, two: np.ndarray, n_one: np.ndarray, n_two: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sketches of sets of known sizes."""
    likelihood, high = _likelihood(one, two, n_one, n_two)
    low = np.zeros(len(high))
    for _ in range(28):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        up = likelihood(a) < likelihood(b)
        low, high = np.where(up, a, low), np.where(up, high, b)
    return (low + high) / 2


def alike(one: np.ndarray, two: np.ndarray, n_one: np.ndarray, n_two: np.ndarray, least: float) -> np.ndarray:
    """Whether the estimate of each pair is at least ``least``: the likelihood has
    one peak, which lies further up where it still rises."""
    likelihood, high = _likelihood(one, two, n_one, n_two)
    return (high >= least) & (likelihood(least) >= likelihood(least - 1e-5))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            words = b" ".join(text.encode("utf-8", "replace").lower().split())
            digests.append(hashlib.blake2b(words, digest_size=16).digest())
            sketches.append(set_sketch(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "digest", "sketch"])


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        registers = _registers(batch.column("sketch"))
        for band, chosen in enumerate(_BAND_REGISTERS):
            key = np.full(len(registers), band + 1, np.uint64)
            for factor, register in zip(_BAND_FACTORS, chosen):
                key = (key + registers[:, register]) * factor
                key ^= key >> np.uint64(29)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column("doc_id"), batch.column("family")], ["key", "doc_id", "family"])


def _ties(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])


def _ties_to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties of each row to the first one of its bucket, in rows sorted by bucket."""
    last_key = last_first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = (batch.column(c).to_numpy() for c in ("key", "doc_id"))
        starts = np.r_[keys[0] != last_key, keys[1:] != keys[:-1]]
        place = np.maximum.accumulate(np.where(starts, np.arange(len(keys)), -1))
        first = np.where(place < 0, ids[0] if last_first is None else last_first, ids[place])
        last_key, last_first = keys[-1], first[-1]
        yield _ties(ids[first != ids], first[first != ids])


def _joining_ties(ids: np.ndarray, families: np.ndarray, sizes: np.ndarray, registers: np.ndarray,
                  least: float) -> list[tuple[int, int]]:
    """Ties between alike rows of a bucket that join its families; rows whose
    families a tie has joined are not compared again."""
    families, ties = families.copy(), []
    names, counts = np.unique(families, return_counts=True)
    # One of two rows is always outside the most common family.
    outside = np.flatnonzero(families != names[counts.argmax()])
    step = max(1, PAIRS // len(ids))
    for start in range(0, len(outside), step):
        rows = outside[start:start + step]
        one, two = np.nonzero(families[rows, None] != families)
        one = rows[one]
        found = alike(registers[one], registers[two], sizes[one], sizes[two], least)
        for i, j in zip(one[found], two[found]):
            if families[i] != families[j]:
                ties.append((ids[i], ids[j]))
                families[families == families[i]] = families[j]
    return ties


def _ties_in_buckets(least: float):
    """Joining ties of each bucket, in rows sorted by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                new = [*(batch.column(c).to_numpy() for c in ("key", "part", "doc_id", "family", "n_shingles")),
                       _registers(batch.column("sketch"))]
                held = new if held is None else [np.concatenate(both) for both in zip(held, new)]
            if held is None:
                continue
            keys, parts, *rows = held
            ends = np.flatnonzero((keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])) + 1
            # The last bucket may go on in the next batch.
            bounds = np.r_[0, ends, [len(keys)] if batch is None else []].astype(int)
            ties = [t for a, b in zip(bounds, bounds[1:]) for t in _joining_ties(*(r[a:b] for r in rows), least)]
            held = [column[bounds[-1]:] for column in held]
            if ties:
                yield _ties(*np.array(ties, np.int64).T)
    return run


def _in_parts(rows: DataFrame, node: str) -> DataFrame:
    """``rows`` of groups that are cut into ``parts`` by a hash of ``node``, once
    for each pair of parts (column ``part``), so that all rows of a group meet."""
    return rows.withColumn("own", F.expr(f"cast(pmod(xxhash64({node}), parts) as int)")).withColumn("part", F.expr(
        "explode(case when parts = 1 then array(0) else transform(filter(sequence(0, parts - 1), x -> x <> own),"
        " x -> least(x, own) * parts + greatest(x, own)) end)"))


def _ties_across_families(rows: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Ties of alike rows of a bucket that belong to different families, as many
    as it takes to join these families."""
    mixed = stored(rows.groupBy("key").agg(F.min("family").alias("low"), F.max("family").alias("high"),
                                           F.ceil(F.count("*") / F.lit(BLOCK_SKETCHES)).cast("int").alias("parts"))
                   .where("low <> high").select("key", "parts"), "mixed-buckets")
    members = stored(_in_parts(rows.join(mixed, "key"), "doc_id").select("key", "part", "doc_id", "family"), "mixed-members")
    return (members.join(sketches.select("doc_id", "n_shingles", "sketch"), "doc_id")
            .repartition("key", "part").sortWithinPartitions("key", "part")
            .mapInArrow(_ties_in_buckets(least), "a bigint, b bigint"))


def _similar_ties(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = alike(_registers(batch.column("sketch_a")), _registers(batch.column("sketch_b")),
                          batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), least)
            yield batch.select(["a", "b"]).filter(pa.array(found))
    return run


def _families(sketches: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the representatives that may be linked to others."""
    def side(x: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))

    def banded(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", "sketch", "family").mapInArrow(_band_rows, "key bigint, doc_id bigint, family bigint")

    least = percent / 100 - TIE_MARGIN
    ties = (banded(sketches.withColumn("family", F.col("doc_id"))).select("key", "doc_id")
            .repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
            .mapInArrow(_ties_to_first, "a bigint, b bigint").distinct())
    first = connected_components(ties.join(side("a"), "a").join(side("b"), "b").mapInArrow(
        _similar_ties(least), "a bigint, b bigint"))
    with_family = sketches.join(first.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "family", F.coalesce("component", "doc_id"))
    rest = stored(_ties_across_families(banded(with_family), sketches, least), "ties")
    if rest.isEmpty():
        return first
    return connected_components(rest.unionByName(first.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first one it is linked to directly or
    through others; a link holds when 100 * intersection >= percent * union."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owners = np.repeat(np.arange(n), sizes)
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    order = np.argsort(inverse, kind="stable")
    order = order[shared[inverse[order]]]
    owners, columns = owners[order], (np.cumsum(shared) - 1)[inverse[order]]
    common = np.zeros((n, n), np.float32)
    width = 4096
    total = int(shared.sum())
    for start, low, high in zip(range(0, total, width), np.searchsorted(columns, range(0, total, width)),
                                np.searchsorted(columns, [min(x + width, total) for x in range(0, total, width)])):
        block = np.zeros((n, min(width, total - start)), np.float32)
        block[owners[low:high], columns[low:high] - start] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    first = np.full(n, -1)
    for i in range(n):
        if first[i] < 0:
            first[i], frontier = i, np.array([i])
            while len(frontier):
                frontier = np.flatnonzero(linked[frontier].any(axis=0) & (first < 0))
                first[frontier] = i
    return first


def _verified_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            first = linked_sets(sets, percent)
            pairs = [(ids[i], ids[j]) for i, j in enumerate(first) if i != j]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        group, ids, sets = None, [], []
        for batch in batches:
            for family, part, doc_id, text in zip(*(batch.column(c) for c in ("family", "part", "doc_id", "text"))):
                key = (family.as_py(), part.as_py())
                if key != group:
                    if len(ids) > 1:
                        yield links()
                    group, ids, sets = key, [], []
                ids.append(doc_id.as_py())
                sets.append(shingle_set(text.as_py()))
        if len(ids) > 1:
            yield links()
    return run


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``
    (doc_id, text; other columns are ignored).

    Texts are linked when the intersection of their shingle sets is at least
    ``percent`` hundredths of the union; ``component_id`` is the smallest
    doc_id reachable over links and ``kept`` marks that document.  Texts
    without words (null, empty, blank) have no shingles and link with nothing.
    Rows with the same doc_id count as one document; rows without a doc_id
    link with nothing and are kept, with a null component.
    """
    sketched = stored(docs.select("doc_id", "text").mapInArrow(
        _sketched, "doc_id bigint, n_shingles bigint, digest binary, sketch binary"), "sketches")
    usable = sketched.where("doc_id is not null and n_shingles > 0")
    firsts = usable.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    sketches = stored(usable.join(firsts.withColumnRenamed("first_id", "doc_id"), ["digest", "doc_id"])
                      .select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id", "n_shingles"]), "representatives")

    families = _families(sketches, percent)
    sized = families.join(sketches.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / F.lit(BLOCK_DOCS), F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))).cast("int").alias("parts"))
    # A family too large for one task is cut into parts; each pair of parts meets in a task.
    members = (_in_parts(families.join(parts, "component"), "node")
               .select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "part"))
    texts = docs.select("doc_id", "text").join(members, "doc_id")
    links = (texts.repartition("family", "part").sortWithinPartitions("family", "part", "doc_id")
             .mapInArrow(_verified_links(percent), "a bigint, b bigint"))
    # Copies join the component of their representative, and rows that share a doc_id tie their texts.
    copies = usable.join(firsts, "digest").where("doc_id <> first_id").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b")).distinct()
    components = connected_components(links.unionByName(copies)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles").join(components, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))
