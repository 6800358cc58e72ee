"""Best-fit packing of documents into sequences of fixed length.

Documents are cut into pieces no longer than a sequence and dealt at random to
cells of equal size, each of which a task packs on its own; what cells lose at
their ends is a sequence or so each.  Within a cell, a linear grouping scheme:

1. large pieces are sorted and put into groups of equal count, and every length
   in a group is rounded up to its largest;
2. for the few rounded lengths, the combination that fills a sequence best is
   found by dynamic programming and used as often as the groups allow;
3. actual pieces take the places of the rounded ones;
4. small pieces go, longest first, where they leave the least room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.storage import stored
from tickwright.llm.token_ids import token_ids

CELL_PIECES = 16_000


def _pieces(tokenizer: str, end: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tail = token_ids(tokenizer), np.array([end], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids += tail
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_combination(sizes: list[int], counts: list[int], room: int) -> tuple[list[int], int]:
    """How many of each size fill ``room`` best, within ``counts``, and their sum."""
    # reached[i] has bit s set if the first i sizes can sum to s.
    reached, all_sums = [1], (1 << (room + 1)) - 1
    for size, count in zip(sizes, counts):
        sums = reached[-1]
        for _ in range(min(count, room // size)):
            more = (sums | sums << size) & all_sums
            if more == sums:
                break
            sums = more
        reached.append(sums)
    total = left = reached[-1].bit_length() - 1
    chosen = [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        while not reached[i] >> left & 1:
            chosen[i] += 1
            left -= sizes[i]
    return chosen, total


def pack(lengths: np.ndarray, room: int, groups: int = 256, small: float = 1 / 3) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, at most ``room`` each."""
    order = np.argsort(-lengths, kind="stable")
    large = order[lengths[order] > room * small]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left: list[int] = []

    def place(item: int, target: int) -> None:
        sequence[item], offset[item] = target, room - left[target]
        left[target] -= int(lengths[item])

    # Pieces of equal rounded length share a supply; full-length pieces fill a sequence alone.
    supplies: dict[int, list[int]] = {}
    for members in np.array_split(large, min(groups, max(1, len(large)))):
        if len(members):
            supplies.setdefault(int(lengths[members[0]]), []).extend(members.tolist())
    while supplies:
        sizes = sorted(supplies)
        # The largest size left is always used, so that it meets its best partners while they last.
        top = sizes[-1]
        counts = [len(supplies[s]) - (s == top) for s in sizes]
        chosen, _ = best_combination(sizes, counts, room - top)
        chosen[-1] += 1
        times = min(len(supplies[s]) // n for s, n in zip(sizes, chosen) if n)
        for _ in range(times):
            left.append(room)
            for size, n in zip(sizes, chosen):
                for _ in range(n):
                    place(supplies[size].pop(), len(left) - 1)
        supplies = {s: items for s, items in supplies.items() if items}

    # Sequences by the room they have left; the bits of ``some`` mark rooms with a sequence.
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    some = 0
    for target, space in enumerate(left):
        by_room[space].append(target)
        some |= 1 << space
    for item in order[len(large):].tolist():
        size = int(lengths[item])
        fits = some >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            target = by_room[space].pop()
            if not by_room[space]:
                some ^= 1 << space
        else:
            target = len(left)
            left.append(room)
        place(item, target)
        by_room[left[target]].append(target)
        some |= 1 << left[target]
    return sequence, offset


def _packed(room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            sequence, offset = pack(rows.column("length").to_numpy(), room)
            # Cells have numbers of their own, so sequence numbers never meet.
            rows = rows.append_column("sequence_id", pa.array(sequence + (cell << 32))).append_column("offset", pa.array(offset))
            return rows.drop_columns("cell").to_batches()[0]

        cell, held = None, []
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            edges = np.flatnonzero(np.diff(cells)) + 1
            for low, high in zip([0, *edges], [*edges, len(cells)]):
                if high > low:
                    if held and cells[low] != cell:
                        yield packed()
                        held = []
                    cell = int(cells[low])
                    held.append(batch.slice(low, high - low))
        if held:
            yield packed()
    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for each
    piece of ``docs`` (doc_id, text; other columns are ignored).

    A document is its token ids followed by ``end``, so a null or empty text is
    the end id alone.  Only documents longer than ``length`` are cut, every
    ``length`` tokens.  Repeated rows are packed as separate documents.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    # The random place of a piece is stored with it, so that a task run again finds the same cell.
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, end, length), schema)
                    .withColumn("place", F.rand(3)), "pieces")
    cells = max(1, -(-pieces.count() // CELL_PIECES))
    return (pieces.withColumn("cell", F.floor(F.col("place") * cells)).drop("place")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_packed(length), schema + ", sequence_id bigint, offset bigint"))
