"""Token files with random access, in directly addressable codes.

An id is cut into 8-bit chunks.  Level 0 holds the lowest chunk of every id,
level k the next chunk of those ids that need one.  A bitmap beside each level
marks the ids that continue, and a directory holds the number of marks before
every 512th; so the place of an id on the next level, and with it any token of
a file, is found without decoding what lies before it.

Layout: 8 bytes with the length of a JSON header; the header, which gives the
offset and length of each section; the sections.  Integers are little-endian.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.storage import stored
from tickwright.llm.token_ids import token_ids
from tickwright.sources.lake import spread
from tickwright.workspace import new_dir

STRIDE = 512
FILE_TOKENS = 4_000_000


def encode_file(doc_ids: list[int | None], ends: list[int], ids: np.ndarray) -> bytes:
    """A file with ``ids`` of several documents; ``ends`` are their ends."""
    sections = {"doc_id": np.array([x or 0 for x in doc_ids], "<i8"), "has_id": np.array([x is not None for x in doc_ids], "u1"),
                "end": np.array(ends, "<i8")}
    level, rest = 0, ids.astype("<u4")
    while level == 0 or len(rest):
        more = rest > 255
        marks = np.add.reduceat(more, np.arange(0, len(more), STRIDE), dtype=np.int64) if len(more) else np.empty(0, np.int64)
        sections |= {f"chunk{level}": (rest & 255).astype("u1"), f"more{level}": np.packbits(more, bitorder="little"),
                     f"rank{level}": (np.cumsum(marks) - marks).astype("<i8")}
        level, rest = level + 1, rest[more] >> 8
    parts, places, at = [], {}, 0
    for name, values in sections.items():
        data = values.tobytes()
        places[name] = [at, len(data)]
        parts.append(data)
        at += len(data)
    header = json.dumps({"tokens": len(ids), "levels": level, "sections": places}).encode()
    return b"".join([len(header).to_bytes(8, "little"), header, *parts])


class TokenFile:
    """Reads documents and token ranges of a file, only the bytes they need."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = int.from_bytes(file.read_at(8, 0), "little")
        self.header = json.loads(file.read_at(size, 8))
        self.start = 8 + size
        self.tokens = self.header["tokens"]

    def _read(self, name: str, kind: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        offset, length = self.header["sections"][name]
        width = np.dtype(kind).itemsize
        stop = length // width if stop is None else min(stop, length // width)
        return np.frombuffer(self.file.read_at((stop - start) * width, self.start + offset + start * width), kind)

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """doc_id of each document and the token where it ends."""
        ids = [int(x) if known else None for x, known in zip(self._read("doc_id", "<i8"), self._read("has_id", "u1"))]
        return ids, self._read("end", "<i8")

    def read(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Ids of tokens ``start`` to ``stop`` of the file."""
        if stop <= start:
            return np.empty(0, np.uint32)
        ids = self._read(f"chunk{level}", "u1", start, stop).astype(np.uint32)
        if level + 1 < self.header["levels"]:
            base = start // STRIDE
            more = np.unpackbits(self._read(f"more{level}", "u1", base * STRIDE // 8, -(-stop // 8)), bitorder="little")
            first = int(self._read(f"rank{level}", "<i8", base, base + 1)[0] + more[:start - base * STRIDE].sum())
            more = more[start - base * STRIDE:stop - base * STRIDE].astype(bool)
            ids[more] |= self.read(first, first + int(more.sum()), level + 1) << np.uint32(8)
        return ids


def _written(folder: str, tokenizer: str, end: int, file_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tail = token_ids(tokenizer), np.array([end], "<u4").tobytes()
        system, root = pafs.FileSystem.from_uri(folder)
        task, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        doc_ids: list[int | None] = []
        ends: list[int] = []
        parts: list[bytes] = []
        files = 0

        def flush() -> pa.RecordBatch:
            path = f"{root}/{task:06d}-{files:05d}-{attempt}.tokens"
            with system.open_output_stream(path) as out:
                out.write(encode_file(doc_ids, ends, np.frombuffer(b"".join(parts), "<u4")))
            return pa.RecordBatch.from_pylist([{"task": task, "file": files, "path": path, "tokens": ends[-1]}])

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                doc_ids.append(doc_id)
                parts.append(ids + tail)
                ends.append((ends[-1] if ends else 0) + len(parts[-1]) // 4)
                if ends[-1] >= file_tokens:
                    yield flush()
                    doc_ids, ends, parts, files = [], [], [], files + 1
        if ends:
            yield flush()
    return run


def write_token_files(docs: DataFrame, tokenizer: str, end: int = 2, file_tokens: int = FILE_TOKENS) -> tuple[str, DataFrame]:
    """Writes the ids of ``docs`` (doc_id, text; other columns are ignored) in
    ascending doc_id order, each document closed by ``end``.

    Returns the folder and its list of files (task, file, path, tokens), in the
    order of the first two.  Null doc_ids come first; null texts are empty.
    Files of a task that failed stay unlisted.  A file holds about
    ``file_tokens`` tokens, and always whole documents.
    """
    folder = new_dir(docs.sparkSession, "llm", "token-files")
    system, root = pafs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return folder, stored(ordered.mapInArrow(_written(folder, tokenizer, end, file_tokens),
                                             "task bigint, file bigint, path string, tokens bigint"), "token-file-list")


def read_token_files(folder: str, files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in ``files``, a
    list made by ``write_token_files``; ``start`` counts the tokens before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                with system.open_input_file(path) as source:
                    file = TokenFile(source)
                    doc_ids, ends = file.documents()
                    ids = file.read(0, file.tokens).astype("<u4")
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + before), pa.array(ends - starts),
                     pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = files.select("path", F.expr("sum(tokens) over (order by task, file) - tokens").alias("before"))
    return spread(placed, "path").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
