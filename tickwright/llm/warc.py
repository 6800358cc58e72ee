"""WARC archives as a Spark data source.

``df.write.format("warc").mode("append").save(folder)`` writes gzipped records
and ``spark.read.format("warc").load(folder)`` reads them.  Each record is a
gzip member of its own whose extra field gives its compressed length (the
``sl`` field of the WARC standard's annex), so a reader can go on to the next
record after inflating a header.

Reading: files are grouped into partitions by size; filters on ``record_type``,
``record_id``, ``target_uri`` and ``payload_digest`` are applied to parsed
headers, before anything else of a record is inflated.  Spark does not tell a
Python source which columns a query selects, so give ``spark.read`` a schema
without ``payload`` to leave payloads alone.  Call ``register`` once per session.

Archives of other tools are read as well: plain ``.warc`` files, several records
in one gzip member, subfolders, header names in any case.  SHA-1 digests come
without a prefix, those of other kinds as ``kind:value``.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

#: Column, WARC header.  ``payload_bytes`` and ``page`` facts of revisits live in the header, as they have no payload.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "warc_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length", "refers_to": "WARC-Refers-To",
}
SCHEMA = ("record_type string, record_id string, target_uri string, warc_date string, payload_digest string,"
          " payload_bytes bigint, refers_to string, payload binary")
_FILTERED = {"record_type", "record_id", "target_uri", "payload_digest"}
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 16


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def is_digest_of(digest: str, payload: bytes) -> bool:
    """Whether ``digest`` (``kind:value``, SHA-1 without a kind), in base32 or
    hexadecimal, is that of ``payload``; true for kinds that are not known."""
    kind, _, value = digest.rpartition(":")
    kind = kind.lower().replace("-", "") or "sha1"
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(kind, payload).digest()
    return value.upper().rstrip("=") in (base64.b32encode(found).decode().rstrip("="), found.hex().upper())


def record_bytes(fields: dict[str, object], payload: bytes | None) -> bytes:
    """One record as a gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload or b"")
    lines = ["WARC/1.1"]
    for column, name in HEADERS.items():
        value = fields.get(column)
        if value is not None:
            value = f"<{value}>" if column in ("record_id", "refers_to") else f"sha1:{value}" if column == "payload_digest" else value
            lines.append(f"{name}: " + str(value).replace("\r", " ").replace("\n", " "))
    if fields.get("record_type") == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    data = "\r\n".join(lines).encode("utf-8", "replace") + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    total = 10 + 14 + len(body) + 8
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, total & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
            + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def member_length(start: bytes) -> int | None:
    """Compressed length of a gzip member that states it in its first bytes."""
    if len(start) >= 24 and start[3] & 4 and start[12:14] == b"sl":
        return struct.unpack("<I", start[16:20])[0]
    return None


class RecordReader:
    """Walks over the records of one archive."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.at, self.size = source, 0, source.size()

    def records(self) -> Iterator[tuple[dict[str, str], Member]]:
        """Headers of each record, by lower-case name, and the member to take
        its block from.  Only what the headers need is inflated before the
        caller asks for more."""
        while self.at < self.size:
            zipped = self.source.read_at(2, self.at) == b"\x1f\x8b"
            member = (Member if zipped else PlainRecords)(self.source, self.at)
            while True:
                while b"\r\n\r\n" not in member.data and member.more():
                    pass
                head, found, member.data = bytes(member.data).partition(b"\r\n\r\n")
                if not found:
                    break
                lines = head.decode("utf-8", "replace").split("\r\n")
                named = (line.partition(":") for line in lines[1:] if ":" in line)
                headers = {name.strip().lower(): value.strip() for name, _, value in named}
                member.left = int(headers.get("content-length", 0))
                yield headers, member
                if member.length is not None:
                    break
                member.skip(member.left + 4)
            self.at = member.end()


class Member:
    """A gzip member that is inflated as far as it is asked for."""

    def __init__(self, source: pa.NativeFile, start: int):
        self.source, self.start, self.read = source, start, 0
        self.inflate, self.data, self.length = zlib.decompressobj(31), b"", None
        self.left = 0  # bytes of the current block that were not taken yet

    def more(self, size: int = 2048) -> bool:
        """Inflates another stretch; false at the member's end."""
        if self.inflate.eof:
            return False
        raw = self.source.read_at(size, self.start + self.read)
        if not raw:
            raise ValueError(f"archive ends inside the record at byte {self.start}")
        if not self.read:
            self.length = member_length(raw)
        self.read += len(raw)
        self.data += self.inflate.decompress(raw)
        return True

    def block(self) -> bytes:
        """The current record's block."""
        length, parts, have = self.left, [self.data], len(self.data)
        while have < length:
            self.data = b""
            if not self.more(_CHUNK):
                raise ValueError(f"a record in the member at byte {self.start} is shorter than it says")
            parts.append(self.data)
            have += len(self.data)
        whole = b"".join(parts)
        self.data, self.left = whole[length:], 0
        return whole[:length]

    def skip(self, length: int) -> None:
        """Passes over ``length`` bytes, or what is left of them."""
        while len(self.data) < length:
            length -= len(self.data)
            self.data = b""
            if not self.more(_CHUNK):
                return
        self.data = self.data[length:]

    def end(self) -> int:
        """First byte after the member; inflates the rest only if no length is stated."""
        if self.length is not None:
            return self.start + self.length
        while self.more(_CHUNK):
            self.data = b""
        return self.start + self.read - len(self.inflate.unused_data)


class PlainRecords(Member):
    """The records of an archive that is not compressed."""

    def more(self, size: int = 2048) -> bool:
        raw = self.source.read_at(size, self.start + self.read)
        self.read += len(raw)
        self.data += raw
        return bool(raw)

    def skip(self, length: int) -> None:
        self.read += max(0, length - len(self.data))
        self.data = self.data[length:]

    def end(self) -> int:
        return self.source.size()


@dataclass
class Files(InputPartition):
    paths: tuple[str, ...]


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: T.StructType, partition_bytes: int):
        self.folder, self.columns, self.partition_bytes = folder, schema.names, partition_bytes
        self.types = [pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string() for n in schema.names]
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo) and f.attribute[0] in _FILTERED:
                self.wanted.append((f.attribute[0], frozenset([f.value])))
            elif isinstance(f, In) and f.attribute[0] in _FILTERED:
                self.wanted.append((f.attribute[0], frozenset(f.value)))
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        system, root = pafs.FileSystem.from_uri(self.folder)
        groups, size = [[]], 0
        for file in sorted(system.get_file_info(pafs.FileSelector(root, recursive=True)), key=lambda f: f.path):
            # Names that start with an underscore hold the files of unfinished runs.
            hidden = any(name.startswith(("_", ".")) for name in file.path[len(root):].split("/"))
            if file.path.endswith((".warc.gz", ".warc")) and file.is_file and not hidden:
                if groups[-1] and size + file.size > self.partition_bytes:
                    groups.append([])
                    size = 0
                groups[-1].append(file.path)
                size += file.size
        return [Files(tuple(g)) for g in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = pafs.FileSystem.from_uri(self.folder)
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as source:
                for headers, member in RecordReader(source).records():
                    row = self._row(headers, member)
                    if row is not None:
                        rows.append(row)
                        held += len(row.get("payload") or b"") + 500
                        if held > 8 << 20:
                            yield self._batch(rows)
                            rows, held = [], 0
        yield self._batch(rows)

    def _row(self, headers: dict[str, str], member: Member) -> dict | None:
        row: dict = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        row["payload_bytes"] = None if row["payload_bytes"] is None else int(row["payload_bytes"])
        if any(row[column] not in values for column, values in self.wanted):
            return None
        if "payload" in self.columns and row["record_type"] != "revisit":
            block = member.block()
            if headers.get("content-type", "").lower().startswith("application/http"):
                block = block.partition(b"\r\n\r\n")[2]
            if row["payload_digest"] and not is_digest_of(row["payload_digest"], block):
                raise ValueError(f"payload of {row['record_id']} does not match its digest")
            row["payload"] = block
        return row

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row.get(c) for row in rows], kind) for c, kind in zip(self.columns, self.types)], self.columns)


@dataclass
class Written(WriterCommitMessage):
    paths: tuple[str, ...]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write into a folder of this run; a commit moves the files of the
    successful attempts into place."""

    def __init__(self, folder: str, file_bytes: int):
        self.folder, self.file_bytes, self.run = folder.rstrip("/"), file_bytes, f"_run-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, root = pafs.FileSystem.from_uri(self.folder)
        system.create_dir(f"{root}/{self.run}", recursive=True)
        paths, out, size = [], None, 0
        for batch in iterator:
            names = [n for n in batch.schema.names if n != "payload"]
            payloads = batch.column("payload") if "payload" in batch.schema.names else [None] * batch.num_rows
            for fields, payload in zip(batch.select(names).to_pylist(), payloads):
                if out is None:
                    paths.append(f"{self.run}/{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{root}/{paths[-1]}", compression=None), 0
                data = record_bytes(fields, payload and payload.as_py())
                out.write(data)
                size += len(data)
                if size >= self.file_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(tuple(paths))

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, root = pafs.FileSystem.from_uri(self.folder)
        for message in messages:
            for path in message.paths if message else ():
                system.move(f"{root}/{path}", f"{root}/{path.rpartition('/')[2]}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Files of a failed run stay in its own folder, which readers skip."""


class WarcDataSource(DataSource):
    """Options: ``partition_bytes`` (compressed bytes a reading task takes),
    ``file_bytes`` (length at which a writing task starts another file)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("partition_bytes", 64 << 20)))

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only appended to; write to a new folder instead")
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", 32 << 20)))


def register(spark: SparkSession) -> None:
    """Makes the format known to the session and lets it take filters."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
