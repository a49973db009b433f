"""Web archives: WARC 1.1 records in zstandard frames, written and read by Spark tasks.

An archive begins with a skippable frame that holds a compression dictionary, so that small
pages compress as well as large ones; each record then has a frame of its own.  Pages with
equal payloads are stored once: the others are ``revisit`` records that name the first.
"""

from __future__ import annotations

import re
import struct
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedforge.llm.files import new_name, open_folder

MANIFEST = "manifest"
# An archive that has grown beyond this is closed and the next one begun.
ARCHIVE_BYTES = 1 << 30
DICTIONARY_BYTES = 1 << 15
# Records from which an archive's dictionary is made.
SAMPLE_BYTES = 1 << 20

_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME = zstandard.FRAME_HEADER
_READ, _SLICE = 1 << 20, 1 << 12
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:x-page:"

RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_digest string,"
           " payload_bytes long, payload binary, error string")


@dataclass
class Record:
    record_id: str | None = None
    record_type: str | None = None
    url: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    error: str | None = None


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


# ------------------------------------------------------------ records

def pack_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` without the payload when ``refers_to`` is set."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              # Line breaks in a URL would end the field.
              "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
              "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and _PROFILE,
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Named fields by lower-case name; a line that begins with white space continues the last."""
    found, name = {}, None
    for line in lines:
        if line[:1] in b" \t" and name:
            found[name] += " " + line.decode("utf-8", "replace").strip()
            continue
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            raise ValueError(f"not a header field: {name[:80]}")
        name = name.strip().lower()
        found[name] = value.strip()
    return found


def _length(fields: dict[str, str]) -> int:
    if not re.fullmatch(r"\d+", fields.get("content-length", ""), re.ASCII):
        raise ValueError("no valid Content-Length")
    return int(fields["content-length"])


def parse_record(data: bytes) -> Record:
    """The record in ``data``; ``ValueError`` says which header or length is wrong."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not blank or not re.fullmatch(rb"WARC/1\.\d", version):
        raise ValueError("no WARC header")
    fields = _fields(lines)
    missing = {"warc-type", "warc-record-id", "warc-date"} - fields.keys()
    if missing:
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    if len(rest) != _length(fields) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length is {_length(fields)}, the block has {len(rest) - 4} bytes")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    found = Record(bare("warc-record-id"), fields["warc-type"].lower(), fields.get("warc-target-uri"), bare("warc-refers-to"))
    payload = rest[:-4]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        http_fields = _fields(http.split(b"\r\n")[1:])
        if "content-length" in http_fields:
            found.payload_bytes = _length(http_fields)
    if found.record_type != "revisit":
        if found.payload_bytes not in (None, len(payload)):
            raise ValueError(f"HTTP Content-Length is {found.payload_bytes}, the payload has {len(payload)} bytes")
        found.payload, found.payload_bytes = payload, len(payload)
    algorithm, _, stated = fields.get("warc-payload-digest", "").rpartition(":")
    found.payload_digest = stated or None
    if found.payload is not None and algorithm.lower() == "sha1" and stated != digest(payload):
        raise ValueError("payload does not match its digest")
    return found


# ------------------------------------------------------------ archives

class ArchiveWriter:
    """Writes one archive; the dictionary is made from its first records."""

    def __init__(self, sink):
        self._sink, self._waiting, self._compressor = sink, [], None
        # Bytes so far, those of records that wait for the dictionary included.
        self.size = 0

    def add(self, record: bytes) -> None:
        if self._compressor:
            self._write(self._compressor.compress(record))
            return
        self._waiting.append(record)
        self.size += len(record)
        if self.size >= SAMPLE_BYTES:
            self.begin()

    def begin(self) -> None:
        """Write the dictionary and the records that waited for it."""
        if self._compressor:
            return
        self.size = 0
        try:
            samples = [record[:SAMPLE_BYTES] for record in self._waiting]
            words = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
        except zstandard.ZstdError:  # too few records; archives may do without
            self._compressor = zstandard.ZstdCompressor()
        else:
            self._compressor = zstandard.ZstdCompressor(dict_data=words)
            self._write(struct.pack("<II", _DICTIONARY_MAGIC, len(words.as_bytes())) + words.as_bytes())
        for record in self._waiting:
            self._write(self._compressor.compress(record))
        self._waiting = []

    def _write(self, data: bytes) -> None:
        self._sink.write(data)
        self.size += len(data)


class ArchiveReader:
    """The records of one archive, one at a time.

    A damaged frame or an invalid record gives a record with ``error`` alone, and reading
    goes on at the next frame.
    """

    def __init__(self, source):
        self._source, self._data, self._at = source, b"", 0
        words = None
        magic, size = struct.unpack("<II", bytes(self._peek(8)).ljust(8, b"\0"))
        if magic == _DICTIONARY_MAGIC:
            words = bytes(self._peek(8 + size)[8:])
            self._at += 8 + size
            if words.startswith(_FRAME):
                words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
            words = zstandard.ZstdCompressionDict(words)
        self._decompressor = zstandard.ZstdDecompressor(dict_data=words)

    def _peek(self, size: int) -> memoryview:
        """The next ``size`` bytes, fewer at the end."""
        while len(self._data) - self._at < size and (more := self._source.read(max(size, _READ))):
            self._data, self._at = self._data[self._at:] + more, 0
        return memoryview(self._data)[self._at:self._at + size]

    def _frame(self) -> bytes:
        frame, parts = self._decompressor.decompressobj(), []
        while not frame.eof:
            piece = self._peek(_SLICE)
            if not piece:
                raise ValueError("the archive ends within a record")
            self._at += len(piece)
            parts.append(frame.decompress(piece))
        self._at -= len(frame.unused_data)
        return b"".join(parts)

    def _skip_to_frame(self) -> None:
        while len(piece := bytes(self._peek(_SLICE))) >= len(_FRAME):
            place = piece.find(_FRAME)
            self._at += place if place >= 0 else len(piece) - len(_FRAME) + 1
            if place >= 0:
                return
        self._at += len(piece)

    def __iter__(self) -> Iterator[Record]:
        while head := bytes(self._peek(8)):
            if len(head) == 8 and (magic := struct.unpack("<II", head))[0] & ~0xF == 0x184D2A50:
                left = 8 + magic[1]
                while left and (piece := self._peek(min(left, _READ))):
                    self._at += len(piece)
                    left -= len(piece)
                continue
            try:
                data = self._frame()
            except (zstandard.ZstdError, ValueError) as error:
                yield Record(error=str(error))
                self._skip_to_frame()
                continue
            try:
                yield parse_record(data)
            except ValueError as error:
                yield Record(error=str(error))


# ------------------------------------------------------------ jobs

def first_of_payloads(pages: DataFrame, id_column: str, payload_column: str, min_bytes: int = 0) -> DataFrame:
    """``digest`` and least id (``first_id``) of every payload of ``min_bytes`` or more that
    several rows have."""
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    return (pages.select(F.col(id_column).alias("id"), F.sha1(payload).alias("digest"), F.length(payload).alias("bytes"))
            .filter(F.col("bytes") >= min_bytes)
            .groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
            .filter("rows > 1").select("digest", "first_id"))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES, id_column: str = "page_id",
                   url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one record for every row of ``pages``; returns the manifest, one row per archive.
    A new archive begins when one has grown to ``archive_bytes``.

    ``folder`` must be new and seen by all executors.  A null payload is empty.  Of rows with
    equal payloads of ``min_revisit_bytes`` or more, those with the least id are responses
    and the others revisits, rows without an id among them; where none has an id, all are
    responses.  The manifest names the archives of finished tasks, so files that a lost or
    repeated task leaves behind are never read.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns))
        row = next(rows, None)
        while row:
            name, count = new_name("pages", "warc.zst"), 0
            with store.open_output_stream(f"{path}/{name}", compression=None) as sink:
                archive = ArchiveWriter(sink)
                while row and archive.size < archive_bytes:
                    page_id, url, payload, first_id = row
                    archive.add(pack_record(f"{_PAGE}{'' if page_id is None else page_id}", url, payload,
                                            None if first_id is None else f"{_PAGE}{first_id}", date))
                    count, row = count + 1, next(rows, None)
                archive.begin()
            yield pa.RecordBatch.from_pylist([{"file": name, "records": count}],
                                             pa.schema([("file", pa.string()), ("records", pa.int64())]))

    # Written first, so that Spark sees how large it is and can split a payload that very many rows share.
    first_of_payloads(pages, id_column, payload_column, min_revisit_bytes).write.parquet(f"{folder}/payloads")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    rows = rows.join(spark.read.parquet(f"{folder}/payloads"), "digest", "left").select(
        "id", "url", "payload", F.when(F.col("id").isNull() | (F.col("id") > F.col("first_id")), F.col("first_id")))
    rows.mapInArrow(write, "file string, records long").write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records (``RECORDS``) of the archives that ``write_archives`` put into ``folder``.

    Headers, lengths and digests are checked; a record that fails has only ``error``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("error", pa.string())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    waiting, size = [], 0
                    for record in ArchiveReader(source):
                        waiting.append(vars(record))
                        size += len(record.payload or b"") + 100
                        if size > _READ:
                            yield pa.RecordBatch.from_pylist(waiting, schema)
                            waiting, size = [], 0
                    yield pa.RecordBatch.from_pylist(waiting, schema)

    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("file")
    # An archive for each task.
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def page_id(record_id: Column) -> Column:
    """The id of the row from which a record was written, null for other records."""
    return F.when(record_id.startswith(_PAGE), F.substring(record_id, len(_PAGE) + 1, 20)).try_cast("long")
