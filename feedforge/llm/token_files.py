"""Token-id files: one zstandard frame per document, with a seek table at the end.

A file is a valid zstandard stream.  Frames are independent, so a reader fetches
and decompresses only the documents it wants:

* one frame per document with its ids, little-endian, 2 or 4 bytes each;
* a skippable frame with the documents' ids and the width of a token id;
* the seek table of the zstandard seekable format: compressed size, size and
  checksum (low 32 bits of XXH64) of each document's frame.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedforge.llm.files import open_folder
from feedforge.llm.subwords import encoder

_SKIPPABLE = 0x184D2A50
_INDEX_MAGIC = _SKIPPABLE + 0xD
_TABLE_MAGIC = _SKIPPABLE + 0xE
_FOOTER_MAGIC = 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
_NO_ID = -(1 << 63)  # stands for a null document id
MANIFEST = "manifest"


def _check(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class Writer:
    """Writes one file, a document at a time."""

    def __init__(self, sink, width: int):
        self._sink, self._width = sink, width
        self._ids: list[int] = []
        self._frames: list[tuple[int, int, int]] = []
        self._compressor = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        data = tokens.astype(f"<u{self._width}").tobytes()
        frame = self._compressor.compress(data)
        self._sink.write(frame)
        self._ids.append(_NO_ID if doc_id is None else doc_id)
        self._frames.append((len(frame), len(data), _check(data)))

    def finish(self) -> None:
        index = struct.pack("<B", self._width) + np.array(self._ids, "<i8").tobytes()
        self._sink.write(struct.pack("<II", _INDEX_MAGIC, len(index)) + index)
        table = np.array(self._frames, _ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self._frames), 0x80, _FOOTER_MAGIC)
        self._sink.write(struct.pack("<II", _TABLE_MAGIC, len(table) + len(footer)) + table + footer)


class Reader:
    """Reads documents of one file; only their own frames are fetched."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != _FOOTER_MAGIC:
            raise ValueError("not a token file: no seek table at its end")
        table = size - 9 - count * _ENTRY.itemsize
        index = table - 8 - 8 * count - 1
        tail = source.read_at(size - index, index)
        self._width = tail[0]
        self.doc_ids = np.frombuffer(tail, "<i8", count, 1)
        self._frames = np.frombuffer(tail, _ENTRY, count, table - index)
        self._starts = np.concatenate(([0], np.cumsum(self._frames["packed"], dtype=np.int64)))
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def doc_id(self, place: int) -> int | None:
        found = int(self.doc_ids[place])
        return None if found == _NO_ID else found

    def tokens(self, place: int) -> np.ndarray:
        """The token ids of the document at ``place``."""
        frame = self._frames[place]
        data = self._decompressor.decompress(self._source.read_at(int(frame["packed"]), int(self._starts[place])),
                                             max_output_size=int(frame["size"]))
        if _check(data) != frame["check"]:
            raise ValueError(f"checksum of document {self.doc_id(place)} does not match")
        return np.frombuffer(data, f"<u{self._width}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts, append ``end_id`` to each, and write them to ``folder`` in
    ascending order of document id; returns the manifest, one row per file.

    ``folder`` must be new and seen by all executors.  A null or empty text has only
    the end id; null ids come first; repeated rows are written as often as they come.
    The manifest names the files of finished tasks, so files that a lost or repeated
    task leaves behind are never read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, first, count, total = f"tokens-{uuid.uuid4().hex}.zst", None, 0, 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as sink:
            file = Writer(sink, 2 if known.vocabulary <= 1 << 16 else 4)
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    tokens = np.frombuffer(known.encode(text.as_py()) + end, "<u4")
                    file.add(doc_id.as_py(), tokens)
                    first = doc_id.as_py() if not count else first
                    count, total = count + 1, total + len(tokens)
            file.finish()
        if count:
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "part": _partition(), "first_id": first, "n_docs": count, "n_tokens": total}],
                pa.schema([("file", pa.string()), ("part", pa.int64()), ("first_id", pa.int64()),
                           ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    written = (columns.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(write, "file string, part long, first_id long, n_docs long, n_tokens long"))
    written.write.parquet(f"{folder}/{MANIFEST}")
    return docs.sparkSession.read.parquet(f"{folder}/{MANIFEST}")


def _partition() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``tokens`` (ids as unsigned 32-bit integers)."""
    files, before = [], 0
    for file in spark.read.parquet(f"{folder}/{MANIFEST}").orderBy("part").toLocalIterator():
        files.append((file["file"], before))
        before += file["n_tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as source:
                    reader, start = Reader(source), row["start"]
                    for first in range(0, len(reader), 500):
                        rows = []
                        for place in range(first, min(first + 500, len(reader))):
                            tokens = reader.tokens(place)
                            rows.append((reader.doc_id(place), start, len(tokens), tokens.astype("<u4").tobytes()))
                            start += len(tokens)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                            ["doc_id", "start", "n_tokens", "tokens"])

    listed = spark.createDataFrame(files, "file string, start long")
    return (listed.repartition(max(1, len(files)))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary"))

