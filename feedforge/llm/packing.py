"""Packing along a space-filling curve: similar documents share sequences.

Each document's token counts are projected to a few dimensions, and documents are
sorted by the Hilbert key of that point.  Neighbours on the curve are laid end to
end and cut into sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from feedforge.llm.subwords import encoder
from feedforge.storage import materialize

DIMENSIONS = 4
BITS = 15
_BUCKETS = 1024
_REACH = 4.0  # projections of unit vectors lie within a few units of zero

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,"
          " offset long, ids binary")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (rows of ``bits``-bit integers) on the Hilbert curve.

    The cube is halved along every axis, one bit at a time from the top; within each
    part the curve is turned by swapping or reflecting the lower bits of axes.
    """
    axes = [column.astype(np.int64) for column in np.asarray(points).T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    # Gray code across the axes, then interleave their bits.
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ flips) >> bit) & 1
    return key


def _projection() -> np.ndarray:
    return np.random.default_rng(7).choice([-1.0, 1.0], (_BUCKETS, DIMENSIONS))


def _points(documents: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """Grid point of each document: its hashed token counts, scaled to length one, projected."""
    counts = np.stack([np.bincount(tokens % _BUCKETS, minlength=_BUCKETS) for tokens in documents]).astype(float)
    spots = counts @ directions / np.linalg.norm(counts, axis=1, keepdims=True)
    return np.clip((spots / _REACH + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def _tokenized(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, directions, packer = encoder(tokenizer), _projection(), zstandard.ZstdCompressor(level=1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [known.encode(text.as_py()) + end for text in part.column(1)]
                keys = hilbert_keys(_points([np.frombuffer(x, "<u4") for x in ids], directions))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(keys), pa.array([packer.compress(x) for x in ids], pa.binary())],
                    ["doc_id", "curve", "ids"])

    return run


def _cut(size: int):
    """Lays documents end to end and cuts them into sequences of ``size``.

    What remains at the end of a partition is cut into powers of two, so that no
    sequence needs padding.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence, unpacker = TaskContext.get().partitionId() << 32, zstandard.ZstdDecompressor()
        open_pieces: list[tuple] = []
        filled = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 7 + [pa.binary()]
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

        def placed(pieces: list[tuple], number: int) -> list[tuple]:
            rows, offset = [], 0
            for doc_id, total, start, ids in pieces:
                rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, number, offset, ids))
                offset += len(ids) // 4
            return rows

        for batch in batches:
            rows = []
            for doc_id, packed in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = unpacker.decompress(packed.as_py())
                total, start = len(ids) // 4, 0
                while start < total:
                    length = min(size - filled, total - start)
                    open_pieces.append((doc_id, total, start, ids[4 * start:4 * (start + length)]))
                    start, filled = start + length, filled + length
                    if filled == size:
                        rows += placed(open_pieces, sequence)
                        open_pieces, filled, sequence = [], 0, sequence + 1
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)
        rows = []
        while filled:
            room = 1 << (filled.bit_length() - 1)
            filled -= room
            own = []
            while room:
                doc_id, total, start, ids = open_pieces.pop(0)
                length = min(room, len(ids) // 4)
                own.append((doc_id, total, start, ids[:4 * length]))
                room -= length
                if 4 * length < len(ids):
                    open_pieces.insert(0, (doc_id, total, start + length, ids[4 * length:]))
            rows += placed(own, sequence)
            sequence += 1
        if rows:
            yield batch_of(rows)

    return run


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``size`` token ids, similar documents together.

    Every id lies in exactly one piece.  ``start`` counts the document's ids before the
    piece, ``offset`` the sequence's; ``ids`` holds unsigned 32-bit integers.  A null or
    empty text is its end id alone; repeated rows are packed as often as they come.
    """
    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    tokenized = materialize(columns.mapInArrow(_tokenized(tokenizer, end_id), "doc_id long, curve long, ids binary"))
    return (tokenized.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
            .mapInArrow(_cut(size), PIECES))
