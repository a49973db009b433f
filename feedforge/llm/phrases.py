"""Collocations: word sequences of a language that occur together more than by chance.

Phrases are mined level by level as in the Apriori algorithm, with two passes over the
texts, however many phrases are frequent:

* hashed counters give every phrase an upper bound of its count; only phrases whose parts
  and whole reach the least count can be frequent (Park, Chen and Yu, 1995);
* the phrases of a chunk of text that pass are laid out as double-array tries of bounded
  size.  Each trie is walked from all word starts of the chunk at once, a byte at a time,
  and the accepting states are counted exactly.  The counts of all chunks are then summed.

Counts of parts, scores and ranks are joins and aggregates over the counted phrases.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

from feedforge.storage import shared_root

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2000
# Share, in percent, of a phrase's occurrences inside one longer phrase that makes it redundant.
COVERED_PERCENT = 50

# Hashed counters of the first pass (as a power of two), dealt out in slices for summing.
# With few counters a word of text, more phrases are proposed, but results stay the same.
COUNTER_BITS = 26
_FULL = 255
_SLICE_BITS = 17
# Phrases are dealt to tries by a hash of their first word, so a word is looked up in one trie.
_SLOT_BITS = 12
TRIE_PHRASES = 250_000
# Counted phrases that a task gathers before it sends them on.
_GATHERED = 2_000_000
# Bytes of text searched at once within a task.
_CHUNK = 1_000_000

_SPACE, _BREAK = 0x20, 0x0A
# Lower-case A-Z, tabs as spaces, and every mark that ends a piece as a line feed.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)


class Words:
    """The words of folded text: ``data`` has single spaces between words and line feeds
    between pieces; ``starts`` and ``ends`` are the words' places in it."""

    def __init__(self, text: bytes):
        raw = np.frombuffer(b"\n" + text + b"\n", np.uint8)
        space = raw == _SPACE
        self.data = raw[~(space & np.concatenate(([False], space[:-1])))]
        edge = (self.data == _SPACE) | (self.data == _BREAK)
        self.starts = np.flatnonzero(edge[:-1] & ~edge[1:]) + 1
        self.ends = np.flatnonzero(~edge[:-1] & edge[1:]) + 1
        # Words up to the end of their piece: a phrase may have that many from here on.
        piece = np.cumsum(self.data == _BREAK)[self.starts]
        self.left = np.searchsorted(piece, piece, "right") - np.arange(len(piece))

    def hashes(self, language: str, words: int) -> Iterator[np.ndarray]:
        """For 1 to ``words`` words: the hash of the phrase from each word on."""
        powers, inverses = _powers(max(len(self.data), 2 * _CHUNK).bit_length())
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.data * powers[:len(self.data)], dtype=np.uint64)))
        word = (sums[self.ends] - sums[self.starts]) * inverses[self.starts]
        word = (word ^ (word >> np.uint64(29))) * np.uint64(_MIX[0])
        word ^= word >> np.uint64(32)
        phrase = np.full(len(word), hash_text(language), np.uint64)
        for n in range(words):
            phrase = phrase[:len(word) - n] * np.uint64(_MIX[1]) + word[n:]
            phrase = (phrase ^ (phrase >> np.uint64(31))) * np.uint64(_MIX[2])
            yield phrase


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``2 ** bits`` powers of the hash's base and of its inverse."""
    return tuple(np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full((1 << bits) - 1, base, np.uint64))), dtype=np.uint64)
                 for base in (_BASE, _INVERSE))


def hash_text(text: str) -> int:
    value = 0
    for byte in text.encode():
        value = (value * _BASE + byte + 1) % (1 << 64)
    return value


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts by language, in chunks that end where a piece ends."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for language, text in zip(batch.column(0), batch.column(1)):
            language = language.as_py()
            data = (text.as_py() or "").encode().translate(_FOLD)
            while len(data) > _CHUNK and (cut := data.rfind(b"\n", 0, _CHUNK)) > 0:
                yield language, Words(data[:cut])
                data = data[cut:]
            waiting.setdefault(language, []).append(data)
            sizes[language] = sizes.get(language, 0) + len(data) + 1
            if sizes[language] > _CHUNK or sum(sizes.values()) > 4 * _CHUNK:
                largest = max(sizes, key=sizes.get)
                del sizes[largest]
                yield largest, Words(b"\n".join(waiting.pop(largest)))
    for language, texts in waiting.items():
        yield language, Words(b"\n".join(texts))


# ------------------------------------------------------------ hashed counters

_SKETCH = "lang string, n long, slice int, counts binary"


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _sketch(max_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, totals = np.zeros(1 << COUNTER_BITS, np.uint16), {}
        for language, words in _chunks(batches):
            totals[language] = totals.get(language, 0) + len(words.starts)
            for n, hashes in enumerate(words.hashes(language, max_words)):
                buckets = _bucket(hashes[words.left[:len(hashes)] > n])
                # Few enough at a time that a counter can't overflow before it is cut to _FULL.
                for first in range(0, len(buckets), 60_000):
                    some = buckets[first:first + 60_000]
                    np.add.at(counters, some, 1)
                    counters[some] = np.minimum(counters[some], _FULL)
        rows = [(language, n, None, None) for language, n in totals.items()]
        pack = zstandard.ZstdCompressor(level=1).compress
        for part, counts in enumerate(counters.reshape(-1, 1 << _SLICE_BITS)):
            if counts.any():
                rows.append((None, None, part, pack(counts.astype(np.uint8).tobytes())))
        for first in range(0, len(rows), 32):
            yield _batch(rows[first:first + 32], _SKETCH)
    return run


def _frequent_slices(min_count: int):
    """Sum the counters of each slice and mark those that reach ``min_count``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = sums.setdefault(part, np.zeros(1 << _SLICE_BITS, np.uint32))
                total += np.frombuffer(unpack(counts), np.uint8)
        for part, total in sums.items():
            yield _batch([(part, np.packbits(total >= min(min_count, _FULL)).tobytes())], "slice int, marks binary")
    return run


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(",")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


# ------------------------------------------------------------ tries

class Trie:
    """A double-array trie of keys, each a language, a line feed and a phrase.

    From state ``s``, a byte of code ``c`` leads to ``base[s] + c`` if ``check`` of that state is
    ``s``.  ``place[s]`` is the key that ends there, or -1; ``ids`` has the keys' numbers.
    Frequent bytes have small ``codes``, so that children lie close together.
    """

    def __init__(self, keys: pa.LargeStringArray, ids: pa.Int64Array):
        text = np.frombuffer(keys.buffers()[2] or b"", np.uint8)
        self.codes = np.argsort(np.argsort(-np.bincount(text, minlength=256), kind="stable")).astype(np.uint8)
        keys = pa.Array.from_buffers(pa.large_binary(), len(keys), [None, keys.buffers()[1], pa.py_buffer(self.codes[text])])
        order = pc.sort_indices(keys)
        keys, self.ids = keys.take(order), ids.take(order).to_numpy()
        lengths = pc.binary_length(keys).to_numpy()
        data = np.frombuffer(keys.buffers()[2] or b"", np.uint8)
        offsets = np.cumsum(lengths) - lengths
        live, state, first = np.arange(len(keys)), np.zeros(len(keys), np.int64), 0
        # Each level's states follow those of the level before.
        base, check, place = [np.zeros(1, np.int32)], [np.full(1, -1, np.int32)], [np.full(1, -1, np.int32)]
        for depth in range(int(lengths.max(initial=0))):
            inside = lengths[live] > depth
            live, state = live[inside], state[inside]
            byte = data[offsets[live] + depth].astype(np.int64)
            # Sorted keys with a common beginning stand together, children in order of code.
            parent = np.flatnonzero(np.diff(state, prepend=-1))
            last = np.append(parent[1:], len(state)) - 1
            room = byte[last] - byte[parent] + 1
            free = first + len(base[-1])
            starts = free + np.cumsum(room) - room - byte[parent]
            base[-1][state[parent] - first] = starts
            child = np.repeat(starts, np.diff(np.append(parent, len(state)))) + byte
            ends = lengths[live] == depth + 1
            first = free
            for level, value in ((base, 0), (check, -1), (place, -1)):
                level.append(np.full(int(room.sum()), value, np.int32))
            check[-1][child - first] = state
            place[-1][child[ends] - first] = live[ends]
            state = child
        # Bytes may lead past the last state.
        check.append(np.full(256, -1, np.int32))
        self.base, self.check, self.place = map(np.concatenate, (base, check, place))

    def count(self, words: Words, language: str, starts: np.ndarray, counts: np.ndarray) -> None:
        """Add to ``counts`` how often each key of ``language`` occurs at ``starts``."""
        root = 0
        for byte in f"{language}\n".encode():
            after = self.base[root] + self.codes[byte]
            if self.check[after] != root:
                return
            root = after
        places, codes = starts, self.codes[words.data]
        state, accepted = np.full(len(places), root, np.int32), []
        while len(places):
            after = self.base[state] + codes[places]
            alive = np.flatnonzero(self.check[after] == state)
            places, state = places[alive] + 1, after[alive]
            following = words.data[places]
            accepted.append(self.place[state[(following == _SPACE) | (following == _BREAK)]])
        # Count key -1, of states where no key ends, and drop it.
        counts += np.bincount(np.concatenate([*accepted, [-1]]) + 1, minlength=len(counts) + 1)[1:]


def _shares(slots: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Tries as first and last slot, part and number of parts: slots in a row with up to
    ``TRIE_PHRASES`` phrases, or a part of a slot that holds more."""
    shares, size = [], 0
    for slot, count in sorted(slots):
        if shares and shares[-1][3] == 1 and size + count <= TRIE_PHRASES:
            shares[-1] = (shares[-1][0], slot, 0, 1)
            size += count
        else:
            parts, size = math.ceil(count / TRIE_PHRASES), count
            shares += [(slot, slot, part, parts) for part in range(parts)]
    return shares


def _keys(words: Words, language: str, starts: np.ndarray, ends: np.ndarray) -> pa.LargeStringArray:
    """The language, a line feed and the phrase from each start to its end."""
    lengths = ends - starts
    offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))
    data = words.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    phrases = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.binary_join_element_wise(pa.scalar(f"{language}\n", pa.large_string()), phrases, pa.scalar("", pa.large_string()))


def _count(words: Words, language: str, keys: pa.LargeStringArray, slots: np.ndarray, word_slots: np.ndarray) -> np.ndarray:
    """How often each of the distinct ``keys`` occurs in ``words``, by tries."""
    counts = np.zeros(len(keys), np.int64)
    for first, last, part, parts in _shares(list(zip(*(v.tolist() for v in np.unique(slots, return_counts=True))))):
        chosen = np.flatnonzero((slots >= first) & (slots <= last))[part::parts]
        trie, found = Trie(keys.take(pa.array(chosen)), pa.array(chosen)), np.zeros(len(chosen), np.int64)
        trie.count(words, language, words.starts[(word_slots >= first) & (word_slots <= last)], found)
        counts[trie.ids] = found
    return counts


def _chunk_phrases(words: Words, language: str, marks: np.ndarray, max_words: int, packs: int) -> pa.Table:
    """Every phrase whose own counter and those of all phrases inside it are marked, with its
    count in the chunk.  Phrases with the same first two words share a ``pack``."""
    inner, found = np.ones(len(words.starts) + 1, bool), []
    for n, hashes in enumerate(words.hashes(language, max_words)):
        slots = _slot(hashes) if n == 0 else slots
        pack = (hashes >> np.uint64(20)) % np.uint64(packs) if n < 2 else pack
        bucket = _bucket(hashes)
        safe = (marks[bucket >> 3] >> (7 - (bucket & 7))) & 1 == 1
        # Both phrases one word shorter have passed.
        inner = safe & inner[:-1] & inner[1:] & (words.left[:len(hashes)] > n)
        places = np.flatnonzero(inner)
        found.append((places, words.ends[places + n], pack[places], hashes[places]))

    def counted(chosen: list[np.ndarray]) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
        places, ends, pack = (np.concatenate([f[i][c] for f, c in zip(found, chosen)]) for i in range(3))
        keys = _keys(words, language, words.starts[places], ends)
        if chosen is every:
            first = np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]
            keys, places, pack = keys.take(pa.array(first)), places[first], pack[first]
        return keys, pack, _count(words, language, keys, slots[places], slots)

    every = [np.arange(len(places)) for places, *_ in found]
    keys, pack, counts = counted([np.unique(hashes, return_index=True)[1] for *_, hashes in found])
    if counts.sum() != sum(map(len, every)):  # different phrases had the same hash
        keys, pack, counts = counted(every)
    return pa.table({"key": keys, "pack": pack.astype(np.int32), "f": counts})


_PACKED = "pack int, phrases binary"


def _summed(tables: list[pa.Table], *keys: str) -> pa.Table:
    return pa.concat_tables(tables).group_by(list(keys), use_threads=False).aggregate([("f", "sum")]).rename_columns([*keys, "f"])


def _count_texts(marks, max_words: int, packs: int):
    """The phrases that may be frequent with their counts in a task's texts, in compressed packs."""
    def packed(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        # In order, neighbours begin alike, which packs them closer.
        table = _summed(tables, "pack", "key").sort_by([("pack", "ascending"), ("key", "ascending")])
        numbers, firsts = np.unique(table["pack"].to_numpy(), return_index=True)
        compress = zstandard.ZstdCompressor(level=3).compress
        for number, first, end in zip(numbers.tolist(), firsts, [*firsts[1:], len(table)]):
            part = table.slice(first, end - first).select(["key", "f"]).combine_chunks()
            # Lengths instead of offsets, as they repeat.
            lengths = pc.binary_length(part["key"]).to_numpy().astype("<u4")
            text = b"".join(part["key"].cast(pa.large_binary()).to_pylist())
            counts = part["f"].to_numpy().astype("<i8")
            planes = lengths.view(np.uint8).reshape(-1, 4).T.tobytes() + counts.view(np.uint8).reshape(-1, 8).T.tobytes()
            yield _batch([(number, compress(len(part).to_bytes(8, "little") + planes + text))], _PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for language, words in _chunks(batches):
            waiting.append(_chunk_phrases(words, language, marks.value, max_words, packs))
            size += len(waiting[-1])
            if size >= _GATHERED:
                yield from packed(waiting)
                waiting, size = [], 0
        if size:
            yield from packed(waiting)
    return run


def _unpacked(data: bytes) -> pa.Table:
    """Phrases and counts of a pack."""
    data = zstandard.ZstdDecompressor().decompress(data)
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(data, np.uint8, 12 * size, 8)
    lengths = np.ascontiguousarray(planes[:4 * size].reshape(4, -1).T).view("<u4").ravel()
    counts = np.ascontiguousarray(planes[4 * size:].reshape(8, -1).T).view("<i8").ravel()
    offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)))
    keys = pa.Array.from_buffers(pa.large_string(), size, [None, pa.py_buffer(offsets), pa.py_buffer(data[8 + 12 * size:])])
    return pa.table({"key": keys, "f": counts})


def _frequent(min_count: int):
    """Sum the counts of a pack's phrases and keep those that reach ``min_count``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for data in batch.column("phrases"):
                waiting.append(_unpacked(data.as_py()))
                size += len(waiting[-1])
                if size >= _GATHERED:
                    waiting, size = [_summed(waiting, "key")], 0
        if waiting:
            table = _summed(waiting, "key")
            table = table.filter(pc.greater_equal(table["f"], min_count))
            yield from table.set_column(0, "key", table["key"].cast(pa.string())).to_batches(max_chunksize=100_000)
    return run


def count_phrases(docs: DataFrame, folder: str, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """Words by language (``lang``, ``n``) and all phrases of up to ``max_words`` words that
    occur ``min_count`` times or more (``lang``, ``phrase``, ``words``, ``f``).

    ``docs`` has ``lang`` and ``text``; ``folder`` is new and shared, and keeps the counts.
    """
    spark = docs.sparkSession
    docs.mapInArrow(_sketch(max_words), _SKETCH).write.parquet(f"{folder}/counters")
    counters = spark.read.schema(_SKETCH).parquet(f"{folder}/counters")
    totals = counters.filter("lang IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    slices = counters.filter("slice IS NOT NULL").select("slice", "counts").repartition("slice")
    marks, size = np.zeros((1 << COUNTER_BITS) // 8, np.uint8), 1 << (_SLICE_BITS - 3)
    for row in slices.mapInArrow(_frequent_slices(min_count), "slice int, marks binary").collect():
        marks[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["marks"], np.uint8)

    sent = spark.sparkContext.broadcast(marks)
    packs = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = docs.mapInArrow(_count_texts(sent, max_words, packs), _PACKED).repartition("pack").mapInArrow(
        _frequent(min_count), "key string, f long")
    phrase = F.substring_index("key", "\n", -1)
    counted = counted.select(
        F.expr("left(key, length(key) - length(substring_index(key, '\n', -1)) - 1)").alias("lang"), phrase.alias("phrase"),
        F.size(F.split(phrase, " ")).alias("words"), "f")
    # Scores read these counts several times.
    counted.write.parquet(f"{folder}/counted")
    sent.destroy()
    return totals, spark.read.parquet(f"{folder}/counted")


# ------------------------------------------------------------ scores

def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener their words stand together
    than their parts suggest.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are
    ignored and repeated rows count again.  A phrase has 2 to ``max_words`` words within one
    piece of text between marks, and occurs ``a >= min_count`` times.  Cut after its first
    words, the parts occur ``l`` and ``r`` times, and the score is ``a * a / (l * r)`` in
    millionths, rounded down; the lowest-scoring cut counts, the first of equal ones.
    Phrases that lie in one longer phrase at least ``covered_percent`` of the time are left
    out.  Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the language's words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    folder = f"{shared_root(docs.sparkSession)}/phrases-{uuid.uuid4().hex}"
    totals, counted = count_phrases(texts, folder, min_count, max_words)
    phrases = counted.filter("words > 1").withColumnRenamed("f", "a")

    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    # A cut phrase travels as its two parts alone.
    cuts = phrases.select("lang", "a", F.explode(F.expr(
        "transform(sequence(1, words - 1), k -> struct(k, array_join(slice(split(phrase, ' '), 1, k), ' ') AS left,"
        " array_join(slice(split(phrase, ' '), k + 1, words - k), ' ') AS right))")).alias("cut")).select("lang", "a", "cut.*")
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("phrase", F.concat_ws(" ", "left", "right"))
    whole = lambda name: F.col(name).cast("decimal(16,0)")
    # a is at most l and r, so the quotient is a million at most.
    cuts = cuts.withColumns({"top": whole("a") * whole("a") * F.lit(1_000_000).cast("decimal(7,0)"), "low": whole("l") * whole("r")})
    cuts = cuts.withColumn("score", F.expr("top div low"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.filter("words > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " first -> array_join(slice(split(phrase, ' '), first, size), ' '))))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
