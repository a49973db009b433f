"""Language-model scores: word counts of the whole corpus and an attention model.

Texts are taken in blocks.  A block sends each of its distinct words once to be counted
over all training texts, and gets back the counts of words that other blocks share.  The
attention model learns from every subword of every training text: each partition trains
on its own texts, and the parameters are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F

from feedforge.llm import attention_model as model
from feedforge.llm.subwords import encoder
from feedforge.storage import materialize

FOLDS, HELD_OUT = 7, 2
# Learning rate of each round over all training texts.
RATES = (0.01, 0.006, 0.003)
STEP_WINDOWS = 16
# Share of a word's probability that comes from its count in the training texts.
COUNTED = 0.5
BLOCK_CHARS = 6_000_000

_END = b"\n"  # no word holds white space, so this stands for the end of a text
_NONE = 0xFFFF
_BLOCK = ("block long, words array<long>, trained array<int>, pieces array<int>, piece_counts array<long>,"
          " docs binary")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,"
          " score double")


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT


class _Words:
    """The words of a block's texts, numbered, each text followed by its end.

    ``lengths`` are the words of each text, ``sizes`` the subwords of each distinct word,
    and ``pieces`` those subwords laid end to end.
    """

    def __init__(self, lengths: np.ndarray, numbers: np.ndarray, sizes: np.ndarray, pieces: np.ndarray):
        self.lengths, self.numbers, self.sizes, self.pieces = lengths, numbers, sizes, pieces
        self.text_starts = np.cumsum(lengths) - lengths

    @classmethod
    def of(cls, texts: list[str | None], tokenizer: str) -> tuple[_Words, list[bytes]]:
        """The words of ``texts``, and the distinct ones by number."""
        known, index, numbers = encoder(tokenizer), {_END: 0}, []
        for text in texts:
            own = [index.setdefault(word, len(index)) for word in (text or "").encode().lower().split()]
            own.append(0)
            numbers.append(np.array(own, np.int32))
        distinct = list(index)
        pieces = [known[word.decode()] for word in distinct[1:]]
        pieces.insert(0, np.array([known.vocabulary - 1], "<u4").tobytes())
        return cls(np.fromiter(map(len, numbers), np.int64, len(numbers)), np.concatenate(numbers),
                   np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4,
                   np.frombuffer(b"".join(pieces), "<u4").astype(np.int32)), distinct

    def pack(self, doc_ids: list[int | None]) -> bytes:
        """The words and the ids of their texts, compressed."""
        # Equal bytes of all numbers lie together, which packs them closer.
        numbers = self.numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.ravel()
        row = pa.RecordBatch.from_arrays(
            [pa.array([doc_ids], pa.list_(pa.int64())), *(pa.array([v]) for v in (self.lengths, numbers, self.sizes, self.pieces))],
            ["doc_ids", "lengths", "numbers", "sizes", "pieces"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, row.schema) as stream:
            stream.write_batch(row)
        return zstandard.ZstdCompressor(level=1).compress(sink.getvalue())

    @classmethod
    def unpack(cls, packed: bytes) -> tuple[_Words, list[int | None]]:
        row = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(packed)).read_next_batch()
        doc_ids, lengths, numbers, sizes, pieces = (column.values for column in row.columns)
        numbers = np.ascontiguousarray(numbers.to_numpy().reshape(4, -1).T).view("<i4").ravel()
        return cls(lengths.to_numpy(), numbers, sizes.to_numpy(), pieces.to_numpy()), doc_ids.to_pylist()

    def stream(self) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of all texts, -1 before each, and the number of ids of each text."""
        sizes = self.sizes[self.numbers]
        starts = (np.cumsum(self.sizes) - self.sizes)[self.numbers]
        steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = self.pieces[np.repeat(starts, sizes) + steps]
        lengths = np.add.reduceat(sizes, self.text_starts)
        return np.insert(ids, np.cumsum(lengths) - lengths, -1), lengths


def _training_windows(words: _Words, training: np.ndarray) -> np.ndarray:
    """Subword ids before and in every window of the training texts."""
    ids, lengths = words.stream()
    read, scored = model.windows(lengths)
    places = np.concatenate((read, scored), 1)[np.repeat(training, -(-lengths // model.SCORED))]
    return np.where(places < 0, -2, ids[places])


def _blocks(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        names = [field.split()[0] for field in _BLOCK.split(", ")]
        schema = pa.schema(list(zip(names, (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()),
                                            pa.list_(pa.int64()), pa.binary()))))
        number = TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        texts: list[str | None] = []

        def block() -> pa.RecordBatch:
            words, distinct = _Words.of(texts, tokenizer)
            training = np.array([not is_held_out(i) for i in ids])
            trained = np.bincount(words.numbers[np.repeat(training, words.lengths)], minlength=len(distinct))
            pieces = np.bincount(words.pieces, np.repeat(trained, words.sizes)).astype(np.int64)
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
            values = [number, hashes.view(np.int64), trained.astype(np.int32), np.flatnonzero(pieces).astype(np.int32),
                      pieces[pieces > 0], words.pack(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_CHARS:
                    yield block()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    return run


def _trainer(start: dict[str, np.ndarray], known: model.Vocabulary, rate: float):
    """Trains on a partition's texts; gives each parameter times the windows seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0

        def steps():
            nonlocal seen
            for batch in batches:
                for packed in batch.column(0):
                    words, doc_ids = _Words.unpack(packed.as_py())
                    ids = _training_windows(words, np.array([not is_held_out(i) for i in doc_ids]))
                    ids = ids[np.random.default_rng(len(ids)).permutation(len(ids))]
                    for first in range(0, len(ids), STEP_WINDOWS):
                        part = ids[first:first + STEP_WINDOWS]
                        seen += len(part)
                        yield part[:, :-model.SCORED], part[:, -model.SCORED:]

        fitted = model.train(start, known, steps(), rate)
        if seen:
            values = np.concatenate([v.ravel() for v in fitted.values()]).astype(float) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values),
                                              pa.array(np.full(len(values), seen))], ["place", "total", "seen"])

    return run


def _fit(docs: DataFrame, known: model.Vocabulary) -> dict[str, np.ndarray]:
    fitted = model.start_parameters(known)
    for rate in RATES:
        means = (docs.mapInArrow(_trainer(fitted, known, rate), "place long, total double, seen long")
                 .groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("value")).toPandas())
        if len(means):
            flat = means.sort_values("place")["value"].to_numpy(np.float32)
            bounds = np.cumsum([v.size for v in fitted.values()])[:-1]
            fitted = {name: part.reshape(v.shape) for (name, v), part in zip(fitted.items(), np.split(flat, bounds))}
    return fitted


def _scorer(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, known, total, distinct = sent.value
        for batch in batches:
            for packed, trained, places, shared in zip(*map(batch.column, ("docs", "trained", "places", "counts"))):
                words, doc_ids = _Words.unpack(packed.as_py())
                counts = trained.values.to_numpy().astype(np.int64)
                if places.is_valid and len(places):
                    counts[places.values.to_numpy()] = shared.values.to_numpy()
                ids, lengths = words.stream()
                logs = np.delete(model.log_probabilities(fitted, known, ids, lengths), np.cumsum(lengths + 1) - lengths - 1)
                sizes = words.sizes[words.numbers]
                by_word = np.add.reduceat(logs.astype(float), np.cumsum(sizes) - sizes) + np.log(1 - COUNTED)
                with np.errstate(divide="ignore"):
                    by_count = np.log(COUNTED * counts / max(1, total))
                by_word = np.logaddexp(by_word, by_count[words.numbers]) / np.log(10)
                base = np.log10((counts + 1) / (total + distinct + 1))
                starts = words.text_starts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array([is_held_out(i) for i in doc_ids]), pa.array(words.lengths),
                     pa.array(np.add.reduceat((counts > 0)[words.numbers].astype(np.int64), starts)),
                     pa.array(np.full(len(starts), total)), pa.array(np.add.reduceat(base[words.numbers], starts)),
                     pa.array(np.add.reduceat(by_word, starts))],
                    [field.split()[0] for field in SCORES.split(", ")])

    return run


def score(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text, by smoothed word counts and by the model.

    Texts whose id has the remainder ``HELD_OUT`` take no part in training.  The model
    mixes, for every word, its share of the training words and the attention model's
    probability of its subwords.  A null or empty text is its end alone; texts without an
    id are trained on; repeated rows each get a row.
    """
    spark = docs.sparkSession
    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    blocks = materialize(columns.mapInArrow(_blocks(tokenizer), _BLOCK))
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "trained")).alias("place", "word")).select(
        "block", "place", F.col("word.words").alias("word"), F.col("word.trained").alias("own"))
    counts = materialize(words.filter("own > 0").groupBy("word").agg(F.sum("own").alias("count")))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    shared = (words.join(counts, "word").filter("count <> own")
              .groupBy("block").agg(F.collect_list(F.struct("place", "count")).alias("shared")))

    size = encoder(tokenizer).vocabulary
    pieces = (blocks.select(F.explode(F.arrays_zip("pieces", "piece_counts")).alias("piece")).groupBy("piece.pieces")
              .agg(F.sum("piece.piece_counts").alias("count")).toPandas())  # one row a vocabulary entry at most
    seen = np.zeros(size, np.int64)
    seen[pieces["pieces"].to_numpy(np.int64)] = pieces["count"].to_numpy(np.int64)
    known = model.Vocabulary(seen)
    fitted = _fit(blocks.select("docs"), known)

    sent = spark.sparkContext.broadcast((fitted, known, int(total), int(distinct)))
    return (blocks.select("block", "docs", "trained").join(shared, "block", "left")
            .select("docs", "trained", F.col("shared.place").alias("places"), F.col("shared.count").alias("counts"))
            .mapInArrow(_scorer(sent), SCORES))
