"""Benchmark decontamination: passages of benchmark items found in documents.

A passage leaks when some stretch of an item, ``length`` characters or the whole of
a shorter item, occurs in a document within the edit budget.  By the q-gram lemma
such a match shares a least number of q-grams in a narrow band of diagonals, so
shared q-grams are counted in overlapping bands, and only regions with enough of
them are verified by banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

Q = 10
LENGTH = 80
ERROR_RATE = 0.05
# Diagonals in a band; half of it must hold the edit budget, as bands overlap by half.
_BAND = 16
_TABLE_BITS = 22
# Characters of benchmark text in one block; each block is sent to the executors in turn.
BLOCK_CHARS = 4_000_000
# Characters of documents searched at once within a task.
_CHUNK = 2_000_000

LEAKS = "doc_id long, item_id long, doc_start long, doc_end long, item_start long, edits long"


def _fold(text: str) -> str:
    """Lower case, white space as single spaces; every character keeps its place."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    return lower


def _letters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").copy()
    codes[(codes >= 0x09) & (codes <= 0x0D) | (codes == 0xA0)] = 0x20
    return codes


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Rolling 32-bit hash of the ``Q`` characters from each place on."""
    pair = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    four = pair[:-2] * np.uint32(0x85EBCA6B) + pair[2:]
    eight = four[:-4] * np.uint32(0xC2B2AE35) + four[4:]
    mixed = eight[:-2] * np.uint32(0x27D4EB2F) + pair[8:]
    return mixed ^ (mixed >> np.uint32(15))


class Benchmark:
    """The q-gram index of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], length: int = LENGTH, error_rate: float = ERROR_RATE):
        folded = [(i, _letters(_fold(text))) for i, text in items if text and len(text) >= Q]
        self.ids = [i for i, _ in folded]
        self.texts = [codes for _, codes in folded]
        self.lengths = np.array([min(length, len(c)) for c in self.texts], np.int64)
        # As many edits as the lemma still leaves a shared q-gram for.
        self.budgets = np.minimum((error_rate * self.lengths).astype(np.int64), (self.lengths - Q) // Q)
        self.needed = self.lengths - Q + 1 - Q * self.budgets
        if not folded:
            return
        hashes = np.concatenate([_hashes(c) for c in self.texts])
        sizes = [len(c) - Q + 1 for c in self.texts]
        order = np.argsort(hashes, kind="stable")
        self._item = np.repeat(np.arange(len(sizes)), sizes)[order]
        self._place = np.concatenate([np.arange(n) for n in sizes])[order]
        self._hash, self._first, self._count = np.unique(hashes[order], return_index=True, return_counts=True)
        self._seen = np.zeros(1 << _TABLE_BITS, bool)
        self._seen[self._hash >> np.uint32(32 - _TABLE_BITS)] = True

    def _shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, place in the item and place in ``codes`` of every shared q-gram."""
        hashes = _hashes(codes)
        places = np.flatnonzero(self._seen[hashes >> np.uint32(32 - _TABLE_BITS)])
        at = np.minimum(np.searchsorted(self._hash, hashes[places]), len(self._hash) - 1)
        hit = self._hash[at] == hashes[places]
        places, at = places[hit], at[hit]
        counts = self._count[at]
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        entry = np.repeat(self._first[at], counts) + steps
        return self._item[entry], self._place[entry], np.repeat(places, counts)

    def _regions(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, middle diagonal and place of regions with enough shared q-grams."""
        item, place, spot = self._shared(codes)
        diagonal = spot - place + (1 << 20)
        width = int(self.budgets.max()) + 1
        for shift in (0, _BAND // 2):
            band = (diagonal + shift) // _BAND
            key = item.astype(np.int64) << 40 | band
            order = np.argsort(key, kind="stable")
            ranked, spots, items = key[order], spot[order], item[order]
            reach = self.needed[items] - 1
            last = np.arange(len(order)) + reach
            fits = last < len(order)
            last = np.minimum(last, len(order) - 1)
            near = spots[last] - spots <= self.lengths[items] + width
            for i in np.flatnonzero(fits & near & (ranked[last] == ranked)).tolist():
                yield int(items[i]), int(diagonal[order[i]]) - (1 << 20), int(spots[i])

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Leaks in texts laid end to end (text ``i`` begins at ``bounds[i]``): the text's
        number, the item, start and end in the text, start in the item, and edits; the
        closest and then first one for each text and item."""
        if not self.ids or len(codes) < Q:
            return
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        done: set[tuple[int, int, int, int]] = set()
        for item, diagonal, spot in self._regions(codes):
            text = int(np.searchsorted(bounds, spot, "right")) - 1
            length, begin = int(self.lengths[item]), int(bounds[text])
            block = (spot - begin) // length
            region = (text, item, diagonal // _BAND, block)
            if region in done or best.get((text, item), (1,))[0] == 0:
                continue
            done.add(region)
            found = self._verify(codes[begin:bounds[text + 1] - 1], item, diagonal - begin, block * length)
            if found and found < best.get((text, item), (1 << 30,)):
                best[text, item] = found
        for (text, item), (edits, start, end, place) in sorted(best.items()):
            yield text, self.ids[item], start, end, place, edits

    def _verify(self, text: np.ndarray, item: int, diagonal: int, block: int):
        """Best alignment, near ``diagonal``, of a stretch of the item to the text: edits,
        start, end and place in the item, or None beyond the budget.

        All stretches that reach into the text's block from ``block`` on, as long as a
        stretch, are aligned side by side, one row of the banded table at a time.
        """
        length, budget, whole = int(self.lengths[item]), int(self.budgets[item]), self.texts[item]
        skip = max(0, -diagonal)
        size = min(len(whole), len(text) - diagonal) - skip
        equal = np.zeros(size + 2, bool)
        equal[1:-1] = whole[skip:skip + size] == text[diagonal + skip:diagonal + skip + size]
        turns = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
        exact = turns[turns[:, 1] - turns[:, 0] >= length]
        if len(exact):
            place = skip + int(exact[0, 0])
            return 0, diagonal + place, diagonal + skip + int(exact[0, 1]), place
        low = max(0, block - diagonal - length - _BAND)
        starts = np.arange(low, max(low, min(len(whole) - length, block - diagonal + length + _BAND)) + 1)
        starts = starts[starts + length <= len(whole)]
        if not len(starts):
            return None
        reach = _BAND + budget
        padded = np.concatenate((np.zeros(reach, np.uint32), text, np.zeros(2 * reach + length, np.uint32)))
        columns = np.arange(2 * reach + 1)
        far = 4 * length
        # Cell (k, c): least edits for the first rows of stretch k, ending at diagonal c.
        weight = 1 << 20  # edits and the starting column in one number, so both are minimized
        cells = np.tile(columns, (len(starts), 1))
        first = starts + diagonal - reach  # text place of column 0, row 0
        for row in range(length):
            at = first[:, None] + row + columns
            inside = (at >= 0) & (at < len(text))
            letters = padded[np.clip(at + reach, 0, len(padded) - 1)]
            same = (letters == whole[starts + row][:, None]) & inside
            step = cells + np.where(same, 0, np.where(inside, weight, far * weight))
            down = np.concatenate((cells[:, 1:], np.full((len(starts), 1), far * weight)), 1) + weight
            cells = np.minimum(step, down)
            # A run of text letters left out costs one edit each.
            cells = np.minimum.accumulate(cells - columns * weight, axis=1) + columns * weight
        total = cells.min(1)
        k = int(total.argmin())
        count, column = int(total[k]) // weight, int(total[k]) % weight
        if count > budget:
            return None
        start = max(0, int(first[k]) + column)
        end = min(len(text), int(first[k]) + length + int(cells[k].argmin()))
        return count, start, end, int(starts[k])


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    part, first, size = [], 0, 0
    for i, text in enumerate(texts):
        part.append(_fold(text.as_py() or ""))
        size += len(part[-1])
        if size >= _CHUNK:
            yield first, part
            part, first, size = [], i + 1, 0
    if part:
        yield first, part


def find_leaks(texts: pa.Array, benchmark: Benchmark) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Leaks in a batch of texts; see ``Benchmark.search``."""
    for first, part in _chunks(texts):
        codes = _letters("\0".join([*part, ""]))
        bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in part])))
        for text, *leak in benchmark.search(codes, bounds):
            yield first + text, *leak


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size."""
    items, size = [], 0
    for row in benchmark.select(id_column, text_column).toLocalIterator():
        if row[0] is not None:
            items.append((row[0], row[1]))
            size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield Benchmark(items)
            items, size = [], 0
    yield Benchmark(items)


def leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage.

    ``doc_start``, ``doc_end`` and ``item_start`` place the closest match, in
    characters.  Letter case and the kind of white space don't count.  Clean
    documents, null and empty texts give no row; items shorter than a q-gram are no
    evidence and match nothing; repeated documents each get their rows.
    """
    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = None
    for block in _blocks(benchmark, item_id_column, item_text_column):
        part = columns.mapInArrow(_lister(docs.sparkSession.sparkContext.broadcast(block)), LEAKS)
        found = part if found is None else found.union(part)
    return found


def is_leaked(text: Column, benchmark: DataFrame, item_id_column: str = "item_id",
              item_text_column: str = "text") -> Column:
    """Whether a text holds a passage of any benchmark item; false for null texts."""
    found = F.lit(False)
    for block in _blocks(benchmark, item_id_column, item_text_column):
        found = found | _tester(benchmark.sparkSession.sparkContext.broadcast(block))(text)
    return found


def _lister(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in LEAKS.split(", ")]
        for batch in batches:
            ids = batch.column(0)
            rows = [(ids[i].as_py(), *leak) for i, *leak in find_leaks(batch.column(1), sent.value)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(6)], names)

    return run


def _tester(sent):
    @F.arrow_udf("boolean")
    def run(texts: pa.Array) -> pa.Array:
        hit = np.zeros(len(texts), bool)
        hit[[i for i, *_ in find_leaks(texts, sent.value)]] = True
        return pa.array(hit)

    return run
