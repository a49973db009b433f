"""Quality rules from repetition: how much of a text repeats itself.

Words are numbered, n-grams of several lengths get rolling hashes, and the
characters inside n-grams and lines seen before in the same text are measured.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

# Largest share of a text's word characters inside repeated n-grams, by n, and
# of its lines and their characters that repeat an earlier line; published
# values of the MassiveText quality filters.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.30
LINE_CHAR_LIMIT = 0.20

MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
          " repeated_share double, base_failed boolean, kept boolean")

_FIELDS = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("repeated_share", pa.float64()),
    ("base_failed", pa.bool_()), ("kept", pa.bool_())])

_SYMBOLS = b"#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _weights() -> np.ndarray:
    """1 for each byte that begins a character other than ASCII white space."""
    weight = np.ones(256, np.int64)
    weight[0x80:0xC0] = 0
    weight[[0x20, *range(0x09, 0x0E)]] = 0
    return weight


_WEIGHT = _weights()


def _covered(hashes: np.ndarray, n: int, words: int, first: bool) -> np.ndarray:
    """Marks the words in windows of ``n`` whose hash occurs twice or more; with
    ``first`` false, the first window of each kind is left out."""
    order = np.argsort(hashes, kind="stable")
    same = np.zeros(len(order) + 1, bool)
    ranked = hashes[order]
    np.equal(ranked[1:], ranked[:-1], out=same[1:-1])
    repeated = order[same[:-1] | same[1:]] if first else order[same[:-1]]
    if not len(repeated):
        return np.zeros(words, bool)
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + n, -1)
    return np.cumsum(change[:-1]) > 0


@dataclass
class Repetition:
    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0
    repeated_share: float = 0.0
    base_failed: bool = True
    kept: bool = False


def measure(text: str | None) -> Repetition:
    """All counts and the verdict for one text; a null text has no words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return Repetition(n_symbols=sum(map(data.count, (bytes([s]) for s in _SYMBOLS))))
    weight = _WEIGHT[np.frombuffer(data, np.uint8)]
    count = len(words)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, count)
    found = Repetition(n_words=count, word_chars=int(weight.sum()),
                       n_symbols=sum(map(data.count, (bytes([s]) for s in _SYMBOLS))))

    lines, line_chars, repeated_chars, kinds = 0, 0, 0, set()
    for line in data.split(b"\n"):
        if line.strip():
            lines += 1
            line_chars += len(line)
            if line in kinds:
                found.n_dup_lines += 1
                repeated_chars += len(line)
            kinds.add(line)
    kept = found.n_dup_lines <= LINE_LIMIT * lines and repeated_chars <= LINE_CHAR_LIMIT * line_chars

    space = np.zeros(len(data) + 1, bool)
    space[0] = True
    raw = np.frombuffer(data, np.uint8)
    space[1:] = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
    chars = np.add.reduceat(weight, np.flatnonzero(space[:-1] & ~space[1:]))

    rolling = ids
    for n in range(2, min(max(NGRAM_LIMITS), count) + 1):
        rolling = rolling[:-1] * _BASE + ids[n - 1:] + np.uint64(1)
        if n == WINDOW:
            found.n_repeat_words = int(_covered(rolling, n, count, first=True).sum())
        if n in NGRAM_LIMITS:
            if n > WINDOW and not found.n_repeat_words:
                break  # longer n-grams repeat only where shorter ones do
            share = float(chars[_covered(rolling, n, count, first=False)].sum() / found.word_chars)
            found.repeated_share = max(found.repeated_share, share)
            kept = kept and share <= NGRAM_LIMITS[n]
    found.base_failed = count < MIN_WORDS or 100 * found.n_repeat_words > MAX_REPEAT_PERCENT * count
    found.kept = kept and not found.base_failed
    return found


def repetition(text: Column) -> Column:
    """Repetition counts and verdict of each text, as a struct of ``SCHEMA``.

    A null, empty or blank text has no words and is rejected.  Every text is read
    whole, whatever its length; equal texts get equal results.
    """
    @F.arrow_udf(SCHEMA)
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([vars(measure(t.as_py())) for t in texts], _FIELDS)

    return run(text)
