"""Fill-in-the-middle: texts cut in three and reordered, so that a model learns to infill.

Texts stay UTF-8 bytes.  Tokens and cuts are found on the bytes; an index of the characters
that take more than one byte converts places between bytes and characters, so plain ASCII
stretches cost nothing.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string"

_FIELDS = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output", pa.string())])


class Places:
    """Converts places in a text between bytes and characters.

    Only characters of several bytes are kept: where they begin, and how many bytes they
    and those before them take beyond one each.
    """

    def __init__(self, raw: np.ndarray):
        self.size = len(raw)
        self._bytes = np.flatnonzero(raw >= 0xC0)
        lead = raw[self._bytes]
        self._excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))))
        self._chars = self._bytes - self._excess[:-1]
        self.length = self.size - int(self._excess[-1])

    def to_chars(self, places):
        """Characters before each byte place; places lie between characters."""
        return places - self._excess[np.searchsorted(self._bytes, places)]

    def to_bytes(self, places):
        """Bytes before each character place."""
        return places + self._excess[np.searchsorted(self._chars, places)]


def token_ends(raw: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes: a word with the white space before it, and white space
    after the last word."""
    space = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(raw)) if len(raw) and space[-1] else ends


def draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four numbers below 2**32, fixed by the seed and the document's id."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))


def rearrange(text: str | None, doc_id: int | None, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
              unit: str = "token") -> tuple:
    """One text's row of ``SCHEMA``; see ``fill_in_middle``."""
    text = text or ""
    data = text.encode()
    raw = np.frombuffer(data, np.uint8)
    places = Places(raw)
    ends = token_ends(raw) if unit == "token" else None
    n = places.length if ends is None else len(ends)
    first, second, chosen, order = draws(seed, doc_id)
    if not text or chosen % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    cuts = np.sort([first % (n + 1), second % (n + 1)])
    if ends is None:
        chars, (start, end) = cuts, places.to_bytes(cuts)
    else:
        start, end = np.concatenate(([0], ends))[cuts]
        chars = places.to_chars(np.array([start, end]))
    prefix, middle, suffix = (part.decode() for part in (data[:start], data[start:end], data[end:]))
    if order % 100 < suffix_first_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return n, form, int(chars[0]), int(chars[1] - chars[0]), output


def fill_in_middle(text: Column, doc_id: Column, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   unit: str = "token") -> Column:
    """Cut ``percent`` of the texts into prefix, middle and suffix and put the middle last.

    Gives a struct of ``SCHEMA``: the text's units ``n`` (``token`` or ``character``), its
    form (``psm``: prefix first, ``spm``: suffix first, or ``plain``), the characters of
    prefix and middle, and the new text.  Cuts depend on ``seed`` and the document's id
    only, so equal ids of texts with as many units are cut alike; a null id counts as empty.
    Null, empty and not chosen texts stay as they are, and so do texts that hold one of the
    marks, which could not be restored.
    """
    @F.arrow_udf(SCHEMA)
    def run(texts: pa.Array, ids: pa.Array) -> pa.Array:
        rows = (rearrange(t.as_py(), i.as_py(), seed, percent, suffix_first_percent, unit) for t, i in zip(texts, ids))
        return pa.array([dict(zip(_FIELDS.names, row)) for row in rows], _FIELDS)

    return run(text, doc_id.cast("long"))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    def between(begin: str, end: str) -> Column:
        return F.substring_index(F.substring(output, len(begin) + 1, 2**31 - 1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    after = lambda mark, end: F.substring_index(F.substring_index(output, mark, -1), end, 1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, after(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(after(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))
