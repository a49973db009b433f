"""Fast, exact encoding of whole texts with a public tokenizer file.

A word and the white space before it are always tokenized on their own, so each
distinct piece is encoded once by the tokenizer and texts are put together from
the stored results.  The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"

# Unicode white space, as the tokenizers' own patterns see it.
_SPACE = "\t-\r \x85\xa0  -     　"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# A plain word: Latin letters (but for the dotted capital I, which has no single
# lower-case letter), perhaps after a space or line break and before punctuation.
_PLAIN = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?#$*%&|<>]*)")

# Stored pieces per Python worker; the store starts afresh when it is full.
STORED_PIECES = 1_500_000


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: bytes
    that print stand for themselves, the others for characters from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in prints]
    return {byte: 256 + i for i, byte in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """The ids of pieces, as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._lower_case = self._tokenizer.normalizer is not None
        self.vocabulary = self._tokenizer.get_vocab_size()

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if plain:
            # The tokenizer splits such a piece into the word and the punctuation.
            lead, word, tail = plain.groups()
            found = b""
            if self._lower_case:
                word = word.lower()
            elif lead == " ":
                word = lead + word
            elif lead:
                found = self[lead]
            letters = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            found += array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()
            if tail:
                found += self[tail]
        else:
            found = array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) >= STORED_PIECES:
            self.clear()
        self[piece] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        return b"".join(map(self.__getitem__, _PIECES.findall(text))) if text else b""


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker; tasks share what it has stored."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
