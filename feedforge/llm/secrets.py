"""Secret scans: fixed patterns, private key blocks, and literals assigned to sensitive names.

Besides the patterns, source or configuration syntax is read as name-literal pairs, whose
literals may begin on the next line and span lines.  Names that stand for a literal pass it on to the names they
are assigned to, and a literal counts as a secret when one of its names is
sensitive and its text looks like a credential.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, functions as F

KINDS = ("assign", "access", "hex", "literal", "key")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

# A private key in its armour; one without an end is cut after its last full line.
_ARMOUR = r"\x20(?:[A-Z0-9]+\x20)*?PRIVATE\x20KEY(?:\x20BLOCK)?-----"
_KEY = re.compile(rf"""-----BEGIN{_ARMOUR}(?:(?:(?!-----BEGIN).)*?-----END{_ARMOUR}|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{{16,}}+)++)""", re.DOTALL)

# A name and an operator, then terms joined by "+" or side by side.  A literal in plain
# quotes ends before an empty line at the latest, as its quote may be a stray one.
_INSIDE = r"\\.|\n(?![ \t\r]*\n)"
_LITERAL = (r"""(?:[bBfFrRuU]{0,2}(?:\"{3}(?:[^\\]|\\.)*?\"{3}|'{3}(?:[^\\]|\\.)*?'{3}"""
            rf"""|"(?:[^"\\\n]|{_INSIDE})*+"|'(?:[^'\\\n]|{_INSIDE})*+'|`[^`]*+`))""")
_BARE = r"""[^\s"'#;,(){}\[\]+]++"""
_NAME = re.compile(r"""(?<![\w.$-])([A-Za-z_][\w.-]*+)["'\]]*[ \t]*(?::=|=>|=(?!=)|:(?![:/]))""", re.ASCII)
_VALUE = re.compile(rf"""(?:[ \t]*+(?:[(\\][ \t]*+)?(?:\r?\n[ \t]*+)?{_LITERAL}(?![ \t]*:)|[ \t]*+{_BARE})"""
                    rf"""(?:\s*+\+\s*+(?:{_LITERAL}|{_BARE})|\s++{_LITERAL}(?!\s*[:=]))*+""", re.ASCII | re.DOTALL)
_TERMS = re.compile(f"{_LITERAL}|{_BARE}", re.ASCII | re.DOTALL)
_QUOTE = re.compile(r"""[bBfFrRuU]{0,2}(\"{3}(?=.*\"{3}\Z)|'{3}(?=.*'{3}\Z)|["'`])""", re.DOTALL)
_OPERATOR = re.compile("[=:]")
_REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.-]*)\}?", re.ASCII)
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.ASCII)

# How strongly a word or pair of words in a name points to a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0,
    "credential": 1.0, "credentials": 1.0, "apikey": 1.0, "api key": 1.0, "private key": 1.0,
    "access key": 1.0, "secret key": 1.0, "signing key": 1.0, "encryption key": 1.0,
    "client secret": 1.0, "auth key": 1.0, "pass": 0.8, "auth": 0.7, "authorization": 0.8,
}
PLACEHOLDERS = {"changeme", "example", "placeholder", "redacted", "undefined", "required", "optional", "string"}
MIN_SCORE = 0.5


def sensitivity(name: str) -> float:
    """The highest weight among a name's words and neighbouring word pairs."""
    words = [w.lower() for w in _WORDS.findall(name)]
    pairs = [" ".join(pair) for pair in zip(words, words[1:])]
    return max((SENSITIVE.get(w, 0.0) for w in words + pairs), default=0.0)


def plausibility(literal: str, named: bool = False) -> float:
    """0 to 1: how much a literal looks like a credential rather than a word.

    ``named`` literals are quoted and belong to a name that says credential outright, so
    they may be phrases or hold a single kind of character.
    """
    if len(literal) < 6 or literal.lower() in PLACEHOLDERS or literal[0] in "<$%{":
        return 0.0
    if not named and re.search(r"\s", literal):
        return 0.0
    size = len(literal)
    bits = -sum(c / size * math.log2(c / size) for c in Counter(literal).values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, bits / 3) * (1.0 if named or kinds >= 2 else 0.4)


def _assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name and look like credentials.

    All assignments are read first.  A name stands for its last value before its use, or for
    every later one where it has none yet.  Then each sensitive name follows its values back to
    their literals, the most sensitive first, so that every assignment is visited once.
    """
    values: list[tuple[list, list, list]] = []  # literals, earlier assignments and unknown names of each assignment
    latest: dict[str, int] = {}
    assigned: defaultdict[str, list[int]] = defaultdict(list)
    sensitive: defaultdict[float, list[int | str]] = defaultdict(list)
    place = 0
    while operator := _OPERATOR.search(text, place):
        # Names are looked for in every line, also within a literal that spans lines.
        start = text.rfind("\n", place, operator.start()) + 1 or place
        place = text.find("\n", operator.start())
        place = len(text) if place < 0 else place
        while start < place and (name := _NAME.search(text, start, place)):
            value = _VALUE.match(text, name.end())
            start = value.end() if value else name.end()
            if not value:
                continue
            literals, earlier, unknown = [], [], []
            for term in _TERMS.finditer(text, value.start(), value.end()):
                named = _REFERENCE.fullmatch(term[0])
                if named and named[1] in latest:
                    earlier.append(latest[named[1]])
                elif quote := _QUOTE.match(term[0]):
                    literals.append((term.start() + quote.end(), term.end() - len(quote[1]), True))
                elif named:
                    unknown.append((named[1], term.start(), term.end()))
                else:
                    literals.append((term.start(), term.end(), False))
            latest[name[1]] = len(values)
            assigned[name[1]].append(len(values))
            if weight := sensitivity(name[1]):
                sensitive[weight].append(len(values))
            values.append((literals, earlier, unknown))
    secret, seen = set(), set()
    for weight in sorted(sensitive, reverse=True):
        follow = sensitive[weight]
        while follow:
            source = follow.pop()
            if source in seen:
                continue
            seen.add(source)
            if isinstance(source, str):
                follow += assigned[source]
                continue
            literals, earlier, unknown = values[source]
            follow += earlier + [name for name, _, _ in unknown if name in assigned]
            # A bare word that is never assigned is a literal itself.
            for s, e, quoted in literals + [(s, e, False) for name, s, e in unknown if name not in assigned]:
                if weight * plausibility(text[s:e], quoted and weight == 1) >= MIN_SCORE:
                    secret.add((s, e))
    return sorted(secret)


def find_secrets(text: str | None) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, value_start)`` of every secret, in order of start, then kind."""
    if not text:
        return []
    found = [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    if "PRIVATE KEY" in text:
        found += [(m.start(), 4, m.end(), m.start()) for m in _KEY.finditer(text)]
    if "=" in text or ":" in text:
        base = sorted((s, e) for s, _, e, _ in found)
        starts, reach = [s for s, _ in base], [0, *accumulate((e for _, e in base), max)]
        found += [(s, 3, e, s) for s, e in _assigned_literals(text) if reach[bisect_right(starts, s)] < e]
    return sorted(found)


def mask(text: str | None, mark: str = "<masked>") -> str | None:
    """The text with each secret's value replaced by ``mark``."""
    if not text:
        return text
    parts, done = [], 0
    for start, end in sorted((value, end) for _, _, end, value in find_secrets(text)):
        if end > done:
            if start >= done:
                parts += [text[done:start], mark]
            done = end
    return "".join([*parts, text[done:]])


def _joined(spans: list) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def secret_spans(text: Column) -> Column:
    """Secrets of each text: counts by fixed pattern, the digest of those spans, and
    all spans as ``kind:start:end`` in code points.

    A null or empty text has no secrets: counts of zero, an empty list, and the
    digest of nothing.  Texts are scanned whole.
    """
    @F.arrow_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = find_secrets(text.as_py())
            base = [s for s in found if s[1] < 3]
            count = Counter(s[1] for s in base)
            rows.append({"n_assign": count[0], "n_access": count[1], "n_hex": count[2],
                         "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(), "spans": _joined(found)})
        return pa.array(rows, pa.struct([("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                                         ("base_sha256", pa.string()), ("spans", pa.string())]))

    return run(text)


def mask_secrets(text: Column) -> Column:
    """Each text with the values of its secrets masked; null stays null."""
    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py()) for t in texts], pa.string())

    return run(text)
