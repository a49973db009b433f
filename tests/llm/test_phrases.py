"""Collocations against counting every phrase in plain Python."""
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from corpora import prose

from feedforge.llm import phrases

SCHEMA = "phrase string, lang string, text string, n long"


def plain_collocations(docs, min_count, max_words, top, covered_percent=50):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    counts = {p: a for p, a in counts.items() if a >= min_count}
    found = []
    for (lang, *words), a in counts.items():
        longer = [b for (other, *more), b in counts.items() if other == lang and len(more) > len(words)
                  and any(more[i:i + len(words)] == words for i in range(len(more)))]
        if len(words) > 1 and not any(100 * b >= covered_percent * a for b in longer):
            parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks, rows = Counter(), set()
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.add((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


@pytest.mark.parametrize("max_words,top,trie_phrases", [(3, 40, 1_000_000), (4, 2000, 50)])
def test_equal_to_plain_counting(spark, monkeypatch, max_words, top, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    draw = random.Random(5)
    few = prose(1, 25).split() + ["Éa", "a\x01b", "日本", "x" * 300]
    rows = [(draw.choice(("de", "en", "d", None)), "".join(draw.choice(few) + draw.choice((" ", " ", "  ", "\t", ", ", ".", "\r\n", " ! "))
             for _ in range(draw.randint(0, 120)))) for _ in range(120)]
    rows += [("en", None), (None, ""), ("en", " \t"), ("en", "?!"), ("x\ny", "one two " * 50), ("en", prose(9, 3000))] + [("en", "Same Old line")] * 12
    docs = spark.createDataFrame([("clash", lang, text, 1) for lang, text in rows], SCHEMA)
    found = phrases.collocations(docs, min_count=5, max_words=max_words, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 5, max_words, top)


def test_texts_are_read_twice_however_many_phrases_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 5)
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    docs = spark.createDataFrame([("en", prose(3, 400))] * 10, "lang string, text string").mapInArrow(seen, "lang string, text string")
    assert phrases.collocations(docs, min_count=5).count() > 100
    assert read.value == 20


def test_phrases_with_the_same_hash_are_counted_apart(monkeypatch):
    monkeypatch.setattr(phrases.Words, "hashes", lambda self, language, words: (
        phrases.np.zeros(len(self.starts) - n, phrases.np.uint64) for n in range(words)))
    found = phrases._chunk_phrases(phrases.Words(b"a b a b\nc"), "en", phrases.np.full(1 << 23, 255, phrases.np.uint8), 2, 8)
    assert dict(zip(found["key"].to_pylist(), found["f"].to_pylist())) == {"en\na": 2, "en\nb": 2, "en\nc": 1, "en\na b": 2, "en\nb a": 1}


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([("a", None, None, 1)], SCHEMA)).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "_CHUNK", 200)
    text = "one two three. " * 60 + "four " * 100 + "\n" + "five six\n" * 30
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "text": text}, {"lang": "fr", "text": "deux mots"}])
    words = [(lang, w.data[s:e].tobytes().decode()) for lang, w in phrases._chunks([batch]) for s, e in zip(w.starts, w.ends)]
    assert words == [("en", w.strip(".")) for w in text.split()] + [("fr", "deux"), ("fr", "mots")]


def test_shares_hold_every_slot_within_bounds(monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 10)
    assert phrases._shares([(3, 4), (1, 6), (7, 25), (8, 1), (9, 9), (12, 1)]) == [
        (1, 3, 0, 1), (7, 7, 0, 3), (7, 7, 1, 3), (7, 7, 2, 3), (8, 9, 0, 1), (12, 12, 0, 1)]
    assert phrases._shares([]) == []


def test_trie_counts_only_its_keys():
    keys = ["en\na", "en\na b", "en\nab", "de\na", "en\nb a b"]
    trie = phrases.Trie(pa.array(keys, pa.large_string()), pa.array(range(5), pa.int64()))
    counts = phrases.np.zeros(5, int)
    for language, text in (("en", b"a b a b\na abc ab"), ("fr", b"a b")):
        words = phrases.Words(text)
        trie.count(words, language, words.starts, counts)
    assert {int(trie.ids[i]): int(counts[i]) for i in range(5)} == {0: 3, 1: 2, 2: 1, 3: 0, 4: 1}
