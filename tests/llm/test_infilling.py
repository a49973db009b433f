"""Fill-in-the-middle against cuts made on characters, and back to the exact texts."""
import re
from hashlib import sha256

import numpy as np
import pytest
from corpora import empty_documents, odd_documents, prose
from pyspark.sql import functions as F

from feedforge.llm import infilling

TOKENS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def plain_rearrangement(text, doc_id, unit):
    text = text or ""
    units = list(text) if unit == "character" else re.findall(TOKENS, text)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= 90 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    start, end = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:start], units[start:end], units[end:]))
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["token", "character"])
def test_equal_to_cuts_on_characters(spark, unit):
    odd = ["é", " x", "a  ", "日本 語\u3000x 😀\n\n😀 ", "has <M> inside", "<", "ends with <S", "M> begins", "\x00 \x1c", "<P" * 9]
    docs = odd_documents(spark, [*odd, *(prose(i, 7 * i) + " " * (i % 3) for i in range(40))])
    found = docs.select("doc_id", "text", infilling.fill_in_middle(F.col("text"), F.col("doc_id"), percent=90, unit=unit).alias("found"))
    found = found.select("doc_id", "text", "found.*", infilling.restored(F.col("found.output"), F.col("found.form")).alias("restored"))
    rows = found.collect()
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for doc_id, text, *row, restored in rows:
        assert tuple(row) == plain_rearrangement(text, doc_id, unit)
        assert restored == (text or "")


def test_no_texts(spark):
    docs = empty_documents(spark)
    assert docs.select(infilling.fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0


def test_places_of_bytes_and_characters():
    text = "aé日😀b" * 50
    places = infilling.Places(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:i].encode()) for i in chars])
    assert places.length == len(text)
    assert (places.to_bytes(chars) == in_bytes).all() and (places.to_chars(in_bytes) == chars).all()
