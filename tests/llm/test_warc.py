"""Web archives: round trips, and damaged or foreign archives."""
import io
import os
import struct

import pytest
import zstandard
from corpora import prose

from feedforge.llm import warc
from feedforge.llm.files import open_folder

SCHEMA = "page_id long, url string, html string, digest string, payload long"
DATE = "2024-01-01T00:00:00Z"


def test_round_trip(spark, tmp_path):
    page = f"<p>{prose(1, 2000)}</p>"
    texts = [(5, page), (3, page), (9, page), (None, page), (1, None), (2, ""), (4, "é\r\n\r\nWARC/1.1"), (6, "x"), (6, "x"),
             (None, "only without ids"), (None, "only without ids"), *((i, f"<p>{prose(i, 80)}</p>") for i in range(20, 60))]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i}\r\nFake: é", html, "x", 1) for i, html in texts], SCHEMA)
    folder = f"{tmp_path}/archives"
    warc.write_archives(pages, folder)
    records = warc.read_archives(spark, folder)
    rows = records.select(warc.page_id(records.record_id).alias("id"), warc.page_id(records.refers_to).alias("first"), "*").collect()
    assert not any(r.error for r in rows)
    first = {page: 3, "": 1, "x": 6}
    key = lambda row: [str(value) for value in row]
    want = []
    for i, html in texts:
        data = (html or "").encode()
        refers = first.get(html or "")
        revisit = refers is not None and i != refers
        want.append((i, refers if revisit else None, "revisit" if revisit else "response", len(data), warc.digest(data),
                     None if revisit else data))
    assert sorted(((r.id, r.first, r.record_type, r.payload_bytes, r.payload_digest, r.payload) for r in rows), key=key) == sorted(want, key=key)
    assert {r.url for r in rows if r.id in (1, 3)} == {None, "http://x/3%0D%0AFake:%20é"}


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", html, "x", 1) for i, html in enumerate(["ab", "ab", "abc", "abc"])], SCHEMA)
    warc.write_archives(pages, f"{tmp_path}/a", min_revisit_bytes=3)
    kinds = {r.record_id[-1]: r.record_type for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert kinds == {"0": "response", "1": "response", "2": "response", "3": "revisit"}
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_archives_are_closed_when_full(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", prose(i, 300), "x", 1) for i in range(30)], SCHEMA).coalesce(1)
    files = warc.write_archives(pages, f"{tmp_path}/a", archive_bytes=5000).collect()
    assert len(files) > 3 and sum(f.records for f in files) == 30
    assert len([f for f in os.listdir(f"{tmp_path}/a") if f.endswith(".warc.zst")]) == len(files)
    assert {r.payload.decode() for r in warc.read_archives(spark, f"{tmp_path}/a").collect()} == {prose(i, 300) for i in range(30)}


def archive(texts):
    sink = io.BytesIO()
    writer = warc.ArchiveWriter(sink)
    for i, text in enumerate(texts):
        writer.add(warc.pack_record(f"urn:x-page:{i}", "u", text.encode(), None, DATE))
    writer.begin()
    return sink.getvalue()


def test_dictionary_stands_in_the_leading_frame():
    texts = [f"<html><body class='page'>{prose(i, 40)}</body></html>" for i in range(2000)]
    data = archive(texts)
    magic, size = struct.unpack("<II", data[:8])
    assert magic == 0x184D2A5D and size > 1000
    assert [r.payload.decode() for r in warc.ArchiveReader(io.BytesIO(data))] == texts
    # The dictionary may be compressed itself.
    packed = zstandard.ZstdCompressor().compress(data[8:8 + size])
    other = struct.pack("<II", magic, len(packed)) + packed + data[8 + size:]
    assert [r.payload.decode() for r in warc.ArchiveReader(io.BytesIO(other))] == texts


def test_damage_costs_one_record():
    texts = [prose(i, 3000) for i in range(5)]
    data = archive(texts)
    places = [i for i in range(len(data)) if data.startswith(zstandard.FRAME_HEADER, i)]
    damaged = bytearray(data)
    damaged[places[1] + 4:places[1] + 40] = b"\xff" * 36
    found = list(warc.ArchiveReader(io.BytesIO(bytes(damaged))))
    assert [r.payload.decode() for r in found if not r.error] == [texts[0], *texts[2:]] and len([r for r in found if r.error]) == 1
    *whole, last = warc.ArchiveReader(io.BytesIO(data[:-20]))
    assert [r.payload.decode() for r in whole] == texts[:4] and last.error
    assert list(warc.ArchiveReader(io.BytesIO(b""))) == []


@pytest.mark.parametrize("old,new,reason", [
    (b"WARC/1.1", b"WARK/1.1", "no WARC header"), (b"WARC-Date", b"WARC-Dote", "missing warc-date"),
    (b"WARC-Date: ", b"WARC-Date ", "missing warc-date"), (b"hello", b"hello!", "Content-Length is"), (b"hello", b"jello", "digest"),
    (b"\r\nContent-Length: 5", b"\r\nContent-Length: 6", "HTTP Content-Length is 6"), (b"msgtype=response\r\nContent-Length: ",
                                                                                 b"msgtype=response\r\nContent-Length: -", "no valid")])
def test_invalid_records(old, new, reason):
    data = warc.pack_record("urn:x-page:1", "u", b"hello", None, DATE)
    assert warc.parse_record(data).payload == b"hello" and old in data
    with pytest.raises(ValueError, match=reason):
        warc.parse_record(data.replace(old, new))


def test_spark_names_of_folders():
    assert open_folder("/a/b")[1] == open_folder("file:///a/b")[1] == "/a/b"
    assert open_folder("s3a://bucket/a?region=eu-west-1")[1] == "bucket/a"
