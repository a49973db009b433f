"""Payloads that are long, broken or extreme: each gives rows or a reject, never a failed job."""
import json

import pytest
from pyspark.sql import functions as F

from feedforge.functions.times import with_parsed_time
from feedforge.operators.cleaning import complete_counts, height_cm
from feedforge.operators.joins import overlay_attributes
from feedforge.sources import xlsx
from feedforge.sources.payloads import with_json


def payloads(spark, *bodies):
    rows = [(str(i), "s", bytearray(b.encode()), "https://example.com/a/") for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id string, source_id string, content binary, url string")


@pytest.mark.parametrize("text,valid", [('{"a":1}', True), ('{"a":1} rest', False), ('{"a":1},{"a":2}', False), ("", False),
                                        ("3", True), ("null", True), ('{"a":', False)])
def test_json_is_one_whole_value(spark, text, valid):
    body = with_json(spark.createDataFrame([(text,)], "t string"), F.col("t"), "b").select(F.to_json("b").alias("b")).first().b
    assert (body is not None) == valid and (not valid or json.loads(body) == json.loads(text))


def test_extreme_counts_give_null(spark):
    df = spark.createDataFrame([(2147483647, -5, None), (10, 3, None)], "capacity int, num_free int, num_occupied int")
    assert [r.num_occupied for r in complete_counts(df).collect()] == [None, 7]


def test_heights_are_cut_not_rounded(spark):
    df = spark.createDataFrame([("1.9999999 m",), ("2,01",), ("0.001",)], "h string")
    assert [r[0] for r in df.select(height_cm(F.col("h"))).collect()] == [199, 201, None]


@pytest.mark.parametrize("stored,text", [("1E-05", "0.00001"), ("1e16", "10000000000000000"), ("54.0", "54"), ("-0", "0"),
                                         ("12345678901234567890", "12345678901234567890"), ("0.10000000000000001", "0.1")])
def test_workbook_numbers(stored, text):
    assert xlsx.number_text(stored) == text


def test_time_offsets(spark):
    texts = ["2024-03-05T10:00:00+0100", "2024-03-05T10:00:00+01:00", "2024-03-05T10:00:00+99:99", "2024-03-05T10:00:60Z"]
    df = spark.createDataFrame([(t, "UTC") for t in texts], "t string, z string")
    seen = with_parsed_time(with_parsed_time(df, "t", "z", "any"), "t", "z", "strict", colon=True).collect()
    assert [r.any is not None for r in seen] == [True, True, False, False]
    assert [r.strict is not None for r in seen] == [False, True, False, False]


def test_only_supplied_nulls_win(spark):
    catalog = spark.createDataFrame([("a", "Old", "Street 1"), ("b", "Old", "Street 2")], "id string, name string, address string")
    listing = spark.createDataFrame([("a", None, None, ["name"]), ("b", "New", None, ["name", "address"])],
                                    "id string, name string, address string, supplied array<string>")
    rows = overlay_attributes([catalog, listing], ["id"], ["name", "address"]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("a", None, "Street 1"), ("b", "New", None)]
