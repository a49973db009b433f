"""Column functions on hand-made rows: IDs, keywords, numbers, times, units."""

import datetime as dt

from pyspark.sql import functions as F

from feedforge.functions import geo, text, times
from feedforge.functions.numbers import parse_int
from feedforge.operators import cleaning


def one(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_legacy_and_slug_ids(spark):
    df = spark.createDataFrame([("demo", "Süd-Straße (P+R)"), ("x", "ÄÖÜ Tür, ø é")], "p string, n string")
    assert one(df, text.legacy_id(F.col("p"), F.col("n"))) == ["demosuedstrassep+r", "xaeoeuetuerøé"]
    assert one(df, text.slug_id(F.col("p"), F.col("n"))) == ["demo-sud-strasse-p-r", "x-aou-tur-e"]


def test_slug_is_cut_to_64(spark):
    df = spark.createDataFrame([("s", "a" * 100)], "p string, n string")
    assert len(one(df, text.slug_id(F.col("p"), F.col("n")))[0]) == 64


def test_keyword_rule_order(spark):
    df = spark.createDataFrame([("Tiefgarage am Parkplatz",), ("TG Mitte",), ("ph nord",), ("Wiese",), (None,)],
                               "n string")
    assert one(df, text.classify_by_keywords(F.col("n"))) == ["lot", "underground", "garage", None, None]


def test_parse_int(spark):
    df = spark.createDataFrame([(v,) for v in ["044", "00", "1.0", "", " 7 ", "-3", "+5", "9" * 12, None, "k.A."]],
                               "v string")
    assert one(df, parse_int(F.col("v"))) == [44, 0, None, None, 7, -3, 5, None, None, None]


def _utc(df):
    staged = times.with_parsed_time(df, "t", "z", "s")
    return [None if r[0] is None else dt.datetime.fromtimestamp(r[0], dt.timezone.utc).replace(tzinfo=None)
            for r in staged.select("s").collect()]


def test_documented_date_cases(spark):
    rows = [("2000-01-01T00:00:00", "UTC"), ("2000-01-01X00:00:00", "UTC"), ("No Date", "UTC"),
            ("2000-01-01T00:00:00", "Europe/Berlin"), ("2000-01-01T00:00:00+0100", "UTC"),
            ("2000-01-01T00:00:00+0100", "US/Pacific")]
    got = _utc(spark.createDataFrame(rows, "t string, z string"))
    assert got == [dt.datetime(2000, 1, 1), None, None, dt.datetime(1999, 12, 31, 23),
                   dt.datetime(1999, 12, 31, 23), dt.datetime(1999, 12, 31, 23)]


def test_daylight_saving_gaps_and_overlaps_are_unreadable(spark):
    rows = [("2023-03-26 02:30:00", "Europe/Berlin"), ("29.10.2023 2:30", "Europe/Berlin"),
            ("29.10.2023 3:30", "Europe/Berlin"), ("31.02.2024 10:00", "Europe/Berlin"),
            ("6.3.2024 22:13", "Europe/Berlin"), ("Wed, 06 Mar 2024 07:56:20 +0100", "Europe/Berlin"),
            ("2024-03-29T03:09:40.906Z", "Europe/Berlin"), ("2024-03-20 10:00:00", "Nowhere/Zone")]
    got = _utc(spark.createDataFrame(rows, "t string, z string"))
    assert got == [None, None, dt.datetime(2023, 10, 29, 2, 30), None, dt.datetime(2024, 3, 6, 21, 13),
                   dt.datetime(2024, 3, 6, 6, 56, 20), dt.datetime(2024, 3, 29, 3, 9, 40), None]


def test_results_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-03-31 01:30:00", "Europe/Berlin")], "t string, z string")
    before = _utc(df)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _utc(df) == before
        ts = spark.createDataFrame([(dt.datetime(2024, 3, 4, 23, 30, 0, 5),)], "ts timestamp")
        ts = ts.select(times.utc_hour(F.col("ts")), times.utc_iso(F.col("ts")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == [dt.datetime(2024, 3, 31, 0, 30)]


def test_utc_iso_microseconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 5, 6, 7),), (dt.datetime(2024, 3, 4, 5, 6, 7, 120),)],
                               "ts timestamp")
    assert one(df, times.utc_iso(F.col("ts"))) == ["2024-03-04T05:06:07Z", "2024-03-04T05:06:07.000120Z"]


def test_utm_origin_and_round_trip(spark):
    df = spark.createDataFrame([(500000.0, 0.0)], "e double, n double")
    lat, lon = geo.utm_to_wgs84(F.col("e"), F.col("n"))
    got = df.select(lat, lon).first()
    assert abs(got[0]) < 1e-9 and abs(got[1] - 9) < 1e-9


def test_wkt_points(spark):
    df = spark.createDataFrame([("POINT (9.5 48.25)",), ("point(1e-3  -2)",), ("POINT (x y)",), (None,)], "g string")
    lat, lon = geo.extract_coordinates(F.col("g"), "wkt")
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [(48.25, 9.5), (-2.0, 0.001), (None, None), (None, None)]


def test_opening_hours(spark):
    cols = "f string, a string, b string, c string, d string, e string, g string"
    df = spark.createDataFrame([
        (None, "08:00", "18:00", "9:00", None, "-", ""),
        ("Ja", "08:00", "18:00", None, None, None, None),
        ("nein", "7:30", "24:00", "09:00", "14:00", "10:00", "12:00"),
        (None, None, None, None, None, None, None)], cols)
    df = df.toDF("open_24_7", "mo_fr_start", "mo_fr_end", "sa_start", "sa_end", "su_start", "su_end")
    assert one(df, cleaning.opening_hours(F.col("open_24_7"))) == [
        "Mo-Fr 08:00-18:00", "24/7", "Mo-Fr 07:30-24:00; Sa 09:00-14:00; Su 10:00-12:00", ""]


def test_heights_and_durations(spark):
    df = spark.createDataFrame([("2,01 m",), ("2.10",), ("0",), ("-1",), ("abc",), (None,)], "h string")
    assert one(df, cleaning.height_cm(F.col("h"))) == [201, 210, None, None, None, None]
    d = spark.createDataFrame([("2 Stunden",), ("1 Quartal",), ("3600",), ("unbegrenzt",), ("-",)], "v string")
    value, bad = cleaning.sheet_duration(F.col("v"))
    assert [tuple(r) for r in d.select(value, bad).collect()] == [
        (7200, False), (7776000, False), (3600, False), (None, True), (None, False)]


def test_odd_time_texts(spark):
    # Made-up texts: line ends, impossible clocks and dates, digits of other scripts, extreme offsets.
    rows = [("5.3.2024 7:05\n", "UTC"), ("2024-03-05T10:00:00.25+0130\r\n", "UTC"), ("Tue, 5 Mar 2024 10:00:00 +1859", "UTC"),
            ("0000-01-01 00:00:00", "UTC"), ("2024-03-05 24:00:00", "UTC"), ("29.2.2023 10:00", "UTC"),
            ("Tue, 05 Foo 2024 10:00:00 +0100", "UTC"), ("\u0662024-03-05 10:00:00", "UTC"), ("", "UTC"), (None, "UTC"),
            ("2024-03-05T10:00:00Z", None)]
    df = spark.createDataFrame(rows, "t string, z string")
    utc = [None if r.s is None else str(r.at) for r in times.with_parsed_time(df, "t", "z", "s").withColumn(
        "at", F.timestamp_seconds("s").cast("string")).collect()]
    assert utc == ["2024-03-05 07:05:00", "2024-03-05 08:30:00", "2024-03-04 15:01:00", "0000-01-01 00:00:00"] + [None] * 7


def test_zone_is_looked_up_twice_for_most_times(spark):
    df = spark.createDataFrame([("5.3.2024 7:05", "Europe/Berlin")], "t string, z string")
    parsed = times.with_parsed_time(df.repartition(1), "t", "z", "s")
    steps = [n for n in (line.count("from_utc_timestamp") for line in
                         parsed._jdf.queryExecution().executedPlan().toString().splitlines()) if n]
    # The last step looks up zones only around changes of the clock.
    assert steps == [4, 2]


def test_complete_counts_and_conflicts(spark):
    df = spark.createDataFrame([(100, 60, None), (100, None, 40), (100, 120, None), (None, 5, None)],
                               "capacity int, num_free int, num_occupied int")
    got = [tuple(r) for r in cleaning.complete_counts(df).collect()]
    assert got == [(100, 60, 40), (100, 60, 40), (100, 120, -20), (None, 5, None)]


def test_known_zone_and_unknown_zone_text(spark):
    df = spark.createDataFrame([("Europe/Berlin",), ("UTC",), (" Europe/Berlin",), ("Mars/Base",), (None,)],
                               "tz string")
    got = [r.k for r in df.select(times.known_zone("tz").alias("k")).collect()]
    assert got == [True, True, False, False, None]
    parsed = times.with_parsed_time(
        df.withColumn("t", F.lit("2024-03-04 12:00:00")), "t", "tz", "secs").collect()
    # Noon in Berlin in winter is 11:00 UTC; an unknown or missing zone is unreadable.
    noon_utc = int(dt.datetime(2024, 3, 4, 11, tzinfo=dt.timezone.utc).timestamp())
    assert [r.secs for r in parsed] == [noon_utc, noon_utc + 3600, None, None, None]


def test_coordinates_out_of_range_give_null(spark):
    df = spark.createDataFrame([("5496205.8",), ("1000",), ("-12.34567891",), ("1e99",), (None,)], "t string")
    assert [str(r[0]) for r in df.select(geo.rounded_decimal(F.col("t"))).collect()] == ["None", "None", "-12.3456789", "None", "None"]
