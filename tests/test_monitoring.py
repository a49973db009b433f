"""History of free counts over small hand-made readings."""

import datetime

from feedforge.plans.monitoring import occupancy_time_series

SCHEMA = ("payload_id string, source_id string, fetched_at timestamp, ingested_at timestamp, pos int, lot_id string,"
          " observed_text string, status string, num_free int, num_occupied int, capacity int")


def _history(spark, folder, readings):
    """History of (fetch, lot, time, free) readings of one source."""
    rows = [(p, "s", at, at, 0, lot, None, "open", free, None, None) for p, lot, at, free in readings]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/occupancy.parquet")
    return occupancy_time_series(spark, str(folder))


def _at(day, hour, minute):
    return datetime.datetime(2024, 3, day, hour, minute, tzinfo=datetime.timezone.utc)


def test_history_goes_on_from_week_to_week(spark, tmp_path):
    late = ("p3", "a", _at(28, 9, 0), None)
    rows = _history(spark, tmp_path, [
        ("p1", "a", _at(13, 23, 50), 5), ("p2", "a", _at(14, 0, 10), 3), late, late, ("p4", "a", _at(28, 9, 5), 8),
        ("p5", "a", _at(28, 9, 6), 1), ("p5", "a", _at(28, 9, 6), 2), ("p6", "a", _at(28, 9, 7), 9)])
    got = {r.payload_id: (r.num_free, r.prev_free, r.delta) for r in rows.collect()}
    assert got == {"p1": (5, None, None), "p2": (3, 5, -2), "p3": (None, 3, None), "p4": (8, None, None), "p6": (9, 8, 1)}


def test_readings_without_lot_or_time(spark, tmp_path):
    rows = _history(spark, tmp_path, [
        ("p1", None, _at(4, 8, 10), 1), ("p2", None, _at(4, 8, 20), 2), ("p3", None, _at(4, 9, 5), 3),
        ("p1", "b", None, 9), ("p2", "b", _at(4, 8, 20), 4)])
    got = {(r.lot_id, r.payload_id): r.prev_free for r in rows.collect()}
    assert got == {(None, "p1"): None, (None, "p2"): 1, (None, "p3"): None, ("b", "p1"): None, ("b", "p2"): 9}


def test_history_reads_and_groups_the_readings_once(spark, sf0001):
    rows = occupancy_time_series(spark, sf0001)
    rows.collect()
    final = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1
