"""Availability by hour, full periods and forecasts against plain walks through the readings."""
import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from test_guidance import tables

from feedforge.plans import forecast, guidance

HOUR = dt.timedelta(hours=1)


def histories(spark, table_set):
    """(rows by lot in order, all rows) with identical rows once, lots reported twice by a fetch left out."""
    rows = {tuple(r): r for r in spark.read.parquet(f"{tables(table_set)}/occupancy.parquet").collect()}.values()
    times = Counter((r.source_id, r.lot_id, r.payload_id) for r in rows)
    lots = defaultdict(list)
    for r in rows:
        if times[r.source_id, r.lot_id, r.payload_id] == 1:
            lots[r.source_id, r.lot_id].append(r)
    return {k: sorted(v, key=lambda r: (r.fetched_at, r.payload_id)) for k, v in lots.items()}, rows


def free_count(r):
    return r.num_free if r.num_free is not None else None if None in (r.capacity, r.num_occupied) else r.capacity - r.num_occupied


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_availability_equals_a_walk_through_every_hour(spark, table_set):
    lots, rows = histories(spark, table_set)
    spans = defaultdict(list)
    for r in rows:
        spans[r.source_id].append(r.fetched_at)
    found = {(r.source_id, r["at"]): tuple(r)[2:] for r in guidance.city_availability(spark, tables(table_set)).collect()}
    want = {}
    for source, times in spans.items():
        at = min(times).replace(minute=0, second=0, microsecond=0)
        at += HOUR if at < min(times) else 0 * HOUR
        own, places = [v for k, v in lots.items() if k[0] == source], Counter()
        while at <= max(times):
            shown = []
            for i, lot in enumerate(own):
                while places[i] < len(lot) and lot[places[i]].fetched_at <= at:
                    places[i] += 1
                if places[i]:
                    shown.append(free_count(lot[places[i] - 1]))
            known = [n for n in shown if n is not None and n >= 0]
            want[source, at] = (len(shown), len(known), sum(known) if known else None)
            at += HOUR
    assert found == want and len(want) > 10_000


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_full_periods_equal_a_walk_through_each_lot(spark, table_set):
    want = set()
    for key, lot in histories(spark, table_set)[0].items():
        run = []
        for r in [*lot, None]:
            free = r and free_count(r)
            if r and (free is None or free < 0 or free == 0 and (r.status or "").strip(" ").lower() == "closed"):
                continue
            if r and free == 0:
                run.append(r)
            elif run:
                want.add((*key, run[0].payload_id, run[0].fetched_at, r and r.fetched_at, len(run)))
                run = []
    assert {tuple(r) for r in guidance.find_full_periods(spark, tables(table_set)).collect()} == want and want


def test_forecasts(spark, tmp_path):
    folder = tables("sf0.01")
    found = {tuple(r)[:3]: r for r in forecast.forecast_occupancy(spark, folder, f"{tmp_path}/one").collect()}
    lots, rows = histories(spark, "sf0.01")
    begin, want = max(r.fetched_at for r in rows) - dt.timedelta(days=7), {}
    for r in (r for lot in lots.values() for r in lot if r.fetched_at > begin and (r.capacity or 0) > 0):
        occupied = r.num_occupied if r.num_occupied is not None else None if r.num_free is None else r.capacity - r.num_free
        if occupied is not None and 0 <= occupied / r.capacity <= 1:
            want[r.source_id, r.lot_id, r.payload_id] = (r.fetched_at, pytest.approx(occupied / r.capacity))
    assert {k: (r.fetched_at, r.actual) for k, r in found.items()} == want
    assert all(0 <= r.predicted <= 1 for r in found.values())
    errors = spark.read.parquet(f"{tmp_path}/one/errors").first()
    assert errors.model_error == pytest.approx(sum(abs(r.predicted - r.actual) for r in found.values()) / len(found))
    assert errors.model_error <= 1.05 * errors.baseline_error

    # Other counts in the test week change no forecast.
    readings = spark.read.parquet(f"{folder}/occupancy.parquet")
    late = F.col("fetched_at") > F.lit(begin)
    readings.withColumn("num_occupied", F.when(late & (F.col("capacity") > 0), 0).otherwise(F.col("num_occupied"))).write.parquet(f"{tmp_path}/occupancy.parquet")
    other = {tuple(r)[:3]: r for r in forecast.forecast_occupancy(spark, str(tmp_path), f"{tmp_path}/two").collect()}
    same = found.keys() & other.keys()
    assert len(same) > 100 and all(found[k].predicted == pytest.approx(other[k].predicted, abs=1e-12) for k in same)
    # The stored model serves lots it has never seen.
    new = spark.createDataFrame([("nowhere", "x", dt.datetime(2024, 6, 1))], "source_id string, lot_id string, fetched_at timestamp")
    assert 0 < forecast.forecast(new, f"{tmp_path}/one/model").first().predicted < 1
