"""Jobs over readings and positions against comparing everything with everything."""
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedforge.operators import nearby
from feedforge.plans import forecast, guidance


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def scattered(seed, size):
    """A crowded town, places that many points share, and points all over the world."""
    draw = random.Random(seed)
    points = [(48 + draw.gauss(0, .01), 9 + draw.gauss(0, .01)) for _ in range(size)] + [(50.0, 8.0)] * 7
    points += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(size // 4)]
    return points + [(90.0, 0.0), (-90.0, 7.0), (10.0, 180.0), (10.0, -180.0), (10.0, -179.9999)]


@pytest.mark.parametrize("size", [0, 300])
def test_nearest_equal_all_pairs(spark, size):
    asked, points = scattered(1, 80), scattered(2, size)[:size + size // 4 or 2]
    found = nearby.nearest(spark.createDataFrame(asked, "lat double, lon double"),
                           spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, lat double, lon double"), 3, ("id",))
    rows = defaultdict(list)
    for r in found.orderBy("rank").collect():
        rows[r.lat, r.lon].append((r.point.id, r.distance_m))
    assert rows.keys() == set(asked)
    for place, got in rows.items():
        want = sorted((metres(place, p), i) for i, p in enumerate(points))[:3]
        assert [d for _, d in got] == pytest.approx([d for d, _ in want], abs=1e-3)
        assert [metres(place, points[i]) for i, _ in got] == pytest.approx([d for d, _ in want], abs=1e-3)


def test_near_any_across_cells(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice("ab"), 48 + draw.uniform(0, .004), 9 + draw.uniform(0, .004)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, kind string, lat double, lon double")
    found = nearby.near_any(df.filter("id < 300"), df.filter("id >= 300"), 10, ("kind",))
    want = {a[0] for a in rows[:300] if any(a[1] == b[1] and metres(a[2:], b[2:]) <= 10 for b in rows[300:])}
    assert {r.id for r in found.collect()} == want and 0 < len(want) < 300 and found.columns == df.columns


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_alternatives_equal_all_pairs(spark, table_set):
    least = lambda v: (v is not None, v)
    lots = defaultdict(list)
    for r in spark.read.parquet(f"{tables(table_set)}/lot_catalog.parquet").collect():
        lots[r.source_id, r.lot_id].append((r.latitude, r.longitude))
    state = {}
    for r in spark.read.parquet(f"{tables(table_set)}/occupancy.parquet").collect():
        order = (r.fetched_at, r.payload_id, r.pos, least(r.num_free), least(r.status))
        state[r.source_id, r.lot_id] = max(state.get((r.source_id, r.lot_id), (order, r)), (order, r), key=lambda x: x[0])
    placed = {k: v[0] for k, v in lots.items() if len(v) == 1 and k in state and None not in v[0] and v[0] != (0, 0)
              and abs(v[0][0]) <= 90 and abs(v[0][1]) <= 180}
    status = lambda r: (r.status or "").strip(" ").lower()
    free = {k: p for k, p in placed.items() if status(state[k][1]) == "open" and (state[k][1].num_free or 0) > 0}
    want = {}
    for key, place in placed.items():
        if status(state[key][1]) == "closed" or state[key][1].num_free == 0:
            for rank, (far, other) in enumerate(sorted((metres(place, p), k) for k, p in free.items())[:3], 1):
                want[(*key, rank)] = (*other, state[other][1].num_free, pytest.approx(far, abs=1e-3))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in guidance.suggest_alternatives(spark, tables(table_set)).collect()}
    assert found == want and want


def grouped(points, metres_apart):
    """First index of every point's group, by joining all pairs."""
    group = list(range(len(points)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, p in enumerate(points):
        for j in range(i):
            if metres(p, points[j]) <= metres_apart:
                a, b = sorted((find(i), find(j)))
                group[b] = a
    return [find(i) for i in range(len(points))]


@pytest.mark.parametrize("size", [0, 500])
def test_neighbours_equal_all_pairs(spark, size):
    draw = random.Random(5)
    points = scattered(4, size)[:size + size // 4]
    # A long chain, a crowded block, and blocks whose nearest corners are about 100 m apart.
    points += [(52 + i * .00089, 7.0) for i in range(size // 10)] + [(47 + draw.uniform(0, .0005), 8.0) for _ in range(size // 5)]
    points += [(40 + k * .0014 + draw.uniform(0, .0005), 8 + draw.uniform(0, .0007)) for k in range(8) for _ in range(size // 20)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, lat double, lon double")
    rows = nearby.with_neighbours(df, 100, "area").collect()
    first = {}
    for r in sorted(rows):
        first[r.area] = min(r.id, first.get(r.area, r.id))
    assert {r.id: first[r.area] for r in rows} == dict(enumerate(grouped(points, 100))) and len(rows) == len(points)


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_parking_areas_equal_all_pairs(spark, table_set):
    lots = defaultdict(list)
    for r in spark.read.parquet(f"{tables(table_set)}/lot_catalog.parquet").collect():
        lots[r.source_id, r.lot_id].append(r)
    lots = {k: v[0] for k, v in sorted(lots.items()) if len(v) == 1 and None not in (v[0].latitude, v[0].longitude)
            and (v[0].latitude, v[0].longitude) != (0, 0) and abs(v[0].latitude) <= 90 and abs(v[0].longitude) <= 180}
    names, area = list(lots), defaultdict(list)
    first = grouped([(r.latitude, r.longitude) for r in lots.values()], 100)
    for i, r in zip(first, lots.values()):
        area[i].append(r.capacity)
    total = lambda counts: sum(c for c in counts if c is not None) if any(c is not None for c in counts) else None
    want = {(*name, *names[i], len(area[i]), total(area[i])) for name, i in zip(names, first)}
    found = guidance.group_parking_areas(spark, tables(table_set)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) and len(area) < len(want)


def test_linked_cells_are_not_broadcast(spark, monkeypatch):
    """Each cell asks for dozens of others, so tables of links outgrow the positions by far."""
    plans = []

    def connected(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

    monkeypatch.setattr(nearby, "connect", connected)
    lots = spark.createDataFrame([(50.0, 8.0), (50.0, 8.001), (50.1, 8.0)], "lat double, lon double")
    nearby.with_neighbours(lots, 100, "area")
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_search_bound_is_worked_out_once(spark):
    """Within a lambda the bound over all cells would be worked out again for each of them."""
    points = spark.createDataFrame([(1, 50.0, 8.0)], "id long, lat double, lon double")
    found = nearby.nearest(points.select("lat", "lon"), points, 3, ("id",))
    assert "AS enough" in found._jdf.queryExecution().optimizedPlan().toString()


def test_forecast_works_out_shares_once(spark, tmp_path):
    rows = [(f"p{day}", "s", "lot", f"2024-03-{day:02d} 08:00:00", 0, 5, 5, 10) for day in range(1, 21)]
    columns = "payload_id string, source_id string, lot_id string, at string, pos int, num_free int, num_occupied int, capacity int"
    readings = spark.createDataFrame(rows, columns).withColumn("fetched_at", F.to_timestamp("at")).drop("at")
    readings.write.parquet(str(tmp_path / "occupancy.parquet"))
    found = forecast.forecast_occupancy(spark, str(tmp_path), str(tmp_path / "model"))
    assert found.count() == 7 and found.inputFiles() and not any("occupancy.parquet" in f for f in found.inputFiles())
