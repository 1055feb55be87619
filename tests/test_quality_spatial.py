"""Cross-table checks, spatial queries and request handling against DuckDB
statements and brute-force versions on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import datetime as dt

import pytest

from aerolith.plans import flight, spatial
from aerolith.sources import tables
from conftest import assert_same, spark_rows


@pytest.mark.parametrize("radius,window,least", [(50, 2, 100), (50, 0, 1), (3000, 0.5, 100), (4, 9, 10)])
def test_close_approach_grid_is_exact_on_dense_made_up_fleet(spark, radius, window, least):
    """Made-up fixes packed near the antimeridian, both poles and the equator
    so that many pairs straddle bands, cells and slots; the grid join must
    equal brute force."""
    import random

    rnd = random.Random(7)
    rows = []
    t0 = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    for i in range(2000):
        lat0, lon0 = rnd.choice([(0.0, 179.9997), (89.9995, 10.0), (45.0, -120.0), (-33.0, 151.0),
                                 (-89.9996, -60.0), (0.0, 0.0003)])
        rows.append((f"d{rnd.randrange(25)}", t0 + dt.timedelta(milliseconds=rnd.randrange(20000)),
                     lat0 + rnd.uniform(-0.0006, 0.0006),
                     ((lon0 + rnd.uniform(-0.0008, 0.0008) + 180) % 360) - 180) + (0.0,) * 7)
    rows += rows[:50] + [(None, *r[1:]) for r in rows[:50]] + [(r[0], r[1], None, *r[3:]) for r in rows[:50]]
    gps = spark.createDataFrame(rows, "drone_id string, time timestamp, latitude double, longitude double, "
                                      "altitude double, heading double, pitch double, roll double, speed double, "
                                      "climb_rate double, angular_rate double")
    import duckdb
    import pandas as pd

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    pdf = pd.DataFrame(rows, columns=["drone_id", "time", "latitude", "longitude", "altitude", "heading", "pitch",
                                      "roll", "speed", "climb_rate", "angular_rate"])
    con.register("gps_df", pdf)
    # A fix without a latitude is near nobody; pandas holds its null as NaN.
    con.execute("CREATE VIEW gps AS SELECT * REPLACE (CAST(time AS TIMESTAMPTZ) AS time) FROM gps_df WHERE NOT isnan(latitude)")
    sql = spatial.CLOSE_APPROACH_PAIRS_SQL.replace("d <= 50", f"d <= {radius}").replace("2 SECOND", f"{int(window * 1000)} MILLISECOND")
    assert assert_same(spatial.close_approach_pairs(gps, radius, window), con, sql) > least


def test_fixes_without_company_do_not_reach_the_pair_join(spark):
    """Made-up drones on three continents: once none has another near, nothing is left to join."""
    rows = [(f"d{i % 3}", dt.datetime(2026, 4, 6, 0, 0, i, tzinfo=dt.timezone.utc), 20.0 * (i % 3), 60.0 * (i % 3) + 1) for i in range(60)]
    pairs = spatial.close_approach_pairs(spark.createDataFrame(rows, "drone_id string, time timestamp, latitude double, longitude double"))
    assert pairs.collect() == []
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_contact_components_match_union_find(spark, sf001):
    pairs = spark_rows(spatial.run_close_approach_pairs(spark, sf001).select("drone_a", "drone_b"))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = sorted((v, min(m), len(m)) for m in members.values() for v in m)
    got = sorted((r.drone_id, r.component, r.size) for r in spatial.run_drone_contact_components(spark, sf001).collect())
    assert got == want


def test_connected_components_on_a_chain(spark):
    edges = spark.createDataFrame([(f"v{i:02d}", f"v{i + 1:02d}") for i in range(12)] + [("x", "y")],
                                  "src string, dst string")
    got = {r.v: r.label for r in spatial.connected_components(edges).collect()}
    assert all(got[f"v{i:02d}"] == "v00" for i in range(13))
    assert got["x"] == got["y"] == "x"


def _dp(points, eps):
    """Recursive Douglas-Peucker on [(seq, x, y)]; returns kept seqs."""
    import math

    def dist(p, a, b):
        dx, dy = b[1] - a[1], b[2] - a[2]
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((p[1] - a[1]) * dx + (p[2] - a[2]) * dy) / l2))
        return math.hypot(p[1] - (a[1] + t * dx), p[2] - (a[2] + t * dy))

    keep = {points[0][0], points[-1][0]}
    stack = [(0, len(points) - 1)]
    while stack:
        i, j = stack.pop()
        best, bi = -1.0, None
        for k in range(i + 1, j):
            d = dist(points[k], points[i], points[j])
            if d > best:
                best, bi = d, k
        if bi is not None and best > eps:
            keep.add(points[bi][0])
            stack += [(i, bi), (bi, j)]
    return keep


def test_track_simplify_matches_recursive_version(spark, sf001):
    import math

    import pyarrow.parquet as pq

    from aerolith.plans import flight

    rows = pq.read_table(f"{sf001}/gps.parquet").to_pylist()
    cols = ["time", "latitude", "longitude", "altitude", "heading", "pitch", "roll", "speed", "climb_rate",
            "angular_rate"]
    uniq = sorted({tuple([r["drone_id"]] + [r[c] for c in cols]) for r in rows})
    flights = {(r.drone_id, r.time): r.flight_start for r in
               flight.tag_flights(spark.createDataFrame(
                   [(u[0], u[1]) for u in uniq], "drone_id string, time timestamp")).collect()}
    by_flight = {}
    for u in uniq:
        t = u[1].astimezone(dt.timezone.utc).replace(tzinfo=None)
        by_flight.setdefault((u[0], flights[(u[0], t)]), []).append((t,) + u[1:])
    want = set()
    for (drone, start), fx in by_flight.items():
        fx.sort(key=lambda r: (r[0],) + r[2:])
        lat0 = fx[0][2]
        pts = [(i, r[3] * 111320.0 * math.cos(math.radians(lat0)), r[2] * 111320.0) for i, r in enumerate(fx)]
        for i in _dp(pts, 5.0):
            want.add((drone, start, fx[i][0], fx[i][2], fx[i][3]))
    gps = spark.read.parquet(f"{sf001}/gps.parquet")
    # Default block: every flight is finished in the grouped pass; a block of
    # 25 fixes makes long segments split on the cluster first.
    for block in (10_000, 25):
        got = {tuple(r) for r in spatial.track_simplify(gps, block=block).collect()}
        assert got == want and len(got) < len(uniq)


def test_track_simplify_paths_agree_on_odd_rows(spark, odd):
    """Split only on the cluster (block 0) or only in the grouped pass: the
    kept fixes are the same, repeats and null or odd values included."""
    gps = spark.read.parquet(f"{odd}/gps.parquet")
    distributed = sorted(tuple(r) for r in spatial.track_simplify(gps, block=0).collect())
    grouped = sorted(tuple(r) for r in spatial.track_simplify(gps).collect())
    assert distributed == grouped and len(grouped) > 0


def test_landing_sites_match_cell_linkage(spark, sf001):
    ends = spatial.flight_end_positions(tables.read_gps(spark, sf001)).collect()
    g = 200.0 / 111320.0
    n = int(360.0 // g)
    import math

    cells = {}
    for e in ends:
        c = (math.floor(e.latitude / g), math.floor((e.longitude + 180.0) / g) % n)
        cells.setdefault(c, []).append(e)
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for (cy, cx) in cells:
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                o = (cy + dy, (cx + dx) % n)
                if o in cells and find(o) != find((cy, cx)):
                    parent[find(o)] = find((cy, cx))
    sizes = {}
    for c, es in cells.items():
        sizes[find(c)] = sizes.get(find(c), 0) + len(es)
    got = sorted(r.landings for r in spatial.run_landing_site_clusters(spark, sf001).collect())
    assert got == sorted(sizes.values()) and sum(got) == len(ends)


def test_kalman_smoothing_blocks_and_noise(spark, sf001):
    import random

    gps = tables.read_gps(spark, sf001)
    placed = gps.filter("not (latitude = 0 and longitude = 0)").dropDuplicates()
    full = spatial.track_kalman_smooth(gps).cache()
    assert full.count() == placed.count()
    small = spatial.track_kalman_smooth(gps, block=40, overlap=40)
    a = {(r.drone_id, r.time, r.latitude, r.longitude): (r.smooth_latitude, r.smooth_longitude) for r in full.collect()}
    b = {(r.drone_id, r.time, r.latitude, r.longitude): (r.smooth_latitude, r.smooth_longitude) for r in small.collect()}
    assert a.keys() == b.keys()
    worst = max(abs(a[k][0] - b[k][0]) * 111320 for k in a)
    assert worst < 5.0
    # Made-up straight track at 10 m/s with 5 m noise: smoothing must cut the error.
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    truth, rows = [], []
    for i in range(300):
        lat, lon = 10.0 + i * 10.0 / 111320.0, 20.0
        truth.append(lat)
        rows.append(("z", t0 + dt.timedelta(seconds=i), lat + rnd.gauss(0, 5) / 111320.0,
                     lon + rnd.gauss(0, 5) / (111320.0 * 0.985)) + (0.0,) * 7)
    from aerolith.schemas import GPS

    track = spark.createDataFrame(rows, GPS)
    sm = sorted(spatial.track_kalman_smooth(track).collect(), key=lambda r: r.time)
    raw_err = sum(abs(r.latitude - t) for r, t in zip(sm, truth))
    smooth_err = sum(abs(r.smooth_latitude - t) for r, t in zip(sm, truth))
    assert smooth_err < 0.6 * raw_err
