"""Spatial queries: track thinning, close approaches between drones and the
contact clusters they form."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.geo import EARTH_RADIUS_M, haversine_m
from aerolith.functions.timefn import MICROS_PER_SECOND, duration_micros
from aerolith.operators.components import components
from aerolith.schemas import GPS_COLUMNS
from aerolith.sources import tables


def track_downsample(gps: DataFrame, slot_seconds: float = 10.0) -> DataFrame:
    """Each drone's first fix in every fixed time slot (counted from the
    epoch); ties go to the smallest remaining columns.  The partial top-1 per
    ``(drone, slot)`` runs before the shuffle."""
    slot = duration_micros(slot_seconds)
    if slot <= 0:
        raise ValueError("slot must be positive")
    u = F.unix_micros(F.col("time"))
    df = gps.withColumn("slot_start", F.timestamp_micros(u - F.pmod(u, F.lit(slot))))
    w = Window.partitionBy("drone_id", "slot_start").orderBy(*[F.col(c).asc() for c in GPS_COLUMNS[1:]])
    return (df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
              .select("drone_id", "slot_start", *GPS_COLUMNS[1:]))


FIX = ["drone_id", "time", "latitude", "longitude"]
# Fixes first look for company in blocks so many times as wide and long as the cells in which they are compared.
BLOCK_SIZE = 10


def _band_grid(band: Column, band_deg: float, rho_deg: float, size: int) -> tuple[Column, Column, Column]:
    """Longitude grid of latitude ``band``: cell count, cell width and the
    widest longitude gap (degrees) between two points within the angular
    radius ``rho_deg`` whose latitudes lie in the band widened by the radius.

    From the haversine formula, hav(dlon) <= hav(rho) / cos(lat1) cos(lat2),
    so with both |lat| <= far the gap is at most 2 asin(sin(rho/2) / cos(far)).
    Cells are at least ``2 * size`` times that wide, so such points are in the
    same or adjacent cells.  Where the bound reaches the pole the band is one cell.
    """
    far = (F.abs(band) + F.lit(1)) * F.lit(band_deg) + F.lit(rho_deg)
    ratio = F.lit(math.sin(math.radians(rho_deg) / 2)) / F.cos(F.radians(F.least(far, F.lit(90.0))))
    bounded = (far < F.lit(90.0)) & (ratio < F.lit(1.0))
    gap = F.when(bounded, F.degrees(F.lit(2.0) * F.asin(F.least(ratio, F.lit(1.0))))).otherwise(F.lit(360.0))
    n = F.greatest(F.lit(1), F.floor(F.lit(360.0) / (F.lit(2.0 * size) * gap))).cast("long")
    return n, F.lit(360.0) / n, gap


def _east_of_antimeridian() -> Column:
    return F.pmod(F.col("longitude") + F.lit(180.0), F.lit(360.0))


def _lon_cell(n: Column, width: Column) -> Column:
    """Which of a band's ``n`` cells the longitude lies in."""
    return F.least(F.floor(_east_of_antimeridian() / width).cast("long"), n - F.lit(1))


def _in_own_cell(fixes: DataFrame, rho_deg: float, window_us: int, size: int = 1) -> DataFrame:
    """``fixes`` with their ``slot``, ``band`` and ``cell`` in a grid of time, latitude and longitude.

    Slots are ``size`` times twice the window long, bands and cells ``size``
    times twice the widest gap that two close points can have.
    """
    band_deg = 2.0 * rho_deg * size
    fixes = (fixes.withColumn("slot", F.floor(F.unix_micros("time") / F.lit(max(2 * window_us * size, 1))))
                  .withColumn("band", F.floor(F.col("latitude") / F.lit(band_deg)).cast("long")))
    n, width, _ = _band_grid(F.col("band"), band_deg, rho_deg, size)
    return fixes.withColumn("cell", _lon_cell(n, width))


def _in_near_cells(fixes: DataFrame, rho_deg: float, window_us: int, size: int = 1) -> DataFrame:
    """``fixes`` once for each cell of that grid where a fix within the radius and window of them can lie.

    These are their own cell (``own``) and those across a border that they are
    close to.  Of two close fixes each is thus also in the other's own cell.
    ``later`` marks cells that come after the own one in the order of their keys.
    """
    band_deg, slot_us = 2.0 * rho_deg * size, max(2 * window_us * size, 1)
    lat_in = F.col("latitude") - F.col("band") * F.lit(band_deg)
    bands = F.array_compact(F.array(
        F.when(lat_in <= F.lit(rho_deg), F.col("band") - 1), F.col("band"),
        F.when(F.lit(band_deg) - lat_in <= F.lit(rho_deg), F.col("band") + 1)))
    time_in = F.unix_micros("time") - F.col("slot") * F.lit(slot_us)
    slots = F.array_compact(F.array(
        F.when(time_in < F.lit(window_us), F.col("slot") - 1), F.col("slot"),
        F.when(F.lit(slot_us) - time_in <= F.lit(window_us), F.col("slot") + 1)))
    near = _in_own_cell(fixes, rho_deg, window_us, size).withColumn("k_band", F.explode(bands))
    n, width, gap = _band_grid(F.col("k_band"), band_deg, rho_deg, size)
    near = near.withColumns({"_n": n, "_w": width, "_g": gap}).withColumn("_c", _lon_cell(F.col("_n"), F.col("_w")))
    west = _east_of_antimeridian() - F.col("_c") * F.col("_w")
    east = (F.col("_c") + 1) * F.col("_w") - _east_of_antimeridian()
    # A band of one or two cells wraps onto itself, so repeats are removed.
    cells = F.array_distinct(F.array_compact(F.array(
        F.when(west <= F.col("_g"), F.pmod(F.col("_c") - 1, F.col("_n"))), F.col("_c"),
        F.when(east <= F.col("_g"), F.pmod(F.col("_c") + 1, F.col("_n"))))))
    near = near.withColumn("k_cell", F.explode(cells)).withColumn("k_slot", F.explode(slots))
    own, key = F.struct("slot", "band", "cell"), F.struct("k_slot", "k_band", "k_cell")
    return near.select(*fixes.columns, "k_slot", "k_band", "k_cell", (key == own).alias("own"), (key > own).alias("later"))


def close_approach_pairs(gps: DataFrame, radius_m: float = 50.0, window_seconds: float = 2.0) -> DataFrame:
    """Pairs of different drones whose fixes came within ``radius_m`` metres
    and ``window_seconds`` of each other: min distance per pair and UTC
    second of the earlier fix.

    A space-time grid join in two steps.  Most fixes have no other drone
    anywhere near, so each first looks for company in a large block, where few
    fixes are close to a border and are needed twice.  Only fixes with company
    go on to the join by small cells.  There each meets the fixes of its own
    cell and those that reach into it from earlier cells, so every pair meets
    once and the result is exact.
    """
    window_us = duration_micros(window_seconds)
    rho_deg = math.degrees(radius_m / EARTH_RADIUS_M) * 1.0001
    placed = gps.filter(~((F.col("latitude") == 0) & (F.col("longitude") == 0))).select(*FIX)
    block = Window.partitionBy("k_slot", "k_band", "k_cell")
    fixes = (_in_near_cells(placed, rho_deg, window_us, BLOCK_SIZE)
             .withColumn("company", F.min("drone_id").over(block) != F.max("drone_id").over(block))
             .filter(F.col("own") & F.col("company")).select(*FIX))

    def named(side: str) -> list[Column]:
        return [F.col(c).alias(f"{side}_{name}") for c, name in zip(FIX, ("id", "t", "lat", "lon"))]

    probe = _in_own_cell(fixes, rho_deg, window_us).select(
        *named("a"), F.col("slot").alias("k_slot"), F.col("band").alias("k_band"), F.col("cell").alias("k_cell"))
    reach = _in_near_cells(fixes, rho_deg, window_us).filter(F.col("own") | F.col("later")).select(
        *named("b"), "k_slot", "k_band", "k_cell", "own")

    # Two fixes with the same own cell find each other from both sides;
    # such a pair is kept only from the side with the smaller drone id.
    cand = (probe.join(reach, ["k_slot", "k_band", "k_cell"], "inner")
                 .filter((F.col("a_id") != F.col("b_id")) & (~F.col("own") | (F.col("a_id") < F.col("b_id")))))
    dt = F.abs(F.unix_micros("a_t") - F.unix_micros("b_t"))
    dist = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    near = cand.filter(dt <= F.lit(window_us)).withColumn("_d", dist).filter(F.col("_d") <= F.lit(float(radius_m)))
    earlier = F.least(F.unix_micros("a_t"), F.unix_micros("b_t"))
    second = F.timestamp_micros(earlier - F.pmod(earlier, F.lit(MICROS_PER_SECOND)))
    return (near.select(F.least("a_id", "b_id").alias("drone_a"), F.greatest("a_id", "b_id").alias("drone_b"),
                        second.alias("second"), "_d")
                .groupBy("drone_a", "drone_b", "second").agg(F.min("_d").alias("min_distance_m")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each vertex (``v``) of an undirected graph with the smallest vertex of its component (``label``)."""
    found = components(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")))
    return found.select(F.col("node").alias("v"), F.col("component").alias("label"))


def drone_contact_components(gps: DataFrame, radius_m: float = 50.0, window_seconds: float = 2.0) -> DataFrame:
    """Drones linked by close approaches, transitively: each drone with the
    smallest drone id of its cluster and the cluster size."""
    pairs = close_approach_pairs(gps, radius_m, window_seconds).select("drone_a", "drone_b").distinct()
    labels = connected_components(pairs, "drone_a", "drone_b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("v").alias("drone_id"), F.col("label").alias("component"),
                                              "size")


# ---------------------------------------------------------------- jobs

def run_track_downsample(spark: SparkSession, folder: str) -> DataFrame:
    return track_downsample(tables.read_gps(spark, folder))


def run_close_approach_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return close_approach_pairs(tables.read_gps(spark, folder))


def run_drone_contact_components(spark: SparkSession, folder: str) -> DataFrame:
    from aerolith.session import shared_dir

    shared_dir(spark)
    return drone_contact_components(tables.read_gps(spark, folder))


# ---------------------------------------------------------------- DuckDB statements

TRACK_DOWNSAMPLE_SQL = """
SELECT drone_id, make_timestamp(epoch_us(time) - (epoch_us(time) % 10000000 + 10000000) % 10000000) AS slot_start,
       time, latitude, longitude, altitude, heading, pitch, roll, speed, climb_rate, angular_rate
FROM gps
QUALIFY row_number() OVER (
  PARTITION BY drone_id, epoch_us(time) - (epoch_us(time) % 10000000 + 10000000) % 10000000
  ORDER BY time, latitude, longitude, altitude, heading, pitch, roll, speed, climb_rate, angular_rate) = 1
"""

# Brute force over all pairs of fixes of different drones no more than two
# seconds apart (a range join on time only).
CLOSE_APPROACH_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT drone_id, time, latitude, longitude FROM gps WHERE NOT (latitude = 0 AND longitude = 0)),
c AS (
  SELECT a.drone_id AS ia, b.drone_id AS ib, least(epoch_us(a.time), epoch_us(b.time)) AS e,
    2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
      pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))
      AS d
  FROM p a JOIN p b ON a.drone_id < b.drone_id
    AND b.time BETWEEN a.time - INTERVAL 2 SECOND AND a.time + INTERVAL 2 SECOND
)
SELECT ia AS drone_a, ib AS drone_b, make_timestamp(e - (e % 1000000 + 1000000) % 1000000) AS second,
       min(d) AS min_distance_m
FROM c WHERE d <= 50 GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- track simplification

def _segment_distance(px, py, ax, ay, bx, by) -> Column:
    """Distance from point p to the segment a-b on the flat projection."""
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = F.when(l2 > 0, ((px - ax) * dx + (py - ay) * dy) / l2).otherwise(F.lit(0.0))
    t = F.least(F.lit(1.0), F.greatest(F.lit(0.0), t))
    return F.sqrt(F.pow(px - (ax + t * dx), 2) + F.pow(py - (ay + t * dy), 2))


def _simplify_segments(eps: float):
    """Grouped-map function finishing one open segment: its interior fixes
    (``seq``, ``x``, ``y``) and its ends, with the recursive algorithm on
    numpy arrays.  Returns the kept interior fixes as (``_d``, ``_f``, ``seq``)."""
    import numpy as np
    import pandas as pd

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq")
        seq = pdf["seq"].to_numpy()
        x = pdf["x"].to_numpy(dtype="float64")
        y = pdf["y"].to_numpy(dtype="float64")
        first = pdf.iloc[0]
        stack = [(0, len(seq), first["ax"], first["ay"], first["bx"], first["by"])]
        kept = []
        while stack:
            lo, hi, ax, ay, bx, by = stack.pop()
            if lo >= hi:
                continue
            px, py = x[lo:hi], y[lo:hi]
            dx, dy = bx - ax, by - ay
            l2 = dx * dx + dy * dy
            # As in Spark SQL, NaN orders above every number: a NaN length
            # still divides, and a NaN position clamps to the segment's end.
            t = ((px - ax) * dx + (py - ay) * dy) / l2 if (l2 > 0 or np.isnan(l2)) else np.zeros(hi - lo)
            t = np.where(np.isnan(t), 1.0, np.minimum(1.0, np.maximum(0.0, t)))
            ex, ey = px - (ax + t * dx), py - (ay + t * dy)
            d = np.sqrt(ex * ex + ey * ey)
            k = int(np.argmax(d))   # first maximum: ties go to the earliest fix; NaN counts as largest
            if np.isnan(d[k]) or d[k] > eps:
                m = lo + k
                kept.append(seq[m])
                stack.append((lo, m, ax, ay, x[m], y[m]))
                stack.append((m + 1, hi, x[m], y[m], bx, by))
        kept = np.asarray(kept, dtype="int64")
        # Typed columns, so that a segment keeping nothing still converts to Arrow.
        return pd.DataFrame({"_d": pd.Series([first["_d"]] * len(kept), dtype=object),
                             "_f": np.full(len(kept), first["_f"], dtype="int64"), "seq": kept})

    return run


def track_simplify(gps: DataFrame, epsilon_m: float = 5.0, gap_seconds: float = 300.0,
                   checkpoint_every: int = 3, block: int = 10_000) -> DataFrame:
    """Douglas-Peucker simplification of every flight.

    Every undecided fix carries the ends of its open segment.  A segment with
    at most ``block`` interior fixes (fixes are numbered densely, so the
    count is known without counting) is finished in one grouped pandas call
    running the recursive algorithm; groups are bounded by ``block`` however
    long the flight.  Longer segments are split on the cluster level by
    level: each round finds every such segment's farthest fix (ties to the
    earliest) with one aggregation, keeps it when it is more than
    ``epsilon_m`` from the segment, and joins the fixes with those split
    points to narrow each fix's segment to the half it falls in; segments
    that were not split are done.  The kept set equals the recursive
    algorithm's, since the halves of a split are independent.  Distances use
    x = lon * 111320 * cos(lat of the flight's first fix), y = lat * 111320,
    to the segment (not the infinite line).
    """
    from aerolith.functions.geo import METERS_PER_DEGREE
    from aerolith.operators.sequence import sequence_numbers
    from aerolith.plans.flight import tag_flights
    from aerolith.session import shared_dir

    shared_dir(gps.sparkSession)   # lineage is cut with checkpoints there
    fixes = tag_flights(gps.dropDuplicates(), gap_seconds)
    fixes = fixes.withColumn("_fk", F.struct("drone_id", "flight_start"))
    fixes = sequence_numbers(fixes, "_fk", GPS_COLUMNS[1:], alias="seq")
    m = F.lit(METERS_PER_DEGREE)
    first_lat = fixes.groupBy("_fk").agg(F.min(F.struct("seq", "latitude"))["latitude"].alias("_lat0"))
    pts = (fixes.join(first_lat, "_fk")
                .select("_fk", "drone_id", "flight_start", "seq", "time", "latitude", "longitude",
                        (F.col("longitude") * m * F.cos(F.radians("_lat0"))).alias("x"),
                        (F.col("latitude") * m).alias("y"))
                .checkpoint())
    ends = pts.groupBy("_fk").agg(F.min(F.struct("seq", "x", "y")).alias("_a"),
                                  F.max(F.struct("seq", "x", "y")).alias("_b"))
    seg = [F.col("_a")["seq"].alias("a"), F.col("_a")["x"].alias("ax"), F.col("_a")["y"].alias("ay"),
           F.col("_b")["seq"].alias("b"), F.col("_b")["x"].alias("bx"), F.col("_b")["y"].alias("by")]
    kept = ends.select("_fk", F.col("_a")["seq"].alias("seq")).unionByName(
        ends.select("_fk", F.col("_b")["seq"].alias("seq")))
    work = (pts.join(ends, "_fk").select("_fk", "seq", "x", "y", *seg)
               .filter((F.col("seq") > F.col("a")) & (F.col("seq") < F.col("b"))))
    kept_parts = [kept]
    small = (F.col("b") - F.col("a") - 1) <= F.lit(int(block))
    rounds = 0
    while True:
        rounds += 1
        done = (work.filter(small)
                    .select(F.col("_fk")["drone_id"].alias("_d"),
                            F.unix_micros(F.col("_fk")["flight_start"]).alias("_f"),
                            "a", "seq", "x", "y", "ax", "ay", "bx", "by")
                    .groupBy("_d", "_f", "a")
                    .applyInPandas(_simplify_segments(float(epsilon_m)), "_d string, _f long, seq long"))
        kept_parts.append(done.select(
            F.struct(F.col("_d").alias("drone_id"), F.timestamp_micros("_f").alias("flight_start")).alias("_fk"),
            "seq"))
        work = work.filter(~small)
        d = _segment_distance(F.col("x"), F.col("y"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
        far = (work.groupBy("_fk", "a")
                   .agg(F.max(F.struct(d.alias("d"), (-F.col("seq")).alias("ns"), "x", "y")).alias("f"))
                   .filter(F.col("f")["d"] > F.lit(float(epsilon_m)))
                   .select("_fk", "a", (-F.col("f")["ns"]).alias("m"), F.col("f")["x"].alias("mx"),
                           F.col("f")["y"].alias("my"))
                   .checkpoint())
        if far.limit(1).count() == 0:
            break
        kept_parts.append(far.select("_fk", F.col("m").alias("seq")))
        left = F.col("seq") < F.col("m")
        work = (work.join(far, ["_fk", "a"], "inner")
                    .filter(F.col("seq") != F.col("m"))
                    .select("_fk", "seq", "x", "y",
                            F.when(left, F.col("a")).otherwise(F.col("m")).alias("a"),
                            F.when(left, F.col("ax")).otherwise(F.col("mx")).alias("ax"),
                            F.when(left, F.col("ay")).otherwise(F.col("my")).alias("ay"),
                            F.when(left, F.col("m")).otherwise(F.col("b")).alias("b"),
                            F.when(left, F.col("mx")).otherwise(F.col("bx")).alias("bx"),
                            F.when(left, F.col("my")).otherwise(F.col("by")).alias("by")))
        if rounds % checkpoint_every == 0:
            work = work.checkpoint()
    keep = kept_parts[0]
    for part in kept_parts[1:]:
        keep = keep.unionByName(part)
    return (pts.join(keep.distinct(), ["_fk", "seq"], "left_semi")
               .select("drone_id", "flight_start", "time", "latitude", "longitude"))


def run_track_simplify(spark: SparkSession, folder: str) -> DataFrame:
    from aerolith.session import shared_dir

    shared_dir(spark)
    return track_simplify(tables.read_gps(spark, folder))


# ---------------------------------------------------------------- landing sites

def flight_end_positions(gps: DataFrame, gap_seconds: float = 300.0) -> DataFrame:
    """Where each flight ended: the last fix of every flight with a position
    (fixes at 0, 0 are absent positions and skipped)."""
    from aerolith.plans.flight import tag_flights

    placed = gps.filter(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    tagged = tag_flights(placed, gap_seconds)
    last = F.max(F.struct(*[F.col(c) for c in GPS_COLUMNS[1:]]))
    return (tagged.groupBy("drone_id", "flight_start").agg(last.alias("_e"))
                  .select("drone_id", "flight_start", F.col("_e")["time"].alias("flight_end"),
                          F.col("_e")["latitude"].alias("latitude"), F.col("_e")["longitude"].alias("longitude")))


def mean_longitude(longitude: Column) -> Column:
    """Mean direction of longitudes in degrees, right across the antimeridian."""
    angle = F.radians(longitude)
    return F.degrees(F.atan2(F.avg(F.sin(angle)), F.avg(F.cos(angle))))


def landing_site_clusters(gps: DataFrame, cell_m: float = 200.0, gap_seconds: float = 300.0) -> DataFrame:
    """Landing sites: flight end positions grouped by grid-cell linkage.

    Positions fall into square cells of ``cell_m`` (in degrees of latitude;
    longitude cells wrap at the antimeridian).  Occupied cells that touch,
    sides or corners, are linked, and a site is a connected component of
    linked cells, found by label propagation over cells.  Only cells are
    compared, never pairs of landings, so a busy base costs one cell.
    Returns one row per site: site (its smallest cell key), centre, landings,
    drones and the first and last landing time.
    """
    g = cell_m / 111320.0
    n_lon = int(360.0 // g)
    ends = flight_end_positions(gps, gap_seconds)
    cells = ends.select("*", F.floor(F.col("latitude") / F.lit(g)).cast("long").alias("cy"),
                        F.pmod(F.floor((F.col("longitude") + F.lit(180.0)) / F.lit(g)).cast("long"),
                               F.lit(n_lon)).alias("cx"))
    cells = cells.withColumn("cell", F.format_string("%d:%d", "cy", "cx"))
    occupied = cells.select("cell", "cy", "cx").distinct()
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) != (0, 0)])
    probes = (occupied.select("cell", "cy", "cx", F.explode(offsets).alias("o"))
                      .select(F.col("cell").alias("src"),
                              F.format_string("%d:%d", F.col("cy") + F.col("o")["dy"],
                                              F.pmod(F.col("cx") + F.col("o")["dx"], F.lit(n_lon))).alias("dst")))
    edges = probes.join(occupied.select(F.col("cell").alias("dst")), "dst").select("src", "dst")
    linked = connected_components(edges, "src", "dst")
    site_of = occupied.select("cell").join(linked.select(F.col("v").alias("cell"), "label"), "cell", "left") \
        .select("cell", F.coalesce("label", "cell").alias("site"))
    return (cells.join(site_of, "cell")
                 .groupBy("site")
                 .agg(F.avg("latitude").alias("latitude"), mean_longitude(F.col("longitude")).alias("longitude"),
                      F.count(F.lit(1)).alias("landings"), F.count_distinct("drone_id").alias("drones"),
                      F.min("flight_end").alias("first_landing"), F.max("flight_end").alias("last_landing")))


def run_landing_site_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return landing_site_clusters(tables.read_gps(spark, folder))


# ---------------------------------------------------------------- track smoothing

KALMAN_SCHEMA = ("drone_id string, flight_start timestamp, time timestamp, latitude double, longitude double, "
                 "smooth_latitude double, smooth_longitude double")


def _kalman_block_fn():
    """The per-block smoother, built inside a function so that it is shipped
    to the Python workers by value and needs no install there."""

    def _kalman_block(pdf):
        """Constant-velocity Kalman filter and Rauch-Tung-Striebel smoother on one
        block of a flight (local east/north metres), emitting the block's own
        fixes; the overlap rows only settle the filter."""
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values(["seq"])
        lat0 = float(pdf["latitude"].iloc[0])
        k = np.cos(np.radians(lat0)) * 111320.0
        z = np.column_stack([pdf["longitude"].to_numpy() * k, pdf["latitude"].to_numpy() * 111320.0])
        t = pdf["time"].astype("int64").to_numpy() / 1e9 if pdf["time"].dtype.kind == "M" else \
            np.array([x.timestamp() for x in pdf["time"]])
        q, r = float(pdf["_q"].iloc[0]), float(pdf["_r"].iloc[0])
        n = len(pdf)
        xs, ps, xp, pp = np.zeros((n, 4)), np.zeros((n, 4, 4)), np.zeros((n, 4)), np.zeros((n, 4, 4))
        h = np.array([[1.0, 0, 0, 0], [0, 1.0, 0, 0]])
        x = np.array([z[0, 0], z[0, 1], 0.0, 0.0])
        p = np.diag([r, r, 100.0, 100.0])
        fs = []
        for i in range(n):
            dt = 0.0 if i == 0 else max(t[i] - t[i - 1], 0.0)
            f = np.array([[1, 0, dt, 0], [0, 1, 0, dt], [0, 0, 1, 0], [0, 0, 0, 1.0]])
            qm = q * np.array([[dt ** 3 / 3, 0, dt ** 2 / 2, 0], [0, dt ** 3 / 3, 0, dt ** 2 / 2],
                               [dt ** 2 / 2, 0, dt, 0], [0, dt ** 2 / 2, 0, dt]])
            x, p = f @ x, f @ p @ f.T + qm
            xp[i], pp[i] = x, p
            s = h @ p @ h.T + r * np.eye(2)
            gain = p @ h.T @ np.linalg.inv(s)
            x = x + gain @ (z[i] - h @ x)
            p = (np.eye(4) - gain @ h) @ p
            xs[i], ps[i] = x, p
            fs.append(f)
        for i in range(n - 2, -1, -1):
            c = ps[i] @ fs[i + 1].T @ np.linalg.pinv(pp[i + 1])
            xs[i] = xs[i] + c @ (xs[i + 1] - xp[i + 1])
            ps[i] = ps[i] + c @ (ps[i + 1] - pp[i + 1]) @ c.T
        own = pdf["_own"].to_numpy()
        out = pd.DataFrame({
            "drone_id": pdf["drone_id"].to_numpy()[own], "flight_start": pdf["flight_start"].to_numpy()[own],
            "time": pdf["time"].to_numpy()[own], "latitude": pdf["latitude"].to_numpy()[own],
            "longitude": pdf["longitude"].to_numpy()[own],
            "smooth_latitude": xs[own, 1] / 111320.0, "smooth_longitude": xs[own, 0] / k,
        })
        return out

    return _kalman_block


def track_kalman_smooth(gps: DataFrame, accel_noise: float = 0.5, fix_noise_m: float = 5.0,
                        block: int = 2000, overlap: int = 200, gap_seconds: float = 300.0) -> DataFrame:
    """Smooth each flight's positions with a constant-velocity Kalman filter
    and RTS smoother (``accel_noise`` in m/s^2, ``fix_noise_m`` GPS error).

    Flights are numbered fix by fix (chunked, so a long flight is never held
    by one task) and cut into blocks of ``block`` fixes; each block is
    smoothed together with ``overlap`` fixes on both sides, which the filter
    uses to settle and then drops.  Groups are therefore bounded by
    ``block + 2 * overlap`` rows whatever the flight length; the per-block
    numerics run in pandas inside the tasks.  Fixes at 0, 0 and exact
    repeats are left out.
    """
    from aerolith.operators.sequence import sequence_numbers
    from aerolith.plans.flight import tag_flights

    placed = gps.filter(~((F.col("latitude") == 0) & (F.col("longitude") == 0))).dropDuplicates()
    fixes = tag_flights(placed, gap_seconds).withColumn("_fk", F.struct("drone_id", "flight_start"))
    fixes = sequence_numbers(fixes, "_fk", GPS_COLUMNS[1:], alias="seq")
    base = fixes.select("drone_id", "flight_start", "time", "latitude", "longitude", "seq",
                        F.floor(F.col("seq") / F.lit(block)).alias("_own_block"))
    # Each fix goes to its own block and, within the overlap, to the neighbouring block.
    lo = F.floor((F.col("seq") - F.lit(overlap)) / F.lit(block))
    hi = F.floor((F.col("seq") + F.lit(overlap)) / F.lit(block))
    rows = base.select("*", F.explode(F.array_distinct(F.array(lo, F.col("_own_block"), hi))).alias("_block"))
    rows = rows.filter(F.col("_block") >= 0).withColumn("_own", F.col("_block") == F.col("_own_block"))
    rows = rows.withColumn("_q", F.lit(float(accel_noise) ** 2)).withColumn("_r", F.lit(float(fix_noise_m) ** 2))
    return (rows.select("drone_id", "flight_start", "_block", "time", "latitude", "longitude", "seq", "_own", "_q", "_r")
                .groupBy("drone_id", "flight_start", "_block").applyInPandas(_kalman_block_fn(), KALMAN_SCHEMA))


def run_track_kalman_smooth(spark: SparkSession, folder: str) -> DataFrame:
    return track_kalman_smooth(tables.read_gps(spark, folder))
