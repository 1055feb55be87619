"""Edges that once went wrong: made-up rows, one test for each rule."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from aerolith import session
from aerolith.functions import jsonfn
from aerolith.plans import fleet, flight, ingest, spatial
from aerolith.sources import tables, versioned
from aerolith.streaming import jobs


def test_mean_longitude_across_the_antimeridian(spark):
    df = spark.createDataFrame([(179.9999,), (-179.9999,)], "x double")
    assert abs(abs(df.agg(spatial.mean_longitude(F.col("x"))).first()[0]) - 180) < 1e-6


def test_ingest_of_no_messages(spark, sf001, tmp_path):
    wire = tables.read_wire(spark, sf001).limit(0)
    assert ingest.ingest_batch(wire, str(tmp_path / "store")).count() == 0


def test_versions_do_not_need_success_files(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k string, n int"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        jobs.upsert_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0, path, ["k"])
        jobs.upsert_batch(spark.createDataFrame([("c", 2), ("a", 2)], schema), 1, path, ["k"])
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert sorted(map(tuple, versioned.read_current(spark, path, schema).collect())) == [("a", 2), ("b", 1), ("c", 2)]
    with pytest.raises(ValueError, match="missing"):
        jobs.upsert_batch(spark.createDataFrame([("d", 3)], schema), 7, path, ["k"])


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())


def test_queries_read_what_ingest_stores(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    wire = tables.read_wire(spark, sf001)
    ingest.ingest_batch(wire, root)
    decoded = ingest.decode_events(wire).drop("msg_id")
    got = fleet.run_fleet_events_range(spark, root)
    want = fleet.fleet_events_range(decoded, fleet.DEFAULT_START, fleet.DEFAULT_END)
    assert got.collect() == want.collect() and got.count() > 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_the_same_messages_make_the_same_batch(spark, sf001):
    wire = tables.read_wire(spark, sf001)
    assert ingest.batch_name(wire) == ingest.batch_name(wire.repartition(3)) != ingest.batch_name(wire.limit(10))


def test_a_drone_with_only_zero_batteries_keeps_a_row(spark, sf001):
    state = tables.read_state(spark, sf001).limit(5).withColumns({"drone_id": F.lit("zero"), "battery_pct": F.lit(0.0)})
    assert [tuple(r) for r in flight.battery_empty_forecast(state).collect()] == [("zero", None, None, None, None)]


def test_keys_are_sorted_by_code_point_at_every_level(spark):
    """Made-up payloads with keys on both sides of U+FFFF, plain and escaped."""
    keys = ["\U0001f600", "\uffee", "\ud7ff", "a", "\ue000x", "\U0010ffff", "\ud7ff\uffee", "Z"]
    inner = {k: i for i, k in enumerate(keys)}
    whole = {k: [inner, {"\uffee\ud7ff": k}] for k in keys}
    texts = [json.dumps(whole, ensure_ascii=False), json.dumps(whole), '{"\uffee":1.50,"b":"\U0001f600"}', "null", "not {json"]
    want = [json.dumps(whole, ensure_ascii=False, sort_keys=True, separators=(",", ":"))] * 2
    rows = [(i, "v1_events", json.dumps({"drone_id": "d", "timestamp": "2026-04-10T00:00:00Z", "event_type": "x", "payload": whole}, ensure_ascii=i == 0)) for i in range(2)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.c for r in df.orderBy("i").select(jsonfn.canonical_json(F.col("t")).alias("c")).collect()]
    assert got == [*want, '{"b":"\U0001f600","\uffee":1.5}', "null", "not {json"]
    wire = spark.createDataFrame([(i, t, 0, i, v) for i, t, v in rows], "msg_id long, topic string, kafka_partition int, kafka_offset long, value string")
    decoded = ingest.decode_events(wire.withColumn("broker_time", F.current_timestamp()))
    assert [r.payload for r in decoded.collect()] == want
