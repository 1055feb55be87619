"""Ingest: strict decoding of raw topic messages into the stored tables.

A body is accepted when it is one JSON object whose known keys (matched
ignoring case, the last non-null repeat winning, unknown keys ignored) hold
values of the right JSON type, and whose timestamp is valid RFC 3339 with a
zone.  Absent or null fields take the zero value of their type.  Every
message gets exactly one outcome: ``ok``, ``bad_json``, ``bad_type`` or
``bad_timestamp``; nothing is dropped silently.

Decoding is one projection per message with no shuffle, so ingest scales
with the number of tasks reading the topic.
"""

from __future__ import annotations

import functools
import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions import jsonfn
from aerolith.functions.timefn import rfc3339_to_utc, seconds_between, utc_day
from aerolith.operators.latest import newest_per_key
from aerolith.schemas import (
    EVENT_COLUMNS, GPS_COLUMNS, STATE, STATE_COLUMNS,
    TOPIC_EVENTS, TOPIC_GPS, TOPIC_STATE, WIRE_FIELDS,
)
from aerolith.session import job_dir, shared_dir
from aerolith.sources import tables, versioned

OUTCOMES = ["ok", "bad_json", "bad_type", "bad_timestamp"]

# Typed column per wire field; "timestamp" becomes the decoded "time".
_SPARK_TYPE = {"string": "string", "number": "double", "boolean": "boolean", "object": "string"}


def _by_topic(topic: Column, per_topic: dict[str, Column]) -> Column:
    out = None
    for name, expr in per_topic.items():
        out = F.when(topic == F.lit(name), expr) if out is None else out.when(topic == F.lit(name), expr)
    return out


@functools.lru_cache(maxsize=1)
def _decode_exprs():
    """Column expressions of the decoder, built once per process: they name
    only the parse columns (``topic``, ``_m``, ``_e``, ``_vals``), so every
    decode reuses them instead of rebuilding thousands of expression nodes."""
    topic = F.col("topic")
    vals = F.col("_vals")
    types_ok = {name: ~jsonfn.any_bad_type("_e", fields) for name, fields in WIRE_FIELDS.items()}
    ts_text = F.try_variant_get(jsonfn.map_value(vals, "timestamp"), "$", "string")
    stage = {
        "_type_ok": F.coalesce(_by_topic(topic, types_ok), F.lit(False)),
        "ts_text": ts_text,
        "_time": rfc3339_to_utc(F.coalesce(ts_text, F.lit(""))),
    }
    outcome = (
        F.when(F.col("_m").isNull(), F.lit("bad_json"))
        .when(~F.col("_type_ok"), F.lit("bad_type"))
        .when(F.col("_time").isNull(), F.lit("bad_timestamp"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("outcome") == F.lit("ok")
    typed = {"drone_id": F.when(ok, jsonfn.map_value_as(vals, "drone_id", "string"))}
    seen = {"drone_id", "timestamp"}
    for name, fields in WIRE_FIELDS.items():
        for field, jtype in fields:
            if field in seen:
                continue
            seen.add(field)
            typed[field] = F.when(ok & (topic == F.lit(name)), jsonfn.map_value_as(vals, field, jtype)).cast(
                _SPARK_TYPE[jtype])
    final = [F.col("outcome"), F.col("ts_text"), F.when(ok, F.col("_time")).alias("time"),
             *[v.alias(k) for k, v in typed.items()]]
    return [v.alias(k) for k, v in stage.items()], outcome, final


def decode(wire: DataFrame) -> DataFrame:
    """Classify and decode every message by its topic.

    Returns the message columns plus ``outcome``, ``ts_text``, ``time`` and
    the typed fields of all three kinds (null outside the message's kind).
    """
    stage, outcome, final = _decode_exprs()
    staged = jsonfn.with_parsed(wire).select("*", *stage).withColumn("outcome", outcome)
    # The outcome feeds every typed field; computing it behind its own
    # generator keeps Catalyst from merging it into each of them.
    staged = jsonfn.materialize(staged, [F.col(c) for c in staged.columns])
    return jsonfn.materialize(staged, [*[F.col(c) for c in wire.columns], *final])


def decode_gps(wire: DataFrame) -> DataFrame:
    """Accepted ``v1_gps`` messages as typed GPS rows with their ``msg_id``."""
    d = decode(wire.filter(F.col("topic") == TOPIC_GPS))
    return d.filter(F.col("outcome") == "ok").select("msg_id", *GPS_COLUMNS)


def decode_state(wire: DataFrame) -> DataFrame:
    """Accepted ``v1_state`` messages as typed state rows; an absent link flag
    is false."""
    d = decode(wire.filter(F.col("topic") == TOPIC_STATE))
    return d.filter(F.col("outcome") == "ok").select("msg_id", *STATE_COLUMNS)


def decode_events(wire: DataFrame) -> DataFrame:
    """Accepted ``v1_events`` messages as event rows with canonical payload text
    (``null`` when the payload is absent or null)."""
    d = decode(wire.filter(F.col("topic") == TOPIC_EVENTS))
    return d.filter(F.col("outcome") == "ok").select("msg_id", *EVENT_COLUMNS)


def ingest_rejects(wire: DataFrame) -> DataFrame:
    """Every message that cannot be stored, with the first reason that applies."""
    d = decode(wire)
    return d.filter(F.col("outcome") != "ok").select(
        "msg_id", "topic", "value", F.col("outcome").alias("reason"))


def ledger(decoded: DataFrame) -> DataFrame:
    """Per-message outcome and decoded time."""
    return decoded.select("msg_id", "topic", "outcome", "time")


def timestamp_normalize(wire: DataFrame) -> DataFrame:
    """For every JSON-object message with a string timestamp: the text and its
    UTC instant, null when the text is not valid RFC 3339 with a zone."""
    parsed = jsonfn.with_parsed(wire.select("msg_id", "value"))
    v = jsonfn.map_value(F.col("_vals"), "timestamp")
    with_ts = parsed.filter(F.col("_m").isNotNull()).select(
        "msg_id", F.when(jsonfn.variant_kind(v) == "STRING", F.try_variant_get(v, "$", "string")).alias("ts_text"))
    return with_ts.filter(F.col("ts_text").isNotNull()).select(
        "msg_id", "ts_text", rfc3339_to_utc(F.col("ts_text")).alias("time"))


def wire_normalize(wire: DataFrame) -> DataFrame:
    """Gateway normalisation: drop bodies that are not one JSON object or have
    a wrongly typed field, then re-encode the rest with exactly the kind's
    wire fields (lower-case names, zero values for absent fields, a null
    payload when absent).  Timestamps are not checked here."""
    parsed = jsonfn.with_parsed(wire)
    m = F.col("_e")
    topic = F.col("topic")
    vals = F.col("_vals")
    bodies = {}
    checks = {}
    for name, fields in WIRE_FIELDS.items():
        parts = []
        for field, jtype in fields:
            if jtype == "object":
                parts.append(jsonfn.map_value(vals, field).alias(field))
            elif field == "timestamp":
                parts.append(F.coalesce(F.try_variant_get(jsonfn.map_value(vals, field), "$", "string"),
                                        F.lit("")).alias(field))
            else:
                parts.append(jsonfn.map_value_as(vals, field, jtype).alias(field))
        bodies[name] = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
        checks[name] = ~jsonfn.any_bad_type("_e", fields)
    keep = F.col("_m").isNotNull() & F.coalesce(_by_topic(topic, checks), F.lit(False))
    return parsed.filter(keep).select("msg_id", "topic", _by_topic(topic, bodies).alias("value"))


def publish_to_topics(messages: DataFrame, path: str) -> None:
    """Publish ``(topic, value)`` rows as text under one folder per topic, the
    offline form of a broker topic that a stream can subscribe to."""
    messages.select("topic", "value").write.mode("append").partitionBy("topic").text(path)


def payload_canonicalize(events: DataFrame) -> DataFrame:
    """Stored event payloads rewritten as canonical compact JSON text."""
    jsonfn.prepare(events.sparkSession)
    return events.select("drone_id", "time", "event_type",
                         jsonfn.canonical_json(F.col("payload")).alias("payload"))


def payload_field_extract(events: DataFrame) -> DataFrame:
    """Typed top-level payload fields; a field is null when absent or of
    another JSON type (integers only for ``waypoint_index``)."""
    jsonfn.prepare(events.sparkSession)
    v = F.try_parse_json(F.col("payload"))
    staged = events.select("drone_id", "time", "event_type", v.alias("_v"),
                           jsonfn.integer_field(F.col("payload"), "waypoint_index").alias("_idx"))

    def get(key: str) -> Column:
        return F.try_variant_get(F.col("_v"), f"$.{key}", "variant")

    def number(key: str) -> Column:
        g = get(key)
        return F.when(jsonfn.is_finite_number(g), F.try_variant_get(g, "$", "double"))

    mission = get("mission_id")
    return staged.select(
        "drone_id", "time", "event_type",
        number("battery_pct").alias("battery_pct"),
        F.col("_idx").alias("waypoint_index"),
        number("lat").alias("lat"),
        number("lon").alias("lon"),
        F.when(jsonfn.variant_kind(mission) == "STRING", F.try_variant_get(mission, "$", "string")).alias("mission_id"),
    )


LEDGER = "msg_id long, topic string, outcome string, time timestamp, batch string"


def store_messages(wire: DataFrame, root: str, batch_id: str) -> None:
    """Decode messages once and store them under ``root``.

    ``gps``, ``state`` and ``events`` get the accepted rows, ``rejects`` the
    others with their reason and ``ledger`` the outcome of every message, all
    partitioned by UTC day and by batch.  Storing the same batch again replaces
    it and adds no rows.  A mark in ``stored`` says that the batch is complete.
    """
    decoded = decode(wire).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ok = decoded.filter(F.col("outcome") == "ok")
        for topic, name, columns in [(TOPIC_GPS, "gps", GPS_COLUMNS), (TOPIC_STATE, "state", STATE_COLUMNS),
                                     (TOPIC_EVENTS, "events", EVENT_COLUMNS)]:
            tables.append_by_day(ok.filter(F.col("topic") == topic).select(*columns), os.path.join(root, name), batch_id)
        rejects = decoded.filter(F.col("outcome") != "ok").select(
            "msg_id", "topic", "value", F.col("outcome").alias("reason"), "broker_time")
        tables.append_by_day(rejects, os.path.join(root, "rejects"), batch_id, time_col="broker_time")
        tables.append_by_day(decoded.select("msg_id", "topic", "outcome", "time", "broker_time"),
                             os.path.join(root, "ledger"), batch_id, time_col="broker_time")
    finally:
        decoded.unpersist()
    tables.mark(wire.sparkSession, os.path.join(root, "stored", batch_id))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every stored message, with its batch."""
    return tables.read_parquet_or_empty(spark, os.path.join(root, "ledger"), T.DataType.fromDDL(LEDGER))


def stored_batches(spark: SparkSession, root: str) -> DataFrame:
    """Names of the completely stored batches (``batch``)."""
    return spark.createDataFrame([(name,) for name in tables.names_in(spark, os.path.join(root, "stored"))], "batch string")


def ingest_batch(wire: DataFrame, root: str) -> DataFrame:
    """Store the messages that ``root`` doesn't have yet, by ``msg_id``, and return the ledger's part for all of ``wire``.

    The batch is named after its messages: one that was interrupted is replaced when
    the same messages come again.
    """
    spark = wire.sparkSession
    known = read_ledger(spark, root).join(stored_batches(spark, root), "batch", "left_semi")
    fresh = wire.join(known.select("msg_id"), "msg_id", "left_anti").select(wire.columns)
    name = batch_name(fresh)
    if name:
        store_messages(fresh, root, name)
    stored = read_ledger(spark, root).join(stored_batches(spark, root), "batch", "left_semi")
    return stored.join(wire.select("msg_id"), "msg_id", "left_semi").select("msg_id", "topic", "outcome", "time")


def batch_name(wire: DataFrame) -> str | None:
    """A name that depends on the messages' ids alone; none without messages."""
    total = F.sum(F.xxhash64("msg_id").cast("decimal(38,0)"))
    row = wire.agg(F.count(F.lit(1)).alias("n"), total.alias("total")).first()
    return f"{row.n}-{row.total}" if row.n else None


def ingest_reject_summary(wire: DataFrame) -> DataFrame:
    """Messages per UTC day of broker time, topic and outcome, with each
    outcome's share of that day and topic."""
    d = decode(wire)
    counts = (d.groupBy(utc_day(F.col("broker_time")).alias("day"), "topic", "outcome")
               .agg(F.count(F.lit(1)).alias("messages")))
    totals = counts.groupBy("day", "topic").agg(F.sum("messages").alias("_total"))
    return (counts.join(totals, ["day", "topic"])
                  .select("day", "topic", "outcome", "messages",
                          (F.col("messages") / F.col("_total")).alias("share")))


def _lateness(wire: DataFrame) -> DataFrame:
    d = decode(wire).filter(F.col("outcome") == "ok")
    return d.select("topic", "time", seconds_between(F.col("broker_time"), F.col("time")).alias("lateness_s"))


def late_arrival_report(wire: DataFrame) -> DataFrame:
    """Accepted messages per UTC day of their own time, topic and lateness band."""
    lt = F.col("lateness_s")
    band = (F.when(lt < 0, "early").when(lt < 10, "on_time").when(lt < 600, "late")
             .when(lt < 86_400, "very_late").otherwise("stale"))
    return (_lateness(wire)
            .groupBy(utc_day(F.col("time")).alias("day"), "topic", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("messages"), F.max(lt).alias("max_lateness_s")))


def approx_lateness_quantiles(wire: DataFrame, accuracy: int = 50_000) -> DataFrame:
    """Lateness quantiles of accepted messages per topic from mergeable
    sketches; each value is an observed lateness."""
    q = F.percentile_approx("lateness_s", [0.5, 0.9, 0.99, 0.999], accuracy)
    return (_lateness(wire).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("topic", "messages", *[F.col("_q")[i].alias(n) for i, n in
                                            enumerate(["p50", "p90", "p99", "p999"])]))


def merge_current_state(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert: for every drone in either input keep the newest report of the
    union.  Older incoming rows lose; merging the same batch twice is a no-op."""
    rows = incoming.select(*STATE_COLUMNS)
    if current is not None:
        rows = current.select(*STATE_COLUMNS).unionByName(rows)
    return newest_per_key(rows, "drone_id", STATE_COLUMNS[1:])


def merge_into_table(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Merge a batch into the versioned current-state table at ``path`` and
    return the new current version."""
    current = versioned.read_current(spark, path, STATE)
    merged = merge_current_state(current, incoming)
    return versioned.read_version(spark, path, versioned.write_next(merged, path), STATE)


# ---------------------------------------------------------------- jobs

def run_gps_decode(spark: SparkSession, folder: str) -> DataFrame:
    return decode_gps(tables.spread(tables.read_wire(spark, folder)))


def run_state_decode(spark: SparkSession, folder: str) -> DataFrame:
    return decode_state(tables.spread(tables.read_wire(spark, folder)))


def run_events_decode(spark: SparkSession, folder: str) -> DataFrame:
    return decode_events(tables.spread(tables.read_wire(spark, folder)))


def run_ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_rejects(tables.spread(tables.read_wire(spark, folder)))


def run_timestamp_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return timestamp_normalize(tables.spread(tables.read_wire(spark, folder)))


def run_wire_normalize_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise posted bodies and publish them to per-topic folders; returns
    the published messages."""
    out = wire_normalize(tables.spread(tables.read_wire(spark, folder))).persist(StorageLevel.MEMORY_AND_DISK)
    publish_to_topics(out, os.path.join(job_dir(spark, "wire_normalize_publish"), "topics"))
    return out


def run_payload_canonicalize(spark: SparkSession, folder: str) -> DataFrame:
    return payload_canonicalize(tables.read_events(spark, folder))


def run_payload_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    return payload_field_extract(tables.read_events(spark, folder))


def run_topic_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Store all topic messages in the shared telemetry store; a rerun over the same messages adds no rows."""
    return ingest_batch(tables.spread(tables.read_wire(spark, folder)), os.path.join(shared_dir(spark), "telemetry"))


def run_ingest_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_reject_summary(tables.spread(tables.read_wire(spark, folder)))


def run_late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_report(tables.spread(tables.read_wire(spark, folder)))


def run_approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_lateness_quantiles(tables.spread(tables.read_wire(spark, folder)))


def run_current_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the current-state table from the stored state, then merge the
    state messages decoded from the topic messages into it."""
    path = os.path.join(job_dir(spark, "current_state"), "table")
    versioned.write_next(newest_per_key(tables.read_state(spark, folder), "drone_id", STATE_COLUMNS[1:]), path)
    incoming = decode_state(tables.spread(tables.read_wire(spark, folder))).drop("msg_id")
    return merge_into_table(spark, path, incoming)


PAYLOAD_FIELD_EXTRACT_SQL = """
SELECT drone_id, time, event_type,
  CASE WHEN json_type(payload, '$.battery_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(payload, '$.battery_pct') AS DOUBLE) END AS battery_pct,
  CASE WHEN json_type(payload, '$.waypoint_index') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(payload, '$.waypoint_index') AS BIGINT) END AS waypoint_index,
  CASE WHEN json_type(payload, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(payload, '$.lat') AS DOUBLE) END AS lat,
  CASE WHEN json_type(payload, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(payload, '$.lon') AS DOUBLE) END AS lon,
  CASE WHEN json_type(payload, '$.mission_id') = 'VARCHAR'
       THEN json_extract_string(payload, '$.mission_id') END AS mission_id
FROM drone_events
"""


def read_topics(spark: SparkSession, path: str, topics=None) -> DataFrame:
    """``(topic, value)`` messages published under ``path`` by
    :func:`publish_to_topics` (batch read of the topic folders)."""
    df = spark.read.format("text").load(path).select("topic", "value")
    return df if topics is None else df.filter(F.col("topic").isin(*topics))


def run_wire_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Gateway normalisation of the posted bodies (without publishing)."""
    return wire_normalize(tables.spread(tables.read_wire(spark, folder)))


def run_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every normalised body to its topic folder; returns what the
    topic folders hold afterwards."""
    path = os.path.join(job_dir(spark, "topic_publish"), "topics")
    publish_to_topics(wire_normalize(tables.spread(tables.read_wire(spark, folder))), path)
    return read_topics(spark, path)


def run_topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the normalised bodies, then consume the three topics as a
    stream with a checkpoint (resumable from saved progress) into a sink;
    returns the consumed ``(topic, value)`` messages."""
    from aerolith.schemas import TOPICS
    from aerolith.streaming.sources import topic_stream

    base = job_dir(spark, "topic_source")
    topics_path = os.path.join(base, "topics")
    publish_to_topics(wire_normalize(tables.spread(tables.read_wire(spark, folder))), topics_path)
    stream = topic_stream(spark, topics_path, list(TOPICS.values()))
    q = (stream.writeStream.format("parquet").option("path", os.path.join(base, "consumed"))
               .option("checkpointLocation", os.path.join(base, "checkpoint"))
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(os.path.join(base, "consumed")).select("topic", "value")
