"""Table schemas, wire fields and topic names of the telemetry model."""

from __future__ import annotations

from pyspark.sql import types as T

GPS_MEASURES = [
    "latitude", "longitude", "altitude", "heading", "pitch", "roll",
    "speed", "climb_rate", "angular_rate",
]
STATE_FIELDS = ["status", "battery_pct", "voltage", "connected", "flight_mode"]
EVENT_FIELDS = ["event_type", "payload"]

GPS_COLUMNS = ["drone_id", "time", *GPS_MEASURES]
STATE_COLUMNS = ["drone_id", "time", *STATE_FIELDS]
EVENT_COLUMNS = ["drone_id", "time", *EVENT_FIELDS]

GPS = T.StructType(
    [T.StructField("drone_id", T.StringType()), T.StructField("time", T.TimestampType())]
    + [T.StructField(m, T.DoubleType()) for m in GPS_MEASURES]
)
STATE = T.StructType([
    T.StructField("drone_id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("battery_pct", T.DoubleType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("connected", T.BooleanType()),
    T.StructField("flight_mode", T.StringType()),
])
EVENTS = T.StructType([
    T.StructField("drone_id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("payload", T.StringType()),
])
WIRE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("query", T.StringType()),
])

# Stored table name -> schema.  The state table is stored as "drone_state".
TABLES = {
    "gps": GPS,
    "drone_state": STATE,
    "drone_events": EVENTS,
    "wire_messages": WIRE,
    "api_requests": REQUESTS,
}

# Topic names and the kind of message each one carries.
TOPIC_GPS = "v1_gps"
TOPIC_STATE = "v1_state"
TOPIC_EVENTS = "v1_events"
TOPICS = {"gps": TOPIC_GPS, "state": TOPIC_STATE, "events": TOPIC_EVENTS}

# Wire body fields per kind, as JSON type classes used by strict decoding.
# "string", "number" (finite double, integers allowed), "boolean", "object".
WIRE_FIELDS = {
    TOPIC_GPS: [("drone_id", "string"), ("timestamp", "string")]
    + [(m, "number") for m in GPS_MEASURES],
    TOPIC_STATE: [
        ("drone_id", "string"), ("timestamp", "string"), ("status", "string"),
        ("battery_pct", "number"), ("voltage", "number"), ("connected", "boolean"),
        ("flight_mode", "string"),
    ],
    TOPIC_EVENTS: [
        ("drone_id", "string"), ("timestamp", "string"), ("event_type", "string"),
        ("payload", "object"),
    ],
}

# The factory-default id shared by unconfigured units.
DEFAULT_DRONE = "00000000-0000-0000-0000-000000000000"

# Event types the fleet sends.
EVENT_TYPES = [
    "low_battery", "critical_battery", "mission_started",
    "waypoint_reached", "mission_ended", "connection_lost",
]
