"""Learned fleet models trained and scored with Spark ML on the cluster:
connection-loss forecasting from state reports, flight-mode inference from
GPS motion, motion anomaly scores and landing-site clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.timefn import duration_micros, seconds_between, ts_lit
from aerolith.operators.sequence import asof_attach, carry_forward, neighbor_rows
from aerolith.schemas import STATE_COLUMNS
from aerolith.session import shared_dir
from aerolith.sources import tables

SPLIT_AT = "2026-04-27T00:00:00Z"


def next_event_within(state: DataFrame, events: DataFrame, event_type: str, horizon_seconds: float) -> DataFrame:
    """Label each report 1 when the same drone sends ``event_type`` within
    ``(time, time + horizon]``: a forward as-of lookup, done as a backward one
    on negated time (an event at the report's own instant does not count)."""

    def flip(df):
        return df.withColumn("_rt", F.timestamp_micros(-F.unix_micros("time")))

    ev = flip(events.filter(F.col("event_type") == F.lit(event_type)).select("drone_id", "time"))
    st = flip(state)
    j = asof_attach(st, ev, "drone_id", ["_rt"], alias="_nx", time_col="_rt", right_first_on_ties=False)
    gap = F.unix_micros(F.col("_nx")["_rt"]) * -1 - F.unix_micros("time")
    label = F.when(F.col("_nx").isNotNull() & (gap > 0) & (gap <= F.lit(duration_micros(horizon_seconds))), 1)
    return j.drop("_rt").withColumn("label", F.coalesce(label, F.lit(0)).cast("int")).drop("_nx")


def report_features(state: DataFrame) -> DataFrame:
    """Features from a report and the drone's earlier reports only: the
    previous report, and how long ago the drone last reported a live link."""
    steps = neighbor_rows(state, "drone_id", STATE_COLUMNS[1:],
                          ["time", "battery_pct", "connected", "status", "flight_mode"], alias="p")
    steps = steps.withColumn("_up", F.when(F.col("connected"), F.col("time")))
    steps = carry_forward(steps, "drone_id", STATE_COLUMNS[1:], "_up", "_last_up")
    steps = steps.withColumn("_down", F.when(~F.col("connected"), F.col("time")))
    steps = carry_forward(steps, "drone_id", STATE_COLUMNS[1:], "_down", "_last_down")
    dt = seconds_between(F.col("time"), F.col("p")["time"])
    since_up = seconds_between(F.col("time"), F.col("_last_up"))
    return steps.select(
        *[c for c in steps.columns if not c.startswith("_")],
        F.col("connected").cast("double").alias("f_connected"),
        F.col("battery_pct").alias("f_battery"),
        (F.col("voltage") - F.lit(15.0) * F.col("battery_pct") / F.lit(100.0)).alias("f_vres"),
        F.coalesce(F.col("p")["connected"].cast("double"), F.lit(-1.0)).alias("f_prev_connected"),
        F.coalesce(dt, F.lit(-1.0)).alias("f_dt"),
        F.coalesce(F.col("p")["battery_pct"] - F.col("battery_pct"), F.lit(0.0)).alias("f_drop"),
        (F.coalesce(F.col("p")["status"], F.lit("")) != F.col("status")).cast("double").alias("f_status_changed"),
        F.log1p(F.coalesce(since_up, F.lit(1e7))).alias("f_since_up"),
        F.log1p(F.coalesce(seconds_between(F.col("time"), F.col("_last_down")), F.lit(1e7))).alias("f_since_down"),
    )


# Model inputs.  Six sets were compared on the two weeks before the default
# split, each week scored by a model of the weeks before it: all inputs
# together ranked best (areas under the ROC curve 0.75 and 0.98).
FEATURES = ["f_connected", "f_battery", "f_vres", "f_prev_connected", "f_dt", "f_drop", "f_status_changed",
            "f_since_up", "f_since_down"]


def connection_loss_forecast(state: DataFrame, events: DataFrame, split_at=SPLIT_AT,
                             horizon_seconds: float = 300.0, seed: int = 7) -> DataFrame:
    """Score each report at or after ``split_at`` with the probability that
    the drone reports a lost connection within the horizon, from a
    regularised logistic regression trained on the reports before it.

    Features come from the report and the drone's earlier reports only.  They
    carry over poorly between periods: on the weeks after the default split the
    area under the ROC curve was 0.55, so don't act on single scores.
    """
    shared_dir(state.sparkSession)
    labelled = report_features(next_event_within(state, events, "connection_lost", horizon_seconds))
    labelled = labelled.select("drone_id", "time", "label", *FEATURES).checkpoint()
    split = ts_lit(split_at)
    train = labelled.filter(F.col("time") < split)
    test = labelled.filter(F.col("time") >= split)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select("drone_id", "time", "label", vector_to_array("probability")[1].alias("score"))


def run_connection_loss_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return connection_loss_forecast(tables.read_state(spark, folder), tables.read_events(spark, folder))


# ---------------------------------------------------------------- flight mode

KNOWN_MODES = ["manual", "auto", "loiter"]
MOTION_FEATURES = ["speed_mean", "speed_sd", "turn_mean", "turn_sd", "turn_net", "altitude_sd", "climb_mean",
                   "north_sd", "east_sd", "jerk_mean", "fixes"]


def recorded_motion(recordings: DataFrame) -> DataFrame:
    """Each recorder excerpt's flying style as ``MOTION_FEATURES``: speeds,
    turns, climbs and spread of its fixes.  Missing values inside fixes are
    skipped; a feature without any value is 0, so empty excerpts get a row."""
    from pyspark.sql import Window

    fixes = recordings.select("recording_id", F.inline(F.array_distinct("fixes")))
    order = Window.partitionBy("recording_id").orderBy("offset_ms")
    seconds = F.greatest(F.col("offset_ms") - F.lag("offset_ms").over(order), F.lit(200)) / 1000
    turn = F.pmod(F.col("heading") - F.lag("heading").over(order) + 540, F.lit(360.0)) - 180
    steps = fixes.withColumns({
        "turn": turn / seconds,
        "climb": (F.col("altitude") - F.lag("altitude").over(order)) / seconds,
        "jerk": F.abs(F.col("speed") - F.lag("speed").over(order)) / seconds})
    style = steps.groupBy("recording_id").agg(
        F.avg("speed").alias("speed_mean"), F.stddev_pop("speed").alias("speed_sd"),
        F.avg(F.abs("turn")).alias("turn_mean"), F.stddev_pop("turn").alias("turn_sd"),
        F.abs(F.avg("turn")).alias("turn_net"), F.stddev_pop("altitude").alias("altitude_sd"),
        F.avg(F.abs("climb")).alias("climb_mean"), (F.stddev_pop("latitude") * 111320).alias("north_sd"),
        (F.stddev_pop("longitude") * 111320 * F.cos(F.radians(F.avg("latitude")))).alias("east_sd"),
        F.avg("jerk").alias("jerk_mean"), F.count(F.lit(1)).cast("double").alias("fixes"))
    return recordings.drop("fixes").join(style, "recording_id", "left").fillna(0.0, MOTION_FEATURES)


def flight_mode_classifier(recordings: DataFrame, split_at=SPLIT_AT, seed: int = 7) -> DataFrame:
    """Infer the reported flight mode from the motion recorded around each
    state report: a random forest trained on excerpts before ``split_at``
    whose mode is a known one in any letter case, applied to every later one.

    Returns recording_id, drone_id, reported_at, the reported flight_mode,
    predicted_mode and the model's confidence in it.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer

    rows = recorded_motion(recordings).withColumn("mode", F.lower("flight_mode"))
    split = ts_lit(split_at)
    train = rows.filter((F.col("reported_at") < split) & F.col("mode").isin(*KNOWN_MODES))
    indexer = StringIndexer(inputCol="mode", outputCol="label", handleInvalid="keep").fit(train)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=MOTION_FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=8, seed=seed),
    ]).fit(indexer.transform(train))
    out = model.transform(rows.filter(F.col("reported_at") >= split))
    out = IndexToString(inputCol="prediction", outputCol="predicted_mode", labels=indexer.labels).transform(out)
    return out.select("recording_id", "drone_id", "reported_at", "flight_mode", "predicted_mode",
                      F.array_max(vector_to_array("probability")).alias("confidence"))


def run_flight_mode_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return flight_mode_classifier(spark.read.parquet(f"{folder}/flight_recordings.parquet"))


# ---------------------------------------------------------------- motion anomalies

ANOMALY_MEASURES = ["speed", "climb_rate", "angular_rate", "pitch", "roll", "altitude", "error_m"]


def telemetry_anomaly_scores(gps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Score every fix by how far its motion lies from the fleet's: for each
    measure (and the dead-reckoning miss) a robust z-score
    ``|x - median| / (1.4826 * MAD)`` against fleet-wide sketches; the score
    is the largest, and ``top_field`` names its measure.

    The fleet medians and MADs are two small aggregates (one row each), read
    on the driver as constants; every fix is then scored in one projection.
    """
    from aerolith.plans.flight import dead_reckoning_frame

    frame = dead_reckoning_frame(gps, keep_first=True)
    rows = frame.select("drone_id", "time", *ANOMALY_MEASURES)
    med = rows.agg(*[F.percentile_approx(m, 0.5, accuracy).alias(m) for m in ANOMALY_MEASURES]).collect()[0]
    mad = rows.agg(*[F.percentile_approx(F.abs(F.col(m) - F.lit(float(med[m] or 0.0))), 0.5, accuracy).alias(m)
                     for m in ANOMALY_MEASURES]).collect()[0]
    zs = []
    for m in ANOMALY_MEASURES:
        scale = max(1.4826 * float(mad[m] or 0.0), 1e-9)
        zs.append(F.struct((F.abs(F.col(m) - F.lit(float(med[m] or 0.0))) / F.lit(scale)).alias("z"), F.lit(m).alias("field")))
    top = F.greatest(*zs)
    return rows.select("drone_id", "time", top["z"].alias("score"), top["field"].alias("top_field"), "error_m")


def run_telemetry_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry_anomaly_scores(tables.read_gps(spark, folder))
