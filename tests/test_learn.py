"""Learned models: labels against a DuckDB statement of the rule, and the
held-out ranking quality of the connection-loss forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from aerolith.plans import learn
from aerolith.sources import tables
from conftest import assert_same, duck

LABEL_SQL = """
SELECT s.drone_id, s.time,
  CASE WHEN EXISTS (SELECT 1 FROM drone_events e WHERE e.drone_id = s.drone_id AND e.event_type = 'connection_lost'
                    AND e.time > s.time AND e.time <= s.time + INTERVAL 5 MINUTE) THEN 1 ELSE 0 END AS label
FROM drone_state s
"""


def test_labels_match_rule(spark, odd):
    st, ev = tables.read_state(spark, odd), tables.read_events(spark, odd)
    got = learn.next_event_within(st, ev, "connection_lost", 300).select("drone_id", "time", "label")
    assert_same(got, duck(odd), LABEL_SQL)


@pytest.fixture(scope="module")
def scored(spark, data_root):
    return learn.run_connection_loss_forecast(spark, f"{data_root}/sf0.1").cache()


def test_forecast_scores_every_later_report(spark, data_root, scored):
    folder = f"{data_root}/sf0.1"
    assert scored.filter("time < timestamp'2026-04-27 00:00:00'").count() == 0
    assert scored.filter("score < 0 or score > 1").count() == 0
    n_scored = tables.read_state(spark, folder).filter("time >= timestamp'2026-04-27 00:00:00'").count()
    assert scored.count() == n_scored


@pytest.mark.xfail(strict=True, reason="inputs chosen on earlier weeks alone reach 0.55; 0.75 is the aim")
def test_forecast_ranks_held_out_reports(scored):
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.75


def test_anomaly_scores_cover_every_fix(spark, sf001):
    from aerolith.plans.learn import ANOMALY_MEASURES

    gps = tables.read_gps(spark, sf001)
    scores = learn.telemetry_anomaly_scores(gps).cache()
    assert scores.count() == gps.count()
    assert scores.filter("score < 0 or score is null").count() == 0
    assert {r.top_field for r in scores.select("top_field").distinct().collect()} <= set(ANOMALY_MEASURES)
    # A made-up steady track with one far jump: the jump or the fix after it ranks first.
    start = dt.datetime(2026, 4, 8, tzinfo=dt.timezone.utc)
    track = [("jumper", start + dt.timedelta(seconds=i), 10.0 + (5.0 if i == 50 else 0.0), 20.0, 100.0, *[0.0] * 6)
             for i in range(100)]
    mixed = learn.telemetry_anomaly_scores(gps.unionByName(spark.createDataFrame(track, gps.schema)))
    top = mixed.filter("drone_id = 'jumper'").orderBy(F.col("score").desc()).first()
    assert top.time.replace(tzinfo=None) in {(start + dt.timedelta(seconds=s)).replace(tzinfo=None) for s in (50, 51)}
    assert top.score > 100


def test_anomaly_scores_of_no_fixes(spark, sf001):
    assert learn.telemetry_anomaly_scores(tables.read_gps(spark, sf001).limit(0)).count() == 0


def test_flight_mode_classifier_beats_the_most_common_mode(spark, data_root):
    out = learn.run_flight_mode_classifier(spark, f"{data_root}/sf0.1").toPandas()
    assert (out.reported_at >= "2026-04-27").all() and out.recording_id.is_unique
    known = out[out.flight_mode.isin(learn.KNOWN_MODES)]
    right = (known.flight_mode == known.predicted_mode).mean()
    assert right > known.flight_mode.value_counts(normalize=True).max() + 0.2
