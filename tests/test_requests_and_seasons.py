"""Loading chosen seasons, answering requests, and the model against time and the qualifying order."""

import json
import os
import tempfile

import pytest
from helpers import canonical, spark_rows
from pyspark.sql import functions as F
from paddock.plans import jobs, requests, tables
from paddock.sources import landed


def _rows(df):
    return canonical(spark_rows(df))


def test_one_race_on_request(spark, sf001):
    every = jobs.predict_all_races(spark, sf001).cache()
    events = landed.event_schedule(spark, sf001)
    event = (events.join(every.select("season", F.col("round").alias("RoundNumber")), ["season", "RoundNumber"], "left_semi")
             .orderBy("season", "RoundNumber").first())
    got = requests.predict_race(spark, sf001, event.season, f"  {event.EventName.upper()} ")
    want = every.where((F.col("season") == event.season) & (F.col("round") == event.RoundNumber))
    assert got.columns == want.columns and _rows(got) == _rows(want)
    records = json.loads(requests.predict_race_json(spark, sf001, event.season, event.EventName))["prediction"]
    assert [r["driver"] for r in records] == [r.driver for r in want.orderBy("rank").collect()]
    with pytest.raises(LookupError, match="1999.*No Such Prix"):
        requests.predict_race(spark, sf001, 1999, "No Such Prix")
    last = events.where("EventFormat = 'conventional'").orderBy(F.desc("EventDate")).first()  # no qualifying yet
    with pytest.raises(LookupError, match="history"):
        requests.predict_race(spark, sf001, last.season, last.EventName)
    assert 0 < requests.predict_race(spark, sf001).count() <= 3


def test_every_request_is_answered(spark, sf001):
    rows = requests.answer_requests(spark, sf001).collect()
    resolved = {(r.request_id, r.round) for r in jobs.resolve_race(spark, sf001).collect()}
    unknown = {(r.request_id, None) for r in jobs.unmatched_requests(spark, sf001).collect()}
    assert len(rows) == len(resolved | unknown) and {(r.request_id, r.round) for r in rows} == resolved | unknown
    for r in rows:
        assert r.outcome == ("unknown race" if r.round is None else "predicted" if r.known_entrants else "no known entrant")
        assert (r.json is not None) == (r.outcome == "predicted")
        if r.json:
            assert len(json.loads(r.json)["prediction"]) == min(3, r.known_entrants)
    assert {"unknown race", "predicted"} <= {r.outcome for r in rows}


def test_model_holds_up_over_time(spark, sf001):
    feats = tables.features(spark, sf001).cache()
    rows = {r.season: r for r in jobs.walk_forward_evaluation(spark, sf001).collect()}
    first = feats.agg(F.min("season")).first()[0]
    assert first not in rows and len(rows) == feats.select("season").distinct().count() - 1
    for season, row in rows.items():
        past = feats.where(F.col("season") < season)
        won = past.where("is_winner = 1").count()
        assert row.train_rows == past.count() and row.class_weight == pytest.approx((row.train_rows - won) / won)
        assert row.test_rows == feats.where(F.col("season") == season).count()
    assert sum(r.roc_auc for r in rows.values()) / len(rows) >= 0.8


def test_later_results_change_no_earlier_model(spark, sf001):
    from paddock.plans import training
    feats = tables.features(spark, sf001).where("season <= 2020").cache()
    turned = feats.withColumn("is_winner", F.when(F.col("season") == 2020, 1 - F.col("is_winner")).otherwise(F.col("is_winner")))
    a, b = ({r.season: r for r in training.walk_forward(f).collect()} for f in (feats, turned))
    assert a[2019] == b[2019]
    assert b[2020].roc_auc == pytest.approx(1 - a[2020].roc_auc)
