"""Model jobs at sf0.01: quality, score laws, save and reload, prediction laws."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators import model
from paddock.plans import jobs, tables, training
from paddock.sources import storage


@pytest.fixture(scope="module")
def evaluation(spark, sf01):
    return jobs.train_and_evaluate(spark, sf01).first()


def test_train_and_evaluate_quality(evaluation, spark, sf01):
    counts = jobs.split_counts(spark, sf01).first()
    weight = jobs.class_weight(spark, sf01).first()
    assert evaluation.train_rows == counts.train_rows
    assert evaluation.test_rows == counts.test_rows
    assert evaluation.class_weight == pytest.approx(weight.class_weight)
    assert evaluation.roc_auc >= 0.80
    assert 0.0 <= evaluation.accuracy <= 1.0


def test_holdout_scores_laws(evaluation, spark, sf01):
    scores = jobs.holdout_scores(spark, sf01)
    bad = scores.where((F.col("win_probability") < 0) | (F.col("win_probability") > 1)
                       | (F.col("prediction") != (F.col("win_probability") > 0.5).cast("int")))
    assert bad.count() == 0
    assert scores.count() == evaluation.test_rows


def test_model_roundtrip_exact(evaluation, spark, sf01):
    rows = jobs.model_roundtrip(spark, sf01)
    assert rows.where(F.col("p_fitted") != F.col("p_loaded")).count() == 0
    assert rows.count() == evaluation.test_rows


def _check_prediction_laws(top, spark, sf01):
    w = Window.partitionBy("season", "round").orderBy("rank")
    ordered = top.withColumn("prev", F.lag("win_probability").over(w))
    assert ordered.where(F.col("prev") < F.col("win_probability")).count() == 0
    assert top.where((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).count() == 0
    known = tables.entrant_rows(spark, sf01).select(
        "season", "round", F.col("driverId").alias("driver"))
    assert top.join(known, ["season", "round", "driver"], "left_anti").count() == 0
    per_race = top.groupBy("season", "round").agg(F.count("*").alias("n"), F.max("rank").alias("m"))
    expected = known.groupBy("season", "round").agg(F.least(F.count("*"), F.lit(3)).alias("k"))
    mismatch = per_race.join(expected, ["season", "round"]).where(
        (F.col("n") != F.col("k")) | (F.col("m") != F.col("k")))
    assert mismatch.count() == 0


def test_predict_all_races_laws(evaluation, spark, sf01):
    top = jobs.predict_all_races(spark, sf01).cache()
    _check_prediction_laws(top, spark, sf01)
    races = tables.first_positions(spark, sf01).select("season", "round").distinct()
    missing = races.join(top, ["season", "round"], "left_anti").join(
        jobs.races_without_known_entrants(spark, sf01), ["season", "round"], "left_anti")
    assert missing.count() == 0


def test_predict_top3_covers_requested_races(evaluation, spark, sf01):
    top = jobs.predict_top3(spark, sf01).cache()
    _check_prediction_laws(top, spark, sf01)
    asked = jobs.resolve_race(spark, sf01).select("season", "round").distinct()
    assert top.join(asked, ["season", "round"], "left_anti").count() == 0


def test_backtest_beats_base_rate(evaluation, spark, sf01):
    bt = jobs.backtest_top3(spark, sf01).cache()
    assert bt.where(~F.col("won").isin(0, 1)).count() == 0
    first = bt.where(F.col("rank") == 1).agg(F.avg("won")).first()[0]
    entrants = tables.first_positions(spark, sf01).count()
    winners = tables.results(spark, sf01).where(F.col("position") == 1).count()
    assert first > winners / entrants


def test_train_classifier_describes_the_fit(evaluation, spark, sf01):
    rows = jobs.train_classifier(spark, sf01).collect()
    assert [r.feature for r in rows] == ["grid", "driver_form_points", "driver_form_position",
                                         "constructor_form_points", "avg_positions_gained"]
    assert all(r.trees == 100 and r.max_depth == 3 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_holdout_by_season_adds_up(evaluation, spark, sf01):
    rows = jobs.holdout_by_season(spark, sf01).collect()
    assert sum(r.rows for r in rows) == evaluation.test_rows
    assert sum(r.winners for r in rows) == evaluation.test_winners
    assert all(0.0 <= r.roc_auc <= 1.0 and 0.0 <= r.accuracy <= 1.0 for r in rows)


def test_race_win_chances_are_honest(evaluation, spark, sf01):
    got = jobs.race_win_chances(spark, sf01).cache()
    winners = tables.results(spark, sf01).where("position = 1").select(
        "season", "round", "driverId", F.lit(1).alias("won")).distinct()
    races = got.join(winners, ["season", "round", "driverId"], "left").fillna(0, ["won"]).groupBy("season", "round").agg(
        F.count("*").alias("n"), F.sum("won").alias("winners"), F.sum("win_chance").alias("all"),
        F.sum(-F.col("won") * F.log("win_chance")).alias("surprise"),
        F.min(F.struct(-F.col("win_chance"), "driverId", "won")).alias("first")).cache()
    assert races.where(F.abs(F.col("all") - 1) > 1e-6).count() == 0
    told = races.where("winners = 1").agg(
        F.count("*"), F.avg("surprise"), F.avg(F.log("n")), -F.avg("first.col1"), F.avg("first.won")).first()
    assert told[0] >= 200 and told[1] < told[2] and told[3] == pytest.approx(told[4], abs=0.1)


def test_explanations_add_up(evaluation, spark, sf01):
    got, top = jobs.explain_top3(spark, sf01).cache(), jobs.predict_all_races(spark, sf01)
    effects = sum(F.col(c) for c in got.columns if c.endswith("_effect"))
    both = top.join(got, ["season", "round", "rank", "driver"]).agg(
        F.count("*"), F.max(F.abs(F.col("base") + effects - F.col("log_odds"))), F.count_distinct("base"),
        F.max(F.abs(1 / (1 + F.exp(-F.col("log_odds"))) - F.col("win_probability")))).first()
    assert both[0] == got.count() == top.count()
    assert both[1] < 1e-6 and both[2] == 1 and both[3] <= 1e-4


def test_tuning_chooses_the_best_area_and_saves_apart(spark, sf01, monkeypatch):
    monkeypatch.setattr(model, "TREES", 4)
    monkeypatch.setattr(training, "SETTINGS", [(2, 0.1), (3, 0.1)])
    saved = storage.current_version(spark, training.model_root(spark, sf01))
    rows = jobs.tune_classifier(spark, sf01).collect()
    assert [r.chosen for r in rows] == [int(r.roc_auc == max(x.roc_auc for x in rows)) for r in rows]
    assert min(r.roc_auc for r in rows) >= 0.8
    assert rows[0].fit_rows + rows[0].validation_rows == jobs.split_counts(spark, sf01).first().train_rows
    assert storage.current_version(spark, training.model_root(spark, sf01)) == saved
    info = storage.commit_info(spark, storage.current_version(spark, training.tuned_root(spark, sf01)))
    assert info["holdout_roc_auc"] >= 0.8
