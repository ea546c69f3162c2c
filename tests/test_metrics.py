"""Metrics on a made-up scored hold-out set (three winners, six others)."""

import pytest

from paddock.operators import metrics

SCORES = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.7), (0, 0.6), (0, 0.5), (0, 0.3), (0, 0.2), (0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORES, "is_winner int, score double")


def test_accuracy(scored):
    r = metrics.accuracy(scored).first()
    assert (r.rows, r.correct) == (9, 6)
    assert r.accuracy == pytest.approx(2 / 3)


def test_roc_auc_exact_and_binned(scored):
    assert metrics.roc_auc(scored).first().roc_auc == pytest.approx(13.5 / 18)
    assert metrics.roc_auc_binned(scored).first().roc_auc == pytest.approx(13.5 / 18)


def test_roc_auc_null_without_a_class(spark):
    df = spark.createDataFrame([(0, 0.3), (0, 0.4)], "is_winner int, score double")
    r = metrics.roc_auc(df).first()
    assert (r.positives, r.negatives, r.roc_auc) == (0, 2, None)


def test_confusion_matrix(scored):
    got = {(r.is_winner, r.prediction): r.rows for r in metrics.confusion_matrix(scored).collect()}
    assert got == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 2}


def test_classification_report(scored):
    got = {r.label: r for r in metrics.classification_report(scored).collect()}
    assert got["Not Winner"].precision == pytest.approx(0.8)
    assert got["Not Winner"].f1 == pytest.approx(0.7273, abs=1e-4)
    assert got["Winner"].precision == pytest.approx(0.5)
    assert got["Winner"].f1 == pytest.approx(0.5714, abs=1e-4)
    assert got["macro avg"].precision == pytest.approx(0.65)
    assert got["macro avg"].f1 == pytest.approx(0.6494, abs=1e-4)
    assert got["weighted avg"].precision == pytest.approx(0.7)
    assert got["weighted avg"].f1 == pytest.approx(0.6753, abs=1e-4)
    assert got["weighted avg"].support == 9


def test_binned_auc_close_on_real_scores(spark, sf01):
    from paddock.plans import training
    rows = training.standin_test_rows(spark, sf01)
    exact = metrics.roc_auc(rows).first().roc_auc
    approx = metrics.roc_auc_binned(rows).first().roc_auc
    assert abs(approx - exact) <= 0.01 * exact


def test_roc_auc_equals_pair_count(spark):
    import random
    rnd = random.Random(11)
    # Made-up scores with many ties, checked against counting every pair.
    rows = [(1 if rnd.random() < 0.2 else 0, round(rnd.random(), 2)) for _ in range(400)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    df = spark.createDataFrame(rows, "is_winner int, score double")
    got = metrics.roc_auc(df).first()
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    assert got.roc_auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_scores_by_group_equal_each_group_alone(spark, sf01):
    from pyspark.sql import functions as F
    from paddock.plans import training
    rows = training.standin_test_rows(spark, sf01).cache()
    got = {r.season: r for r in metrics.scores_by_group(rows, ["season"]).collect()}
    seasons = [r.season for r in rows.select("season").distinct().collect()]
    assert sorted(got) == sorted(seasons)
    for season in seasons:
        alone = rows.where(F.col("season") == season)
        auc = metrics.roc_auc(alone).first()
        acc = metrics.accuracy(alone).first()
        assert got[season].rows == acc.rows
        assert got[season].winners == auc.positives
        assert got[season].accuracy == pytest.approx(acc.accuracy)
        assert got[season].roc_auc == pytest.approx(auc.roc_auc)
