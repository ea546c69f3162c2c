"""Driver and team form on worked cases and under data properties."""

import pytest
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import form

# Made-up season: a missed round, a zero finish, a zero grid, half points, a
# missed race, a season boundary and a team change.
CASE_B = [
    # season, round, driver, team, grid, position, points, expected form (4 values)
    (2020, 1, "AAA", "Red", 1, 1, 25.0, (0, 0, 0, 0)),
    (2020, 1, "BBB", "Red", 3, 2, 18.0, (0, 0, 0, 0)),
    (2020, 1, "CCC", "Blue", 2, 3, 15.0, (0, 0, 0, 0)),
    (2020, 2, "AAA", "Red", 2, 3, 15.0, (25, 1, 0, 43)),
    (2020, 2, "BBB", "Red", 1, 1, 25.0, (18, 2, 1, 43)),
    (2020, 2, "CCC", "Blue", 3, 0, 0.0, (15, 3, -1, 15)),
    (2020, 4, "AAA", "Red", 0, 2, 18.0, (40, 2, -0.5, 83)),
    (2020, 4, "CCC", "Blue", 1, 1, 12.5, (15, 1.5, 1, 15)),
    (2021, 1, "AAA", "Red", 1, 1, 25.0, (58, 2, -1, 101)),
    (2021, 1, "BBB", "Blue", 2, 3, 15.0, (43, 1.5, 0.5, 27.5)),
    (2021, 1, "CCC", "Blue", 3, 2, 18.0, (27.5, 4 / 3, 2 / 3, 27.5)),
    (2021, 2, "AAA", "Red", 3, 2, 18.0, (58, 2, -1, 83)),
    (2021, 2, "BBB", "Blue", 1, 1, 25.0, (58, 2, 0, 45.5)),
    (2021, 2, "CCC", "Blue", 2, 3, 15.0, (30.5, 1, 4 / 3, 45.5)),
]


def results_frame(spark, rows):
    data = [(s, r, "Circuit", "Race", None, d, t, g, p, pts, "Finished")
            for s, r, d, t, g, p, pts in rows]
    return spark.createDataFrame(data, schemas.RESULTS)


@pytest.fixture(scope="module")
def case_b(spark):
    return results_frame(spark, [row[:7] for row in CASE_B])


def test_case_b_features(case_b):
    got = {(r.season, r.round, r.driverId): r for r in form.build_features(case_b).collect()}
    assert len(got) == len(CASE_B)
    for s, rd, d, t, g, p, pts, expected in CASE_B:
        r = got[(s, rd, d)]
        values = (r.driver_form_points, r.driver_form_position, r.avg_positions_gained,
                  r.constructor_form_points)
        assert values == pytest.approx(expected, abs=1e-9), (s, rd, d)
        assert r.is_winner == (1 if p == 1 else 0)
        assert r.positions_gained == g - p


def test_case_c_latest(case_b):
    marked = form.build_features(case_b, mark_latest=True)
    got = {r.driverId: r for r in form.latest_driver_form(marked).collect()}
    assert set(got) == {"AAA", "BBB", "CCC"}
    assert (got["AAA"].driver_form_points, got["AAA"].constructor_form_points) == (58, 83)
    assert (got["BBB"].driver_form_points, got["BBB"].avg_positions_gained) == (58, 0)
    assert got["CCC"].driver_form_points == 30.5
    assert got["CCC"].avg_positions_gained == pytest.approx(4 / 3)


def test_null_keys_get_zero_form_and_text_zero(spark):
    rows = [(2020, 1, None, "Red", 1, 1, 25.0), (2020, 2, None, "Red", 1, 1, 25.0),
            (2020, 1, "AAA", None, 2, 2, 18.0), (2020, 2, "AAA", None, 2, 2, 18.0)]
    feats = form.build_features(results_frame(spark, rows)).collect()
    by = {(r.round, r.driverId, r.constructorId): r for r in feats}
    assert by[(2, "0", "Red")].driver_form_points == 0.0
    assert by[(2, "0", "Red")].constructor_form_points == 25.0
    assert by[(2, "AAA", "0")].driver_form_points == 18.0
    assert by[(2, "AAA", "0")].constructor_form_points == 0.0


def test_repeated_row_sees_its_twin(spark):
    rows = [(2020, 1, "AAA", "Red", 1, 1, 25.0), (2020, 1, "AAA", "Red", 1, 1, 25.0)]
    feats = form.build_features(results_frame(spark, rows)).collect()
    assert sorted(r.driver_form_points for r in feats) == [0.0, 25.0]
    latest = form.latest_driver_form(form.build_features(results_frame(spark, rows),
                                                         mark_latest=True)).collect()
    assert [r.driver_form_points for r in latest] == [25.0]


def _features_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_partitioning_changes_nothing(spark, sf001):
    from paddock.plans import tables
    results = tables.results(spark, sf001)
    a = _features_set(form.build_features(results))
    b = _features_set(form.build_features(results.repartition(7, "status").sortWithinPartitions(
        F.rand(seed=3))))
    assert a == b


def test_later_result_changes_no_earlier_form(spark, sf001):
    from paddock.plans import tables
    results = tables.results(spark, sf001).cache()
    last = results.agg(F.max(F.struct("season", "round")).alias("m")).first().m
    later = (F.col("season") > last.season - 1)
    changed = results.withColumn("points", F.when(later, F.col("points") + 7).otherwise(F.col("points")))
    keep = ~later
    a = _features_set(form.build_features(results).where(keep))
    b = _features_set(form.build_features(changed).where(keep))
    assert a == b


def test_team_mates_share_team_form(spark, sf001):
    from paddock.plans import tables
    feats = form.build_features(tables.results(spark, sf001))
    spread = (feats.where(F.col("constructorId") != "0")
              .groupBy("season", "round", "constructorId")
              .agg(F.countDistinct("constructor_form_points").alias("n")))
    assert spread.where(F.col("n") > 1).count() == 0


def test_form_is_the_same_without_calendar_columns(spark, sf001):
    """Also where a race is listed twice, so that starts differ in these columns only."""
    from paddock.plans import tables
    results = tables.results(spark, sf001).where("season < 2021")
    twice = results.unionByName(results.where("season = 2020").withColumn("circuitId", F.lit("Elsewhere")))
    whole, brief = (form.build_features(df, mark_latest=True).cache() for df in (twice, twice.drop(*schemas.CALENDAR_COLUMNS)))
    columns = [c for c in brief.columns if c != "is_latest_start"]
    for a, b in ((whole.select(columns), brief.select(columns)), (form.latest_driver_form(whole), form.latest_driver_form(brief))):
        assert a.count() == b.count() > 0 and a.exceptAll(b).isEmpty()
