"""Sums and numbers made in blocks equal a plain pass over each whole group."""

import random

import pytest

from paddock.operators import blocks


def _team_rows(seed, races):
    rnd = random.Random(seed)
    rows = {}
    for _ in range(races):
        team = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        counted = rnd.random() < 0.7
        key = (team, rnd.randint(2018, 2020), rnd.randint(0, 60), counted)
        rows[key] = (*key[:3], float(rnd.choice([0, 1, 2.5, 25])) if counted else None, counted)
    return list(rows.values())


@pytest.mark.parametrize("width, n", [(1, 3), (4, 3), (7, 1), (1000, 3)])
def test_sum_of_previous_equals_a_plain_pass(spark, width, n):
    rows = _team_rows(width, 400)
    df = spark.createDataFrame(rows, "team string, season int, round int, points double, counted boolean")
    want = {}
    for team in {r[0] for r in rows}:
        past = []
        for r in sorted((r for r in rows if r[0] == team), key=lambda r: (r[1], r[2], r[4])):
            want[r[0], r[1], r[2], r[4]] = sum(past[-n:]) if past else None
            if r[4]:
                past.append(r[3])
    got = blocks.sum_of_previous(df, "team", n, "form", rounds=width).collect()
    assert {(r.team, r.season, r.round, r.counted): r.form for r in got} == want
    assert len(got) == len(rows)


def test_number_rows_in_blocks(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 1, 2]), rnd.randint(0, 40), i) for i in range(300)]
    df = spark.createDataFrame(rows, "season int, round int, tie int")
    got = {(r.season, r.round, r.tie): r.place for r in
           blocks.number_rows(df, "season", ["round", "tie"], "place", rounds=3).collect()}
    for season in (1, 2):
        ordered = sorted(r for r in rows if r[0] == season)
        assert [got[r] for r in ordered] == list(range(1, len(ordered) + 1))


def test_no_rows(spark):
    df = spark.createDataFrame([], "team string, season int, round int, points double, counted boolean")
    assert blocks.sum_of_previous(df, "team", 3, "form").count() == 0
