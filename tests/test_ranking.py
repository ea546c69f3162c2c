"""Top-three ranking: rounding before ranking, list order on ties, JSON rendering."""

import json

from paddock.operators import ranking


def test_rounding_before_ranking(spark):
    # Made-up race: ranked on raw values BBB would beat AAA; rounded they tie
    # and the earlier listing wins.
    scored = spark.createDataFrame(
        [(2023, 1, "AAA", 2, 0.30001), (2023, 1, "BBB", 3, 0.30004),
         (2023, 1, "CCC", 4, 0.9), (2023, 1, "DDD", 5, 0.29996)],
        "season int, round int, driverId string, entry_order int, p double")
    got = [(r.rank, r.driver, r.win_probability)
           for r in ranking.top_contenders(scored, "p").orderBy("rank").collect()]
    assert got == [(1, "CCC", 0.9), (2, "AAA", 0.3), (3, "BBB", 0.3)]


def test_prediction_json_shape(spark):
    # Made-up driver names, one with a quote and a non-ASCII letter.
    top = spark.createDataFrame(
        [(2023, 1, 1, 'Ö"Q', 0.6512), (2023, 1, 2, "B", 0.0001), (2023, 1, 3, "C", 1.0),
         (2023, 2, 1, "D", 0.3)],
        "season int, round int, rank int, driver string, win_probability double")
    got = {(r.season, r.round): r.json for r in ranking.prediction_json(top).collect()}
    assert got[(2023, 1)] == ('{"prediction":[{"driver":"Ö\\"Q","win_probability":0.6512},'
                              '{"driver":"B","win_probability":0.0001},'
                              '{"driver":"C","win_probability":1.0}]}')
    assert json.loads(got[(2023, 2)]) == {"prediction": [{"driver": "D", "win_probability": 0.3}]}
