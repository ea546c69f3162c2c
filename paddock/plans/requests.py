"""Answers to prediction requests: one race on demand, or all requests in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import entrants, form, model, ranking, schedule
from paddock.plans import jobs, tables, training
from paddock.sources import landed

ANSWER = "request_id bigint, season int, race_name string"


def _form_of(spark: SparkSession, source_dir: str, drivers: list[str]) -> DataFrame:
    """Stored form of a few drivers, from their own starts and the races of their latest teams."""
    results = tables.results(spark, source_dir)
    wanted = F.col("driverId").isin(drivers)
    if "0" in drivers:  # also stands for results without a driver code
        wanted |= F.col("driverId").isNull()
    starts = results.where(wanted)
    latest = form.with_driver_form(starts, mark_latest=True).where("is_latest_start or driverId is null")
    teams = [r.constructorId for r in latest.select("constructorId").distinct().collect()]
    team_rows = results.where(F.col("constructorId").isin([t for t in teams if t is not None]))
    return form.latest_driver_form(form.fill_missing(form.with_form(starts, team_rows, mark_latest=True)))


def _first_answerable(spark: SparkSession, source_dir: str) -> tuple[int, str]:
    """Season and race name of the first request that can be answered."""
    requests = landed.prediction_requests(spark, source_dir)
    races = tables.resolved_requests(spark, source_dir).groupBy("request_id", "season").agg(F.min("round").alias("round"))
    known = (tables.first_positions(spark, source_dir).join(tables.known_drivers(spark, source_dir), "driverId", "left_semi")
             .select("season", "round"))
    found = (races.join(known, ["season", "round"], "left_semi").join(requests.select("request_id", "race_name"), "request_id")
             .orderBy("request_id").select("season", "race_name").first())
    if found is None:
        raise LookupError("no prediction request names a race with a known entrant")
    return found.season, found.race_name


def predict_race(spark: SparkSession, source_dir: str, season: int | None = None,
                 race_name: str | None = None) -> DataFrame:
    """The three likeliest winners of one race, named by season and event name.

    Case and outer spaces of the name don't matter; of several events the one
    with the smallest round number is taken.  Reads only this race's entrants,
    their own results and those of their teams.  Raises LookupError when no
    event matches, or when none of the race's qualifiers has a history (also
    when no qualifying has landed); there is never an empty result.  Without a
    season and name, the first request that can be answered is.
    """
    if season is None or race_name is None:
        season, race_name = _first_answerable(spark, source_dir)
    asked = spark.createDataFrame([(0, season, race_name)], ANSWER)
    race = schedule.resolve_race(landed.event_schedule(spark, source_dir), asked).agg(F.min("round").alias("round")).first()
    if race.round is None:
        raise LookupError(f"no event of season {season} is named {race_name!r}")
    listed = landed.qualifying(spark, source_dir).where((F.col("season") == season) & (F.col("RoundNumber") == race.round))
    firsts = entrants.first_qualifying_position(listed)
    drivers = [r.driverId for r in firsts.select("driverId").collect()]  # the entrants of one race
    rows = entrants.entrant_features(firsts, _form_of(spark, source_dir, drivers))
    if not drivers or rows.isEmpty():
        raise LookupError(f"no entrant of {race_name!r} in season {season} has a race history")
    return ranking.top_contenders(model.win_probability(training.trained_model(spark, source_dir), rows, "p"), "p")


def predict_race_json(spark: SparkSession, source_dir: str, season: int, race_name: str) -> str:
    """The same as a JSON document with the records under ``prediction``."""
    return ranking.prediction_json(predict_race(spark, source_dir, season, race_name)).first().json


def answer_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each request and race that it names: the top three as JSON, or why there is none.

    ``outcome`` is ``predicted``, ``unknown race`` (round is null) or ``no known
    entrant``, which includes races without a qualifying classification.
    """
    requests = landed.prediction_requests(spark, source_dir)
    races = tables.resolved_requests(spark, source_dir).select("request_id", "round")
    stored = tables.known_drivers(spark, source_dir).withColumn("known", F.lit(1))
    race = ["season", "round"]
    entered = (tables.first_positions(spark, source_dir).join(stored, "driverId", "left")
               .groupBy(*race).agg(F.count("*").alias("entrants"), F.count("known").alias("known_entrants")))
    answers = ranking.prediction_json(jobs.predict_top3(spark, source_dir))
    known = F.coalesce("known_entrants", F.lit(0))
    return (requests.join(races, "request_id", "left").join(entered, race, "left").join(answers, race, "left")
            .select("request_id", "season", "race_name", "round",
                    F.when(F.col("round").isNull(), "unknown race").when(known == 0, "no known entrant")
                    .otherwise("predicted").alias("outcome"),
                    F.coalesce("entrants", F.lit(0)).alias("entrants"), known.alias("known_entrants"), "json"))
