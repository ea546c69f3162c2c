"""Every job of the library as a function of (session, source folder).

A source folder holds the landed tables ``event_schedule``, ``race_results``,
``qualifying`` and ``prediction_requests`` as Parquet.  Each function returns a
lazy DataFrame (jobs that fit or save a model do that work before returning).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions.scoring import standin_score
from paddock.operators import (
    asof, car_split, chances, entrants, explain, form, ingest, metrics, model, ranking, schedule, slots, split,
    standings, upsert, validation,
)
from paddock.plans import tables, training
from paddock.sources import csv_tables, landed, storage

# --- ingest and validation -------------------------------------------------


def ingest_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed results table.  :func:`paddock.plans.refresh.ingest_stage` writes it
    (nothing when it is empty) with the report of races whose results never landed."""
    return tables.results(spark, source_dir)


def conventional_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar rows the ingest stamps onto results."""
    return ingest.conventional_events(landed.event_schedule(spark, source_dir))


def coerce_result_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw texts next to their numbers.

    Raw and parsed columns differ only in case (``Position``, ``position``), which Spark
    refuses to write by default.  So the rows come from a session of their own that
    minds case; the caller's settings stay as they are.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return ingest.coerce_result_numbers(landed.race_results(own, source_dir))


def skipped_races(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.skipped_races(landed.event_schedule(spark, source_dir),
                                    landed.race_results(spark, source_dir))


def orphan_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.orphan_results(landed.event_schedule(spark, source_dir),
                                     landed.race_results(spark, source_dir))


def coercion_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.coercion_report(landed.race_results(spark, source_dir))


def duplicate_result_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.duplicate_result_keys(landed.race_results(spark, source_dir))


def upsert_results(spark: SparkSession, source_dir: str, first: int = ingest.FIRST_SEASON,
                   last: int = ingest.LAST_SEASON) -> DataFrame:
    """Current row per race and driver over everything landed of a range of seasons, in one pass.
    :func:`paddock.plans.incremental.upsert_results` keeps the same table by
    merging each run's newly landed rows into the stored one."""
    return upsert.current_rows(_stamped_results(spark, source_dir, first, last))


def _stamped_results(spark: SparkSession, source_dir: str, first: int = ingest.FIRST_SEASON,
                     last: int = ingest.LAST_SEASON) -> DataFrame:
    """Typed results of a range of seasons with the time when each landed."""
    events = ingest.conventional_events(landed.event_schedule(spark, source_dir), first, last)
    raw = ingest.season_range(landed.race_results(spark, source_dir), first, last)
    return ingest.typed_results(events, raw, extra=["landed_at"])


def csv_roundtrip_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the results table as headed CSV into a new folder and read it back."""
    folder = storage.new_version(f"{storage.dataset_dir(spark, source_dir)}/results_csv")
    csv_tables.write_csv(tables.results(spark, source_dir), folder)
    storage.commit(spark, folder)
    return csv_tables.read_results_csv(spark, folder)


def team_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.team_spellings(landed.race_results(spark, source_dir))


def driver_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Championship places; each race counts once per driver, with its latest correction."""
    return standings.driver_standings(upsert_results(spark, source_dir))


def title_chances(spark: SparkSession, source_dir: str, season: int = 2026) -> DataFrame:
    """Each driver's chance of winning their series' championship in a running season."""
    events = ingest.conventional_events(landed.event_schedule(spark, source_dir), season, season)
    return chances.title_chances(upsert_results(spark, source_dir, season, season), events)


def driver_car_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each driver would finish in an average car, and an average driver in theirs."""
    folder = storage.new_version(f"{storage.dataset_dir(spark, source_dir)}/driver_car_split")
    # Names and dates of races aren't used, so they aren't sent with every result.
    current = upsert.current_rows(_stamped_results(spark, source_dir).drop(*schemas.CALENDAR_COLUMNS))
    return car_split.driver_car_split(current, folder)


def start_slot_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift between the start slots of training and the qualifying positions of prediction."""
    return slots.start_slot_skew(tables.first_positions(spark, source_dir), upsert_results(spark, source_dir))


# --- form ------------------------------------------------------------------


def build_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training table.  :func:`paddock.plans.refresh.features_stage` builds it from
    a written results table (failing clearly when that is missing) and writes it."""
    return tables.features(spark, source_dir)


def driver_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return form.driver_form(tables.results(spark, source_dir))


def constructor_race_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return form.constructor_race_points(tables.results(spark, source_dir))


def constructor_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return form.constructor_form(form.constructor_race_points(tables.results(spark, source_dir)))


def latest_driver_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.snapshot(spark, source_dir)


def as_of_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return asof.as_of_form(tables.results(spark, source_dir),
                           tables.first_positions(spark, source_dir, with_team=True))


# --- calendar and requests -------------------------------------------------


def season_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.season_schedule(landed.event_schedule(spark, source_dir))


def schedule_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.schedule_json(season_schedule(spark, source_dir))


def resolve_race(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.resolved_requests(spark, source_dir)


def unmatched_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.unmatched_requests(landed.prediction_requests(spark, source_dir),
                                       tables.resolved_requests(spark, source_dir))


# --- entrants ----------------------------------------------------------------


def first_qualifying_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.first_positions(spark, source_dir)


def entrant_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.entrant_rows(spark, source_dir)


def dropped_entrants(spark: SparkSession, source_dir: str) -> DataFrame:
    return entrants.dropped_entrants(tables.first_positions(spark, source_dir),
                                     tables.known_drivers(spark, source_dir))


def races_without_known_entrants(spark: SparkSession, source_dir: str) -> DataFrame:
    return entrants.races_without_known_entrants(tables.first_positions(spark, source_dir),
                                                 tables.known_drivers(spark, source_dir))


def _requested_entrants(spark: SparkSession, source_dir: str, marked: DataFrame | None = None) -> DataFrame:
    races = schedule.requested_races(tables.resolved_requests(spark, source_dir))
    return tables.entrant_rows(spark, source_dir, marked).join(races, on=["season", "round"], how="left_semi")


def top_contenders(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = _requested_entrants(spark, source_dir)
    scored = rows.withColumn("score", standin_score(F.col("driver_form_points"), F.col("grid")))
    return ranking.top_contenders(scored, probability="score")


def prediction_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranking.prediction_json(top_contenders(spark, source_dir))


# --- split, weights and stand-in metrics ---------------------------------------


def chronological_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return split.chronological_split(tables.labels(spark, source_dir))


def split_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return split.split_counts(tables.labels(spark, source_dir))


def class_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    return split.class_weight(tables.labels(spark, source_dir))


def holdout_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.accuracy(training.standin_test_rows(spark, source_dir))


def holdout_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_auc(training.standin_test_rows(spark, source_dir))


def roc_auc_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_auc_binned(training.standin_test_rows(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.classification_report(training.standin_test_rows(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.confusion_matrix(training.standin_test_rows(spark, source_dir))


# --- the model -----------------------------------------------------------------


def train_and_evaluate(spark: SparkSession, source_dir: str) -> DataFrame:
    return training.train_and_evaluate(spark, source_dir)


def train_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fitted ensemble described per input: split importance, trees and depth."""
    fitted = training.trained_model(spark, source_dir)
    gbt = fitted.stages[-1]
    importances = gbt.featureImportances.toArray().tolist()
    rows = [(name, float(imp), gbt.getNumTrees, gbt.getOrDefault("maxDepth"),
             float(gbt.getOrDefault("stepSize")))
            for name, imp in zip(schemas.MODEL_INPUTS, importances)]
    return spark.createDataFrame(
        rows, "feature string, importance double, trees int, max_depth int, step_size double")


def holdout_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    fitted, feats = training.model_and_features(spark, source_dir)
    scored = training.scored_test_rows(spark, source_dir, fitted, feats)
    return scored.select(
        "season", "round", "driverId", "is_winner", "win_probability",
        (F.col("win_probability") > F.lit(metrics.THRESHOLD)).cast("int").alias("prediction"))


def model_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    fitted, feats = training.model_and_features(spark, source_dir)
    path = training.save_model(spark, source_dir, fitted,
                               {"fingerprint": training.source_fingerprint(spark, source_dir)})
    loaded = model.load(path)
    test = split.test_rows(feats)
    both = model.win_probability(loaded, model.win_probability(fitted, test, "p_fitted"), "p_loaded")
    return both.select("season", "round", "driverId", "p_fitted", "p_loaded")


def holdout_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model quality per held-out season: rows, winners, accuracy and ROC area."""
    fitted, feats = training.model_and_features(spark, source_dir)
    scored = training.scored_test_rows(spark, source_dir, fitted, feats).withColumnRenamed(
        "win_probability", "score")
    return metrics.scores_by_group(scored, ["season"])


def _predict(fitted: PipelineModel, rows: DataFrame) -> DataFrame:
    return ranking.top_contenders(model.win_probability(fitted, rows, "p"), probability="p")


def predict_top3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three likeliest winners of every requested race, scored by the saved model.

    The scheduled chain (:func:`paddock.plans.refresh.predict_stage`) writes
    these rows together with their JSON records and the reports of unmatched
    requests and of entrants dropped for lack of history.
    """
    fitted, feats = training.model_and_features(spark, source_dir)
    return _predict(fitted, _requested_entrants(spark, source_dir, feats))


def predict_all_races(spark: SparkSession, source_dir: str) -> DataFrame:
    fitted, feats = training.model_and_features(spark, source_dir)
    return _predict(fitted, tables.entrant_rows(spark, source_dir, feats))


def backtest_top3(spark: SparkSession, source_dir: str) -> DataFrame:
    results = tables.results(spark, source_dir)
    test_races = split.test_rows(results).select("season", "round").distinct()
    firsts = tables.first_positions(spark, source_dir, with_team=True)
    races = test_races.join(firsts.select("season", "round").distinct(), on=["season", "round"],
                            how="left_semi")
    asked = firsts.join(races, on=["season", "round"], how="left_semi")
    form_now = asof.as_of_form(results, asked)
    rows = asked.drop("TeamName").join(form_now, on=["season", "round", "driverId"], how="inner")
    top = _predict(training.trained_model(spark, source_dir), rows)
    winners = (results.where(F.col("position") == 1)
               .select("season", "round", F.col("driverId").alias("driver"), F.lit(1).alias("won"))
               .distinct())
    return (top.join(winners, on=["season", "round", "driver"], how="left")
            .select("season", "round", "rank", "driver", "win_probability",
                    F.coalesce(F.col("won"), F.lit(0)).cast("int").alias("won")))


def model_against_pole(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out races won by the model's picks, and by the front of the qualifying order."""
    return slots.against_pole(backtest_top3(spark, source_dir), tables.first_positions(spark, source_dir),
                              tables.results(spark, source_dir))


def race_win_chances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each entrant's chance of winning, for the held-out seasons and races to come.

    The model overstates chances, as winners weigh more in training.  How far its
    odds are to be trusted is learned from the seasons before.
    """
    results = tables.results(spark, source_dir).checkpoint()  # read four times below
    firsts = tables.first_positions(spark, source_dir, with_team=True)
    race_driver = ["season", "round", "driverId"]
    rows = firsts.drop("TeamName").join(asof.as_of_form(results, firsts), race_driver)
    winners = results.where(F.col("position") == 1).select(*race_driver, F.lit(1).alias("won")).distinct()
    scored = (model.win_probability(training.trained_model(spark, source_dir), rows, "p")
              .join(winners, race_driver, "left")
              .select(*race_driver, chances.log_odds("p").alias("log_odds"), F.coalesce("won", F.lit(0)).alias("won"))
              .checkpoint())
    newest = results.agg(F.max("season")).first()[0]
    held_out = F.col("season") >= F.lit(newest) - (split.HOLDOUT_SEASONS - 1)
    return chances.race_chances(scored.where(held_out), chances.odds_power(scored.where(~held_out)))


def explain_top3(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each model input raises or lowers the score of every predicted contender."""
    # The training table serves the fit, the stored form and the means, so it is built once.
    feats = tables.model_features(spark, source_dir, mark_latest=True).checkpoint()
    fitted = training.trained_model(spark, source_dir, feats=feats)
    rows = entrants.entrant_features(tables.first_positions(spark, source_dir),
                                     form.latest_driver_form(feats)).checkpoint()
    top = ranking.top_contenders(model.win_probability(fitted, rows, "p"), probability="p").select(
        "season", "round", "rank", "driver")
    typical = split.training_rows(feats).agg(*[F.avg(c).alias(c) for c in schemas.MODEL_INPUTS])
    return explain.input_effects(top.join(rows.withColumnRenamed("driverId", "driver"), ["season", "round", "driver"]),
                                 typical, fitted, ["season", "round", "rank", "driver"])


def tune_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return training.tune_classifier(spark, source_dir)


def walk_forward_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    return training.walk_forward(tables.model_features(spark, source_dir))


# --- ingest summaries ------------------------------------------------------------

PREVIEW_ROWS = 5
PREVIEW_ORDER = ["season", "round", "position", "driverId", "constructorId", "grid", "points",
                 "status", "circuitId", "raceName", "date"]


def preview_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five ingested rows in race and finishing order, as the ingest shows them.

    A global top-k: each partition keeps its own first five before one small merge.
    """
    ordered = tables.results(spark, source_dir).orderBy(
        *[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER])
    return ordered.limit(PREVIEW_ROWS)


def ingest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row describing an ingest: result rows, races, drivers and teams, and
    kept calendar races that have no results."""
    results = tables.results(spark, source_dir)
    sizes = results.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("season", "round").alias("races"),
        F.count_distinct("driverId").alias("drivers"),
        F.count_distinct("constructorId").alias("teams"))
    missing = skipped_races(spark, source_dir).agg(F.count(F.lit(1)).alias("skipped_races"))
    return sizes.crossJoin(missing).select(
        *[F.col(c).cast("long") for c in ("rows", "races", "drivers", "teams", "skipped_races")])


def _preview_sql() -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in PREVIEW_ORDER)
    return f"""WITH {ingest.RESULTS_CTE_SQL}
SELECT season, round, circuitId, raceName, date, driverId, constructorId, grid, position,
       points, status
FROM results ORDER BY {order} LIMIT {PREVIEW_ROWS}"""


PREVIEW_RESULTS_SQL = _preview_sql()

INGEST_SUMMARY_SQL = f"""WITH {ingest.RESULTS_CTE_SQL}
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT (season, round)) AS BIGINT) AS races,
       CAST(COUNT(DISTINCT driverId) AS BIGINT) AS drivers,
       CAST(COUNT(DISTINCT constructorId) AS BIGINT) AS teams,
       CAST((SELECT COUNT(*) FROM ({validation.SKIPPED_RACES_SQL}) s) AS BIGINT) AS skipped_races
FROM results"""
