"""Derived tables of one source folder, composed from the operators.

Each function takes the session and the folder holding the landed tables and
returns a lazy DataFrame; none runs a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import entrants, form, ingest, schedule
from paddock.sources import landed


def results(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_results(landed.event_schedule(spark, source_dir),
                                 landed.race_results(spark, source_dir))


def labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season and winner label of every training row, without its form."""
    return results(spark, source_dir).select(
        "season", (F.col("position") == 1).cast("int").alias("is_winner"))


def features(spark: SparkSession, source_dir: str) -> DataFrame:
    return form.build_features(results(spark, source_dir))


def model_features(spark: SparkSession, source_dir: str, mark_latest: bool = False) -> DataFrame:
    """The training table without names and dates of races, which neither the model nor the stored form uses.

    So they needn't be sent and sorted with every start.
    """
    return form.build_features(results(spark, source_dir).drop(*schemas.CALENDAR_COLUMNS), mark_latest=mark_latest)


def snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-driver stored form used for predictions."""
    return form.latest_driver_form(model_features(spark, source_dir, mark_latest=True))


def known_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drivers that have stored form, without working it out."""
    return results(spark, source_dir).select(F.coalesce("driverId", F.lit("0")).alias("driverId")).distinct()


def first_positions(spark: SparkSession, source_dir: str, with_team: bool = False) -> DataFrame:
    return entrants.first_qualifying_position(landed.qualifying(spark, source_dir), with_team)


def entrant_rows(spark: SparkSession, source_dir: str, marked: DataFrame | None = None) -> DataFrame:
    """Model inputs of every qualifier; ``marked`` is the training table with latest starts, if at hand."""
    stored = snapshot(spark, source_dir) if marked is None else form.latest_driver_form(marked)
    return entrants.entrant_features(first_positions(spark, source_dir), stored)


def resolved_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.resolve_race(landed.event_schedule(spark, source_dir),
                                 landed.prediction_requests(spark, source_dir))
