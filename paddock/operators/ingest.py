"""Ingest: landed calendar + race classifications -> typed results fact table.

The calendar is filtered first (season range, conventional events), so the
filters reach the Parquet scan; the join to results is an equi-join on the race
key ``(season, RoundNumber)``.  Each race holds a bounded number of results, so
the join key is never hot; Spark (with AQE) picks broadcast or sort-merge from
the measured size of the filtered calendar, which grows with the data and is
therefore never forced into a broadcast here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions.numbers import lenient_double, lenient_int, utc_date

FIRST_SEASON = 2018
LAST_SEASON = 2025
CONVENTIONAL = "conventional"
TESTING = "testing"
RACE_KEY = ["season", "RoundNumber"]


def season_range(df: DataFrame, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """Keep seasons in an inclusive range."""
    return df.where(F.col("season").between(first, last))


def exclude_testing(schedule: DataFrame) -> DataFrame:
    """Drop pre-season tests; rows with no format are kept."""
    return schedule.where(~F.col("EventFormat").eqNullSafe(TESTING))


def conventional_only(schedule: DataFrame) -> DataFrame:
    """Keep conventional race weekends only (sprint weekends drop out)."""
    return schedule.where(F.col("EventFormat") == F.lit(CONVENTIONAL))


def conventional_events(schedule: DataFrame, first: int = FIRST_SEASON,
                        last: int = LAST_SEASON) -> DataFrame:
    """Calendar rows the ingest stamps onto results, repeats kept."""
    return (
        conventional_only(season_range(schedule, first, last))
        .select(
            "season",
            F.col("RoundNumber").alias("round"),
            F.col("EventName").alias("raceName"),
            F.col("Location").alias("circuitId"),
            utc_date("EventDate").alias("date"),
        )
    )


def coerce_result_numbers(race_results: DataFrame) -> DataFrame:
    """Raw grid, position and points text next to their parsed numbers."""
    return race_results.select(
        "season",
        F.col("RoundNumber").alias("round"),
        F.col("Abbreviation").alias("driverId"),
        "GridPosition", "Position", "Points",
        lenient_int("GridPosition").alias("grid"),
        lenient_int("Position").alias("position"),
        lenient_double("Points").alias("points"),
    )


def typed_results(events: DataFrame, race_results: DataFrame,
                  extra: list[str] | None = None) -> DataFrame:
    """Stamp calendar rows onto results and type the raw numbers.

    ``events`` is the output of :func:`conventional_events`.  All renames happen
    in one ``select``: Spark column names are case-insensitive, so ``Position``
    and ``position`` must never coexist.  ``extra`` carries more raw columns
    (such as ``landed_at``) through unchanged.  Numbers are parsed before the
    join, as they take less room in its shuffle than their text.
    """
    typed = race_results.select(
        F.col("season"),
        F.col("RoundNumber").alias("round"),
        F.col("Abbreviation").alias("driverId"),
        F.col("TeamName").alias("constructorId"),
        lenient_int("GridPosition").alias("grid"),
        lenient_int("Position").alias("position"),
        lenient_double("Points").alias("points"),
        F.col("Status").alias("status"),
        *(extra or []))
    return typed.join(events, on=["season", "round"], how="inner").select(*schemas.RESULT_COLUMNS, *(extra or []))


def ingest_results(schedule: DataFrame, race_results: DataFrame,
                   first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """The typed results fact table (11 columns), one row per landed result of a kept race.

    The season filter is applied to both sides so it is pushed into both scans.
    """
    events = conventional_events(schedule, first, last)
    return typed_results(events, season_range(race_results, first, last))


# --- Expected results as DuckDB SQL ------------------------------------------
# Independent statements of what the jobs return, over the landed tables
# registered as views under their own names.  Tests compare the Spark jobs with
# them.


def sql_int(c: str) -> str:
    """DuckDB form of the lenient integer parse."""
    return (f"COALESCE(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({c}, '^[+-]?[0-9]+') AS INTEGER) END, 0)")


def sql_double(c: str) -> str:
    """DuckDB form of the lenient double parse."""
    return (f"COALESCE(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({c} AS DOUBLE) END, 0.0)")


RESULTS_CTE_SQL = f"""
kept_events AS (
  SELECT season, RoundNumber, EventName, Location,
         CAST(timezone('UTC', EventDate) AS DATE) AS event_day
  FROM event_schedule
  WHERE EventFormat = 'conventional' AND season BETWEEN 2018 AND 2025
),
results AS (
  SELECT r.season, r.RoundNumber AS round, e.Location AS circuitId, e.EventName AS raceName,
         e.event_day AS date, r.Abbreviation AS driverId, r.TeamName AS constructorId,
         {sql_int('r.GridPosition')} AS grid, {sql_int('r.Position')} AS position,
         {sql_double('r.Points')} AS points, r.Status AS status, r.landed_at
  FROM race_results r
  JOIN kept_events e ON r.season = e.season AND r.RoundNumber = e.RoundNumber
)"""

INGEST_RESULTS_SQL = f"""WITH {RESULTS_CTE_SQL}
SELECT season, round, circuitId, raceName, date, driverId, constructorId, grid, position,
       points, status
FROM results"""

CONVENTIONAL_EVENTS_SQL = """
SELECT season, RoundNumber AS round, EventName AS raceName, Location AS circuitId,
       CAST(timezone('UTC', EventDate) AS DATE) AS date
FROM event_schedule
WHERE EventFormat = 'conventional' AND season BETWEEN 2018 AND 2025"""

COERCE_RESULT_NUMBERS_SQL = f"""
SELECT season, RoundNumber AS round, Abbreviation AS driverId, GridPosition, Position, Points,
       {sql_int('GridPosition')} AS grid, {sql_int('Position')} AS position,
       {sql_double('Points')} AS points
FROM race_results"""
