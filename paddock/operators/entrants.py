"""Qualifying entrants and the model inputs built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RACE = ["season", "round"]


def first_qualifying_position(qualifying: DataFrame, with_team: bool = False) -> DataFrame:
    """Each driver's first listing per race: its position (the predicted start slot).

    A grouped ``min_by`` on ``entry_order``; the group is one driver in one race.
    Drivers are seldom listed twice, so nothing is gained by grouping before the shuffle;
    dealt by race, the rows also serve later steps that work by race.
    A missing or NaN position gives a null grid.
    """
    # Without the team all values are numbers, which Spark aggregates by hashing instead of sorting.
    first = F.min_by(F.struct("Position", "TeamName") if with_team else "Position", "entry_order")
    picked = (qualifying.repartition("season", "RoundNumber")
              .groupBy("season", "RoundNumber", "Abbreviation")
              .agg(first.alias("f"), F.min("entry_order").alias("entry_order")))
    pos = F.col("f.Position") if with_team else F.col("f")
    cols = [
        "season",
        F.col("RoundNumber").alias("round"),
        F.col("Abbreviation").alias("driverId"),
        F.when(~F.isnan(pos), pos).alias("grid"),
        "entry_order",
    ]
    if with_team:
        cols.append(F.col("f.TeamName").alias("TeamName"))
    return picked.select(*cols)


FORM_INPUTS = ["driver_form_points", "driver_form_position",
               "constructor_form_points", "avg_positions_gained"]


def entrant_features(first_positions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Qualifiers paired with their stored form; drivers with no history drop out.

    Both sides are keyed by driver and grow with the data, so the join is left to
    the planner (sort-merge, or broadcast when AQE measures a small snapshot).
    """
    stored = snapshot.select("driverId", *FORM_INPUTS)
    return (first_positions.join(stored, on="driverId", how="inner")
            .select("season", "round", "driverId", "entry_order", "grid", *FORM_INPUTS))


def dropped_entrants(first_positions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Qualifiers left out of predictions because they have no stored form."""
    return (first_positions.join(snapshot.select("driverId"), on="driverId", how="left_anti")
            .select("season", "round", "driverId", "entry_order"))


def races_without_known_entrants(first_positions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Races none of whose qualifiers has stored form, with their number of entrants."""
    known = snapshot.select("driverId", F.lit(1).alias("_known"))
    flagged = first_positions.join(known, on="driverId", how="left")
    per_race = flagged.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("entrants"), F.max("_known").alias("_any"))
    return (per_race.where(F.col("_any").isNull())
            .select(*RACE, F.col("entrants").cast("long")))


# --- Expected results as DuckDB SQL ------------------------------------------

FIRST_POSITIONS_CTE_SQL = """
first_positions AS (
  SELECT season, RoundNumber AS round, Abbreviation AS driverId,
         CASE WHEN isnan(arg_min_null(Position, entry_order)) THEN NULL
              ELSE arg_min_null(Position, entry_order) END AS grid,
         MIN(entry_order) AS entry_order,
         arg_min_null(TeamName, entry_order) AS TeamName
  FROM qualifying GROUP BY season, RoundNumber, Abbreviation
)"""

FIRST_QUALIFYING_POSITION_SQL = f"""WITH {FIRST_POSITIONS_CTE_SQL}
SELECT season, round, driverId, grid, entry_order FROM first_positions"""


def _entrant_cte() -> str:
    from paddock.operators.form import SNAPSHOT_CTE_SQL
    return f"""{SNAPSHOT_CTE_SQL}, {FIRST_POSITIONS_CTE_SQL},
entrants AS (
  SELECT f.season, f.round, f.driverId, f.entry_order, f.grid, s.driver_form_points,
         s.driver_form_position, s.constructor_form_points, s.avg_positions_gained
  FROM first_positions f JOIN snapshot s ON f.driverId = s.driverId
)"""


ENTRANTS_CTE_SQL = _entrant_cte()

ENTRANT_FEATURES_SQL = f"""WITH {ENTRANTS_CTE_SQL}
SELECT * FROM entrants"""

DROPPED_ENTRANTS_SQL = f"""WITH {ENTRANTS_CTE_SQL}
SELECT f.season, f.round, f.driverId, f.entry_order FROM first_positions f
WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.driverId = f.driverId)"""

RACES_WITHOUT_KNOWN_ENTRANTS_SQL = f"""WITH {ENTRANTS_CTE_SQL}
SELECT f.season, f.round, CAST(COUNT(*) AS BIGINT) AS entrants FROM first_positions f
GROUP BY f.season, f.round
HAVING COUNT(*) FILTER (WHERE f.driverId IN (SELECT driverId FROM snapshot)) = 0"""
