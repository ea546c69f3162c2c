"""Form features: what each driver and team brings into every race.

Driver form rolls over a driver's own starts; team form rolls over a team's
races (team totals), never over driver rows, so a team-mate's result in the
same race can never leak in.  Both frames are ``ROWS BETWEEN n PRECEDING AND 1
PRECEDING``: they count appearances, cross season boundaries and skip races the
entity missed.

Scale notes
-----------
* The three driver values share one window specification, so Spark plans one
  exchange, one sort and one ``Window`` node for all of them.
* Rows without a driver code form no history.  Left as one window partition
  they would make a single hot task (the code is missing on a share of rows
  that grows with the data); they are spread over many partitions by a hash of
  the row and their form is masked to null.
* Team totals are aggregated per (race, team) before any window, with map-side
  partial aggregation, so the team window sees one row per race and team.  A
  team that enters every race still makes one long ordered history; the window
  runs inside blocks of it (:mod:`paddock.operators.blocks`), so it is spread
  over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import blocks

FORM_WINDOW = 3
# Order of a driver's starts.  Rows equal on the first six columns but not
# identical (say, one race listed twice with different dates) are further
# ordered by the remaining columns, so the form of every row is reproducible.
START_ORDER = ["season", "round", "grid", "position", "points", "status",
               "constructorId", "circuitId", "raceName", "date"]
TEAM_RACE_KEY = ["season", "round", "constructorId"]
NULL_KEY_SPREAD = 256


def _spread_nulls(key: str, df: DataFrame) -> Column:
    """0 for rows with a key; a hash bucket for rows without one."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(NULL_KEY_SPREAD))).otherwise(F.lit(0))


def start_order(df: DataFrame) -> list[str]:
    """The columns of a table that order a driver's starts.

    A table may lack what the calendar adds (``schemas.CALENDAR_COLUMNS``): starts that
    only differ there have the same numbers and team, so their forms are the same in either order.
    """
    return [c for c in START_ORDER if c in df.columns]


def with_driver_form(results: DataFrame, n: int = FORM_WINDOW, mark_latest: bool = False) -> DataFrame:
    """Add driver form over the driver's up to ``n`` previous starts.

    Starts are ordered by season, round, grid, then position, points and status
    (nulls first); repeated rows are separate starts.  Values are null for a
    driver's first start and for rows without a driver code.  With
    ``mark_latest`` a boolean ``is_latest_start`` marks each driver's last start,
    taken from the same ordered pass so it agrees with the form values.

    A driver's starts are bounded by the races of a career, so one window serves all.
    """
    spread = "_spread"
    df = results.withColumn(spread, _spread_nulls("driverId", results))
    ordered = Window.partitionBy("driverId", spread).orderBy(*[F.col(c).asc_nulls_first() for c in start_order(df)])
    frame = ordered.rowsBetween(-n, -1)
    known = F.col("driverId").isNotNull()
    gained = F.col("grid") - F.col("position")
    out = df.withColumns({
        "driver_form_points": F.when(known, F.sum("points").over(frame)),
        "driver_form_position": F.when(known, F.avg("position").over(frame)),
        "avg_positions_gained": F.when(known, F.avg(gained).over(frame)),
    })
    if mark_latest:
        out = out.withColumn(
            "is_latest_start", known & F.lead(F.lit(1)).over(ordered).isNull())
    return out.drop(spread)


def driver_form(results: DataFrame, n: int = FORM_WINDOW) -> DataFrame:
    """Per result row: the driver's form going into that start (null when none)."""
    return with_driver_form(results, n).select(
        "season", "round", "driverId", "grid", "position",
        "driver_form_points", "driver_form_position", "avg_positions_gained")


def constructor_race_points(results: DataFrame) -> DataFrame:
    """Points per (season, round, team); rows without a team are left out."""
    return (results.where(F.col("constructorId").isNotNull())
            .groupBy(*TEAM_RACE_KEY)
            .agg(F.sum("points").alias("points")))


def constructor_form(team_points: DataFrame, n: int = FORM_WINDOW) -> DataFrame:
    """Per team race: the sum of the team's totals over its up to ``n`` previous races."""
    races = team_points.withColumn("counted", F.lit(True))
    return blocks.sum_of_previous(races, "constructorId", n, "constructor_form_points").select(
        "season", "round", "constructorId", "points", "constructor_form_points")


def build_features(results: DataFrame, n: int = FORM_WINDOW, mark_latest: bool = False) -> DataFrame:
    """The training table: results + winner label + driver and team form.

    Missing form becomes 0, then missing text becomes ``'0'``; a missing date
    stays missing.  With ``mark_latest`` the extra column ``is_latest_start``
    is kept for building the per-driver lookup.
    """
    return fill_missing(with_form(results, results, n, mark_latest))


def with_form(results: DataFrame, team_rows: DataFrame,
              n: int = FORM_WINDOW, mark_latest: bool = False) -> DataFrame:
    """The training table before missing text is filled, with team totals taken from ``team_rows``.

    ``team_rows`` must hold every row of each team met in ``results`` (it may
    be the same table); ``results`` must hold every row of each of its drivers.
    Stored tables keep this form: once filled, a missing driver can't be told
    from one with the code ``0``.
    """
    with_driver = with_driver_form(with_team_form(results, team_rows, n), n, mark_latest=mark_latest)
    labelled = with_driver.withColumns({
        "is_winner": F.when(F.col("position") == 1, F.lit(1)).otherwise(F.lit(0)),
        "positions_gained": F.col("grid") - F.col("position"),
    }).fillna(0.0, subset=schemas.FORM_COLUMNS)
    return labelled.select(*[c for c in schemas.FEATURE_COLUMNS if c in labelled.columns],
                           *["is_latest_start"] * mark_latest)


def with_team_form(results: DataFrame, team_rows: DataFrame, n: int = FORM_WINDOW) -> DataFrame:
    """Add each row's team form (null when none).

    The forms of a race's few teams travel as one row.  So they are joined by race,
    as the calendar is, and result rows are not shuffled once more by team.
    """
    team = constructor_form(constructor_race_points(team_rows), n)
    # Dealt by race first: grouping before that would find one team a race.
    of_race = team.repartition("season", "round").groupBy("season", "round").agg(
        F.map_from_entries(F.collect_list(F.struct("constructorId", "constructor_form_points"))).alias("team_forms"))
    return (results.join(of_race, ["season", "round"], "left")
            .withColumn("constructor_form_points", F.try_element_at("team_forms", F.col("constructorId")))
            .drop("team_forms"))


def fill_missing(features: DataFrame) -> DataFrame:
    """Write ``'0'`` for missing text."""
    text = ["circuitId", "raceName", "driverId", "constructorId", "status"]
    return features.withColumns({c: F.coalesce(F.col(c), F.lit("0")) for c in text if c in features.columns})


SNAPSHOT_COLUMNS = [
    "driverId", "season", "round", "constructorId",
    "driver_form_points", "driver_form_position", "avg_positions_gained",
    "constructor_form_points",
]


def latest_driver_form(marked_features: DataFrame) -> DataFrame:
    """One stored form row per driver: that of the driver's newest start.

    Takes the output of ``build_features(..., mark_latest=True)``.  Drivers with
    a code use the window's own last-start marker (so a repeated last start
    yields the repeat that has seen its twin); rows without a code carry
    driverId ``'0'`` after the fill and compete by start order.  One grouped
    ``max_by`` over the marked rows and the code-less rows does both in a
    single pass; it combines map-side, so the code-less group never gathers.
    """
    order_key = F.struct(*start_order(marked_features), "is_latest_start", *schemas.FORM_COLUMNS)
    candidates = marked_features.where(
        F.col("is_latest_start") | (F.col("driverId") == F.lit("0")))
    return (candidates.groupBy("driverId")
            .agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS[1:]), order_key).alias("r"))
            .select("driverId", *[F.col(f"r.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]]))


# --- Expected results as DuckDB SQL ------------------------------------------


def _features_cte() -> str:
    from paddock.operators.ingest import RESULTS_CTE_SQL
    return f"""{RESULTS_CTE_SQL},
driver_rows AS (
  SELECT *,
    CASE WHEN position = 1 THEN 1 ELSE 0 END AS is_winner,
    grid - position AS positions_gained,
    CASE WHEN driverId IS NOT NULL THEN SUM(points) OVER prev3 END AS dfp,
    CASE WHEN driverId IS NOT NULL THEN AVG(position) OVER prev3 END AS dfpos,
    CASE WHEN driverId IS NOT NULL THEN AVG(grid - position) OVER prev3 END AS apg,
    ROW_NUMBER() OVER starts AS start_no,
    COUNT(*) OVER (PARTITION BY driverId) AS start_count
  FROM results
  WINDOW starts AS (PARTITION BY driverId ORDER BY season, round, grid NULLS FIRST,
                    position NULLS FIRST, points NULLS FIRST, status NULLS FIRST,
                    constructorId NULLS FIRST, circuitId NULLS FIRST, raceName NULLS FIRST,
                    date NULLS FIRST),
         prev3 AS (starts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
team_points AS (
  SELECT season, round, constructorId, SUM(points) AS points
  FROM results WHERE constructorId IS NOT NULL GROUP BY season, round, constructorId
),
team_form AS (
  SELECT *, SUM(points) OVER (PARTITION BY constructorId ORDER BY season, round
                              ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS cfp
  FROM team_points
),
features AS (
  SELECT d.season, d.round, COALESCE(d.circuitId, '0') AS circuitId,
         COALESCE(d.raceName, '0') AS raceName, d.date, COALESCE(d.driverId, '0') AS driverId,
         COALESCE(d.constructorId, '0') AS constructorId, d.grid, d.position, d.points,
         COALESCE(d.status, '0') AS status, d.is_winner, d.positions_gained,
         COALESCE(d.dfp, 0.0) AS driver_form_points, COALESCE(d.dfpos, 0.0) AS driver_form_position,
         COALESCE(d.apg, 0.0) AS avg_positions_gained, COALESCE(t.cfp, 0.0) AS constructor_form_points,
         d.driverId IS NOT NULL AND d.start_no = d.start_count AS is_latest_start,
         d.driverId IS NULL AS no_code
  FROM driver_rows d
  LEFT JOIN team_form t
    ON d.season = t.season AND d.round = t.round AND d.constructorId = t.constructorId
)"""


FEATURES_CTE_SQL = _features_cte()

BUILD_FEATURES_SQL = f"""WITH {FEATURES_CTE_SQL}
SELECT season, round, circuitId, raceName, date, driverId, constructorId, grid, position, points,
       status, is_winner, positions_gained, driver_form_points, driver_form_position,
       avg_positions_gained, constructor_form_points
FROM features"""

DRIVER_FORM_SQL = f"""WITH {FEATURES_CTE_SQL}
SELECT season, round, driverId, grid, position, dfp AS driver_form_points,
       dfpos AS driver_form_position, apg AS avg_positions_gained
FROM driver_rows"""

CONSTRUCTOR_RACE_POINTS_SQL = f"""WITH {FEATURES_CTE_SQL}
SELECT season, round, constructorId, points FROM team_points"""

CONSTRUCTOR_FORM_SQL = f"""WITH {FEATURES_CTE_SQL}
SELECT season, round, constructorId, points, cfp AS constructor_form_points FROM team_form"""

SNAPSHOT_CTE_SQL = f"""{FEATURES_CTE_SQL},
snapshot AS (
  SELECT driverId, season, round, constructorId, driver_form_points, driver_form_position,
         avg_positions_gained, constructor_form_points
  FROM features WHERE is_latest_start
  UNION ALL
  SELECT driverId, season, round, constructorId, driver_form_points, driver_form_position,
         avg_positions_gained, constructor_form_points
  FROM (SELECT *, ROW_NUMBER() OVER (
          ORDER BY season DESC, round DESC, grid DESC, position DESC, points DESC, status DESC,
                   constructorId DESC, circuitId DESC, raceName DESC, date DESC NULLS LAST,
                   driver_form_points DESC, driver_form_position DESC, avg_positions_gained DESC,
                   constructor_form_points DESC, constructorId DESC) AS newest
        FROM features WHERE no_code) u
  WHERE newest = 1
)"""

LATEST_DRIVER_FORM_SQL = f"""WITH {SNAPSHOT_CTE_SQL}
SELECT * FROM snapshot"""
