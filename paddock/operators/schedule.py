"""Calendar listing and matching of prediction requests to calendar events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators import blocks
from paddock.operators.ingest import exclude_testing


def season_schedule(schedule: DataFrame) -> DataFrame:
    """Each season's events (tests left out) numbered from 1 in round order.

    Ties in round are broken by event name, then location, in binary order.
    A season's listing grows with the number of series, so it is numbered in blocks.
    """
    events = exclude_testing(schedule).select("season", "RoundNumber", "EventName", "Location")
    numbered = blocks.number_rows(events, "season", ["RoundNumber", "EventName", "Location"], "rank")
    return numbered.select("season", "rank", "EventName", "Location")


def schedule_json(listing: DataFrame) -> DataFrame:
    """One compact JSON document per season: {"schedule":[{"EventName":..,"Location":..},..]}."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "EventName", "Location")))
    return listing.groupBy("season").agg(entries.alias("entries")).select(
        "season",
        F.to_json(F.struct(F.transform(
            "entries", lambda e: F.struct(e["EventName"].alias("EventName"),
                                          e["Location"].alias("Location"))).alias("schedule")))
        .alias("json"))


def _name_key(c: str):
    """Race names match after trimming spaces and lower-casing, nothing more."""
    return F.lower(F.trim(F.col(c)))


def resolve_race(schedule: DataFrame, requests: DataFrame) -> DataFrame:
    """Pairs of a request and a calendar event (not a test) of its season and name."""
    events = (exclude_testing(schedule)
              .select("season", "RoundNumber", _name_key("EventName").alias("name_key"))
              .distinct())
    asked = (requests.where(F.col("season").isNotNull())
             .select("request_id", "season", _name_key("race_name").alias("name_key")))
    return (asked.join(events, on=["season", "name_key"], how="inner")
            .select("request_id", "season", F.col("RoundNumber").alias("round"))
            .distinct())


def unmatched_requests(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Requests that name no calendar event, null seasons included."""
    return (requests.join(resolved.select("request_id"), on="request_id", how="left_anti")
            .select("request_id", "season", "race_name"))


def requested_races(resolved: DataFrame) -> DataFrame:
    """Each requested race once, however many requests name it."""
    return resolved.select("season", "round").distinct()


# --- Expected results as DuckDB SQL ------------------------------------------

SEASON_SCHEDULE_SQL = """
SELECT season,
       CAST(ROW_NUMBER() OVER (PARTITION BY season ORDER BY RoundNumber, EventName, Location)
            AS INTEGER) AS rank,
       EventName, Location
FROM event_schedule WHERE EventFormat IS DISTINCT FROM 'testing'"""

SCHEDULE_JSON_SQL = f"""
WITH listing AS ({SEASON_SCHEDULE_SQL})
SELECT season,
       '{{"schedule":[' || string_agg('{{"EventName":' || to_json(EventName) || ',"Location":'
                                      || to_json(Location) || '}}', ',' ORDER BY rank) || ']}}'
         AS json
FROM listing GROUP BY season"""

RESOLVE_CTE_SQL = """
resolved AS (
  SELECT DISTINCT r.request_id, r.season, e.RoundNumber AS round
  FROM prediction_requests r
  JOIN event_schedule e
    ON r.season = e.season AND lower(trim(e.EventName, ' ')) = lower(trim(r.race_name, ' '))
  WHERE e.EventFormat IS DISTINCT FROM 'testing'
)"""

RESOLVE_RACE_SQL = f"""WITH {RESOLVE_CTE_SQL}
SELECT * FROM resolved"""

UNMATCHED_REQUESTS_SQL = f"""WITH {RESOLVE_CTE_SQL}
SELECT request_id, season, race_name FROM prediction_requests p
WHERE NOT EXISTS (SELECT 1 FROM resolved r WHERE r.request_id = p.request_id)"""
