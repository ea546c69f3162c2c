"""Top contenders per race and their JSON rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.json_text import json_decimal4, json_string
from paddock.functions.scoring import round_probability

TOP_K = 3


def top_contenders(scored: DataFrame, probability: str = "probability", k: int = TOP_K) -> DataFrame:
    """Keep each race's ``k`` likeliest winners.

    ``scored`` has season, round, driverId, entry_order and a probability.
    Rounding (half-even, 4 decimals) comes before ranking, so equal rounded
    values keep the qualifying list order.  ``row_number() <= k`` per race is
    planned as a window group limit, which trims each race to ``k`` rows before
    and after the shuffle.
    """
    rounded = scored.withColumn("win_probability", round_probability(F.col(probability)))
    w = Window.partitionBy("season", "round").orderBy(
        F.col("win_probability").desc(), F.col("entry_order").asc())
    return (rounded.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("season", "round", F.col("rank").cast("int"),
                    F.col("driverId").alias("driver"), "win_probability"))


def prediction_json(top: DataFrame) -> DataFrame:
    """One compact JSON document per race: {"prediction":[{"driver":..,"win_probability":..},..]}."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "driver", "win_probability")))

    def item(e):
        return F.concat(
            F.lit('{"driver":'), json_string(e["driver"]),
            F.lit(',"win_probability":'), json_decimal4(e["win_probability"]), F.lit("}"))

    return top.groupBy("season", "round").agg(entries.alias("entries")).select(
        "season", "round",
        F.concat(F.lit('{"prediction":['),
                 F.array_join(F.transform("entries", item), ","),
                 F.lit("]}")).alias("json"))


# --- Expected results as DuckDB SQL ------------------------------------------


def _top_contenders_sql() -> str:
    from paddock.operators.entrants import ENTRANTS_CTE_SQL
    from paddock.operators.schedule import RESOLVE_CTE_SQL
    return f"""{ENTRANTS_CTE_SQL}, {RESOLVE_CTE_SQL},
scored AS (
  SELECT e.*, round_even((driver_form_points + 11.0) / (driver_form_points + 11.0
           + 13.0 * greatest(COALESCE(grid, 99.0), 1.0)), 4) AS win_probability
  FROM entrants e
  WHERE EXISTS (SELECT 1 FROM resolved r WHERE r.season = e.season AND r.round = e.round)
),
top AS (
  SELECT season, round,
         CAST(ROW_NUMBER() OVER (PARTITION BY season, round
                                 ORDER BY win_probability DESC, entry_order) AS INTEGER) AS rank,
         driverId AS driver, win_probability
  FROM scored
  QUALIFY rank <= 3
)"""


TOP_CONTENDERS_CTE_SQL = _top_contenders_sql()

TOP_CONTENDERS_SQL = f"""WITH {TOP_CONTENDERS_CTE_SQL}
SELECT * FROM top"""

PREDICTION_JSON_SQL = f"""WITH {TOP_CONTENDERS_CTE_SQL},
shown AS (
  SELECT *, rtrim(CAST(CAST(win_probability AS DECIMAL(6,4)) AS VARCHAR), '0') AS digits FROM top
)
SELECT season, round,
       '{{"prediction":[' || string_agg('{{"driver":' || to_json(driver) || ',"win_probability":'
         || CASE WHEN digits LIKE '%.' THEN digits || '0' ELSE digits END || '}}', ','
         ORDER BY rank) || ']}}' AS json
FROM shown GROUP BY season, round"""
