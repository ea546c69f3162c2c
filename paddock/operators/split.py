"""Chronological train/test split of the training table.

The newest ``holdout`` season *numbers* are held out: test is
``season >= max(season) - (holdout - 1)``.  The split is arithmetic on season
numbers, so a gap year shrinks the test set.  The newest season is a one-row
aggregate joined back with a broadcast (one row: a proven size bound).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_SEASONS = 2


def with_split(features: DataFrame, holdout: int = HOLDOUT_SEASONS) -> DataFrame:
    """Add ``split`` = 'test' or 'train' to every row."""
    newest = features.agg(F.max("season").alias("_newest"))
    return (features.crossJoin(F.broadcast(newest))
            .withColumn("split", F.when(F.col("season") >= F.col("_newest") - (holdout - 1),
                                        F.lit("test")).otherwise(F.lit("train")))
            .drop("_newest"))


def training_rows(features: DataFrame, holdout: int = HOLDOUT_SEASONS) -> DataFrame:
    return with_split(features, holdout).where(F.col("split") == "train").drop("split")


def test_rows(features: DataFrame, holdout: int = HOLDOUT_SEASONS) -> DataFrame:
    return with_split(features, holdout).where(F.col("split") == "test").drop("split")


def chronological_split(features: DataFrame, holdout: int = HOLDOUT_SEASONS) -> DataFrame:
    """Per season: its split, its rows and its winners (aggregated before splitting)."""
    per_season = features.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("is_winner").cast("long")).alias("winners"))
    return with_split(per_season, holdout).select(
        "season", "split", F.col("rows").cast("long"), F.col("winners").cast("long"))


def split_counts(features: DataFrame, holdout: int = HOLDOUT_SEASONS) -> DataFrame:
    """One row: total, training and test row counts."""
    per_season = chronological_split(features, holdout)
    is_train = F.col("split") == "train"
    return per_season.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(is_train, F.col("rows"))), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum(F.when(~is_train, F.col("rows"))), F.lit(0)).cast("long").alias("test_rows"),
    )


def class_weight(features: DataFrame, holdout: int = HOLDOUT_SEASONS) -> DataFrame:
    """Weight of winners in training: training non-winners per training winner.

    Fails (when evaluated) if there are no training rows; null when there is no
    winner among them.
    """
    per_season = chronological_split(features, holdout).where(F.col("split") == "train")
    totals = per_season.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("_rows"),
        F.coalesce(F.sum("winners"), F.lit(0)).cast("long").alias("positives"))
    negatives = F.col("_rows") - F.col("positives")
    return totals.select(
        F.when(F.col("_rows") == 0, F.raise_error(F.lit("no training rows: the data spans too few seasons")))
        .otherwise(negatives).cast("long").alias("negatives"),
        "positives",
        F.try_divide(negatives.cast("double"), F.col("positives").cast("double")).alias("class_weight"),
    ).select("negatives", "positives",
             F.when(F.col("positives") > 0, F.col("class_weight")).alias("class_weight"))


# --- Expected results as DuckDB SQL ------------------------------------------


def _split_cte() -> str:
    from paddock.operators.form import FEATURES_CTE_SQL
    return f"""{FEATURES_CTE_SQL},
split_rows AS (
  SELECT f.*, CASE WHEN season >= (SELECT MAX(season) FROM features) - 1
                   THEN 'test' ELSE 'train' END AS split
  FROM features f
)"""


SPLIT_CTE_SQL = _split_cte()

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {SPLIT_CTE_SQL}
SELECT season, MIN(split) AS split, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(is_winner) AS BIGINT) AS winners
FROM split_rows GROUP BY season"""

SPLIT_COUNTS_SQL = f"""WITH {SPLIT_CTE_SQL}
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE split = 'train') AS BIGINT) AS train_rows,
       CAST(COUNT(*) FILTER (WHERE split = 'test') AS BIGINT) AS test_rows
FROM split_rows"""

CLASS_WEIGHT_SQL = f"""WITH {SPLIT_CTE_SQL}
SELECT CAST(COUNT(*) FILTER (WHERE is_winner = 0) AS BIGINT) AS negatives,
       CAST(COUNT(*) FILTER (WHERE is_winner = 1) AS BIGINT) AS positives,
       CASE WHEN COUNT(*) FILTER (WHERE is_winner = 1) > 0
            THEN COUNT(*) FILTER (WHERE is_winner = 0) * 1.0 / COUNT(*) FILTER (WHERE is_winner = 1)
       END AS class_weight
FROM split_rows WHERE split = 'train'"""
