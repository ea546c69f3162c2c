"""Ordered sums over groups that grow with the data, with plain windows over bounded blocks.

A team that enters every race, or a season with thousands of series, is one
ordered group that no single task should hold.  Its rows are cut into blocks of
neighbouring rounds.  Each block gets what it needs from earlier ones out of a
table with one row per block; the windows then run inside the blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Round numbers in a block.
BLOCK_ROUNDS = 1000


def block_of(round_number: str, rounds: int = BLOCK_ROUNDS):
    return F.floor(F.col(round_number) / rounds)


def previous(column: str, n: int, group: list[str], order: list[str]) -> list[Column]:
    """The last ``n`` values of a column before each row that aren't null, oldest first; null where there are fewer.

    ``order`` sorts nulls first.  All of them share one window and its sort.
    """
    over = f"(PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)})"
    return [F.expr(f"lag({column}, {k}) IGNORE NULLS OVER {over}") for k in range(n, 0, -1)]


def sum_known(values: list[Column]) -> Column:
    """Sum of the values that aren't null; null if all are."""
    return reduce(lambda a, b: F.coalesce(a + b, a, b), values)


def sum_of_previous(rows: DataFrame, entity: str, n: int, out: str, rounds: int = BLOCK_ROUNDS) -> DataFrame:
    """Add ``out``: the sum of ``points`` over the entity's last ``n`` counted rows before each row.

    ``rows`` has the entity, season, round, points and ``counted``.  Rows that
    don't count only ask for the sum; they come before a counted row of the same
    round.  An entity has at most one row of each kind in a race.  Without an
    earlier counted row the sum is null.
    """
    placed = rows.withColumn("block", block_of("round", rounds))
    block = [entity, "season", "block"]
    race = F.struct("season", "round", "points")
    newest = placed.groupBy(*block).agg(
        F.slice(F.sort_array(F.collect_list(F.when(F.col("counted"), race)), asc=False), 1, n).alias("newest"))

    # Of earlier blocks, the last n that hold a counted row are enough.
    history = Window.partitionBy(entity).orderBy("season", "block")
    some = F.size("newest") > 0
    numbered = newest.withColumn(
        "full", F.sum(some.cast("int")).over(history.rowsBetween(Window.unboundedPreceding, 0)))
    by_number = Window.partitionBy(entity).orderBy("full")
    earlier = F.when(some, F.collect_list("newest").over(by_number.rangeBetween(-n, -1))).otherwise(
        F.collect_list("newest").over(by_number.rangeBetween(1 - n, 0)))
    carried = (numbered.withColumn("earlier", F.slice(F.sort_array(F.flatten(earlier), asc=False), 1, n))
               .select(*block, F.posexplode("earlier").alias("age", "race"))
               .select(*block, (-F.col("age")).alias("round"), F.col("race.points").alias("points"),
                       F.lit(True).alias("counted"), F.lit(False).alias("own")))

    every = placed.withColumn("own", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    ready = every.withColumn("total", F.when(F.col("counted"), F.struct("points")))
    earlier_totals = previous("total", n, block, ["own", "round", "counted"])
    return (ready.withColumn(out, sum_known([total["points"] for total in earlier_totals]))
            .where("own").drop("block", "own", "total"))


def number_rows(rows: DataFrame, group: str, order: list[str], out: str, rounds: int = BLOCK_ROUNDS) -> DataFrame:
    """Number each group's rows from 1 in the given order, whose first column is the round number."""
    placed = rows.withColumn("block", block_of(order[0], rounds))
    before = F.sum("rows").over(Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    sizes = placed.groupBy(group, "block").agg(F.count("*").alias("rows")).select(
        group, "block", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(group, "block").orderBy(*order))
    return (placed.withColumn("inside", inside).join(sizes, [group, "block"])
            .withColumn(out, (F.col("before") + F.col("inside")).cast("int")).drop("block", "inside", "before"))
