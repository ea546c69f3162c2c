"""What the classifier learns from: all rows, added up by the ranges of their inputs."""

import pytest
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import model


@pytest.fixture(scope="module")
def starts(spark):
    """Made-up starts whose winners come from the front of the grid."""
    k = F.col("id")
    return spark.range(4000).select(
        (k % 20 + 1).cast("int").alias("grid"), (k * 7 % 1001 / 10).alias("driver_form_points"),
        (k * 13 % 1999 / 100).alias("driver_form_position"), (k * 3 % 5 * 1.0).alias("constructor_form_points"),
        F.lit(0.0).alias("avg_positions_gained"), (k % 20 < k % 3).cast("int").alias("is_winner")).cache()


def test_every_row_counts_and_sums_are_bounded_by_ranges(spark, starts):
    often = starts.crossJoin(spark.range(5)).drop("id")
    ranges = model.input_ranges(starts)
    once, five = (model.condensed(df, 4.0, ranges) for df in (starts, often))
    won = starts.where("is_winner = 1").count()
    assert once.agg(F.sum("weight")).first()[0] == 4000 - won + 4.0 * won
    assert five.agg(F.sum("weight")).first()[0] == 5 * (4000 - won + 4.0 * won)
    assert five.count() == once.count() < 4000
    assert all(once.select(c).distinct().count() <= model.BINS for c in model.RANGE_COLUMNS)


def test_a_missing_start_slot_is_the_back_of_the_grid(starts, monkeypatch):
    monkeypatch.setattr(model, "TREES", 3)
    fitted = model.fit(starts, 4.0)
    asked = starts.limit(1).select(
        F.explode(F.array(F.lit(1), F.lit(99), F.lit(None).cast("int"))).alias("grid"), *schemas.MODEL_INPUTS[1:])
    first, last, missing = (r.p for r in model.win_probability(fitted, asked, "p").collect())
    assert first > last == missing


def test_ranges_are_summarised_once_a_core(spark, starts):
    """However many partitions the rows have: a single task merges the summaries."""
    sc = spark.sparkContext
    many = starts.repartition(8 * sc.defaultParallelism)
    sc.setJobGroup("ranges", "test")
    try:
        model.input_ranges(many)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    seen = sc.statusTracker()
    stages = {s for job in seen.getJobIdsForGroup("ranges") for s in seen.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(seen.getStageInfo, stages) if info]
    assert tasks and max(tasks) <= sc.defaultParallelism
