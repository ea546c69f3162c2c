"""The scheduled chain: full run, resume after a stop, and a failing stage."""

import tempfile

import pytest
from pyspark.sql import functions as F

from landing import landing_copy
from paddock.plans import refresh
from paddock.sources import storage


def test_resume_gives_the_same_outputs(spark, sf001):
    root = tempfile.mkdtemp(prefix="refresh-")
    # Stop after the first two stages ...
    results = refresh.ingest_stage(spark, sf001, root)
    features = refresh.features_stage(spark, results, root)
    # ... then a full run resumes at training, reusing what was written.
    predictions = refresh.run(spark, sf001, root)
    assert storage.committed_versions(spark, f"{root}/results") == [results]
    assert storage.committed_versions(spark, f"{root}/features") == [features]
    # A rerun with nothing new changes nothing.
    assert refresh.run(spark, sf001, root) == predictions
    top = spark.read.parquet(f"{predictions}/table")
    assert top.count() > 0
    assert top.where((F.col("rank") < 1) | (F.col("rank") > 3)).count() == 0
    assert spark.read.json(f"{predictions}/json").count() == top.select("season", "round").distinct().count()


def test_failing_stage_stops_and_keeps_later_outputs(spark, sf001):
    root = tempfile.mkdtemp(prefix="refresh-")
    refresh.run(spark, sf001, root)
    before = storage.committed_versions(spark, f"{root}/predictions")
    # Two consecutive seasons only: every row is a test row, so training is empty.
    narrow = landing_copy(spark, sf001, pieces=1, keep=F.col("season").isin(2024, 2025))
    with pytest.raises(Exception):
        refresh.run(spark, narrow, root)
    assert storage.committed_versions(spark, f"{root}/predictions") == before
