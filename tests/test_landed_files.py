"""Damaged landed files fail a job, or are left out and listed."""

import os
import tempfile

import pytest

from paddock.plans import refresh
from paddock.sources import landed


@pytest.fixture(scope="module")
def damaged(spark, sf001):
    """A landing folder whose race results have a whole, an empty, a broken-off and a foreign file."""
    folder = tempfile.mkdtemp(prefix="damaged-")
    for name in ("event_schedule", "qualifying", "prediction_requests"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    path = os.path.join(folder, "race_results.parquet")
    rows = landed.race_results(spark, sf001)
    for part, name in ((rows.limit(2000), "whole"), (rows.limit(0), "empty"), (rows.limit(900), "broken")):
        scratch = os.path.join(folder, name)
        part.coalesce(1).write.parquet(scratch)
        os.makedirs(path, exist_ok=True)
        written = next(f for f in os.listdir(scratch) if f.startswith("part"))
        with open(os.path.join(scratch, written), "rb") as source, open(os.path.join(path, f"{name}.parquet"), "wb") as out:
            data = bytearray(source.read())
            if name == "broken":  # spoil the column data, not the footer
                data[4:len(data) // 2] = bytes(len(data) // 2 - 4)
            out.write(data)
    with open(os.path.join(path, "foreign.parquet"), "wb") as out:
        out.write(b"made-up bytes that are no Parquet file")
    return folder


def test_report_and_skip(spark, damaged):
    with pytest.raises(Exception):
        landed.race_results(spark, damaged).collect()
    report = {os.path.basename(r.file): (r.rows, r.whole) for r in landed.file_report(spark, damaged, "race_results").collect()}
    assert report == {"whole.parquet": (2000, True), "empty.parquet": (0, True), "broken.parquet": (900, False),
                      "foreign.parquet": (None, False)}
    assert landed.race_results(spark, damaged, skip_unreadable=True).count() == 2000


def test_the_chain_stops_at_a_damaged_file_unless_told_to_skip_it(spark, damaged):
    root = tempfile.mkdtemp(prefix="refresh-")
    with pytest.raises(Exception):
        refresh.ingest_stage(spark, damaged, root)
    path = refresh.ingest_stage(spark, damaged, root, skip_unreadable=True)
    left_out = spark.read.parquet(f"{path}/files").where("not whole").collect()
    assert sorted(os.path.basename(r.file) for r in left_out) == ["broken.parquet", "foreign.parquet"]
