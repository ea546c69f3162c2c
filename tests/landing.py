"""Builds landing folders for stream and incremental tests from the sf0.001 tables."""

import os
import tempfile

from pyspark.sql import functions as F

from paddock.sources import landed

TABLES = ("event_schedule", "race_results", "qualifying", "prediction_requests")


def landing_copy(spark, source_dir, pieces=4, keep=None):
    """Copy the landed tables into a new folder; race results and qualifying are
    split into ``pieces`` files (race results by landing time), as files would
    arrive.  ``keep`` optionally filters every table by season."""
    out = tempfile.mkdtemp(prefix="landing-")
    for name in TABLES:
        df = landed.read_landed(spark, source_dir, name)
        if keep is not None:
            df = df.where(keep)
        path = os.path.join(out, f"{name}.parquet")
        if name == "race_results":
            df = df.repartitionByRange(pieces, "landed_at")
        elif name == "qualifying":
            df = df.repartition(pieces, "season", "RoundNumber")
        else:
            df = df.coalesce(1)
        df.write.parquet(path)
    return out


def landing_times(spark, source_dir, fractions):
    """Landing instants (epoch microseconds) at the given fractions of the rows."""
    rows = landed.race_results(spark, source_dir).select(F.unix_micros("landed_at").alias("t"))
    return [int(v) for v in rows.approxQuantile("t", list(fractions), 0.0)]
