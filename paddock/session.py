"""A SparkSession configured for these jobs.

Library functions never create sessions; this helper is for command-line runs
and notebooks.  Settings that matter at scale:

* adaptive query execution, with partition coalescing and skew-join splitting,
  so shuffle sizes and skewed join keys are handled from runtime statistics;
* UTC session time zone (all landed timestamps are UTC);
* a shared checkpoint folder (``spark.checkpoint.dir``): model checkpoints and
  every job output live there;
* shuffle partitions sized by bytes: AQE aims at ``advisory_partition_bytes``
  per reduce task and scans split files at ``max_partition_bytes``, so a
  task's share fits in executor memory whatever the total size; the initial
  shuffle partition count only needs to be large enough for the biggest stage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "paddock", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  advisory_partition_bytes: str = "128m",
                  max_partition_bytes: str = "128m") -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
               .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
