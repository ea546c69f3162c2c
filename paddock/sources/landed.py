"""Scans of the landed input tables, always with fixed schemas.

Each landed table is a Parquet dataset named after the table inside a source
folder.  Scans are plain ``spark.read`` calls, so filters and column selections
made by the operators reach the Parquet reader (pushed filters, pruned columns).
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas

LANDED_TABLES = {
    "event_schedule": schemas.EVENT_SCHEDULE,
    "race_results": schemas.RACE_RESULTS,
    "qualifying": schemas.QUALIFYING,
    "prediction_requests": schemas.PREDICTION_REQUESTS,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str,
                skip_unreadable: bool = False) -> DataFrame:
    """Read one landed table with its fixed schema.

    A file that cannot be read fails the job.  With ``skip_unreadable`` such
    files are left out as a whole, also those that break off in the middle;
    ``file_report`` lists them.
    """
    if not skip_unreadable:
        return spark.read.schema(LANDED_TABLES[name]).parquet(table_path(source_dir, name))
    whole = {r.file for r in file_report(spark, source_dir, name).where("whole").collect()}
    return read_files(spark, name, [f for f in files(spark, source_dir, name) if plain_path(f) in whole])


def read_files(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """The rows of some files of a landed table."""
    schema = LANDED_TABLES[name]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def files(spark: SparkSession, source_dir: str, name: str) -> dict[str, str]:
    """The data files of a landed table, each with its size and time of change."""
    from paddock.sources.storage import filesystem
    fs, root = filesystem(spark, table_path(source_dir, name))
    listing, found = fs.listFiles(root, True), {}
    while listing.hasNext():
        status = listing.next()
        if status.getPath().getName()[0] not in "._":
            found[status.getPath().toString()] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def plain_path(path: str) -> str:
    """A local path without its scheme, any other path as it is."""
    return "/" + path[5:].lstrip("/") if path.startswith("file:") else path


def file_column() -> Column:
    """The file that each row comes from, as ``plain_path`` writes it."""
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^file:/+", "/")


def file_report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Every file of a landed table: its number of ``rows`` (null when it says none), and whether it is ``whole``.

    A file is whole if all rows that it announces can be read.  All of them are
    read for that.
    """
    listed = spark.createDataFrame([(plain_path(f),) for f in files(spark, source_dir, name)], "file string")
    lenient = (spark.read.schema(LANDED_TABLES[name]).option("ignoreCorruptFiles", "true")
               .parquet(table_path(source_dir, name)))
    announced = lenient.select(file_column().alias("file")).groupBy("file").agg(F.count("*").alias("rows"))
    every = F.xxhash64(*LANDED_TABLES[name].fieldNames())
    read = (lenient.select(file_column().alias("file"), every.alias("row"))
            .groupBy("file").agg(F.count_if(F.col("row") != 0).alias("read")))  # a plain count would read no column
    alone = listed.join(announced, "file", "left").join(read, "file", "left")
    empty = {plain_path(f) for f in _empty_files(spark, name, alone)}
    return alone.select("file", F.when(F.col("file").isin(*empty), 0).otherwise(F.col("rows")).alias("rows"),
                        F.coalesce(F.col("rows") == F.col("read"), F.col("file").isin(*empty)).alias("whole"))


def _empty_files(spark: SparkSession, name: str, counted: DataFrame) -> list[str]:
    """Of the few files without a row those that can be read all the same."""
    found = []
    for row in counted.where("rows is null").select("file").collect():
        try:
            read_files(spark, name, [row.file]).count()
            found.append(row.file)
        except (Py4JJavaError, PySparkException):
            continue
    return found


def event_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "event_schedule")


def race_results(spark: SparkSession, source_dir: str, skip_unreadable: bool = False) -> DataFrame:
    return read_landed(spark, source_dir, "race_results", skip_unreadable)


def qualifying(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "qualifying")


def prediction_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "prediction_requests")


def stream_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path for a streaming file source over a landed table.

    A landing folder is watched as it is; a table stored as a single file is
    addressed through a one-file glob, since the file source lists folders.
    """
    from paddock.sources.storage import filesystem
    path = table_path(source_dir, name)
    fs, jpath = filesystem(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_landed_stream(spark: SparkSession, source_dir: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream of newly arriving files, with its fixed schema.

    Files count as new however old their timestamps are.
    """
    reader = spark.readStream.schema(LANDED_TABLES[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, source_dir, name))
