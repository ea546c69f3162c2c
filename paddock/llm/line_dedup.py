"""Boilerplate lines: lines that a large share of one site's pages carry.

For each host, the pages that contain a line are divided by the host's page
total; lines above the ratio are dropped from every page of the host.  Only
built-in functions run.  Lines are counted by hash, after one page's repeats are
merged, so counting shuffles a few bytes a line; a host keeps at most
(lines per page / ratio) dropped lines, whatever its number of pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.storage import work_dir

# Fewer pages than this may share a line by chance.
LEAST_PAGES = 4
# Lines to drop (8 bytes each) that are sent to all pages; more are joined, with each host's pages in parts.
SENT_LINES = 4_000_000
HOST_PARTS = 64

# Reference statement: the lines that are dropped, per host, with their shares.
BOILERPLATE_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT d.source, d.row_id, trim(u.line) AS line
  FROM (SELECT row_number() OVER () AS row_id, source, text FROM documents) d,
       unnest(string_split(d.text, chr(10))) AS u(line)
  WHERE trim(u.line) <> ''),
totals AS (SELECT source, count(*) AS pages FROM documents GROUP BY source)
SELECT l.source, l.line, count(*) AS with_line, any_value(t.pages) AS pages
FROM lines l JOIN totals t ON l.source IS NOT DISTINCT FROM t.source
GROUP BY l.source, l.line
HAVING count(*) >= 4 AND count(*) > 0.1 * any_value(t.pages)
"""


def site_lines(df: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1,
               least_pages: int = LEAST_PAGES) -> DataFrame:
    """One row per host with ``dropped``: the hashes of its boilerplate lines.

    A line counts if at least ``least_pages`` pages carry it and these are more
    than ``ratio`` of the host's pages.  Blank lines never count.
    """
    lines = F.array_distinct(F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(F.trim(line))))
    counts = (df.select(F.col(host).alias("host"), F.explode(lines).alias("line"))
              .where(F.col("line") != F.xxhash64(F.lit("")))
              .groupBy("host", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages))
    totals = df.groupBy(F.col(host).alias("site")).agg(F.count("*").alias("total"))
    # The ratio comes before the lists, so a list never holds more than the lines to drop.
    return (counts.join(totals, F.col("host").eqNullSafe(F.col("site")))
            .where(F.col("pages") > ratio * F.col("total"))
            .groupBy("host").agg(F.collect_list("line").alias("dropped")))


def drop_site_lines(df: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1,
                    least_pages: int = LEAST_PAGES) -> DataFrame:
    """``df`` with the boilerplate lines of each host removed from ``text``; all rows stay.

    Other lines keep their order and repeats.  Rows without a host form one
    site; a null text stays null.  Sites with fewer than ``least_pages`` pages
    lose nothing.
    """
    work_dir(df.sparkSession)  # sets the checkpoint folder where none is set
    found = site_lines(df, host, text, ratio, least_pages).select(
        F.col("host").alias("__site"), F.col("dropped").alias("__dropped")).checkpoint()
    same = F.col(host).eqNullSafe(F.col("__site"))
    if (found.agg(F.sum(F.size("__dropped"))).first()[0] or 0) <= SENT_LINES:
        found = F.broadcast(found)
    else:
        found = found.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        same &= F.pmod(F.xxhash64(text), F.lit(HOST_PARTS)) == F.col("__part")
    rest = F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(
        "__dropped", F.xxhash64(F.trim(line)))), "\n")
    return (df.join(found, same, "left")
            .select(*[F.when(F.col("__dropped").isNull(), F.col(c)).otherwise(rest).alias(c) if c == text
                      else F.col(f"`{c}`") for c in df.columns]))
