"""Saved HTML files as captured pages.

A crawl that stores each fetched page as a file (for example
``<folder>/<source>/<run>/page-3.html``) can be read straight into the
``captures`` shape with Spark's ``binaryFile`` source: one row per file, the
bytes decoded as UTF-8 with invalid sequences replaced, so a damaged file
still yields its readable markup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The page number a file name carries, as in 'page-3.html' or 'p3.htm'.
PAGE_IN_NAME = r"(?:page-?|p)([0-9]+)\.html?$"


def read_html_files(
    spark: SparkSession,
    folder: str,
    source: str,
    kind: str = "list",
    run_ts: dt.datetime | None = None,
    glob: str = "*.htm*",
) -> DataFrame:
    """Captures-shaped rows for the HTML files under ``folder`` (searched recursively).

    ``run_ts`` is the crawl run the files belong to; without it each file's
    modification time is used. List pages take their page number from the
    file name (page 1 when it has none); detail pages have none. ``url`` is
    the file's path and ``status`` is 200.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    page = F.regexp_extract(F.col("path"), PAGE_IN_NAME, 1)
    page_num = F.when(page != "", page.cast("int")).otherwise(F.lit(1)) if kind == "list" else F.lit(None).cast("int")
    run = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.col("modificationTime")
    return files.select(
        run.alias("run_ts"),
        F.lit(source).alias("source"),
        F.lit(kind).alias("kind"),
        page_num.alias("page_num"),
        F.col("path").alias("url"),
        F.lit(200).alias("status"),
        F.expr("make_valid_utf8(cast(content AS STRING))").alias("html"),
        F.col("modificationTime").alias("landed_at"),
    )
