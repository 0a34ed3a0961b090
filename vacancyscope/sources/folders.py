"""Reads folders as crawls and earlier runs leave them: saved HTML pages and listings CSV files.

Both readers return the layout of the stored tables (``advert_files`` and ``listing_rows``),
so every job works on them. For repeated use, write the pages to Parquet once: a scan of
many small files spends most of its time opening them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.sources.listings_csv import read_listings
from vacancyscope.sources.page_archive import archived_pages, list_files, read_files
from vacancyscope.sources.snapshots import LISTING_FIELDS

#: Bytes of pages that a task reads.
_TASK_BYTES = 32 << 20


def saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file below ``folder``, hidden ones too; ``crawl`` is the first folder on the way to it.

    Tasks list the files and deal them out evenly before they read any. Spark's own reader would give
    a task 32 small files at most, and lists all of them on the driver.
    """
    files = list_files(spark, folder)
    size = files.agg(F.coalesce(F.sum("size_bytes"), F.lit(0))).first()[0]
    tasks = max(4 * spark.sparkContext.defaultParallelism, size // _TASK_BYTES)
    place = folder.rstrip("/")
    pages = archived_pages(read_files(files.withColumn("part", F.lit(0).cast("long")).repartition(tasks), folder))
    return pages.withColumns({"file_path": F.concat(F.lit(place), "file_path"),
                              "crawl": F.coalesce("crawl", F.lit(place.rsplit("/", 1)[-1]))})


def snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Untyped cells of every dated listings CSV in ``folder``, with the file's name in ``source_file``.

    Columns are found by header. A line with too many cells has only its text, in ``malformed``.
    """
    cells = read_listings(spark, f"{folder.rstrip('/')}/1_processed_*.csv", r"^(.*/1_processed_[^/]*\.csv)(?:/|$)")
    source = F.regexp_extract("source_path", r"/(1_processed_[^/]*\.csv)(/|$)", 1)
    return cells.select(source.alias("source_file"), *LISTING_FIELDS, "malformed")


def saved_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of ``snapshot_lines`` that could be read, in the ``listing_rows`` layout."""
    return snapshot_lines(spark, folder).where("malformed is null").drop("malformed")


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """One listings CSV in the ``listing_rows`` layout; lines with too many cells are left out."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return (read_listings(spark, path).where("malformed is null")
            .select(F.lit(name).alias("source_file"), *LISTING_FIELDS))
