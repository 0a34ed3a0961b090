"""A listings table keyed by advert, maintained crawl folder by crawl folder.

Layout under ``table_dir``:

* ``parts/part=<id>/``: the per-advert partial state of one crawl folder (newest
  version, file count, first and last save), always written to a new place;
* ``done/``: one record per commit, naming the crawl folder and its part.

A folder's files count only through its newest record, and that record is one small file
written after the part is complete. So a stop at any point, a repeated folder included,
leaves the table as it was after the last commit. On restart, folders with a record are
skipped. Because every file belongs to exactly one folder and partial states merge
associatively (max of a struct led by modified_at and path, sums and min/max of counts),
the table after all folders equals the batch newest-version table whatever the stops.
The table is read by merging the committed parts.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.operators import extract, versions
from vacancyscope.session import work_dir
from vacancyscope.sources.tables import Marker, advert_files, read_markers


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def committed_parts(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The part that holds each committed crawl folder (one entry per folder)."""
    path = f"{table_dir.rstrip('/')}/done"
    if not _exists(spark, path):
        return {}
    newest = spark.read.parquet(path).groupBy("crawl").agg(F.max_by("part", "committed_ns").alias("part"))
    return {r.crawl: r.part for r in newest.collect()}


def _record(spark: SparkSession, table_dir: str, crawl: str, part: str) -> None:
    record = spark.range(0, 1, numPartitions=1).select(
        F.lit(crawl).alias("crawl"), F.lit(part).alias("part"), F.lit(time.time_ns()).alias("committed_ns"))
    record.write.mode("append").parquet(f"{table_dir.rstrip('/')}/done")


def upsert_folders(files: DataFrame, markers: Sequence[Marker], table_dir: str, folders: Sequence[str]) -> None:
    """Parse the files of ``folders`` in one job, then commit the folders one at a time, in order."""
    spark = files.sparkSession
    staging = work_dir(spark, "parsed-crawls")
    parsed = extract.parse_adverts(files.where(F.col("crawl").isin(list(folders))), markers, keep=("crawl", "modified_at"))
    parsed.withColumn("folder", F.col("crawl")).write.partitionBy("folder").parquet(staging)
    parsed = spark.read.schema(parsed.schema.add("folder", "string")).parquet(staging)
    for crawl in folders:
        part = uuid.uuid4().hex
        state = versions.version_partials(parsed.where(F.col("folder") == crawl))
        state.write.parquet(f"{table_dir.rstrip('/')}/parts/part={part}")
        _record(spark, table_dir, crawl, part)


def run_upserts(spark: SparkSession, files: DataFrame, markers: Sequence[Marker], table_dir: str,
                max_commits: int | None = None) -> list[str]:
    """Process uncommitted crawl folders in ascending order; returns the folders committed.

    ``max_commits`` stops early (as a scheduler would); calling again continues after
    the last committed folder.
    """
    done = committed_parts(spark, table_dir)
    # One row per crawl folder: the driver holds folder names, never rows.
    todo = sorted(r.crawl for r in files.select("crawl").distinct().collect() if r.crawl not in done)[:max_commits]
    if todo:
        upsert_folders(files, markers, table_dir, todo)
    return todo


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed listings table: committed parts merged per advert."""
    parts = sorted(committed_parts(spark, table_dir).values())
    stored = spark.read.parquet(f"{table_dir.rstrip('/')}/parts").where(F.col("part").isin(parts))
    return versions.finish_versions(versions.merge_partials(stored))


def incremental_listings_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the keyed table folder by folder, stopping halfway and restarting.

    The first pass stops after half of the folders, the second resumes from the commit
    records, and the last folder is then processed again, which changes nothing.
    """
    table_dir = table_dir or work_dir(spark, "listings-table")
    files, markers = advert_files(spark, data_dir), read_markers(spark, data_dir)
    half = files.select("crawl").distinct().count() // 2
    first = run_upserts(spark, files, markers, table_dir, max_commits=half)
    rest = run_upserts(spark, files, markers, table_dir)
    upsert_folders(files, markers, table_dir, (rest or first)[-1:])
    return read_table(spark, table_dir)
