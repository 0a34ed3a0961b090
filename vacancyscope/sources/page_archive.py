"""Packs countless small page files into few archive parts of even size.

Opening a file costs more than reading a page, so a crawl is packed once and read from its archive ever
after. The archive is a Parquet table with one folder for each part. Only names and sizes are
sorted and added up to deal files out to parts; each part's files are then read by the task that
writes it, so no page ever moves between machines. Later runs add parts for new files and leave
the present ones alone.

Files are listed and read through Arrow's file systems, as Spark skips names that begin with a dot or an underscore.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancyscope.session import checkpoint_root

PART_BYTES = 128 << 20
#: Bytes of pages that a task hands on at a time.
_BATCH_BYTES = 2 << 20
_SCHEMA = "file_path string, modified_at timestamp, content binary, part long"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_path (below ``folder``, from a slash on) and size_bytes of every file, hidden ones too.

    Folders are listed level by level. Tasks share those of a level and hold the files of one folder at a time.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        root = root.rstrip("/")
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                found = [f for f in system.get_file_info(fs.FileSelector(root + path or "/")) if f.is_file or f.type == fs.FileType.Directory]
                yield pa.RecordBatch.from_arrays([pa.array([f.path[len(root):] for f in found], pa.string()),
                                                  pa.array([f.size for f in found], pa.int64()),
                                                  pa.array([f.is_file for f in found], pa.bool_())], names=["file_path", "size_bytes", "is_file"])
    checkpoint_root(spark)
    files, folders, n = [], spark.createDataFrame([("",)], "file_path string"), 1
    while n:
        tasks = min(n, 4 * spark.sparkContext.defaultParallelism)
        level = folders.repartition(tasks).mapInArrow(listed, "file_path string, size_bytes long, is_file boolean").checkpoint()
        files.append(level.where("is_file").select("file_path", "size_bytes"))
        folders = level.where("not is_file").select("file_path")
        n = folders.count()
    return reduce(DataFrame.union, files)


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Add modified_at and content to ``files``, which has file_path (below ``folder``) and part."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        names = ["file_path", "modified_at", "content", "part"]
        types = [pa.string(), pa.timestamp("us", "UTC"), pa.binary(), pa.int64()]

        def handed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        rows, size = [], 0
        for batch in batches:
            for path, part in zip(batch["file_path"].to_pylist(), batch["part"].to_pylist()):
                place = root.rstrip("/") + path
                with system.open_input_stream(place) as file:
                    content = file.read()
                rows.append((path, system.get_file_info(place).mtime, content, part))
                size += len(content)
                if size >= _BATCH_BYTES:
                    yield handed(rows)
                    rows, size = [], 0
        if rows:
            yield handed(rows)
    return files.select("file_path", "part").mapInArrow(read, _SCHEMA)


def deal_to_parts(files: DataFrame, part_bytes: int, first_part: int = 0) -> DataFrame:
    """file_path and part for each row of ``files``.

    A file of more than half a part gets one to itself. Others are lined up by path and cut where their
    running size passes a whole part, so a part holds between half and one and a half of its size; the last may hold less.
    """
    checkpoint_root(files.sparkSession)
    large = F.col("size_bytes") * 2 > part_bytes
    ranges = (files.repartitionByRange("file_path")
              .select("file_path", F.spark_partition_id().alias("range"), large.cast("long").alias("large"),
                      F.when(large, 0).otherwise(F.col("size_bytes")).alias("size")).checkpoint())
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, so few rows are put in order.
    starts = ranges.groupBy("range").agg(F.sum("size").alias("size"), F.sum("large").alias("large")).select(
        "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("size", "large")])
    so_far = Window.partitionBy("range").orderBy("file_path").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.withColumns({"sizes": F.sum("size").over(so_far), "larges": F.sum("large").over(so_far)}).join(starts, "range")
    # Even numbers for shared parts and odd ones for large files keep the two apart.
    shared = F.floor((F.col("size_before") + F.col("sizes") - F.col("size")) / part_bytes) * 2
    alone = (F.col("large_before") + F.col("larges")) * 2 - 1
    return placed.select("file_path", (F.when(F.col("large") == 1, alone).otherwise(shared) + first_part).alias("part"))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Every packed file: file_path, modified_at, content and part. No rows before the first run."""
    try:
        return spark.read.schema(_SCHEMA).parquet(archive)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _SCHEMA)


def pack_pages(spark: SparkSession, folder: str, archive: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add the files below ``folder`` that ``archive`` lacks to it as new parts, and return the whole archive."""
    packed = read_archive(spark, archive)
    last = packed.agg(F.max("part")).first()[0]
    new = list_files(spark, folder).join(packed.select("file_path"), "file_path", "left_anti")
    parts = deal_to_parts(new, part_bytes, 0 if last is None else last + 1)
    pages = read_files(parts.repartition("part").sortWithinPartitions("part", "file_path"), folder)
    pages.write.mode("append").partitionBy("part").parquet(archive)
    return read_archive(spark, archive)


def archived_pages(archive: DataFrame) -> DataFrame:
    """The archive in the layout of ``advert_files``; ``crawl`` is the topmost folder that a file was in."""
    folders = F.split("file_path", "/")
    return archive.select("file_path", F.element_at(folders, -1).alias("file_name"),
                          F.when(F.size(folders) > 2, folders[1]).alias("crawl"), "modified_at",
                          F.length("content").cast("long").alias("size_bytes"), "content")
