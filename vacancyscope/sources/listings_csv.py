"""Reads listings CSV files by their header, whatever the order and number of their columns.

Older and hand-edited files name the same columns in other orders, lack some or have further ones. Each
snapshot's header is read first; snapshots that share one are then read together, so the
number of scans depends on how many layouts there are and not on the number of files.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.session import work_dir
from vacancyscope.sources.snapshots import CSV_HEADER, CSV_READ_OPTIONS, LISTING_FIELDS

_NO_ROWS = "source_path string, malformed string, " + ", ".join(f"{c} string" for c in LISTING_FIELDS)


def _headers(spark: SparkSession, path: str, snapshot: str) -> dict[tuple[str, ...], list[str]]:
    """Which snapshots have which header. A snapshot may be one file or a folder of parts written together."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    name = F.regexp_extract("path", snapshot, 1)
    found = files.groupBy(F.when(name != "", name).otherwise(F.col("path")).alias("snapshot")).agg(F.min("path").alias("first"))
    headers = defaultdict(list)
    for row in found.collect():
        line = spark.read.options(**CSV_READ_OPTIONS | {"header": "false"}).csv(row["first"]).first()
        headers[tuple(cell or "" for cell in line)].append(row["snapshot"])
    return headers


def _read_layout(spark: SparkSession, header: tuple[str, ...], paths: list[str]) -> DataFrame:
    """The lines of files with one header. Cells get numbered columns, as a header may name one twice."""
    numbered = [f"c{i}" for i in range(len(header))]
    schema = ", ".join(f"{c} string" for c in [*numbered, "line"])
    options = CSV_READ_OPTIONS | {"columnNameOfCorruptRecord": "line"}
    lines = spark.read.options(**options).option("recursiveFileLookup", "true").schema(schema).csv(paths)
    # Spark marks every line of another length; only those with more cells than the header have lost any.
    longer = F.from_csv("line", F.lit(", ".join(f"{c} string" for c in [*numbered, "more"])),
                        {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "multiLine")})["more"].isNotNull()
    places = {name: f"c{i}" for i, name in reversed(list(enumerate(header)))}
    cells = [(F.col(places[name]) if name in places else F.lit(None).cast("string")).alias(column)
             for name, column in zip(CSV_HEADER, LISTING_FIELDS)]
    return lines.select(F.url_decode("_metadata.file_path").alias("source_path"), F.when(longer, F.col("line")).alias("malformed"), *cells)


def read_listings(spark: SparkSession, path: str, snapshot: str = r"^(.*\.csv)(?:/|$)") -> DataFrame:
    """The cells of all listings CSV files that ``path`` (a file, folder or pattern) covers, as text.

    source_path is a cell's file. Columns are found by the names in the header: unknown ones are ignored, and one
    that a file lacks is null, as are the last cells of a line that is too short. A line with more
    cells than its header can't be assigned; its text is in ``malformed``. The first group of
    ``snapshot`` is the part of a file's path that its snapshot's parts share.

    The files are parsed once, into a Parquet table below the shared checkpoint folder: a file with line
    breaks in its cells can't be split, so whatever follows would wait for one task.
    """
    layouts = [_read_layout(spark, header, paths) for header, paths in _headers(spark, path, snapshot).items()]
    if not layouts:
        return spark.createDataFrame([], _NO_ROWS)
    parsed = work_dir(spark, "listings-csv")
    reduce(DataFrame.unionByName, layouts).write.parquet(parsed)
    return spark.read.parquet(parsed)
