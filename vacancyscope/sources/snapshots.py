"""Listings snapshots: typing stored CSV cells, picking a snapshot, CSV I/O.

A snapshot is one listings CSV written by a parse run
(``1_processed_jobs_YYYY-MM-DD.csv``) or a merge run
(``1_processed_merged_jobs_YYYY-MM-DD.csv``). Stored cells are untyped text;
``typed_listings`` applies the declared schema instead of inferring one, turns
the usual missing-value tokens into nulls and records which cells failed to
type, so bad cells can be set aside rather than silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancyscope.functions.text import decimal_or_null

# Cell texts that count as missing: exact, case-sensitive, untrimmed. These are
# the tokens a pandas CSV reader treats as NA by default.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

LISTING_FIELDS = ["filename", "job_title", "date_text", "year", "salary", "role",
                  "organisation", "location"]

# CSV header of a listings file, in column order, and our column for each.
CSV_HEADER = ["filename", "job title", "date", "year", "salary", "role", "organisation", "location"]

LISTINGS_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("role", T.StringType()),
    T.StructField("organisation", T.StringType()),
    T.StructField("location", T.StringType()),
])

_SNAPSHOT_NAME = r"^1_processed_(merged_)?jobs_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def snapshot_kind(source_file) -> F.Column:
    return F.when(F.regexp_extract(source_file, _SNAPSHOT_NAME, 2) == "", None).when(
        F.regexp_extract(source_file, _SNAPSHOT_NAME, 1) == "merged_", F.lit("merged")
    ).otherwise(F.lit("parsed"))


def snapshot_date(source_file) -> F.Column:
    return F.try_to_date(F.nullif(F.regexp_extract(source_file, _SNAPSHOT_NAME, 2), F.lit("")),
                         "yyyy-MM-dd")


def snapshot_file_name(kind: str, run_date: str) -> str:
    if kind not in ("parsed", "merged"):
        raise ValueError(f"unknown snapshot kind {kind!r}")
    middle = "merged_jobs" if kind == "merged" else "jobs"
    return f"1_processed_{middle}_{run_date}.csv"


def _cell(name: str) -> F.Column:
    c = F.col(name)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _year(cell: F.Column) -> F.Column:
    d = decimal_or_null(cell)
    return F.when((d == F.floor(d)) & (d >= 1000) & (d <= 9999), d.cast("int"))


def typed_listings(rows: DataFrame) -> DataFrame:
    """Type stored listing cells with the declared schema.

    Adds ``kind`` and ``snapshot_date`` from the file name and a ``problems``
    array naming the cells ('year', 'salary') that were present but untyped.
    Projection only: no shuffle, and columns the caller drops are pruned.
    """
    year_cell = _cell("year")
    salary_cell = _cell("salary")
    year = _year(year_cell)
    salary = decimal_or_null(salary_cell)
    problems = F.array_compact(F.array(
        F.when(year_cell.isNotNull() & year.isNull(), F.lit("year")),
        F.when(salary_cell.isNotNull() & salary.isNull(), F.lit("salary")),
    ))
    return rows.select(
        F.col("source_file"),
        snapshot_kind(F.col("source_file")).alias("kind"),
        snapshot_date(F.col("source_file")).alias("snapshot_date"),
        _cell("filename").alias("filename"),
        _cell("job_title").alias("job_title"),
        _cell("date_text").alias("date_text"),
        year.alias("year"),
        salary.alias("salary"),
        _cell("role").alias("role"),
        _cell("organisation").alias("organisation"),
        _cell("location").alias("location"),
        problems.alias("problems"),
    )


def problem_rows(typed: DataFrame) -> DataFrame:
    """Rows whose cells failed typing, for a quarantine table."""
    return typed.where(F.size("problems") > 0)


def choose_snapshot(typed: DataFrame):
    """The (source_file, kind, snapshot_date) an analysis run uses, or None.

    The newest merged snapshot wins, even over a newer parsed one; otherwise
    the newest parsed one; ties on date go to the greater file name. One
    global aggregate over three columns; only its single row reaches the driver.
    """
    best = (typed.where(F.col("kind").isNotNull())
            .select(F.max(F.struct((F.col("kind") == "merged").alias("merged"),
                                   F.col("snapshot_date"), F.col("source_file"))).alias("b"))
            .first())
    if best is None or best.b is None:
        return None
    kind = "merged" if best.b.merged else "parsed"
    return best.b.source_file, kind, best.b.snapshot_date


def latest_snapshot(typed: DataFrame) -> DataFrame:
    """All typed rows of the chosen snapshot, with ``run_date`` = its date.

    The choice becomes a literal filter on ``source_file``, which Spark pushes
    into the Parquet scan, so only the chosen file's row groups are read.
    """
    chosen = choose_snapshot(typed)
    cols = ["source_file", "kind", "run_date"] + LISTING_FIELDS
    if chosen is None:
        return typed.where(F.lit(False)).withColumn("run_date", F.col("snapshot_date")).select(cols)
    source_file, _, _ = chosen
    return (typed.where(F.col("source_file") == source_file)
            .withColumn("run_date", F.col("snapshot_date"))
            .select(cols))


# ---------------------------------------------------------------- CSV I/O

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000never-a-value\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def _csv_value(name: str) -> F.Column:
    """Cell text for one column; doubles never use exponent notation."""
    c = F.col(name)
    if name != "salary":
        return c.cast("string")
    plain = c.cast("string")
    fixed = F.regexp_replace(c.cast("decimal(38,17)").cast("string"), r"(\.[0-9]*?)0+$", "$1")
    return F.when(F.instr(plain, "E") > 0, F.regexp_replace(fixed, r"\.$", ".0")).otherwise(plain)


def csv_columns() -> list[F.Column]:
    """The cells of listings, under the names of the CSV header."""
    return [_csv_value(c).alias(h) for c, h in zip(LISTING_FIELDS, CSV_HEADER)]


def write_listings_csv(listings: DataFrame, folder: str, kind: str, run_date: str) -> str:
    """Write listings as a dated CSV snapshot with the listings header.

    Every value is quoted, so leading and trailing spaces, commas, quotes and
    line breaks survive; nulls are written as empty cells. Every task writes its
    own part file below the snapshot's name.
    """
    path = f"{folder.rstrip('/')}/{snapshot_file_name(kind, run_date)}"
    listings.select(*csv_columns()).write.mode("error").options(**CSV_WRITE_OPTIONS).csv(path)
    return path
