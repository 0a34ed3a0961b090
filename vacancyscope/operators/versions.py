"""Re-saved adverts: newest versions, revisions, arrival lags, file checks.

The same advert is saved again in later crawls, so per-advert questions are
grouped aggregates keyed by ``filename``. "Newest" and "first" versions are
``max``/``min`` over a struct that leads with the ordering keys, which Spark
pre-aggregates map-side: an advert saved thousands of times never lands in
one task as thousands of rows, and no window sorts its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyscope.functions.dates import parse_placed_on, utc_date
from vacancyscope.functions.html import page_text
from vacancyscope.operators.extract import decode_page, is_advert

VERSION_FIELDS = ["job_title", "date_text", "year", "salary", "role", "organisation", "location"]
LATEST_COLUMNS = ["filename", "file_path"] + VERSION_FIELDS + ["n_files", "first_seen", "last_seen"]


def version_partials(parsed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable per-advert partial state: newest version, file count, first and last save.

    ``parsed`` is ``parse_adverts`` output carrying ``modified_at``. The newest
    version is the max of a struct led by (modified_at, file_path), so
    partials from any split of the files combine with ``merge_partials`` to
    the same result, whatever the order in which files were read.
    """
    newest = F.max(F.struct("modified_at", "file_path", *VERSION_FIELDS)).alias("v")
    return (parsed.where(F.col("is_advert"))
            .groupBy(*by, "filename")
            .agg(newest, F.count(F.lit(1)).alias("n_files"),
                 F.min("modified_at").alias("first_seen"), F.max("modified_at").alias("last_seen")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial states of the same adverts (from batches, folders or epochs)."""
    return partials.groupBy("filename").agg(
        F.max("v").alias("v"), F.sum("n_files").cast("long").alias("n_files"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def finish_versions(state: DataFrame) -> DataFrame:
    """Flatten a per-advert state into the latest-versions listings layout."""
    return state.select("filename", "v.file_path", *[F.col(f"v.{f}").alias(f) for f in VERSION_FIELDS],
                        F.col("n_files").cast("long").alias("n_files"), "first_seen", "last_seen")


def latest_advert_versions(parsed: DataFrame) -> DataFrame:
    """Per advert, the row of its newest file (ties: greatest path) and its file counts."""
    return finish_versions(version_partials(parsed))


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def advert_revisions(parsed: DataFrame) -> DataFrame:
    """Adverts saved more than once whose bytes changed, and which fields changed.

    ``parsed`` carries ``modified_at`` and ``content_sha`` (a SHA-256 of the
    bytes, so distinct contents are counted without shuffling page bytes).
    """
    version = F.struct("modified_at", "file_path", *VERSION_FIELDS)
    per = (parsed.where(F.col("is_advert"))
           .groupBy("filename")
           .agg(F.count(F.lit(1)).alias("n_files"),
                F.count_distinct("content_sha").alias("n_contents"),
                F.min(version).alias("first"), F.max(version).alias("last"))
           .where((F.col("n_files") >= 2) & (F.col("n_contents") >= 2)))
    changed = F.array_compact(F.array(*[
        F.when(_null_safe_differs(F.col(f"first.{f}"), F.col(f"last.{f}")), F.lit(f)) for f in VERSION_FIELDS]))
    return per.select("filename", "n_files", "n_contents",
                      F.col("first.modified_at").alias("first_seen"),
                      F.col("last.modified_at").alias("last_seen"),
                      changed.alias("changed"))


def first_files(files: DataFrame, date_text: Column | None = None) -> DataFrame:
    """Per advert, its first saved file (smallest modified_at, ties smallest path)."""
    cols = [F.col("modified_at"), F.col("file_path"), F.col("crawl")]
    if date_text is not None:
        cols.append(date_text.alias("date_text"))
    first = F.min(F.struct(*cols)).alias("f")
    return (files.where(is_advert(F.col("file_name")))
            .groupBy(F.col("file_name").alias("filename"))
            .agg(first, F.count(F.lit(1)).alias("n_files")))


def first_seen(files: DataFrame) -> DataFrame:
    return first_files(files).select(
        "filename", F.col("f.file_path").alias("first_path"), F.col("f.crawl").alias("first_crawl"),
        F.col("f.modified_at").alias("first_seen"), "n_files")


def crawl_lag_stats(dated_files: DataFrame) -> DataFrame:
    """Per crawl: how many days after the placed-on date files were saved.

    ``dated_files`` holds advert files with ``crawl``, ``modified_at`` and
    ``date_text``. The median is exact and interpolated; its per-crawl state
    is the set of distinct lags (a few hundred values at most).
    """
    lag = F.datediff(utc_date(F.col("modified_at")), parse_placed_on(F.col("date_text")))
    return (dated_files.withColumn("lag", lag).where(F.col("lag").isNotNull())
            .groupBy("crawl")
            .agg(F.count(F.lit(1)).alias("n_dated"),
                 F.percentile("lag", F.lit(0.5)).alias("median_lag"),
                 F.max("lag").cast("int").alias("max_lag"),
                 F.count_if(F.col("lag") > 30).alias("n_late_30"),
                 F.count_if(F.col("lag") < 0).alias("n_negative")))


def late_arrivals(first_with_date: DataFrame, days: int = 30) -> DataFrame:
    """Adverts whose first file arrived more than ``days`` after the placed-on date."""
    placed = parse_placed_on(F.col("f.date_text"))
    lag = F.datediff(utc_date(F.col("f.modified_at")), placed)
    return (first_with_date.select("filename", placed.alias("placed_on"),
                                   F.col("f.modified_at").alias("first_seen"), lag.alias("lag_days"))
            .where(F.col("lag_days") > days)
            .select("filename", "placed_on", "first_seen", F.col("lag_days").cast("int")))


# --------------------------------------------------------------- checks

_BOM = "EFBBBF"


def validation_reasons(files: DataFrame) -> DataFrame:
    """Per file, the reasons it cannot be trusted, in a fixed order; ok when none."""
    content = F.col("content")
    length = F.length(content)
    raw_text = content.cast("string")
    files = files.withColumn("_text", decode_page(content))
    text = F.col("_text")
    reasons = F.array_compact(F.array(
        F.when(~is_advert(F.col("file_name")), F.lit("not_advert")),
        F.when(length == 0, F.lit("empty")),
        F.when(F.col("size_bytes") != length, F.lit("size_mismatch")),
        F.when(~F.is_valid_utf8(raw_text), F.lit("bad_utf8")),
        F.when(F.hex(F.substring(content, 1, 3)) == _BOM, F.lit("bom")),
        F.when((length > 0) & ~F.lower(F.regexp_replace(text, r"(?U)\s+$", "")).endswith("</html>"),
               F.lit("no_end")),
        F.when(F.regexp_instr(page_text(text), F.lit(r"(?i)<h1\b")) == 0, F.lit("no_h1")),
    ))
    return files.select("file_path", "crawl", "file_name", "size_bytes", "modified_at",
                        (F.size(reasons) == 0).alias("ok"), reasons.alias("reasons"))


def crawl_folder_summary(checked: DataFrame) -> DataFrame:
    """Per crawl folder: files, bytes, adverts, distinct adverts, failed checks, time span."""
    advert = is_advert(F.col("file_name"))
    return (checked.groupBy("crawl")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("size_bytes").cast("long").alias("total_bytes"),
                 F.count_if(advert).alias("n_adverts"),
                 F.count_distinct(F.when(advert, F.col("file_name"))).alias("n_distinct_adverts"),
                 F.count_if(~F.col("ok")).alias("n_not_ok"),
                 F.min("modified_at").alias("first_modified"),
                 F.max("modified_at").alias("last_modified")))


def ingest_audit(parsed: DataFrame) -> DataFrame:
    """Per crawl: files, listings rows, adverts, and adverts missing title/date."""
    adv = F.col("is_advert")
    no_title = F.col("job_title").isNull()
    no_date = F.col("date_text").isNull()
    return (parsed.groupBy("crawl")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count(F.col("file_path")).alias("n_rows"),
                 F.count_if(adv).alias("n_adverts"),
                 F.count_if(adv & no_title & no_date).alias("n_missing_both"),
                 F.count_if(adv & (no_title | no_date)).alias("n_missing_either")))


def exact_duplicate_pages(files: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with identical bytes.

    Files are grouped by a SHA-256 of their bytes plus the length, so the
    shuffle moves 40-byte keys, not pages; the hash is pre-aggregated map-side
    so a template copied a million times is one partial row per task.
    """
    return (files.where(F.col("size_bytes") > 0)
            .select("file_path", "file_name", F.sha2(F.col("content"), 256).alias("sha"),
                    F.length("content").cast("long").alias("size_bytes"))
            .groupBy("sha", "size_bytes")
            .agg(F.count(F.lit(1)).alias("n_files"), F.count_distinct("file_name").alias("n_names"),
                 F.min("file_path").alias("first_path"))
            .where(F.col("n_files") >= 2)
            .select("first_path", "n_files", "n_names", "size_bytes"))
