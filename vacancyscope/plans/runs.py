"""End-to-end runs that write their results, as a data team schedules them.

* parse run: saved files -> a dated parsed listings snapshot + ingest audit;
* merge run: two snapshots -> a dated merged snapshot + difference counts;
* analysis run: the chosen snapshot -> flagged rows, matches, yearly summary,
  plus salary comparison, date histogram and stage counts;
* flagship run: saved files -> newest version per advert -> yearly summary;
* history update: folders of pages and listings CSV files -> merged CSV -> analysis.

Each run writes under ``out_dir``; the ``(spark, data_dir)`` entry points
use a fresh folder below the session's shared checkpoint folder. Wide
intermediate results are written once as Parquet and read back, which cuts
lineage (a lost executor recomputes from the written table, not from the
pages) and lets several outputs share one parse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancyscope.functions.dates import parse_placed_on
from vacancyscope.operators import classify, employers, extract, salaries, snapshots, trends, versions
from vacancyscope.plans import listing_jobs
from vacancyscope.session import work_dir
from vacancyscope.sources import snapshots as snap
from vacancyscope.sources.folders import read_listings_csv, saved_listings, saved_pages, snapshot_lines
from vacancyscope.sources.listings_csv import read_listings
from vacancyscope.sources.snapshot_store import store_snapshots, stored_snapshots
from vacancyscope.sources.tables import (Marker, SearchTerms, advert_files, listing_rows, read_markers,
                                         read_terms)


def today() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def _write_csv(df: DataFrame, path: str) -> str:
    (df.write.mode("error")
     .options(header="true", quote='"', escape='"', quoteAll="true", nullValue="", emptyValue="",
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))
    return path


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and continue from the written table."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------ analysis

@dataclass
class AnalysisRun:
    label: str
    summary: DataFrame
    salary_comparison: DataFrame
    date_histogram: DataFrame
    stage_counts: DataFrame
    paths: dict[str, str]


SUMMARY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("n_all", T.LongType()),
    T.StructField("n_matched", T.LongType()), T.StructField("pct_matched", T.DoubleType())])


def analyse_rows(rows: DataFrame, terms: SearchTerms, label: str, out_dir: str) -> AnalysisRun:
    """Analyse the typed ``rows`` of one snapshot and write every table of the analysis."""
    spark, out = rows.sparkSession, out_dir.rstrip("/")
    titled = _stage(classify.drop_untitled(rows).select(*listing_jobs.ANALYSIS_COLUMNS),
                    f"{out}/_titled_{label}.parquet")
    flagged = classify.flag_terms(titled, terms.include)
    paths = {"flagged": _write_csv(flagged, f"{out}/2_named_processed_jobs_{label}.csv")}
    matched = classify.select_matches(titled, terms)
    paths["matches"] = _write_csv(matched, f"{out}/3_identified_jobs_{label}.csv")
    summary = trends.yearly_share(titled, terms).orderBy("year").coalesce(1)
    paths["summary"] = _write_csv(summary, f"{out}/4_summary_identified_jobs_{label}.csv")
    summary_back = (spark.read.options(header="true", quote='"', escape='"')
                    .schema(SUMMARY_SCHEMA).csv(paths["summary"]))
    dated = titled.withColumn("placed_on", parse_placed_on(F.col("date_text")))
    stage = rows.agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(F.col("job_title").isNotNull()).alias("n_titled"),
        F.count_if(F.col("job_title").isNotNull() & F.col("year").isNotNull()).alias("n_with_year"),
        F.count_if(F.col("job_title").isNotNull() & classify.matches(terms)).alias("n_matched"))
    return AnalysisRun(
        label, summary_back,
        _stage(salaries.salary_comparison(titled, classify.matches(terms)), f"{out}/salary_comparison_{label}.parquet"),
        _stage(trends.date_histogram(dated, terms), f"{out}/date_histogram_{label}.parquet"),
        _stage(stage, f"{out}/stage_counts_{label}.parquet"), paths)


def analyse_listings(spark: SparkSession, data_dir: str, out_dir: str,
                     source_file: str | None = None) -> AnalysisRun:
    """Run the analysis on the chosen snapshot (or ``source_file``) and write its tables."""
    terms = read_terms(spark, data_dir)
    typed = snap.typed_listings(listing_rows(spark, data_dir))
    if source_file is None:
        chosen = snap.choose_snapshot(typed)
        if chosen is None:
            raise ValueError("no listings snapshot to analyse")
        source_file, _, label_date = chosen
    else:
        label_date = (typed.where(F.col("source_file") == source_file)
                      .select(F.max("snapshot_date").alias("d")).first().d)
    label = label_date.isoformat() if label_date is not None else today()
    rows = typed.where(F.col("source_file") == source_file)
    return analyse_rows(rows, terms, label, out_dir)


def analyse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis run on the chosen snapshot; returns the written yearly summary."""
    return analyse_listings(spark, data_dir, work_dir(spark, "analysis")).summary


def employers_indicator(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct institutions with research-software adverts per year, written as a table."""
    out = (out_dir or work_dir(spark, "indicators")).rstrip("/")
    result = employers.employers_by_year(listing_jobs.matched(spark, data_dir))
    path = _write_csv(result.orderBy("year").coalesce(1), f"{out}/institutions_per_year.csv")
    return (spark.read.options(header="true", quote='"', escape='"')
            .schema("year int, n_employers long").csv(path))


# --------------------------------------------------------------- merge

@dataclass
class MergeRun:
    merged: DataFrame
    diff_counts: DataFrame
    diff_counts_by_year: DataFrame
    path: str


def merge_listings(spark: SparkSession, data_dir: str, out_dir: str, left: str | None = None,
                   right: str | None = None, run_date: str | None = None) -> MergeRun:
    """Merge two snapshots (left wins whole) and write the merged snapshot."""
    lhs, rhs = listing_jobs.diff_sides(spark, data_dir, left, right)
    merged = _stage(snapshots.merge_snapshots(lhs, rhs), f"{out_dir.rstrip('/')}/_merged.parquet")
    path = snap.write_listings_csv(merged, out_dir, "merged", run_date or today())
    out = out_dir.rstrip("/")
    return MergeRun(merged, _stage(snapshots.diff_counts(lhs, rhs), f"{out}/diff_counts.parquet"),
                    _stage(snapshots.diff_counts_by_year(lhs, rhs), f"{out}/diff_counts_by_year.parquet"), path)


def merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_listings(spark, data_dir, work_dir(spark, "merge")).merged


def merge_all_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  run_date: str | None = None) -> DataFrame:
    """Fold every snapshot oldest first and write the result as one merged snapshot."""
    out = (out_dir or work_dir(spark, "merge-all")).rstrip("/")
    folded = _stage(listing_jobs.merge_all_snapshots_rows(spark, data_dir), f"{out}/_merged.parquet")
    snap.write_listings_csv(folded, out, "merged", run_date or today())
    return folded


def listings_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the chosen snapshot as a dated CSV and read it back with the typing rules."""
    rows = listing_jobs.snapshot(spark, data_dir)
    chosen = snap.choose_snapshot(listing_jobs.typed(spark, data_dir))
    if chosen is None:
        return rows.select(*snap.LISTING_FIELDS)
    _, kind, run_date = chosen
    folder = out_dir or work_dir(spark, "export")
    path = snap.write_listings_csv(rows, folder, kind, run_date.isoformat())
    back = snap.typed_listings(read_listings_csv(spark, path))
    return back.select(*snap.LISTING_FIELDS)


def typed_listings_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed listings, with rows holding untyped cells written to a quarantine table."""
    typed = listing_jobs.typed(spark, data_dir)
    out = (out_dir or work_dir(spark, "typed")).rstrip("/")
    snap.problem_rows(typed).write.mode("error").parquet(f"{out}/quarantine.parquet")
    return typed


# --------------------------------------------------------------- parse

@dataclass
class ParseRun:
    rows: DataFrame
    audit: DataFrame
    path: str


def parse_files(spark: SparkSession, data_dir: str, out_dir: str, run_date: str | None = None,
                preset: str = "intended") -> ParseRun:
    """Parse every saved file, write the parsed snapshot, and audit the run per crawl."""
    out = out_dir.rstrip("/")
    parsed = extract.parse_adverts(advert_files(spark, data_dir), read_markers(spark, data_dir, preset),
                                   keep=("crawl", "modified_at"))
    staged = _stage(parsed, f"{out}/_parsed.parquet")
    path = snap.write_listings_csv(staged, out, "parsed", run_date or today())
    audit = _stage(versions.ingest_audit(staged), f"{out}/ingest_audit.parquet")
    return ParseRun(staged.select(*extract.PARSED_COLUMNS), audit, path)


def parse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_files(spark, data_dir, work_dir(spark, "parse")).rows


def validation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every saved file; write the files that are not ok to a quarantine table."""
    checked = versions.validation_reasons(advert_files(spark, data_dir))
    out = (out_dir or work_dir(spark, "validation")).rstrip("/")
    staged = _stage(checked.select("file_path", "crawl", "ok", "reasons"), f"{out}/_checked.parquet")
    staged.where(~F.col("ok")).write.mode("error").parquet(f"{out}/quarantine.parquet")
    return staged


# ------------------------------------------------------------ flagship

@dataclass
class FlagshipRun:
    summary: DataFrame
    latest: DataFrame
    audit: DataFrame
    paths: dict[str, str]


def files_to_yearly_share(spark: SparkSession, data_dir: str, out_dir: str,
                          run_date: str | None = None) -> FlagshipRun:
    """Saved files -> newest version per advert -> matches -> yearly summary, all written."""
    out = out_dir.rstrip("/")
    label = run_date or today()
    terms = read_terms(spark, data_dir)
    parse = parse_files(spark, data_dir, f"{out}/parse", run_date=label)
    staged = spark.read.parquet(f"{out}/parse/_parsed.parquet")
    latest = _stage(versions.latest_advert_versions(staged), f"{out}/latest_listings.parquet")
    titled = classify.drop_untitled(latest)
    matched = classify.select_matches(titled, terms)
    paths = {"parsed": parse.path,
             "matches": _write_csv(matched.select(*versions.LATEST_COLUMNS), f"{out}/3_identified_jobs_{label}.csv")}
    summary = trends.yearly_share(titled, terms)
    paths["summary"] = _write_csv(summary.orderBy("year").coalesce(1), f"{out}/4_summary_identified_jobs_{label}.csv")
    back = (spark.read.options(header="true", quote='"', escape='"')
            .schema(SUMMARY_SCHEMA).csv(paths["summary"]))
    return FlagshipRun(back, latest, parse.audit, paths)


def adverts_to_yearly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return files_to_yearly_share(spark, data_dir, work_dir(spark, "flagship")).summary


# ------------------------------------------------------------- import

def import_listings(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Read a folder of listings CSV files into one typed table, and set lines with too many cells aside.

    The table is written to ``listings.parquet`` in ``out_dir``, partitioned by kind and date (see
    ``sources.snapshot_store``), and source_file and text of the other lines to ``quarantine.parquet``.
    """
    out, lines = out_dir.rstrip("/"), snapshot_lines(spark, folder)
    lines.where("malformed is not null").select("source_file", "malformed").write.mode("error").parquet(f"{out}/quarantine.parquet")
    store_snapshots(snap.typed_listings(lines.where("malformed is null")), f"{out}/listings.parquet")
    return stored_snapshots(spark, f"{out}/listings.parquet")


# ------------------------------------------------------ history update

def update_history(spark: SparkSession, pages_dir: str, listings_dir: str, markers: Sequence[Marker],
                   terms: SearchTerms, out_dir: str, run_date: str | None = None) -> AnalysisRun:
    """Parse the pages of every crawl below ``pages_dir``, add them to the present listings, analyse the result.

    The listings to start from are the CSV in ``listings_dir`` that an analysis run would choose.
    Each crawl's listings are written as CSV below ``parsed``, then added in order of the
    crawls' names; an advert keeps its rows from the first CSV that has it. The merged
    CSV is written and read back for the analysis. To update again, put it into ``listings_dir``.
    """
    out, label = out_dir.rstrip("/"), run_date or today()
    parsed = extract.parse_adverts(saved_pages(spark, pages_dir), markers, keep=("crawl",))
    # Crawls are brought together first, else every task would write a file for each.
    cells = parsed.select("crawl", *snap.csv_columns()).hint("rebalance", F.col("crawl"))
    cells.write.mode("error").options(**snap.CSV_WRITE_OPTIONS).partitionBy("crawl").csv(f"{out}/parsed")
    crawls = read_listings(spark, f"{out}/parsed", r"^(.*/parsed)/crawl=")
    crawl = F.url_decode(F.regexp_extract("source_path", r"/crawl=([^/]*)/", 1))

    present = saved_listings(spark, listings_dir)
    chosen = snap.choose_snapshot(snap.typed_listings(present))
    present = present.where(F.col("source_file") == chosen[0]) if chosen else present.limit(0)
    added = crawls.select(crawl.alias("source_file"), *snap.LISTING_FIELDS)
    # The present listings come first, whatever the crawls are called.
    complete = [snapshots.drop_incomplete(snap.typed_listings(rows))
                .withColumn("place", F.struct(F.lit(i).alias("i"), "source_file")) for i, rows in enumerate((present, added))]
    merged = snapshots.merge_in_order(complete[0].union(complete[1]), "place")
    path = snap.write_listings_csv(merged, out, "merged", label)
    return analyse_rows(snap.typed_listings(read_listings_csv(spark, path)), terms, label, out)
