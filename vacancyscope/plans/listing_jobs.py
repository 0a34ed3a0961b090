"""Jobs over stored listings snapshots, each a function of (spark, data_dir).

``data_dir`` is the folder (or URI) holding the ``listing_rows`` and
``search_terms`` tables. Analysis jobs read the snapshot an analysis run
would choose (the newest merged snapshot, else the newest parsed one); the
comparison jobs take two snapshot file names, by default the chosen snapshot
against the newest parsed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.functions.dates import parse_placed_on
from vacancyscope.operators import classify, employers, learn, salaries, snapshots, titles, trends, vacancies
from vacancyscope.operators.ordering import with_positions
from vacancyscope.sources import snapshots as snap
from vacancyscope.sources.tables import listing_rows, read_terms

ANALYSIS_COLUMNS = ["source_file"] + snap.LISTING_FIELDS


# ----------------------------------------------------------------- inputs

def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.typed_listings(listing_rows(spark, data_dir))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.latest_snapshot(typed(spark, data_dir))


def titled(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.drop_untitled(snapshot(spark, data_dir)).select(*ANALYSIS_COLUMNS)


def dated_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    return titled(spark, data_dir).withColumn("placed_on", parse_placed_on(F.col("date_text")))


def matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.select_matches(titled(spark, data_dir), read_terms(spark, data_dir))


def default_diff_pair(t: DataFrame) -> tuple[str, str]:
    """Left = the snapshot an analysis run would use; right = the newest other parsed file."""
    chosen = snap.choose_snapshot(t)
    if chosen is None:
        raise ValueError("no snapshot files to compare")
    left = chosen[0]
    best = (t.where((F.col("kind") == "parsed") & (F.col("source_file") != left))
            .select(F.max(F.struct("snapshot_date", "source_file")).alias("b")).first())
    if best is None or best.b is None:
        best = (t.where(F.col("kind").isNotNull() & (F.col("source_file") != left))
                .select(F.max(F.struct("snapshot_date", "source_file")).alias("b")).first())
    if best is None or best.b is None:
        raise ValueError("need two snapshot files to compare")
    return left, best.b.source_file


def diff_sides(spark: SparkSession, data_dir: str, left: str | None = None,
               right: str | None = None) -> tuple[DataFrame, DataFrame]:
    t = typed(spark, data_dir)
    if left is None or right is None:
        dl, dr = default_diff_pair(t)
        left, right = left or dl, right or dr
    complete = snapshots.drop_incomplete(t)
    return (complete.where(F.col("source_file") == left), complete.where(F.col("source_file") == right))


# ------------------------------------------------------------ typed input

def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed(spark, data_dir)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot(spark, data_dir)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed(spark, data_dir).select("source_file", "filename", "date_text",
                                         parse_placed_on(F.col("date_text")).alias("placed_on"))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = (snapshot(spark, data_dir)
            .where(F.col("date_text").isNull() | (F.col("date_text") != "no_data"))
            .withColumn("placed_on", parse_placed_on(F.col("date_text"))))
    order = [F.col(c).asc_nulls_last() for c in
             ["placed_on", "filename", "job_title", "date_text", "year", "salary", "role",
              "organisation", "location"]]
    return with_positions(rows, order).select(
        "position", "filename", "job_title", "date_text", "placed_on", "year", "salary", "role",
        "organisation", "location")


def year_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.year_date_mismatch(typed(spark, data_dir))


# --------------------------------------------------------- classification

def drop_untitled(spark: SparkSession, data_dir: str) -> DataFrame:
    return titled(spark, data_dir)


def flag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = read_terms(spark, data_dir)
    flags = [classify.stem_column(s) for s in terms.include]
    return classify.flag_terms(titled(spark, data_dir), terms.include).select(
        "filename", "job_title", "year", *flags)


def flag_any_term(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = read_terms(spark, data_dir)
    return classify.flag_any_term(titled(spark, data_dir), terms.include).select(
        "filename", "job_title", "year", "any_job")


def select_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched(spark, data_dir)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = read_terms(spark, data_dir)
    rows = snapshot(spark, data_dir)
    has_title = F.col("job_title").isNotNull()
    return rows.agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(has_title).alias("n_titled"),
        F.count_if(has_title & F.col("year").isNotNull()).alias("n_with_year"),
        F.count_if(has_title & classify.matches(terms)).alias("n_matched"))


# --------------------------------------------------------------- yearly

def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.count_by_year(titled(spark, data_dir))


def count_by_year_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.count_by_year_filled(titled(spark, data_dir))


def yearly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yearly_share(titled(spark, data_dir), read_terms(spark, data_dir))


def matched_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.matched_growth_by_year(yearly_share(spark, data_dir))


def term_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.term_counts_by_year(titled(spark, data_dir), read_terms(spark, data_dir))


def role_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.role_mix_by_year(titled(spark, data_dir))


def monthly_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_postings(dated_titled(spark, data_dir), read_terms(spark, data_dir))


def rolling_share_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_share_12m(monthly_postings(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekday_profile(dated_titled(spark, data_dir), read_terms(spark, data_dir))


def date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.date_histogram(dated_titled(spark, data_dir), read_terms(spark, data_dir))


# --------------------------------------------------------------- salary

def _cohort(spark: SparkSession, data_dir: str, cohort: str) -> DataFrame:
    if cohort == "matches":
        return matched(spark, data_dir)
    if cohort == "all":
        return titled(spark, data_dir)
    raise ValueError(f"cohort must be 'matches' or 'all', not {cohort!r}")


def salary_stats(spark: SparkSession, data_dir: str, cohort: str = "matches") -> DataFrame:
    return salaries.salary_stats(_cohort(spark, data_dir, cohort))


def salary_quartiles(spark: SparkSession, data_dir: str, cohort: str = "matches") -> DataFrame:
    return salaries.salary_quartiles(_cohort(spark, data_dir, cohort))


def salary_iqr_mean(spark: SparkSession, data_dir: str, cohort: str = "matches") -> DataFrame:
    return salaries.salary_iqr_mean(_cohort(spark, data_dir, cohort))


def salary_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = read_terms(spark, data_dir)
    return salaries.salary_comparison(titled(spark, data_dir), classify.matches(terms))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return salaries.salary_bands(matched(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return salaries.salary_outliers(matched(spark, data_dir))


def salary_by_role_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return salaries.salary_by_role_year(titled(spark, data_dir))


def salary_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return salaries.salary_quartiles_approx(titled(spark, data_dir))


# ------------------------------------------------------------ employers

def employers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return employers.employers_by_year(matched(spark, data_dir))


def top_employers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return employers.top_employers_by_year(matched(spark, data_dir))


def new_employers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return employers.new_employers_by_year(matched(spark, data_dir))


def employer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return employers.employer_activity(titled(spark, data_dir), read_terms(spark, data_dir))


def employer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return employers.employer_name_groups(typed(spark, data_dir))


def distinct_employers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return employers.distinct_employers_approx(titled(spark, data_dir))


def top_locations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return employers.top_locations_by_year(matched(spark, data_dir))


# --------------------------------------------------------------- titles

def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_word_counts(titled(spark, data_dir))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.top_titles(titled(spark, data_dir))


def emerging_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.emerging_title_words(titled(spark, data_dir))


# ------------------------------------------------------------ snapshots

def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.drop_incomplete(typed(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str, left: str | None = None,
                  right: str | None = None) -> DataFrame:
    return snapshots.snapshot_diff(*diff_sides(spark, data_dir, left, right))


def diff_counts(spark: SparkSession, data_dir: str, left: str | None = None,
                right: str | None = None) -> DataFrame:
    return snapshots.diff_counts(*diff_sides(spark, data_dir, left, right))


def diff_counts_by_year(spark: SparkSession, data_dir: str, left: str | None = None,
                        right: str | None = None) -> DataFrame:
    return snapshots.diff_counts_by_year(*diff_sides(spark, data_dir, left, right))


def new_listings(spark: SparkSession, data_dir: str, left: str | None = None,
                 right: str | None = None) -> DataFrame:
    return snapshots.new_listings(*diff_sides(spark, data_dir, left, right))


def snapshot_field_changes(spark: SparkSession, data_dir: str, left: str | None = None,
                           right: str | None = None) -> DataFrame:
    return snapshots.snapshot_field_changes(*diff_sides(spark, data_dir, left, right))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = listing_rows(spark, data_dir)
    return snapshots.snapshot_profile(raw, snap.typed_listings(raw))


def merge_all_snapshots_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = (snap.typed_listings(listing_rows(spark, data_dir))
                .where(F.col("kind").isNotNull()))
    complete = complete.where(F.col("filename").isNotNull() & F.col("job_title").isNotNull()
                              & F.col("year").isNotNull())
    return snapshots.merge_all_snapshots(complete)


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title families found by clustering the words of every stored title."""
    return learn.title_clusters(typed(spark, data_dir))


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How both yearly indicators changed from one snapshot to the next."""
    return vacancies.indicator_revisions(typed(spark, data_dir), read_terms(spark, data_dir))
