"""Jobs over saved advert files, each a function of (spark, data_dir).

``data_dir`` holds ``advert_files`` (one row per saved file, bytes in
``content``) and the ``currency_markers`` and ``search_terms`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.operators import extract, learn, salary_text, similarity, vacancies, versions
from vacancyscope.plans import listing_jobs
from vacancyscope.sources.tables import advert_files, read_markers, read_table, read_terms


def parsed(spark: SparkSession, data_dir: str, preset: str = "intended",
           keep: tuple[str, ...] = ()) -> DataFrame:
    files = advert_files(spark, data_dir)
    return extract.parse_adverts(files, read_markers(spark, data_dir, preset), keep=keep)


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_advert_versions(parsed(spark, data_dir, keep=("modified_at",)))


# ---------------------------------------------------------------- scan

def scan_advert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.scan_advert_files(advert_files(spark, data_dir))


def flag_advert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.flag_advert_files(advert_files(spark, data_dir))


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.validation_reasons(advert_files(spark, data_dir)).select(
        "file_path", "crawl", "ok", "reasons")


def crawl_folder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.crawl_folder_summary(versions.validation_reasons(advert_files(spark, data_dir)))


def exact_duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.exact_duplicate_pages(advert_files(spark, data_dir))


# ------------------------------------------------------------- extract

def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_title(advert_files(spark, data_dir))


def extract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_date(advert_files(spark, data_dir))


def extract_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_role(advert_files(spark, data_dir))


def extract_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_organisation(advert_files(spark, data_dir))


def extract_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_location(advert_files(spark, data_dir))


def extract_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_salary_text(advert_files(spark, data_dir))


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.derive_year(advert_files(spark, data_dir))


def parse_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(spark, data_dir)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.ingest_audit(extract.titles_and_dates(advert_files(spark, data_dir)))


# -------------------------------------------------------------- salary

def salary_amounts(spark: SparkSession, data_dir: str, preset: str = "intended") -> DataFrame:
    texts = extract.extract_salary_text(advert_files(spark, data_dir))
    return salary_text.salary_amounts(texts, read_markers(spark, data_dir, preset)).select(
        "file_path", "position", "marker", "amount")


def convert_amounts(spark: SparkSession, data_dir: str, preset: str = "intended") -> DataFrame:
    texts = extract.extract_salary_text(advert_files(spark, data_dir))
    return salary_text.convert_amounts(
        salary_text.salary_amounts(texts, read_markers(spark, data_dir, preset)))


def normalise_salary(spark: SparkSession, data_dir: str, preset: str = "intended") -> DataFrame:
    return salary_text.normalised_from_files(advert_files(spark, data_dir),
                                             read_markers(spark, data_dir, preset))


def normalise_salary_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise_salary(spark, data_dir, preset="as_written")


def unparsed_salary_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_text.unparsed_salary_texts(advert_files(spark, data_dir), read_markers(spark, data_dir))


def salary_currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    files = advert_files(spark, data_dir)
    rows = extract.parse_adverts(files, read_markers(spark, data_dir), with_currency=True)
    return salary_text.salary_currency_mix(rows)


def salary_texts_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = latest_versions(spark, data_dir).select("filename", F.col("salary").alias("page_salary"))
    stored = (listing_jobs.snapshot(spark, data_dir).where(F.col("filename").isNotNull())
              .groupBy("filename").agg(F.max("salary").alias("stored_salary")))
    both = stored.join(pages, on="filename")
    s, p = F.col("stored_salary"), F.col("page_salary")
    differs = (s.isNull() != p.isNull()) | (s.isNotNull() & p.isNotNull() & (F.abs(s - p) > 0.01))
    return both.select("filename", "stored_salary", "page_salary", differs.alias("differs"))


# ------------------------------------------------------------ versions

def latest_advert_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_versions(spark, data_dir)


def advert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    files = advert_files(spark, data_dir).withColumn("content_sha", F.sha2(F.col("content"), 256))
    rows = extract.parse_adverts(files, read_markers(spark, data_dir),
                                 keep=("modified_at", "content_sha"))
    return versions.advert_revisions(rows)


def crawl_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.crawl_lag_stats(extract.dated_adverts(advert_files(spark, data_dir)))


def advert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every advert's periods of unchanged fields."""
    return vacancies.advert_history(parsed(spark, data_dir, keep=("modified_at",)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = extract.dated_adverts(advert_files(spark, data_dir)).withColumnRenamed("filename", "file_name")
    return versions.late_arrivals(versions.first_files(dated, F.col("date_text")))


# ----------------------------------------------------- offers, time open

def closing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancies.closing_windows(read_table(spark, data_dir, "detail_files"))


def open_vacancies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancies.open_vacancies_by_month(read_table(spark, data_dir, "detail_files"), read_terms(spark, data_dir))


def hours_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancies.hours_mix(read_table(spark, data_dir, "detail_files"), read_terms(spark, data_dir))


def contract_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancies.contract_type_mix(advert_files(spark, data_dir), read_terms(spark, data_dir))


# ------------------------------------------------------- near duplicates

def newest_texts(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The name of every advert in ``files``, and the shingles of its newest page."""
    files = files.where(extract.is_advert(F.col("file_name")))
    newest = (files.groupBy(F.col("file_name").alias("filename"))
              .agg(F.max(F.struct("modified_at", "file_path")).alias("v")).select("filename", "v.file_path"))
    pages = files.select("file_path", extract.decode_page(F.col("content")).alias("text"))
    # Shingles are made in the scan, so the join moves them and no page.
    sets = similarity.shingle_sets(pages, key="file_path").join(newest, "file_path").select("filename", "shingles")
    return newest.select("filename"), sets


def near_duplicate_adverts(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of different adverts whose newest pages carry almost the same text."""
    return similarity.near_duplicate_pairs(newest_texts(advert_files(spark, data_dir))[1], threshold=threshold)


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every advert with the group of adverts that carry almost the same text."""
    return similarity.repost_groups(*newest_texts(read_table(spark, data_dir, "detail_files")))


def repost_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many adverts of a year only post an earlier vacancy again."""
    return vacancies.repost_rates(read_table(spark, data_dir, "detail_files"), repost_groups(spark, data_dir),
                                  read_terms(spark, data_dir))


# -------------------------------------------------------------- models

def role_model(spark: SparkSession, data_dir: str) -> learn.ClassifierReport:
    latest = latest_versions(spark, data_dir)
    return learn.role_classifier(latest.where(F.col("job_title").isNotNull()))


def role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted job family for adverts whose page gave none."""
    return role_model(spark, data_dir).predictions


def role_classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the job-family model beside the majority-role baseline."""
    r = role_model(spark, data_dir)
    return spark.createDataFrame(
        [(r.held_out_accuracy, r.baseline_accuracy, r.n_train, r.n_held_out)],
        "held_out_accuracy double, baseline_accuracy double, n_train long, n_held_out long")


def salary_model(spark: SparkSession, data_dir: str) -> learn.RegressorReport:
    latest = latest_versions(spark, data_dir)
    return learn.salary_regressor(latest.where(F.col("job_title").isNotNull() & F.col("year").isNotNull()))


def salary_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated annual salary for adverts without one."""
    return salary_model(spark, data_dir).predictions


def salary_regressor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out median relative error of the salary model beside the yearly-median baseline."""
    r = salary_model(spark, data_dir)
    return spark.createDataFrame(
        [(r.held_out_median_relative_error, r.baseline_median_relative_error, r.n_train, r.n_held_out)],
        "median_relative_error double, baseline_median_relative_error double, n_train long, n_held_out long")
