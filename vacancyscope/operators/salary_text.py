"""Salary amounts, conversion and normalisation over advert pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyscope.functions.salary import (LOWER_GBP, UPPER_GBP, clean_salary_text, found_amounts_sql,
                                           with_salary)
from vacancyscope.functions.text import strip_ws
from vacancyscope.operators.extract import adverts_with_page, extract_fields, extract_salary_text
from vacancyscope.sources.tables import Marker


def salary_amounts(salary_texts: DataFrame, markers: Sequence[Marker]) -> DataFrame:
    """One row per amount found after each marker, before conversion and bounds."""
    cleaned = salary_texts.where(F.col("salary_text").isNotNull()).select(
        "file_path", clean_salary_text(F.col("salary_text")).alias("cleaned"))
    found = cleaned.select("file_path", F.explode(F.expr(found_amounts_sql("cleaned", markers))).alias("f"))
    return found.select("file_path", F.col("f.position").alias("position"),
                        F.col("f.marker").alias("marker"), F.col("f.currency").alias("currency"),
                        F.col("f.rate").alias("rate"), F.explode("f.amounts").alias("amount"))


def convert_amounts(amounts: DataFrame, lower: float = LOWER_GBP, upper: float = UPPER_GBP) -> DataFrame:
    """Amounts converted to GBP, keeping ``lower < gbp <= upper``."""
    gbp = F.col("amount") * F.col("rate")
    return (amounts.withColumn("gbp", gbp)
            .where((F.col("gbp") > lower) & (F.col("gbp") <= upper))
            .select("file_path", "position", "marker", "currency", "amount", "gbp"))


def normalise_salary(salary_texts: DataFrame, markers: Sequence[Marker]) -> DataFrame:
    """One annual GBP salary per text, with the marker and currency that decided it."""
    rows = salary_texts.where(F.col("salary_text").isNotNull())
    return with_salary(rows, "salary_text", markers).select(
        "file_path", "salary_text", "marker", "currency", "salary")


def normalised_from_files(files: DataFrame, markers: Sequence[Marker]) -> DataFrame:
    return normalise_salary(extract_salary_text(files), markers)


def unparsed_salary_texts(files: DataFrame, markers: Sequence[Marker]) -> DataFrame:
    """Distinct trimmed salary texts that yield no salary, with their files and adverts, to tune rules."""
    texts = extract_fields(adverts_with_page(files), fields=["salary_text"]).where(F.col("salary_text").isNotNull())
    rows = (with_salary(texts, "salary_text", markers).where(F.col("salary").isNull())
            .select("filename", strip_ws(F.col("salary_text")).alias("salary_text"))
            .where(F.col("salary_text") != ""))
    return rows.groupBy("salary_text").agg(F.count(F.lit(1)).alias("n_files"),
                                           F.count_distinct("filename").alias("n_adverts"))


def salary_currency_mix(parsed: DataFrame) -> DataFrame:
    """Per (year, currency): files whose salary that currency decided, and their mean.

    ``parsed`` is ``parse_adverts(..., with_currency=True)`` output, so the
    currency comes from the same pass that computed the salary.
    """
    return (parsed.where(F.col("salary").isNotNull())
            .groupBy("year", "currency")
            .agg(F.count(F.lit(1)).alias("n_files"), F.avg("salary").alias("mean_salary")))
