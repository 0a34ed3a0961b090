"""Employer and location indicators.

An employer is the organisation text trimmed at both ends; it is already
lower case, so 'university of northmere ' and 'university of northmere' are
one employer. A few employers hold a large share of adverts, so everything is
a grouped aggregate whose map-side partial step absorbs the hot keys; ranking
windows only ever run on the aggregated (year, key) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.functions.text import employer, tidy
from vacancyscope.operators.classify import matches
from vacancyscope.sources.tables import SearchTerms


def with_employer(rows: DataFrame) -> DataFrame:
    return rows.withColumn("employer", employer(F.col("organisation")))


def employers_by_year(matched: DataFrame) -> DataFrame:
    """Distinct employers per year with a match (0 when all employers are null)."""
    return (with_employer(matched).where(F.col("year").isNotNull())
            .groupBy("year").agg(F.count_distinct("employer").alias("n_employers")))


def top_by_year(rows: DataFrame, key: str, k: int, count_name: str) -> DataFrame:
    """Per year, the ``k`` most frequent non-null ``key`` values, ties by key ascending."""
    counts = (rows.where(F.col("year").isNotNull() & F.col(key).isNotNull())
              .groupBy("year", key).agg(F.count(F.lit(1)).alias(count_name)))
    w = Window.partitionBy("year").orderBy(F.col(count_name).desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), key, count_name))


def top_employers_by_year(matched: DataFrame, k: int = 10) -> DataFrame:
    return top_by_year(with_employer(matched), "employer", k, "n_matched")


def top_locations_by_year(matched: DataFrame, k: int = 10) -> DataFrame:
    return top_by_year(matched, "location", k, "n_matched")


def new_employers_by_year(matched: DataFrame) -> DataFrame:
    """Per year with matches: employers whose first matched year it is, and all employers."""
    rows = with_employer(matched).where(F.col("year").isNotNull())
    first = (rows.where(F.col("employer").isNotNull())
             .groupBy("employer").agg(F.min("year").alias("year"))
             .groupBy("year").agg(F.count(F.lit(1)).alias("n_new")))
    per_year = rows.groupBy("year").agg(F.count_distinct("employer").alias("n_employers"))
    return (per_year.join(first, on="year", how="left").fillna(0, subset=["n_new"])
            .select("year", F.col("n_new").cast("long"), "n_employers"))


def employer_activity(titled: DataFrame, terms: SearchTerms) -> DataFrame:
    """Per employer: titled and matched adverts, active years and matched share."""
    return (with_employer(titled).where(F.col("employer").isNotNull())
            .groupBy("employer")
            .agg(F.count(F.lit(1)).alias("n_all"), F.count_if(matches(terms)).alias("n_matched"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .withColumn("pct_matched", F.lit(100.0) * F.col("n_matched") / F.col("n_all")))


def employer_name_groups(typed: DataFrame) -> DataFrame:
    """Spellings of each employer grouped under one tidy name."""
    return (typed.where(F.col("organisation").isNotNull())
            .withColumn("employer", tidy(F.col("organisation")))
            .where(F.col("employer") != "")
            .groupBy("employer")
            .agg(F.count_distinct("organisation").alias("n_spellings"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("filename").alias("n_adverts")))


def distinct_employers_approx(titled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year, a HyperLogLog++ estimate of distinct employers (relative sd ``rsd``)."""
    return (with_employer(titled).where(F.col("year").isNotNull())
            .groupBy("year").agg(F.approx_count_distinct("employer", rsd).alias("approx_employers")))
