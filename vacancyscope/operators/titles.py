"""Title vocabulary: word counts, common titles, emerging words, date checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.functions.dates import parse_placed_on
from vacancyscope.functions.text import collapse_ws
from vacancyscope.operators.employers import top_by_year


def title_words(col):
    """Distinct lower-cased words of a title: maximal runs of Unicode letters."""
    return F.array_distinct(F.transform(F.regexp_extract_all(col, F.lit(r"(\p{L}+)"), 1), F.lower))


def title_word_counts(titled: DataFrame) -> DataFrame:
    """Per (year, word): titled adverts whose title uses the word."""
    return (titled.where(F.col("year").isNotNull())
            .select("year", F.explode(title_words(F.col("job_title"))).alias("word"))
            .groupBy("year", "word").agg(F.count(F.lit(1)).alias("n_rows")))


def top_titles(titled: DataFrame, k: int = 20) -> DataFrame:
    """Per year, the ``k`` most common titles after tidying white space."""
    rows = (titled.where(F.col("year").isNotNull())
            .withColumn("title", F.nullif(collapse_ws(F.col("job_title")), F.lit(""))))
    return top_by_year(rows, "title", k, "n")


def emerging_title_words(titled: DataFrame, min_rows: int = 5, k: int = 20,
                         lookback: int = 3) -> DataFrame:
    """Title words whose share grew most in the latest year against the years before.

    The latest year and the two row totals come from one small aggregate; the
    per-word counts are one grouped aggregate over the rows of the last
    ``lookback + 1`` years, and the final top-``k`` is a bounded sort.
    """
    spark = titled.sparkSession
    dated = titled.where(F.col("year").isNotNull())
    latest = dated.agg(F.max("year").alias("y")).first()
    schema = "rank int, word string, share_recent double, share_before double, gain double"
    if latest is None or latest.y is None:
        return spark.createDataFrame([], schema)
    y = int(latest.y)
    window_rows = dated.where((F.col("year") >= y - lookback) & (F.col("year") <= y))
    totals = window_rows.agg(F.count_if(F.col("year") == y).alias("n_recent"),
                             F.count_if(F.col("year") < y).alias("n_before")).first()
    n_recent, n_before = int(totals.n_recent), int(totals.n_before)
    per_word = (window_rows.select("year", F.explode(title_words(F.col("job_title"))).alias("word"))
                .groupBy("word")
                .agg(F.count_if(F.col("year") == y).alias("c_recent"),
                     F.count_if(F.col("year") < y).alias("c_before"))
                .where(F.col("c_recent") >= min_rows))
    share_before = (F.col("c_before") / F.lit(n_before)) if n_before > 0 else F.lit(0.0)
    scored = per_word.select(
        "word",
        (F.col("c_recent") / F.lit(n_recent)).alias("share_recent"),
        share_before.cast("double").alias("share_before"))
    scored = scored.withColumn("gain", F.col("share_recent") - F.col("share_before"))
    top = scored.orderBy(F.col("gain").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("gain").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "share_recent",
                      "share_before", "gain")


def year_date_mismatch(typed: DataFrame) -> DataFrame:
    """Rows whose stored year disagrees with their parsed date's year (or is missing)."""
    placed_year = F.year(parse_placed_on(F.col("date_text")))
    return (typed.withColumn("placed_year", placed_year)
            .where(F.col("placed_year").isNotNull()
                   & (F.col("year").isNull() | (F.col("year") != F.col("placed_year"))))
            .select("source_file", "filename", "date_text", "year", "placed_year"))
