"""Yearly salary statistics for cohorts of adverts.

Every statistic starts from one pre-aggregated table: per (cohort, year,
salary) the number of rows. That is one scan and one shuffle of the data,
combined map-side, and its size is the number of distinct salaries per year,
not the number of adverts. Means, extremes, exact interpolated quartiles
(``percentile`` with the counts as frequencies) and means between the
quartiles are then computed on that small table, so a year holding a third
of all adverts costs no more than any other. For very long histories
``salary_quartiles_approx`` offers a fixed-memory sketch instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyscope.session import checkpoint_root


def materialise(counts: DataFrame) -> DataFrame:
    """Write the small value-count table once (reliable checkpoint) and read it back.

    Every statistic then reads the checkpoint, so the data is scanned and
    shuffled exactly once however many statistics are derived.
    """
    checkpoint_root(counts.sparkSession)
    return counts.checkpoint()

def value_counts(cohorts: dict[str, DataFrame] | DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """(cohort, *keys, year, salary, n) over rows with a year; salary may be null.

    ``cohorts`` maps a cohort name to its rows; a single DataFrame is the
    cohort 'all'. Cohorts that are filters of one table should be tagged
    with ``tagged_counts`` instead, which scans the table once.
    """
    if isinstance(cohorts, DataFrame):
        cohorts = {"all": cohorts}
    parts = [rows.where(F.col("year").isNotNull())
             .select(F.lit(name).alias("cohort"), *keys, "year", "salary")
             for name, rows in cohorts.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return materialise(rows.groupBy("cohort", *keys, "year", "salary").agg(F.count(F.lit(1)).alias("n")))


def tagged_counts(rows: DataFrame, tags: dict[str, Column], keys: tuple[str, ...] = ()) -> DataFrame:
    """Value counts for several cohorts of one table in a single scan.

    Each row is emitted once per cohort whose predicate in ``tags`` holds.
    """
    cohort = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in tags.items()]),
                      lambda c: c.isNotNull())
    return materialise(rows.where(F.col("year").isNotNull())
                       .select(F.explode(cohort).alias("cohort"), *keys, "year", "salary")
                       .groupBy("cohort", *keys, "year", "salary").agg(F.count(F.lit(1)).alias("n")))


def year_span(counts: DataFrame) -> DataFrame:
    """(cohort, year) for every year from each cohort's smallest to largest year."""
    return (counts.groupBy("cohort").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
            .select("cohort", F.explode(F.sequence("lo", "hi")).alias("year")))


def stats_from_counts(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (cohort, *keys, year): n, mean, max, min, q1, median, q3, iqr_mean of known salaries."""
    s = counts.where(F.col("salary").isNotNull())
    grouped = s.groupBy("cohort", *keys, "year").agg(
        F.sum("n").alias("n_salaried"),
        (F.sum(F.col("salary") * F.col("n")) / F.sum("n")).alias("mean_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.percentile("salary", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("q"))
    grouped = grouped.select("cohort", *keys, "year", "n_salaried", "mean_salary", "max_salary",
                             "min_salary", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                             F.col("q")[2].alias("q3"))
    inside = (s.join(grouped.select("cohort", *keys, "year", "q1", "q3"), ["cohort", *keys, "year"])
              .where((F.col("salary") >= F.col("q1")) & (F.col("salary") <= F.col("q3")))
              .groupBy("cohort", *keys, "year")
              .agg((F.sum(F.col("salary") * F.col("n")) / F.sum("n")).alias("iqr_mean")))
    return grouped.join(inside, ["cohort", *keys, "year"], "left")


def yearly_stats(cohort: DataFrame) -> DataFrame:
    """Per year of the cohort's gap-free year range: all salary statistics (nulls when none)."""
    counts = value_counts(cohort)
    return (year_span(counts).join(stats_from_counts(counts), ["cohort", "year"], "left")
            .drop("cohort"))


def salary_stats(cohort: DataFrame) -> DataFrame:
    """Mean, max and min of known salaries per year over a gap-free year range."""
    return yearly_stats(cohort).select("year", "mean_salary", "max_salary", "min_salary")


def salary_quartiles(cohort: DataFrame) -> DataFrame:
    """Exact linearly interpolated lower and upper quartiles per year."""
    return yearly_stats(cohort).select("year", "q1", "q3")


def salary_iqr_mean(cohort: DataFrame) -> DataFrame:
    """Mean of the salaries within [q1, q3] per year (null when none lies inside)."""
    return yearly_stats(cohort).select("year", "iqr_mean")


def salary_comparison(titled: DataFrame, is_match: Column) -> DataFrame:
    """Matches' yearly salary statistics beside all titled adverts', over the matches' years.

    One scan of the titled rows feeds both cohorts.
    """
    counts = tagged_counts(titled, {"all": F.lit(True), "matches": is_match})
    stats = stats_from_counts(counts)

    def side(name: str, prefix: str) -> DataFrame:
        return stats.where(F.col("cohort") == name).select(
            "year", F.col("mean_salary").alias(f"{prefix}mean"), F.col("iqr_mean").alias(f"{prefix}iqr_mean"),
            F.col("max_salary").alias(f"{prefix}max"), F.col("min_salary").alias(f"{prefix}min"))

    years = year_span(counts.where(F.col("cohort") == "matches")).drop("cohort")
    return (years.join(side("matches", "m_"), "year", "left").join(side("all", "a_"), "year", "left")
            .select("year", "m_mean", "m_iqr_mean", "m_max", "m_min", "a_mean", "a_iqr_mean", "a_max", "a_min"))


def salary_bands(matched: DataFrame, width: float = 5000.0) -> DataFrame:
    """Matched adverts per year and salary band of ``width`` GBP."""
    return (matched.where(F.col("year").isNotNull() & F.col("salary").isNotNull())
            .groupBy("year", (F.floor(F.col("salary") / F.lit(width)) * F.lit(width))
                     .cast("double").alias("band_low"))
            .agg(F.count(F.lit(1)).alias("n")))


def salary_outliers(matched: DataFrame, fence: float = 1.5) -> DataFrame:
    """Matched adverts whose salary lies beyond ``fence`` IQRs outside the year's quartiles.

    Quartiles come from the value-count table (one row per year), which is
    broadcast back to the rows: its size is bounded by the calendar.
    """
    q = stats_from_counts(value_counts(matched)).select("year", "q1", "q3")
    s = F.col("salary")
    iqr = F.col("q3") - F.col("q1")
    return (matched.where(F.col("year").isNotNull() & s.isNotNull()).join(F.broadcast(q), on="year")
            .where((s < F.col("q1") - F.lit(fence) * iqr) | (s > F.col("q3") + F.lit(fence) * iqr))
            .select("filename", "job_title", "organisation", "year", "salary", "q1", "q3"))


def salary_by_role_year(titled: DataFrame) -> DataFrame:
    """Per (year, role): salaried adverts, mean and interpolated median salary."""
    stats = stats_from_counts(value_counts(titled, keys=("role",)), keys=("role",))
    return stats.select("year", "role", F.col("n_salaried").cast("long").alias("n"), "mean_salary",
                        F.col("median").alias("median_salary"))


def salary_quartiles_approx(titled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: exact count and sketch-based quartiles and median.

    ``percentile_approx`` keeps a fixed-size summary per year (rank error about
    n / accuracy), so memory stays flat however long the history grows.
    """
    return (titled.where(F.col("year").isNotNull() & F.col("salary").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select("year", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))
