"""Yearly, monthly and weekday demand series over listings.

Every count here is a grouped aggregate with a map-side partial step, so a hot
year or employer is pre-aggregated before the shuffle. Series are gap-filled
by joining the (small, already aggregated) result to a generated calendar, so
the calendar's size depends on the date span, never on the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.functions.text import texts_sql
from vacancyscope.operators.classify import matches, occurring_stems
from vacancyscope.sources.tables import SearchTerms


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs by positive longs, exactly."""
    a = a.cast("long")
    b = b.cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def pct_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 3 decimals, in exact integer arithmetic."""
    p = part.cast("long")
    w = whole.cast("long")
    return F.when(w > 0, int_div(F.lit(200000) * p + w, F.lit(2) * w) / F.lit(1000.0))


def year_range(df: DataFrame, year: str = "year") -> DataFrame:
    """One row per year from the smallest to the largest non-null year."""
    bounds = df.where(F.col(year).isNotNull()).agg(F.min(year).alias("lo"), F.max(year).alias("hi"))
    return (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias(year)))


def fill_year_gaps(series: DataFrame, zero_cols: Sequence[str] = (), year: str = "year",
                   years: DataFrame | None = None) -> DataFrame:
    """Left-join a yearly series onto a gap-free year range.

    ``years`` defaults to the series' own min..max. Columns in ``zero_cols``
    become 0 for gap years; the rest stay null.
    """
    if years is None:
        years = year_range(series, year)
    out = years.join(series, on=year, how="left")
    if zero_cols:
        out = out.fillna(0, subset=list(zero_cols))
    return out


def count_by_year(titled: DataFrame) -> DataFrame:
    """Rows per non-null year."""
    return (titled.where(F.col("year").isNotNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("n")))


def count_by_year_filled(titled: DataFrame) -> DataFrame:
    counts = count_by_year(titled)
    return fill_year_gaps(counts, zero_cols=["n"]).select("year", F.col("n").cast("long").alias("n"))


def yearly_share(titled: DataFrame, terms: SearchTerms) -> DataFrame:
    """Per year with a match: titled adverts, matches and the matches' share.

    Both counts come from one grouped aggregate over the titled rows.
    """
    per_year = (titled.where(F.col("year").isNotNull())
                .groupBy("year")
                .agg(F.count(F.lit(1)).alias("n_all"),
                     F.count_if(matches(terms)).alias("n_matched")))
    return (per_year.where(F.col("n_matched") > 0)
            .select("year", "n_all", "n_matched",
                    pct_half_up(F.col("n_matched"), F.col("n_all")).alias("pct_matched")))


def matched_growth_by_year(share: DataFrame) -> DataFrame:
    """Year-over-year change of matches, against the previous calendar year."""
    prev = share.select((F.col("year") + 1).alias("year"), F.col("n_matched").alias("prev_matched"))
    return (share.select("year", "n_matched").join(prev, on="year", how="left")
            .select("year", "n_matched", "prev_matched",
                    F.when(F.col("prev_matched").isNotNull(),
                           F.lit(100.0) * (F.col("n_matched") - F.col("prev_matched"))
                           / F.col("prev_matched")).alias("growth_pct")))


def monthly_postings(dated_titled: DataFrame, terms: SearchTerms) -> DataFrame:
    """Titled and matched adverts per calendar month of ``placed_on``, gaps zero-filled."""
    per_month = (dated_titled.where(F.col("placed_on").isNotNull())
                 .groupBy(F.trunc("placed_on", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("n_all"), F.count_if(matches(terms)).alias("n_matched")))
    months = (per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
              .where(F.col("lo").isNotNull())
              .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return (months.join(per_month, on="month", how="left")
            .fillna(0, subset=["n_all", "n_matched"])
            .select("month", F.col("n_all").cast("long"), F.col("n_matched").cast("long")))


def rolling_share_12m(monthly: DataFrame) -> DataFrame:
    """Matched share over the twelve months ending with each month.

    ``monthly`` is gap-free, so the frame is the current row and the eleven
    before it. The series has one row per calendar month of the data's span,
    so the single ordered window works on a few hundred rows at most.
    """
    w = Window.orderBy("month").rowsBetween(-11, 0)
    return (monthly
            .withColumn("n_all_12m", F.sum("n_all").over(w).cast("long"))
            .withColumn("n_matched_12m", F.sum("n_matched").over(w).cast("long"))
            .select("month", "n_all_12m", "n_matched_12m",
                    pct_half_up(F.col("n_matched_12m"), F.col("n_all_12m")).alias("pct_12m")))


def weekday_profile(dated_titled: DataFrame, terms: SearchTerms) -> DataFrame:
    """Titled and matched adverts per ISO weekday (1 = Monday), zeros included."""
    counts = (dated_titled.where(F.col("placed_on").isNotNull())
              .groupBy((F.weekday("placed_on") + 1).alias("weekday"))
              .agg(F.count(F.lit(1)).alias("n_all"), F.count_if(matches(terms)).alias("n_matched")))
    days = dated_titled.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    return (days.join(F.broadcast(counts), on="weekday", how="left")
            .fillna(0, subset=["n_all", "n_matched"])
            .select("weekday", F.col("n_all").cast("long"), F.col("n_matched").cast("long")))


def term_counts_by_year(titled: DataFrame, terms: SearchTerms) -> DataFrame:
    """Per (year, include stem): rows the stem flags and how many survive exclusions.

    Each row is counted once for every stem that it holds; the small result is then
    completed with the stems that a year lacks.
    """
    rows = titled.where(F.col("year").isNotNull())
    counts = (rows.select("year", matches(terms).alias("kept"), F.explode(occurring_stems(terms.include)).alias("stem"))
              .groupBy("year", "stem").agg(F.count("*").alias("n_flagged"), F.count_if("kept").alias("n_kept")))
    every = rows.select("year").distinct().select("year", F.explode(F.expr(texts_sql(terms.include))).alias("stem"))
    return every.join(counts, ["year", "stem"], "left").fillna(0, ["n_flagged", "n_kept"])


def role_mix_by_year(titled: DataFrame) -> DataFrame:
    """Per (year, role): rows and their percentage of the year's rows."""
    counts = (titled.where(F.col("year").isNotNull())
              .groupBy("year", "role").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("year").agg(F.sum("n").alias("year_total"))
    return (counts.join(totals, on="year")
            .select("year", "role", "n", (F.lit(100.0) * F.col("n") / F.col("year_total")).alias("share")))


def date_histogram(dated_titled: DataFrame, terms: SearchTerms, bin_days: int = 28) -> DataFrame:
    """Adverts per equal-width placed-on date bin for cohorts 'all' and 'matches'.

    The bin count is the 'all' cohort's day span divided by ``bin_days``
    (at least 1); each cohort spreads those bins over its own date range. The
    four range ends come from one small global aggregate and enter the plan as
    literals; the counting itself is one grouped aggregate.
    """
    spark = dated_titled.sparkSession
    rows = dated_titled.where(F.col("placed_on").isNotNull()).withColumn("m", matches(terms))
    day = F.unix_date("placed_on")
    stats = rows.agg(F.min(day).alias("alo"), F.max(day).alias("ahi"),
                     F.min(F.when(F.col("m"), day)).alias("mlo"),
                     F.max(F.when(F.col("m"), day)).alias("mhi")).first()
    schema = "cohort string, bin int, n bigint"
    if stats is None or stats.alo is None:
        return spark.createDataFrame([], schema)
    n_bins = max(1, (stats.ahi - stats.alo) // bin_days)

    def bin_of(lo: int | None, hi: int | None) -> Column:
        if lo is None:
            return F.lit(None).cast("int")
        span = hi - lo
        if span == 0:
            return F.lit(1)
        return F.least(F.lit(n_bins), int_div((day - F.lit(lo)).cast("long") * F.lit(n_bins), F.lit(span)) + 1).cast("int")

    tagged = rows.select(F.explode(F.when(
        F.col("m"), F.array(F.struct(F.lit("all").alias("cohort"), bin_of(stats.alo, stats.ahi).alias("bin")),
                            F.struct(F.lit("matches").alias("cohort"), bin_of(stats.mlo, stats.mhi).alias("bin"))))
        .otherwise(F.array(F.struct(F.lit("all").alias("cohort"), bin_of(stats.alo, stats.ahi).alias("bin")))))
        .alias("t")).select("t.*")
    counts = tagged.groupBy("cohort", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = (spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
            .select(F.explode(F.array(F.lit("all"), F.lit("matches"))).alias("cohort"), "bin"))
    return (grid.join(counts, on=["cohort", "bin"], how="left").fillna(0, subset=["n"])
            .select("cohort", "bin", F.col("n").cast("long")))
