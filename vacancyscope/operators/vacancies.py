"""What adverts offer and how long they stay open: contract types, hours, closing dates, histories.

Every job reads only the page fields that it needs. An advert's newest file is the
maximum of a struct led by its save time and path, combined before the shuffle, so
an advert that was saved thousands of times needs no window over its files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.functions.dates import parse_placed_on, year_from_date_text
from vacancyscope.functions.text import employer
from vacancyscope.operators import extract
from vacancyscope.operators.classify import matches
from vacancyscope.operators.trends import pct_half_up
from vacancyscope.operators.versions import VERSION_FIELDS
from vacancyscope.sources.tables import SearchTerms


def newest_details(files: DataFrame, fields: Sequence[str], details: Mapping[str, str]) -> DataFrame:
    """Per advert, ``fields`` and the texts beside the labels in ``details``, from its newest file."""
    names = [*fields, *details]
    found = extract.extract_fields(extract.adverts_with_page(files), fields=fields, details=details)
    return (found.groupBy("filename")
            .agg(F.max(F.struct("modified_at", "file_path", *names)).alias("newest"))
            .select("filename", *[F.col(f"newest.{n}").alias(n) for n in names]))


def open_periods(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per advert with both dates in order: ``fields``, placed_on and closes."""
    rows = newest_details(files, ["date_text", *fields], {"closes": "Closes:"})
    return (rows.withColumns({"placed_on": parse_placed_on(F.col("date_text")),
                              "closes": parse_placed_on(extract.tidy_date(F.col("closes")))})
            .where("closes >= placed_on").select(*fields, "placed_on", "closes"))


def closing_windows(files: DataFrame) -> DataFrame:
    """Days from placed-on to closing date, per year and job family."""
    days = F.datediff("closes", "placed_on")
    return (open_periods(files, ["role"])
            .groupBy(F.year("placed_on").alias("year"), "role")
            .agg(F.count("*").alias("n_adverts"), F.min(days).alias("min_days"),
                 F.percentile(days, F.lit(0.5)).alias("median_days"), F.max(days).alias("max_days")))


def open_vacancies_by_month(files: DataFrame, terms: SearchTerms) -> DataFrame:
    """Titled and matched adverts that are open on the first day of each month.

    An advert adds one in the first such month and takes it back after the last, so the
    running sum over months costs the same however long adverts stay open.
    """
    rows = open_periods(files, ["job_title"]).where("job_title is not null")
    from_month = F.trunc(F.date_add("placed_on", -1), "month")
    rows = rows.select(F.add_months(from_month, 1).alias("first"), F.trunc("closes", "month").alias("last"),
                       matches(terms).cast("int").alias("matched"))
    steps = rows.where("first <= last").select("matched", F.explode(F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("step")),
        F.struct(F.add_months("last", 1).alias("month"), F.lit(-1).alias("step")))).alias("s"))
    changes = steps.groupBy("s.month").agg(F.sum("s.step").alias("n"), F.sum(F.col("s.step") * F.col("matched")).alias("m"))
    months = (rows.agg(F.min("first").alias("lo"), F.max("last").alias("hi")).where("lo <= hi")
              .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(changes, "month", "left").select(
        "month", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("n_open"),
        F.coalesce(F.sum("m").over(so_far), F.lit(0)).alias("n_open_matched"))


def contract_type_mix(files: DataFrame, terms: SearchTerms) -> DataFrame:
    """Shares of permanent and fixed-term adverts per year, among all and among matched adverts."""
    rows = newest_details(files, ["job_title", "date_text"], {"contract": "Contract Type:"})
    rows = (rows.withColumns({"contract": extract.tidy_label_text(F.col("contract")),
                              "year": year_from_date_text(F.col("date_text"))})
            .where("job_title is not null and year is not null and contract is not null"))
    cohorts = F.when(matches(terms), F.array(F.lit("all"), F.lit("matches"))).otherwise(F.array(F.lit("all")))
    counts = rows.select("year", "contract", F.explode(cohorts).alias("cohort")).groupBy("year", "cohort").agg(
        F.count("*").alias("n_adverts"), F.count_if(F.contains("contract", F.lit("permanent"))).alias("n_permanent"),
        F.count_if(F.contains("contract", F.lit("fixed-term"))).alias("n_fixed_term"))
    return counts.select("*", (F.lit(100.0) * F.col("n_permanent") / F.col("n_adverts")).alias("pct_permanent"),
                         (F.lit(100.0) * F.col("n_fixed_term") / F.col("n_adverts")).alias("pct_fixed_term"))


def hours_mix(files: DataFrame, terms: SearchTerms) -> DataFrame:
    """How matched adverts split into full-time and part-time posts, per year."""
    rows = newest_details(files, ["job_title", "date_text"], {"hours": "Hours:"})
    hours = F.coalesce(F.translate(extract.tidy_label_text(F.col("hours")), "-\u00a0", "  "), F.lit(""))
    full, part = F.contains(hours, F.lit("full time")), F.contains(hours, F.lit("part time"))
    return (rows.withColumns({"full": full, "part": part, "year": year_from_date_text(F.col("date_text"))})
            .where(F.col("year").isNotNull() & matches(terms)).groupBy("year")
            .agg(F.count("*").alias("n_matched"), F.count_if(F.expr("full and not part")).alias("n_full_time"),
                 F.count_if(F.expr("part and not full")).alias("n_part_time"),
                 F.count_if(F.expr("full and part")).alias("n_either"),
                 F.count_if(F.expr("not full and not part")).alias("n_unknown")))


def repost_rates(files: DataFrame, groups: DataFrame, terms: SearchTerms) -> DataFrame:
    """Per year and cohort: adverts, and those whose vacancy an earlier advert of their group had opened.

    ``groups`` has filename and group_id. Adverts without a title or a placed-on date don't count.
    """
    rows = (newest_details(files, ["job_title", "date_text"], {}).join(groups.select("filename", "group_id"), "filename")
            .withColumn("placed_on", parse_placed_on(F.col("date_text"))).where("job_title is not null and placed_on is not null"))
    opening = rows.groupBy("group_id").agg(F.min(F.struct("placed_on", "filename"))["filename"].alias("opening"))
    cohorts = F.when(matches(terms), F.array(F.lit("all"), F.lit("matches"))).otherwise(F.array(F.lit("all")))
    counts = (rows.join(opening, "group_id")
              .select(F.year("placed_on").alias("year"), (F.col("filename") != F.col("opening")).alias("repost"),
                      F.explode(cohorts).alias("cohort"))
              .groupBy("year", "cohort").agg(F.count("*").alias("n_adverts"), F.count_if("repost").alias("n_reposts")))
    return counts.withColumn("pct_reposts", F.lit(100.0) * F.col("n_reposts") / F.col("n_adverts"))


def advert_history(parsed: DataFrame) -> DataFrame:
    """One row per period in which an advert's fields stayed the same.

    ``parsed`` carries ``modified_at``. Files are put in order within their advert; Spark
    spills the order to disk where an advert has very many.
    """
    in_order = Window.partitionBy("filename").orderBy("modified_at", "file_path")
    state = F.struct(*VERSION_FIELDS)
    starts = F.coalesce((~state.eqNullSafe(F.lag(state).over(in_order))).cast("int"), F.lit(1))
    periods = (parsed.where("is_advert").withColumn("starts", starts)
               .withColumn("version", F.sum("starts").over(in_order).cast("int"))
               .groupBy("filename", "version", *VERSION_FIELDS)
               .agg(F.min("modified_at").alias("valid_from"), F.count("*").alias("n_files")))
    following = F.lead("valid_from").over(Window.partitionBy("filename").orderBy("version"))
    return periods.select("filename", "version", *VERSION_FIELDS, "valid_from", following.alias("valid_to"), "n_files")


def indicator_revisions(typed: DataFrame, terms: SearchTerms) -> DataFrame:
    """Both yearly indicators of every snapshot, and their change since the snapshot before it."""
    hit = matches(terms)
    yearly = (typed.where("kind is not null and job_title is not null and year is not null")
              .groupBy("source_file", "snapshot_date", "year")
              .agg(F.count("*").alias("n_all"), F.count_if(hit).alias("n_matched"),
                   F.count_distinct(F.when(hit, employer(F.col("organisation")))).alias("n_employers"))
              .where("n_matched > 0"))
    before = Window.partitionBy("year").orderBy("snapshot_date", "source_file")
    change = lambda c: F.col(c) - F.lag(c).over(before)
    return yearly.select("source_file", "year", "snapshot_date", "n_all", "n_matched",
                         pct_half_up(F.col("n_matched"), F.col("n_all")).alias("pct_matched"), "n_employers",
                         F.lag("source_file").over(before).alias("previous_file"),
                         change("n_matched").alias("matched_change"), change("n_employers").alias("employers_change"))
