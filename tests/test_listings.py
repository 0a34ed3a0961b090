"""Snapshot typing, comparison, merging, statistics and dates on rows built here.

All listing rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from vacancyscope.functions.dates import parse_placed_on, year_from_date_text
from vacancyscope.operators import classify, salaries, trends
from vacancyscope.sources import snapshots as snap
from vacancyscope.sources.folders import read_listings_csv
from vacancyscope.sources.tables import SearchTerms

COLS = "source_file string, filename string, job_title string, date_text string, year string, " \
       "salary string, role string, organisation string, location string"
LEFT = "1_processed_merged_jobs_2023-01-01.csv"
RIGHT = "1_processed_jobs_2024-06-01.csv"


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


def _row(src, name, title, year, **kw):
    return (src, name, title, kw.get("date"), year, kw.get("salary"), kw.get("role"),
            kw.get("org"), kw.get("loc"))


def test_typing_rules(spark):
    rows = [_row(RIGHT, "X1", "n/a", " 2019.0 ", salary="35000.0"),
            _row(RIGHT, "X2", "  ", "019 ", salary="abc"),
            _row(RIGHT, "X3", "no_data", "2019.5", salary=""),
            _row(RIGHT, "X4", "NULL", "data", salary=" 1e5")]
    got = {r.filename: r for r in snap.typed_listings(_rows(spark, rows)).collect()}
    assert got["X1"].job_title is None and got["X1"].year == 2019 and got["X1"].salary == 35000.0
    assert got["X2"].job_title == "  " and got["X2"].year is None and got["X2"].problems == ["year", "salary"]
    assert got["X3"].job_title == "no_data" and got["X3"].problems == ["year"]
    assert got["X4"].problems == ["year", "salary"]


def test_csv_round_trip(spark):
    rows = [_row(RIGHT, "Q1", ' data scientist, "ai" lab ', "2020", salary="35000.0", loc="leeds\nhybrid"),
            _row(RIGHT, "Q2", None, None, salary="12345678.5"),
            _row(RIGHT, "Q3", "n/a", "2021")]
    typed = snap.typed_listings(_rows(spark, rows)).select(*snap.LISTING_FIELDS)
    folder = tempfile.mkdtemp(prefix="csv-")
    path = snap.write_listings_csv(typed, folder, "parsed", "2024-06-01")
    back = snap.typed_listings(read_listings_csv(spark, path))
    assert back.first().kind == "parsed" and back.first().snapshot_date == dt.date(2024, 6, 1)
    assert sorted(map(tuple, back.select(*snap.LISTING_FIELDS).collect()), key=str) == \
        sorted(map(tuple, typed.collect()), key=str)


def test_salary_statistics(spark):
    rows = [_row(RIGHT, f"S{i}", "t", str(y), salary=s) for i, (y, s) in enumerate([
        (2018, "20000"), (2018, "30000"), (2018, "40000"), (2018, "100000"), (2018, None),
        (2020, "30000"), (2020, "50000"), (2021, "42000")])]
    cohort = snap.typed_listings(_rows(spark, rows))
    got = {r.year: r for r in salaries.yearly_stats(cohort).collect()}
    assert (got[2018].mean_salary, got[2018].q1, got[2018].q3, got[2018].iqr_mean) == (47500, 27500, 55000, 35000)
    assert (got[2018].min_salary, got[2018].max_salary) == (20000, 100000)
    assert got[2019].mean_salary is None and got[2019].q1 is None
    assert (got[2020].q1, got[2020].q3, got[2020].iqr_mean) == (35000, 45000, None)
    assert (got[2021].q1, got[2021].q3, got[2021].iqr_mean) == (42000, 42000, 42000)


def test_histogram_bins(spark):
    base = dt.date(2020, 1, 1)
    terms = SearchTerms(include=("data",), exclude=())
    rows = [(base + dt.timedelta(days=d), "data" if d in (27, 28) else "other") for d in (0, 27, 28, 84)]
    df = spark.createDataFrame(rows, "placed_on date, job_title string")
    got = {(r.cohort, r.bin): r.n for r in trends.date_histogram(df, terms).collect()}
    assert got == {("all", 1): 2, ("all", 2): 1, ("all", 3): 1,
                   ("matches", 1): 1, ("matches", 2): 0, ("matches", 3): 1}


def test_date_forms(spark):
    texts = ["4 August 2019", "21 Mar 2020", "03/04/2021", "13/04/2021", "31 February 2020", "no_data",
             None, " 2020-03-04 ", "4  August 2019", "4 AUGUST 2019", "2020-3-4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_placed_on(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2019, 8, 4), dt.date(2020, 3, 21), dt.date(2021, 3, 4), dt.date(2021, 4, 13),
                   None, None, None, dt.date(2020, 3, 4), None, dt.date(2019, 8, 4), dt.date(2020, 3, 4)]
    years = [r.y for r in spark.createDataFrame([(t,) for t in ["2020-03-04", "21 August 2015", "03/04/2021",
                                                             "no date", None, " 2019 "]], "t string")
             .select(year_from_date_text(F.col("t")).alias("y")).collect()]
    assert years == [2020, 2015, 2021, None, None, 2019]


def test_share_rounds_half_up(spark):
    terms = SearchTerms(include=("rse",), exclude=())
    rows = [(2020, "rse")] + [(2020, "x")] * 1599 + [(2021, "rse")] + [(2021, "x")] * 7999 + [(2022, "x")]
    df = spark.createDataFrame(rows, "year int, job_title string")
    got = {r.year: r.pct_matched for r in trends.yearly_share(df, terms).collect()}
    assert got == {2020: 0.063, 2021: 0.013}


def test_exclusions_need_include(spark):
    terms = SearchTerms(include=("data scien", "bioinformatic"), exclude=("profess", "fellow"))
    titles = ["research software engineer", "senior data scientist", "professional data scientist",
              "research fellow in bioinformatics", "finance officer", "DATA SCIENTIST"]
    df = spark.createDataFrame([(t,) for t in titles], "job_title string")
    kept = [r.job_title for r in classify.select_matches(df, terms).collect()]
    assert kept == ["senior data scientist"]
    empty = SearchTerms(include=("data scien",), exclude=())
    assert classify.select_matches(df, empty).count() == 2
