"""Offers, open periods and histories over small pages, and a run from files to the yearly share.

All pages and listings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from vacancyscope.operators import vacancies
from vacancyscope.plans import runs
from vacancyscope.sources.folders import saved_listings, saved_pages
from vacancyscope.sources.snapshots import LISTING_FIELDS, LISTINGS_SCHEMA, write_listings_csv
from vacancyscope.sources.tables import Marker, SearchTerms

TERMS = SearchTerms(include=("software",), exclude=("sales",))
MARKERS = [Marker(1, 1, "£", "GBP", 1.0)]


def _page(title: str, **details: str) -> bytes:
    rows = "".join(f"<tr><td>{k.replace('_', ' ')}:</td><td>{v}</td></tr>" for k, v in details.items())
    return f"<html><h1>{title}</h1><table>{rows}</table></html>".encode()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_keeps_changes_that_were_undone(spark):
    day = lambda d: dt.datetime(2021, 1, d)
    titles = ["a", "a", "b", "a", None, None]
    rows = [(True, "AAA001", f"p{i}", day(i + 1), t, None, None, None, None, None, None) for i, t in enumerate(titles)]
    parsed = spark.createDataFrame(rows[::-1], "is_advert boolean, filename string, file_path string, modified_at timestamp, "
                                   "job_title string, date_text string, year int, salary double, role string, "
                                   "organisation string, location string")
    found = vacancies.advert_history(parsed).select("version", "job_title", "valid_from", "valid_to", "n_files")
    assert _rows(found) == [(1, "a", day(1), day(3), 2), (2, "b", day(3), day(4), 1),
                            (3, "a", day(4), day(5), 1), (4, None, day(5), None, 2)]


def test_indicator_revisions(spark):
    rows = [("s1", dt.date(2020, 1, 1), "software dev", "x"), ("s1", dt.date(2020, 1, 1), "nurse", "y"),
            ("s2", dt.date(2020, 2, 1), "software dev", "x"), ("s2", dt.date(2020, 2, 1), "software lead", " z")]
    typed = spark.createDataFrame([(s, "parsed", d, t, 2020, o) for s, d, t, o in rows],
                                  "source_file string, kind string, snapshot_date date, job_title string, year int, organisation string")
    assert _rows(vacancies.indicator_revisions(typed, TERMS)) == [
        ("s1", 2020, dt.date(2020, 1, 1), 2, 1, 50.0, 1, None, None, None),
        ("s2", 2020, dt.date(2020, 2, 1), 2, 2, 100.0, 2, "s1", 1, 1)]


def test_from_html_files_to_yearly_share(spark, tmp_path):
    pages = {"crawl_1/w0/AAA001": _page("Software Engineer", Placed_on="1 January 2021"),
             "crawl_1/w0/AAA002": b"<h1>&#9999999;\xff" + b"<p>" * 3000,
             "crawl_2/AAA001": _page("Renamed", Placed_on="1 January 2021"),
             "crawl_2/AAA003": _page("Nurse", Placed_on="1 January 2021"),
             "crawl_2/AAA009": _page("Known", Placed_on="1 January 2021")}
    for name, page in pages.items():
        os.makedirs((tmp_path / "pages" / name).parent, exist_ok=True)
        (tmp_path / "pages" / name).write_bytes(page)
    assert {(r.crawl, r.file_name) for r in saved_pages(spark, f"{tmp_path}/pages").collect()} == {
        (n.split("/")[0], n.split("/")[-1]) for n in pages}
    known = spark.createDataFrame([("AAA009", 'software, "lead"', None, 2021, 1e7, None, None, None)], LISTINGS_SCHEMA)
    write_listings_csv(known, f"{tmp_path}/listings", "parsed", "2021-01-01")

    run = runs.update_history(spark, f"{tmp_path}/pages", f"{tmp_path}/listings", MARKERS, TERMS, f"{tmp_path}/out", "2021-02-01")
    assert _rows(run.summary) == [(2021, 3, 2, 66.667)]
    assert run.stage_counts.first().n_read == 3
    merged = saved_listings(spark, f"{tmp_path}/out")
    assert merged.columns == ["source_file", *LISTING_FIELDS]
    assert {(r.filename, r.job_title) for r in merged.collect()} == {
        ("AAA001", "software engineer"), ("AAA003", "nurse"), ("AAA009", 'software, "lead"')}

    # A second update that starts from the merged listings changes nothing.
    again = runs.update_history(spark, f"{tmp_path}/pages", f"{tmp_path}/out", MARKERS, TERMS, f"{tmp_path}/out2", "2021-03-01")
    assert _rows(again.summary) == _rows(run.summary)


def test_each_crawl_is_written_together(spark, tmp_path):
    for i in range(300):
        path = tmp_path / f"pages/crawl_{i % 3}/w0/{'_AB' if i % 2 else 'AAA'}{i:03d}"
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(_page("Software Engineer", Placed_on="1 January 2021"))
    write_listings_csv(spark.createDataFrame([], LISTINGS_SCHEMA), f"{tmp_path}/listings", "parsed", "2021-01-01")
    run = runs.update_history(spark, f"{tmp_path}/pages", f"{tmp_path}/listings", MARKERS, TERMS, f"{tmp_path}/out", "2021-02-01")
    assert _rows(run.summary) == [(2021, 300, 300, 100.0)]
    written = [path.parent.name for path in (tmp_path / "out/parsed").glob("*/*.csv")]
    assert sorted(written) == ["crawl=crawl_0", "crawl=crawl_1", "crawl=crawl_2"]
