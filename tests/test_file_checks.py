"""Checks, arrival lags and summaries of saved files, and sorted and estimated listings. All files are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vacancyscope.operators import employers, extract, salaries, salary_text, versions
from vacancyscope.plans import listing_jobs
from vacancyscope.sources.tables import Marker

PAGE = "<html><h1>Chef</h1><table><tr><td>Placed on:</td><td>{}</td></tr><tr><th>Salary:</th><td>{}</td></tr></table></html>\n"
DAY = dt.datetime(2021, 3, 10, 12)


def _file(crawl, name, content, days=0, size=None):
    data = content.encode() if isinstance(content, str) else content
    return (f"/{crawl}/{days}/{name}", name, crawl, DAY + dt.timedelta(days), len(data) if size is None else size, bytearray(data))


FILES = [
    _file("c1", "AAA001", PAGE.format("1 March 2021", "Competitive ")),
    _file("c1", "AAA002", PAGE.format("10 March 2021", "\u00a330,000")),
    _file("c1", "AAA003", PAGE.format("20 March 2021", " Competitive"), size=3),
    _file("c1", "notes.txt", "x</html>"),
    _file("c2", "AAA001", PAGE.format("1 March 2021", "Competitive"), days=60),
    _file("c2", "AAA004", PAGE.format("1 March 2021", "On application"), days=22),
    _file("c2", "AAA005", b"\xef\xbb\xbf<p>\xa3", days=1),
    _file("c2", "AAA006", b"", days=1),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "file_path string, file_name string, crawl string, modified_at timestamp, "
                                        "size_bytes long, content binary").persist()


def test_validation_and_folder_summary(files):
    checked = versions.validation_reasons(files)
    assert {(r.crawl, r.file_name): r.reasons for r in checked.collect() if not r.ok} == {
        ("c1", "AAA003"): ["size_mismatch"], ("c1", "notes.txt"): ["not_advert", "no_h1"],
        ("c2", "AAA005"): ["bad_utf8", "bom", "no_end", "no_h1"], ("c2", "AAA006"): ["empty", "no_h1"]}
    summary = {r.crawl: r for r in versions.crawl_folder_summary(checked).collect()}
    c1, c2 = summary["c1"], summary["c2"]
    assert (c1.n_files, c1.n_adverts, c1.n_distinct_adverts, c1.n_not_ok) == (4, 3, 3, 2)
    assert (c2.n_files, c2.n_adverts, c2.n_distinct_adverts, c2.n_not_ok) == (4, 4, 4, 2)
    assert c1.total_bytes == sum(f[4] for f in FILES[:4]) and c2.last_modified - c2.first_modified == dt.timedelta(59)


def test_arrival_lags(files):
    dated = extract.dated_adverts(files)
    assert {tuple(r) for r in versions.crawl_lag_stats(dated).collect()} == {("c1", 3, 0.0, 9, 0, 1), ("c2", 2, 50.0, 69, 2, 0)}
    late = versions.late_arrivals(versions.first_files(dated.withColumnRenamed("filename", "file_name"), F.col("date_text")))
    assert [(r.filename, r.lag_days) for r in late.collect()] == [("AAA004", 31)]


def test_unparsed_salary_texts(files):
    found = salary_text.unparsed_salary_texts(files, [Marker(0, 0, "\u00a3", "GBP", 1.0)])
    assert {tuple(r) for r in found.collect()} == {
        ("Competitive", 3, 2), ("On application", 1, 1)}


def test_listings_in_order_of_date(spark, small):
    rows = listing_jobs.sort_by_date(spark, small).orderBy("position").collect()
    snapshot = [r for r in listing_jobs.latest_snapshot(spark, small).collect() if r.date_text != "no_data"]
    assert [r.position for r in rows] == list(range(1, len(snapshot) + 1))
    key = lambda r: [(v is None, v or "") for v in (r.placed_on and str(r.placed_on), r.filename)]
    assert rows == sorted(rows, key=key) and sorted(str(r.filename) for r in rows) == sorted(str(r.filename) for r in snapshot)


def test_estimates_are_close(spark):
    rows = spark.range(60_000).select((F.col("id") % 2 + 2020).cast("int").alias("year"), F.col("id").cast("double").alias("salary"),
                                      F.concat(F.lit("uni "), F.col("id") % 5000).alias("organisation"))
    for r in salaries.salary_quartiles_approx(rows).collect():
        assert r.n == 30_000 and all(abs(found - share * 60_000) <= 20 for found, share in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)))
    assert all(abs(r.approx_employers - 2500) <= 125 for r in employers.distinct_employers_approx(rows).collect())
