"""Field extraction from advert pages, on small pages built here.

All page content below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from vacancyscope.operators import extract
from vacancyscope.plans import advert_jobs
from vacancyscope.sources.tables import advert_files, read_markers

ABC123 = """<h1>Research Software Engineer</h1>
<h3>University of Exampleton - Department of Physics</h3>
<table>
  <tr><td>Location:</td><td> Exampleton </td></tr>
  <tr><td>Salary:</td><td>£30,000</td></tr>
  <tr><td>Placed on:</td><td>21st August 2015</td></tr>
</table>
<p>Type / Role:</p><p>Professional or Managerial</p>
"""

DEF456 = """<h1>Data <b>Scientist</b> &amp; Analyst</h1>
<h3>Stoke-on-Trent College</h3>
<table>
  <tr><th>Location:</th><td>Leeds, Hybrid</td></tr>
  <tr><th>Salary:</th><td>&pound;30,000 to &#163;40,000 per annum</td></tr>
  <tr><th>Placed On:</th><td>2020-03-04</td></tr>
</table>
<b>Type / Role:</b><div class="j-form-input ie-11-width"><input value="Academic or Research"></div>
"""

GHI002 = '<p>Type / Role:</p><div class="j-form-input ie-11-width"><input value="PhD"></div>'

PAGES = {
    "ABC123": ABC123,
    "DEF456.html": DEF456,
    "GHI001": '<p>Type / Role:</p><div><a href="#">Technical</a></div>',
    "GHI002": GHI002,
    "GHI003": GHI002 + '<a href="/">Home</a>',
    "GHI004": "<h1>Data\nEngineer</h1>",
    "GHI005": "<table><tr><th>Placed on:</th><td>4th May 2019</td></tr></table>",
    "notes.txt": "<h1>Data Engineer</h1>",
    "CRL001": "<H1 CLASS='t'>  Lab\r\nManager </H1><h3>Uni of X</h3>",
    "ENT001": "<h1>Caf&eacute; &#x41;&#66; &amp;pound;</h1>",
    "CMT001": "<!-- <h1>Hidden</h1> --><script>var s='<h1>no</h1>';</script><h1>Shown</h1>",
    "SIB001": "<div><p>Type / Role:</p><span>x</span><p>Clerical</p></div>",
    "SIB002": "<div><p>Type / Role:</p></div><p>Not a sibling</p>",
}


def _files(spark, pages: dict[str, str], raw: dict[str, bytes] | None = None):
    rows = []
    when = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    for name, html in pages.items():
        data = html.encode("utf-8")
        rows.append((f"/c/crawl_2020-01/w0/{name}", name, "crawl_2020-01", when, len(data), bytearray(data)))
    for name, data in (raw or {}).items():
        rows.append((f"/c/crawl_2020-01/w0/{name}", name, "crawl_2020-01", when, len(data), bytearray(data)))
    return spark.createDataFrame(
        rows, "file_path string, file_name string, crawl string, modified_at timestamp, size_bytes long, content binary")


def _parse(spark, data_root, pages: dict[str, str]) -> dict:
    markers = read_markers(spark, os.path.join(data_root, "sf0.001"))
    return {r.filename: r for r in extract.parse_adverts(_files(spark, pages), markers).collect()}


@pytest.fixture(scope="module")
def parsed(spark, data_root):
    return _parse(spark, data_root, PAGES)


def test_td_layout(parsed):
    r = parsed["ABC123"]
    assert r.job_title == "research software engineer"
    assert r.date_text == "21 August 2015"
    assert r.year == 2015
    assert r.salary is None  # td-labelled pages carry no salary
    assert r.role == "professional or managerial"
    assert r.organisation == "university of exampleton "
    assert r.location == "exampleton"


def test_th_layout(parsed):
    r = parsed["DEF456.html"]
    assert r.job_title == "data scientist & analyst"
    assert r.date_text == "2020-03-04"
    assert r.year == 2020
    assert r.salary == pytest.approx(35000)
    assert r.role == "academic or research"
    assert r.organisation == "stoke"
    assert r.location == "leeds, hybrid"


def test_role_rules(parsed):
    assert parsed["GHI001"].role == "technical"
    assert parsed["GHI002"].role == "phd"
    assert parsed["GHI003"].role == "home"
    assert parsed["SIB001"].role == "clerical"
    assert parsed["SIB002"].role is None


def test_title_rules(parsed):
    assert parsed["GHI004"].job_title == "dataengineer"
    assert parsed["CRL001"].job_title == "  labmanager "
    assert parsed["ENT001"].job_title == "café ab &pound;"
    assert parsed["CMT001"].job_title == "shown"


def test_label_case_matters(parsed):
    r = parsed["GHI005"]
    assert r.date_text is None and r.year is None


def test_non_advert_keeps_only_name(parsed):
    r = parsed["notes.txt"]
    assert r.is_advert is False
    assert all(getattr(r, c) is None for c in
               ["job_title", "date_text", "year", "salary", "role", "organisation", "location"])


def test_audit_counts(spark, data_root):
    names = ["ABC123", "DEF456.html", "GHI001", "GHI002", "GHI003", "GHI004", "GHI005", "notes.txt"]
    markers = read_markers(spark, os.path.join(data_root, "sf0.001"))
    from vacancyscope.operators.versions import ingest_audit
    df = extract.parse_adverts(_files(spark, {n: PAGES[n] for n in names}), markers, keep=("crawl",))
    r = ingest_audit(df).collect()[0]
    assert (r.n_files, r.n_rows, r.n_adverts, r.n_missing_both, r.n_missing_either) == (8, 8, 7, 4, 5)


def test_decoding(spark):
    raw = {
        "LAT001": b"<h1>Pay \xa3 here</h1>",
        "BOM001": b"\xef\xbb\xbf<h1>x</h1>\r\n<p>a\rb</p>",
        "EMPTY01": b"",
    }
    df = extract.scan_advert_files(_files(spark, {}, raw))
    got = {r.filename: r.html for r in df.collect()}
    assert got["LAT001"] == "<h1>Pay � here</h1>"
    assert got["BOM001"] == "<h1>x</h1>\n<p>a\nb</p>"
    assert got["EMPTY01"] == ""


def test_advert_gate(spark):
    names = {"QRT0012345.html": "", "QRT0012345_old": "", "notes.txt": "", "_SUCCESS": "",
             "index.html": "", "ÉÀ_123x": "", "ab1234": "", "ab12": "", "abc12x": ""}
    got = {r.filename: r.is_advert for r in extract.flag_advert_files(_files(spark, names)).collect()}
    assert got == {"QRT0012345.html": True, "QRT0012345_old": True, "notes.txt": False, "_SUCCESS": False,
                   "index.html": False, "ÉÀ_123x": True, "ab1234": True, "ab12": False, "abc12x": False}


def test_pages_that_strain_the_parser(spark, data_root):
    """One long row of elements and one impossible character reference, beside a plain page."""
    row = "<tr><td>Location:</td>{}<td>Leeds</td></tr>"
    pages = {"ABC001": "<h1>Plain</h1><table>" + row.format("") + "</table>",
             "ABC002": "<h1>Long</h1><table><tr><td>Location:</td>" + "<p>x" * 20_000,
             "ABC003": "<h1>Odd &#9999999; &#xD800; &#99999999999999999999; end</h1><table>" + row.format("<p></p>") + "</table>"}
    got = _parse(spark, data_root, pages)
    assert {n: r.location for n, r in got.items()} == {"ABC001": "leeds", "ABC002": None, "ABC003": "leeds"}
    assert got["ABC003"].job_title == "odd \ufffd \ufffd \ufffd end"


def test_labels_and_references_in_other_spellings(spark, data_root):
    pages = {
        "ABC001": "<h1>A&apos;s</h1><h3>R&ampD Ltd</h3><table><tr><td></td><td>Location:</td><td>Leeds</td></tr>"
                  "<tr><th>Salary:</th><td>&#128;50,000</td></tr></table>",
        "ABC002": "<h1>\U0001f600 B</h1><table><tr><td><b>Location</b>:</td><td>York</td></tr>"
                  "<tr><th>Salary:</th><td>&pound30,000 or &pound;30,000</td></tr></table><p>Type / Role:</p><p>Clerical</p>"}
    got = _parse(spark, data_root, pages)
    a, b = got["ABC001"], got["ABC002"]
    assert (a.job_title, a.organisation, a.location, round(a.salary)) == ("a's", "r&d ltd", "leeds", 42500)
    assert (b.job_title, b.role, b.location, b.salary) == ("\U0001f600 b", "clerical", "york", 30000.0)


def _python_steps(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return {step for step in ("BatchEvalPython", "ArrowEvalPython") if step in plan}


def test_titles_are_read_from_few_pages_at_a_time(spark, small):
    # Spark hands an Arrow function thousands of pages at once, and a plain one a hundred.
    assert _python_steps(extract.extract_title(advert_files(spark, small))) == {"BatchEvalPython"}


def test_dates_of_late_arrivals_are_read_from_few_pages_at_a_time(spark, small):
    assert _python_steps(advert_jobs.late_arrivals(spark, small)) == {"BatchEvalPython"}
