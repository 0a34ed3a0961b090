"""Listings CSV files whose columns differ, all made up for the tests."""

from __future__ import annotations

import pytest

from vacancyscope.plans import runs
from vacancyscope.sources import snapshots as snap
from vacancyscope.sources.folders import read_listings_csv
from vacancyscope.sources.snapshot_store import latest_stored_snapshot, store_snapshots, stored_snapshots
from vacancyscope.sources.tables import listing_rows

FILES = {
    "1_processed_jobs_2021-01-01.csv":
        'filename,job title,date,year,salary,role,organisation,location\n'
        'AAA001,"data scientist, ""ai""",1 May 2020,2020.0,35000.0,technical,uni a ,leeds\n'
        'AAA002," two\nlines ",,x,n/a,,,\n',
    "1_processed_merged_jobs_2021-02-01.csv":  # year before date, an unknown column, and no location
        'note,year,date,filename,job title,salary,role,organisation\n'
        '"a,b",2021,2021-03-04,BBB001,chef,,,\n'
        'x,2021,2021-03-04,BBB002,too,many,cells,here,"and, here"\n'
        'y,2019,1 May 2019,BBB003,short line\n',
    "notes.csv": "filename,year\nCCC001,2021\n",
    "1_processed_jobs_latest.csv": "filename,year\nDDD001,2021\n",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("with space") / "csv"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_text(text, encoding="utf-8")
    return folder


def test_columns_are_found_by_header(spark, folder, tmp_path):
    found = runs.import_listings(spark, str(folder), f"{tmp_path}/out")
    assert found.columns == ["source_file", "kind", "snapshot_date", "filename", "job_title", "date_text", "year", "salary", "role",
                             "organisation", "location"]
    rows = {r.filename: (r.kind, r.job_title, r.date_text, r.year, r.salary, r.role, r.organisation, r.location) for r in found.collect()}
    assert rows == {
        "AAA001": ("parsed", 'data scientist, "ai"', "1 May 2020", 2020, 35000.0, "technical", "uni a ", "leeds"),
        "AAA002": ("parsed", " two\nlines ", None, None, None, None, None, None),
        "BBB001": ("merged", "chef", "2021-03-04", 2021, None, None, None, None),
        "BBB003": ("merged", "short line", "1 May 2019", 2019, None, None, None, None)}
    aside = spark.read.parquet(f"{tmp_path}/out/quarantine.parquet").collect()
    assert [tuple(r) for r in aside] == [("1_processed_merged_jobs_2021-02-01.csv",
                                          'x,2021,2021-03-04,BBB002,too,many,cells,here,"and, here"')]


def test_order_of_columns_does_not_matter(spark, tmp_path):
    for name, text in (("a.csv", "filename,date,year\nA,1 May 2021,2021\n"), ("b.csv", "year,filename,date\n2021,A,1 May 2021\n")):
        (tmp_path / name).write_text(text)
    a, b = (read_listings_csv(spark, f"{tmp_path}/{name}").drop("source_file").collect() for name in ("a.csv", "b.csv"))
    assert a == b and a[0].year == "2021"


def test_empty_folder_and_file(spark, tmp_path):
    (tmp_path / "1_processed_jobs_2021-01-01.csv").write_text("")
    assert runs.import_listings(spark, str(tmp_path), f"{tmp_path}/out").collect() == []


def test_latest_snapshot_reads_one_partition(spark, small, tmp_path):
    typed, store = snap.typed_listings(listing_rows(spark, small)), f"{tmp_path}/store"
    store_snapshots(typed.where("kind = 'parsed'"), store)
    assert latest_stored_snapshot(spark, store).select("kind").distinct().collect()[0].kind == "parsed"
    store_snapshots(typed.where("kind = 'merged'"), store)
    latest, wanted = latest_stored_snapshot(spark, store), snap.latest_snapshot(typed)
    columns = ["source_file", *snap.LISTING_FIELDS]
    assert latest.count() and sorted(map(str, latest.select(columns).collect())) == sorted(map(str, wanted.select(columns).collect()))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in plan and "PushedFilters: []" in plan

    # Storing a snapshot again replaces it and leaves the others alone.
    before = stored_snapshots(spark, store).count()
    store_snapshots(typed.where("kind = 'merged'"), store)
    assert stored_snapshots(spark, store).count() == before
