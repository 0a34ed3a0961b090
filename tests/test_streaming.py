"""Streaming and incremental ingestion equal the batch results, whatever the batching.

Inputs are the small stored tables re-split by the test into one Parquet
file per crawl folder, delivered newest folder first, one file per batch.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vacancyscope.operators import extract, versions
from vacancyscope.plans import incremental
from vacancyscope.sources.tables import advert_files, read_markers


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def arrivals(spark, small):
    """A folder receiving the file table in per-crawl pieces, plus the full table."""
    files = advert_files(spark, small)
    crawls = sorted((r.crawl for r in files.select("crawl").distinct().collect()), reverse=True)
    root = tempfile.mkdtemp(prefix="arrivals-")
    staged = f"{root}/incoming"
    for i, crawl in enumerate(crawls):
        files.where(F.col("crawl") == crawl).coalesce(1).write.parquet(f"{root}/piece{i:04d}")
    return root, staged, crawls, files


def _deliver(root, staged, first, last):
    os.makedirs(f"{staged}/advert_files.parquet", exist_ok=True)
    for i in range(first, last):
        piece = f"{root}/piece{i:04d}"
        for name in os.listdir(piece):
            if name.endswith(".parquet"):
                os.link(f"{piece}/{name}", f"{staged}/advert_files.parquet/p{i:04d}-{name}")


def test_incremental_upsert_with_stops(spark, small, monkeypatch):
    markers = read_markers(spark, small)
    files = advert_files(spark, small)
    crawls = sorted(r.crawl for r in files.select("crawl").distinct().collect())[:8]
    files = files.where(F.col("crawl").isin(crawls))
    table = tempfile.mkdtemp(prefix="table-")
    assert incremental.run_upserts(spark, files, markers, table, max_commits=3) == crawls[:3]
    assert incremental.run_upserts(spark, files, markers, table) == crawls[3:]
    want = _rows(versions.latest_advert_versions(extract.parse_adverts(files, markers, keep=("modified_at",))))
    assert _rows(incremental.read_table(spark, table)) == want

    incremental.upsert_folders(files, markers, table, crawls[:1])
    assert _rows(incremental.read_table(spark, table)) == want

    # A repeated folder that stops between its part and its record leaves the table whole.
    def stop(*_):
        raise InterruptedError
    monkeypatch.setattr(incremental, "_record", stop)
    with pytest.raises(InterruptedError):
        incremental.upsert_folders(files, markers, table, crawls[1:2])
    assert _rows(incremental.read_table(spark, table)) == want


def _dated_page(name: str, day: str):
    # A made-up minimal advert page carrying only a placed-on date.
    html = f"<h1>{name}</h1><table><tr><td>Placed on:</td><td>{day}</td></tr></table>".encode()
    when = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)
    return (f"/c/crawl_2020-06/w0/{name}", name, "crawl_2020-06", when, len(html), bytearray(html))
