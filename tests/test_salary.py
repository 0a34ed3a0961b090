"""Salary text to annual GBP under both marker presets (hand-derived cases)."""

from __future__ import annotations

import os

import pytest

from vacancyscope.operators import salary_text
from vacancyscope.sources.tables import read_markers

# (text, as_written preset, intended preset)
CASES = [
    ("£30,000 to £40,000 per annum", 35000, 35000),
    ("£30,000 - £40,000", 35000, 35000),
    ("£30,000-40,000", 35000, 35000),
    ("£30000/40000", 35000, 35000),
    ("£30000 / 40000", 30000, 30000),
    ("£30,000 to 40,000", 30000, 30000),
    ("£30,000–£40,000", 40000, 40000),
    ("£40k+", 40000, 40000),
    ("£30-40k", 40000, 40000),
    ("£35.5k", None, None),
    ("£32,000pa (Grade 7)", 32000, 32000),
    ("£20000-30000-70000", 25000, 25000),
    ("£12,000", None, None),
    ("£500,000", 500000, 500000),
    ("£15.50 per hour", None, None),
    ("£40,000 plus £3,000 allowance", 40000, 40000),
    ("€50,000 (£43,000)", 43000, 43000),
    ("€50,000", 42500, 42500),
    ("50,000 EUR", None, None),
    ("SEK 400,000", 28000, 28000),
    ("DKK 400,000", 28000, 44000),
    ("CHF 80,000", 72000, 72000),
    ("MOP 500,000", 49000, 49000),
    ("RMB 300,000", 33000, 33000),
    ("JPY 5,000,000", 27000, 27000),
    ("AUD 100,000", 51000, 51000),
    ("AUD 120,000", 13200, 61200),
    ("CAD $90,000", 52200, 52200),
    ("HKD 600,000", 66000, 60000),
    ("NZD 90,000", 42300, 42300),
    ("S$80,000", 46400, 46400),
    ("COP 100,000,000", 19000, 19000),
    ("$100,000", 79000, 79000),
    ("USD 120,000", 13200, 94800),
    ("US$100,000", 58000, 58000),
    ("HK$600,000", 474000, 474000),
    ("GBP 600,000", 58800, None),
    ("NOK 500,000", 35000, None),
    ("Competitive", None, None),
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(f"/f/{i}", t) for i, (t, _, _) in enumerate(CASES)] + [("/f/null", None)]
    return spark.createDataFrame(rows, "file_path string, salary_text string")


@pytest.mark.parametrize("preset,col", [("as_written", 1), ("intended", 2)])
def test_presets(spark, data_root, texts, preset, col):
    markers = read_markers(spark, os.path.join(data_root, "sf0.001"), preset)
    got = {r.file_path: r.salary for r in salary_text.normalise_salary(texts, markers).collect()}
    assert "/f/null" not in got
    for i, case in enumerate(CASES):
        want = case[col]
        if want is None:
            assert got[f"/f/{i}"] is None, case[0]
        else:
            assert got[f"/f/{i}"] == pytest.approx(want, abs=0.01), case[0]


def test_amounts_and_bounds(spark, data_root, texts):
    markers = read_markers(spark, os.path.join(data_root, "sf0.001"))
    amounts = salary_text.salary_amounts(texts, markers)
    kept = salary_text.convert_amounts(amounts)
    rows = kept.collect()
    assert all(12000 < r.gbp <= 500000 for r in rows)
    by_text = {}
    for r in amounts.where("file_path = '/f/11'").collect():
        by_text.setdefault(r.marker, []).append(r.amount)
    assert sorted(by_text["£"]) == [20000.0, 30000.0]
    # every kept row comes from an amount row
    a = {(r.file_path, r.position, r.marker, r.amount) for r in amounts.collect()}
    assert all((r.file_path, r.position, r.marker, r.amount) in a for r in rows)


def test_winner_marker(spark, data_root, texts):
    markers = read_markers(spark, os.path.join(data_root, "sf0.001"))
    got = {r.file_path: (r.marker, r.currency) for r in salary_text.normalise_salary(texts, markers).collect()}
    assert got["/f/16"] == ("£", "GBP")
    assert got["/f/34"] == ("S$", "SGD")
    assert got["/f/38"] == (None, None)
