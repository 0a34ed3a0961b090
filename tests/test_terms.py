"""Stems and currency markers as plain texts, few and many; all rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vacancyscope.functions.salary import with_salary
from vacancyscope.functions.text import occurring_sql
from vacancyscope.operators import classify, trends
from vacancyscope.sources.tables import Marker, SearchTerms, load_markers, load_terms

TITLES = ["senior c++ developer", "senior c developer", "C++ developer", "it's 100% data\\ops (new)", "", None, "データ engineer \U0001f600 x"]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(i, t, 2019 + i % 2) for i, t in enumerate(TITLES)], "id int, job_title string, year int").persist()


def _names(df):
    return {r.id for r in df.collect()}


@pytest.mark.parametrize("more", [0, 50_000])
def test_stems_are_plain_texts(titles, more):
    """``more`` stems that occur nowhere must change nothing."""
    stems = ["c++ develop", "a\\o", "'s 1", "ータ e", "\U0001f600 x"] + [f"none of these {i}" for i in range(more)]
    assert _names(classify.select_matches(titles, SearchTerms(tuple(stems), ("senior c d",)))) == {0, 3, 6}
    assert _names(classify.select_matches(titles, SearchTerms(("develop", "100%"), tuple(stems)))) == {1, 2}
    assert {r.id: r.any_job for r in classify.flag_any_term(titles, stems).collect()} == {i: i in (0, 3, 6) for i in range(7)}
    counts = {(r.year, r.stem): (r.n_flagged, r.n_kept) for r in
              trends.term_counts_by_year(titles, SearchTerms(tuple(stems), ("senior",))).where("n_flagged > 0 or stem = 'c++ develop'").collect()}
    assert counts == {(2019, "c++ develop"): (1, 0), (2020, "c++ develop"): (0, 0), (2020, "a\\o"): (1, 1), (2020, "'s 1"): (1, 1),
                      (2019, "ータ e"): (1, 1), (2019, "\U0001f600 x"): (1, 1)}


def test_flags_and_no_stems(titles):
    flags = classify.flag_terms(titles, ["c++ develop", "data"]).collect()
    assert [r["c++_develop"] for r in flags] == [True] + [False] * 6 and [r.data for r in flags] == [False] * 3 + [True] + [False] * 3
    assert not any(r.any_job for r in classify.flag_any_term(titles, []).collect())
    assert _names(classify.select_matches(titles, SearchTerms(("senior",), ()))) == {0, 1}


def test_many_terms_equal_a_plain_search(spark):
    random.seed(2)
    terms = ["".join(random.choices("abc ", k=random.randrange(1, 5))) for _ in range(60)]
    texts = ["".join(random.choices("abcd ", k=random.randrange(12))) for _ in range(300)]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.expr(occurring_sql("t", terms)).alias("found")).collect()
    assert all(sorted(r.found) == sorted({x for x in terms if x in r.t}) for r in found)


def test_tables_have_no_largest_size(spark):
    many = spark.range(12_000).select(F.concat(F.lit("stem "), "id").alias("stem"), F.lit("include").alias("list"), F.col("id").alias("position"))
    assert len(load_terms(many).include) == 12_000
    rows = spark.range(12_000).select(F.lit("intended").alias("preset"), F.col("id").alias("position"), F.lit(1).alias("priority"),
                                      F.concat(F.lit("X"), "id", F.lit("$")).alias("marker"), F.lit("XXX").alias("currency"), F.lit(0.5).alias("rate"))
    markers = [Marker(-1, 0, "£", "GBP", 1.0), *load_markers(rows), Marker(20_000, 2, "£", "late", 9.0)]
    texts = spark.createDataFrame([("£40,000",), ("X11999$ 60,000 or £3",), ("none",), (None,)], "salary_text string")
    assert [(r.marker, r.currency, r.salary) for r in with_salary(texts, "salary_text", markers).collect()] == [
        ("£", "GBP", 40000.0), ("X11999$", "XXX", 30000.0), (None, None, None), (None, None, None)]
