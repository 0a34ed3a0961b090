"""Title flags and the selection of research-software adverts.

Stems are case-sensitive texts that may occur anywhere in the title, without word
boundaries: 'profess' also excludes 'professional', and 'c++' is just these three
characters. All of this is row-local, so it fuses into the scan's stage and never
shuffles, however many stems there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyscope.functions.text import occurring_sql
from vacancyscope.sources.tables import SearchTerms


def stem_column(stem: str) -> str:
    """Column name of a stem's flag: spaces become underscores."""
    return stem.replace(" ", "_")


def drop_untitled(df: DataFrame) -> DataFrame:
    """Keep rows with a job title (a title of spaces is a title)."""
    return df.where(F.col("job_title").isNotNull())


def occurring_stems(stems: Sequence[str], title: str = "job_title") -> Column:
    """The array of those ``stems`` that occur in the title; none in a null title."""
    return F.expr(f"coalesce({occurring_sql(f'`{title}`', stems)}, array())")


def any_include(stems: Sequence[str], title: str = "job_title") -> Column:
    return F.size(occurring_stems(stems, title)) > 0


def matches(terms: SearchTerms, title: str = "job_title") -> Column:
    """True for titles with an include stem and no exclude stem."""
    return any_include(terms.include, title) & ~any_include(terms.exclude, title)


def flag_terms(df: DataFrame, include: Sequence[str]) -> DataFrame:
    """One boolean column per include stem, named after the stem."""
    hits = F.coalesce(F.col("job_title"), F.lit(""))
    return df.withColumns({stem_column(s): F.contains(hits, F.lit(s)) for s in include})


def flag_any_term(df: DataFrame, include: Sequence[str]) -> DataFrame:
    """``any_job``: whether any include stem occurs in the title."""
    return df.withColumn("any_job", any_include(include))


def select_matches(df: DataFrame, terms: SearchTerms) -> DataFrame:
    """Rows whose title has an include stem and no exclude stem."""
    return df.where(matches(terms))
