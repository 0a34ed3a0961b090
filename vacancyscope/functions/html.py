"""Column expressions on the HTML of advert pages, and the page reader as a column function."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancyscope.functions import page_reader

# The reader travels with each job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(page_reader)

# Comments, scripts and styles hold text that is not page content. One that is never closed runs to the end.
_NOISE = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)"


def page_text(raw: Column) -> Column:
    """Remove comments, scripts and styles from decoded page text."""
    return F.regexp_replace(raw, _NOISE, "")


def strip_tags(inner_html: Column) -> Column:
    return F.regexp_replace(inner_html, r"<[^>]*>", "")


def page_fields(page: Column, cells: Mapping[str, Sequence[tuple[str, str]]], role: bool = True) -> Column:
    """A struct of texts read from a decoded page: title, organisation, one for each entry of ``cells``, and role.

    ``cells`` gives the labels of a detail, as (tag, text) pairs in the order they are tried.
    Elements that a page lacks are null, as is everything of a null page.
    """
    names, labels = ["title", "organisation", *cells, "role"], list(cells.values())

    # A plain function gets 100 pages at a time, an Arrow one up to 64 MB of them, several times over once they are Python texts.
    @F.udf(returnType=", ".join(f"`{name}` string" for name in names), useArrow=False)
    def fields(page: str | None) -> tuple[str | None, ...]:
        return (None,) * len(names) if page is None else page_reader.read_fields(page, labels, role)
    return fields(page)
