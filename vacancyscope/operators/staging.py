"""Helpers that keep costly per-row values from being computed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row-per-row generator.

    Catalyst neither merges projections across a generator nor pushes a
    filter on generated columns below it, so costly values computed before
    the fence (page fields, salaries) are evaluated once per row even when a
    later step filters on them.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
