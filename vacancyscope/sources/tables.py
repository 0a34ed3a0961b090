"""Readers for the stored tables and the two small configuration tables.

``advert_files`` holds the saved pages (one row per file, bytes in
``content``); ``listing_rows`` holds the untyped cells of listings CSV
snapshots. ``currency_markers`` and ``search_terms`` are fixed configuration
tables, usually of a few dozen rows; they are read to the driver and become
literals in the plans, so no join against them is ever needed. What they cost
per row hardly depends on their size (see ``functions.text.occurring_sql``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def advert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "advert_files")


def listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_rows")


@dataclass(frozen=True)
class Marker:
    position: int
    priority: int
    marker: str
    currency: str
    rate: float


def load_markers(markers_df: DataFrame, preset: str = "intended") -> list[Marker]:
    """Markers of one preset in position order (lower positions are tried first)."""
    rows = (markers_df.where(F.col("preset") == preset)
            .select("position", "priority", "marker", "currency", "rate")
            .dropDuplicates(["position"]).collect())
    markers = sorted((Marker(int(r.position), int(r.priority), r.marker, r.currency, float(r.rate))
                      for r in rows), key=lambda m: m.position)
    if not markers:
        raise ValueError(f"no currency markers for preset {preset!r}")
    return markers


def read_markers(spark: SparkSession, data_dir: str, preset: str = "intended") -> list[Marker]:
    return load_markers(read_table(spark, data_dir, "currency_markers"), preset)


@dataclass(frozen=True)
class SearchTerms:
    include: tuple[str, ...]
    exclude: tuple[str, ...]


def load_terms(terms_df: DataFrame) -> SearchTerms:
    rows = terms_df.select("stem", "list", "position").collect()
    ordered = sorted(rows, key=lambda r: (r.list, r.position))
    return SearchTerms(
        include=tuple(r.stem for r in ordered if r.list == "include"),
        exclude=tuple(r.stem for r in ordered if r.list == "exclude"),
    )


def read_terms(spark: SparkSession, data_dir: str) -> SearchTerms:
    return load_terms(read_table(spark, data_dir, "search_terms"))
