"""Listings snapshots as one table that is partitioned by kind and date.

A run mostly wants a single snapshot. Kind and date are folder names here, so which snapshots there are
is known without reading rows, and Spark opens the files of the chosen one only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.sources.snapshots import LISTING_FIELDS, LISTINGS_SCHEMA

_COLUMNS = ["source_file", "kind", "snapshot_date", *LISTING_FIELDS]
_SCHEMA = (f"source_file string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in LISTINGS_SCHEMA)}, "
           "kind string, snapshot_date date")


def store_snapshots(typed: DataFrame, store: str) -> None:
    """Add the snapshots in ``typed`` to the store; one that is there already is replaced as a whole.

    Spark deals out the rows by snapshot, and splits large snapshots into files of an even size.
    """
    (typed.where("kind is not null and snapshot_date is not null").select(*_COLUMNS)
     .hint("rebalance", F.col("kind"), F.col("snapshot_date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kind", "snapshot_date").parquet(store))


def stored_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """All rows of all snapshots, in the columns of ``typed_listings``."""
    return spark.read.schema(_SCHEMA).parquet(store).select(*_COLUMNS)


def latest_stored_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """The rows an analysis run uses: those of the newest merged snapshot, else of the newest parsed one."""
    rows = stored_snapshots(spark, store)
    newest = rows.agg(F.max(F.struct((F.col("kind") == "merged").alias("merged"), "kind", "snapshot_date")).alias("s")).first()["s"]
    if newest is None:
        return rows
    return rows.where((F.col("kind") == newest["kind"]) & (F.col("snapshot_date") == newest["snapshot_date"]))
