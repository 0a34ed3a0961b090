"""Consecutive positions for a globally sorted table without a one-task window.

``row_number()`` over an unpartitioned window moves every row into a single
task. Instead the table is range-sorted across partitions, tagged with its
partition id and in-partition index, materialised once (a reliable checkpoint,
so the sort is not re-sampled differently on a second evaluation), and each
partition's start offset comes from a tiny per-partition count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.session import checkpoint_root


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` across the whole table."""
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), on="_pid")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_mid", "_offset", "_first"))
