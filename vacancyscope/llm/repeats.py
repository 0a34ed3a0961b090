"""Finds paths of windows that repeat across a collection, without comparing documents.

``mark_repeats`` turns documents into path rows (see ``paths``), keeps those whose
anchor occurs more than once and says for each what is known of its windows:

* ``later``: a copy of the whole path starts earlier, so all its windows repeat.
* not ``later``: the first copy of a path whose anchor also lies in differing paths
  (``branches`` > 1). Some of its windows may repeat; the caller looks closer.

Every grouping is a plain aggregate or an equi-join on fingerprints, so a passage that
a third of all documents share is combined before the shuffle and split when joined.
Ids may be missing or shared, so a document is named by its id and its text's hash.
Two windows count as equal if both their own and their anchor's 64-bit fingerprint agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyscope.llm.paths import paths
from vacancyscope.llm.stages import written

_PATH_ROW = "doc_id long, text_hash long, start int, windows int, anchor long, path long"


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def named(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and text; the first two name a document."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")


def path_rows(docs: DataFrame, units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
              width: int, core: int) -> DataFrame:
    """One row per path. ``units`` turns texts into one unit array and each text's end in it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = paths(*units(as_bytes(batch["text"])), width, core)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c].take(pa.array(found["text"])) for c in ("doc_id", "text_hash")],
                 pa.array(found["start"].astype(np.int32)),
                 pa.array(found["windows"].astype(np.int32)), pa.array(found["anchor"]),
                 pa.array(found["path"])],
                names=["doc_id", "text_hash", "start", "windows", "anchor", "path"])
    return docs.mapInArrow(scan, _PATH_ROW)


def mark_repeats(found: DataFrame) -> DataFrame:
    """Path rows with a repeated anchor, with ``later`` and ``branches``; settled ones left out."""
    found = written(found, "paths")
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    repeated = written(found.join(shared, "anchor", "left_semi"), "repeated-paths")
    firsts = repeated.groupBy("anchor", "path").agg(F.min(F.struct("doc_id", "text_hash", "start")).alias("first"))
    branches = firsts.groupBy("anchor").agg(F.count("*").cast("int").alias("branches"))
    known = repeated.join(firsts, ["anchor", "path"]).join(branches, "anchor")
    later = ~F.struct("doc_id", "text_hash", "start").eqNullSafe(F.col("first"))
    return written(known.select("doc_id", "text_hash", "start", "windows", "anchor", "branches", later.alias("later"))
                   .where("later or branches > 1"), "marked-paths")


def later_windows(windows: DataFrame, width: int) -> DataFrame:
    """Spans of single windows (doc_id, text_hash, start, anchor, window) of which an equal one starts earlier."""
    firsts = (windows.groupBy("anchor", "window")
              .agg(F.min(F.struct("doc_id", "text_hash", "start")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return (windows.join(firsts, ["anchor", "window"])
            .where(~F.struct("doc_id", "text_hash", "start").eqNullSafe(F.col("first")))
            .select("doc_id", "text_hash", "start", (F.col("start") + width).alias("end")))


def spans_of(marked: DataFrame, width: int) -> DataFrame:
    """Spans, in units, that the paths marked ``later`` cover."""
    return marked.where("later").select(
        "doc_id", "text_hash", "start", (F.col("start") + F.col("windows") + (width - 1)).alias("end"))


def with_lists(docs: DataFrame, rows: DataFrame, columns: list[str], how: str) -> DataFrame:
    """``docs`` with one array per column of ``rows``, gathered per document (bounded by its length,
    as rows that repeat a document add nothing)."""
    lists = (rows.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.collect_set(F.struct(*columns)).alias("_rows")))
    return (docs.join(lists, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), how)
            .select("doc_id", "text_hash", "text", *[F.col(f"_rows.{c}").alias(c) for c in columns]))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` units lie in any span."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:length]) > 0


def numbers(column: pa.Array) -> list[np.ndarray]:
    """An Arrow list column as one number array per row; null as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    sizes = [0 if n is None else n for n in column.value_lengths().to_pylist()]
    return np.split(flat.astype(np.int64), np.cumsum(sizes)[:-1]) if sizes else []
