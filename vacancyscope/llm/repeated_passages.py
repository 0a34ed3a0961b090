"""Removes word passages that already occurred earlier in the collection.

Method: a De Bruijn graph over words. Every run of ``width`` consecutive words is an
edge. Runs of edges around the same anchor words are compacted into one path row, and
Spark joins find repeated paths. Where all copies of a path agree (no branch), the row
decides for all its edges; where paths through one anchor differ (a branch), the paths
are opened and their edges compared one by one. Source coordinates (document and first
word) then tell the first occurrence, which stays, from later ones.

Defined results for odd input: a null text has no words; texts shorter than ``width``
words lose nothing; an empty table gives an empty result. Id and
text name a document: rows that repeat both are one document (they keep or lose the same
words), different texts under one id or none are different documents, ordered by their
hash, and a null id sorts before all others. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.llm import repeats
from vacancyscope.llm.paths import fingerprints
from vacancyscope.llm.stages import table, written

#: Words whose fingerprint picks a window's anchor.
ANCHOR_WORDS = 4


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words (split at ASCII white space), and where each text ends."""
    marks = [np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64) for text in texts]
    return np.concatenate([*marks, np.empty(0, np.uint64)]), np.cumsum([len(m) for m in marks], dtype=np.int64)


def _open_paths(docs: DataFrame, paths: DataFrame, width: int) -> DataFrame:
    """One row per edge of the given paths: doc_id, text_hash, start, anchor, window."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, ends = _words(repeats.as_bytes(batch["text"]))
            edges = fingerprints(marks, (width,))[0].view(np.int64)
            begins = np.concatenate(([0], ends[:-1]))
            starts, sizes, anchors = (repeats.numbers(batch[c]) for c in ("start", "windows", "anchor"))
            rows = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
            first, size = np.concatenate(starts), np.concatenate(sizes)
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            at, row = np.repeat(first, size) + step, np.repeat(rows, size)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c].take(pa.array(row)) for c in ("doc_id", "text_hash")], pa.array(at.astype(np.int32)),
                 pa.array(np.repeat(np.concatenate(anchors), size)), pa.array(edges[at + begins[row]])],
                names=["doc_id", "text_hash", "start", "anchor", "window"])
    listed = repeats.with_lists(docs, paths, ["start", "windows", "anchor"], "inner")
    return listed.mapInArrow(scan, "doc_id long, text_hash long, start int, anchor long, window long")


def repeated_spans(docs: DataFrame, width: int = 20) -> DataFrame:
    """Word spans (doc_id, text_hash, start, end) whose every window of ``width`` words also starts earlier."""
    docs = repeats.named(docs)
    marked = repeats.mark_repeats(repeats.path_rows(docs, _words, width, ANCHOR_WORDS))
    edges = written(_open_paths(docs, marked.where("not later"), width), "branch-edges")
    return repeats.spans_of(marked, width).union(repeats.later_windows(edges, width))


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Each document without repeated passages: doc_id, n_words, n_removed, kept (words joined by a space)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, start, end in zip(repeats.as_bytes(batch["text"]), repeats.numbers(batch["start"]),
                                        repeats.numbers(batch["end"])):
                words = text.split()
                total.append(len(words))
                if len(start):
                    gone = repeats.covered(len(words), start, end)
                    words = [words[i] for i in np.flatnonzero(~gone)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])
    spans = written(repeated_spans(docs, width), "repeated-spans")
    docs = repeats.named(docs)
    return (repeats.with_lists(docs, spans, ["start", "end"], "left")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and the SHA-256 of what stays once repeated passages are gone."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
