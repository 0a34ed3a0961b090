"""Removes byte strings that already occurred earlier in the collection.

Method: a Burrows-Wheeler transform with common prefixes, built column-wise over many
short texts (see ``column_bwt``). Suffixes that share ``width`` bytes or more then stand
side by side, and the earliest of them is the one that stays.

A transform of whole documents would take as many rounds as the longest document has
bytes, each over all text, so Spark first narrows the work down: paths of windows whose
anchor repeats are found by joins (see ``repeats``), whole repeated paths are settled
there, and the transform gets the short segments around anchors whose surroundings
differ. Each task builds transforms of bounded collections. If the segments of one
anchor are spread over several collections, the windows still standing are compared
once more by an aggregate, so no group has to fit into a task.

Defined results for odd input: a null text has no bytes; texts shorter than ``width``
lose nothing; an empty table gives an empty result. Id and text name a document:
rows that repeat both are one document, different texts under one id or none are different
documents, ordered by their hash, and a null id sorts before all others.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.llm import repeats
from vacancyscope.llm.column_bwt import build
from vacancyscope.llm.paths import fingerprints, stir
from vacancyscope.llm.stages import table, written

#: Bytes whose fingerprint picks a window's anchor.
ANCHOR_BYTES = 32
#: Segments around one anchor that are compared in one transform.
LARGEST_GROUP = 10_000
#: Segments in one transform; few enough for its columns to stay in a processor's cache.
COLLECTION = 1000
_FOUND = "doc_id long, text_hash long, start int, end int, anchor long, window long"


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes, and where each text ends."""
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    return np.frombuffer(b"".join(texts), np.uint8), ends


def _segments(docs: DataFrame, paths: DataFrame, width: int) -> DataFrame:
    """The bytes that each path's windows cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, sizes = repeats.numbers(batch["start"]), repeats.numbers(batch["windows"])
            pieces = [text[s:s + n + width - 1] for text, start, size
                      in zip(repeats.as_bytes(batch["text"]), starts, sizes) for s, n in zip(start, size)]
            row = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
            yield pa.RecordBatch.from_arrays(
                [*[batch[c].take(pa.array(row)) for c in ("doc_id", "text_hash")],
                 pa.array(np.concatenate(starts).astype(np.int32)),
                 batch["anchor"].flatten(), batch["branches"].flatten(), pa.array(pieces, pa.binary())],
                names=["doc_id", "text_hash", "start", "anchor", "branches", "piece"])
    return (repeats.with_lists(docs, paths, ["start", "windows", "anchor", "branches"], "inner")
            .mapInArrow(cut, "doc_id long, text_hash long, start int, anchor long, branches int, piece binary"))


def _compare(pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the pieces: owning piece, offset in it, and whether an equal one lies before it."""
    data, ends = _bytes(pieces)
    suffix, _, common = build(data, ends)
    owner = np.searchsorted(ends, suffix, side="right")
    whole = np.flatnonzero((owner < len(ends)) & (suffix + width <= ends[np.minimum(owner, len(ends) - 1)]))
    heads = np.flatnonzero(common[whole] < width)
    sizes = np.diff(np.append(heads, len(whole)))
    earliest = np.repeat(np.minimum.reduceat(suffix[whole], heads), sizes) if len(heads) else whole
    order = np.argsort(suffix[whole])
    suffix, owner, earliest = suffix[whole][order], owner[whole][order], earliest[order]
    return owner, suffix - np.append(0, ends)[owner], suffix != earliest


def _comparable(pieces: list[bytes], anchor: np.ndarray, whole: np.ndarray, width: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """First and last offset at which a window of each piece can have an equal in another piece.

    A window reaches ``side`` bytes or more beyond its anchor to the left or to the right. So a
    piece of a group that is ``whole`` here only counts on a side where another shares those bytes.
    """
    side = (width - ANCHOR_BYTES) // 2
    data, ends = _bytes(pieces)
    cores, beyond = fingerprints(data, (ANCHOR_BYTES, ANCHOR_BYTES + side))
    begins = np.append(0, ends[:-1])
    owner = np.repeat(np.arange(len(pieces)), ends - begins)[:len(cores)]
    hits = np.flatnonzero(cores.view(np.int64) == anchor[owner])
    at = hits[np.unique(owner[hits], return_index=True)[1]]

    def shared(position: np.ndarray) -> np.ndarray:
        inside = np.flatnonzero((position >= begins) & (position + ANCHOR_BYTES + side <= ends))
        keys = stir(beyond[position[inside]] ^ stir(anchor[inside].view(np.uint64)))
        _, which, often = np.unique(keys, return_inverse=True, return_counts=True)
        found = ~whole
        found[inside] |= often[which] > 1
        return found
    left, right = shared(at - side), shared(at)
    last = ends - begins - width
    first = np.where(left, 0, np.maximum(0, at - begins - (width - ANCHOR_BYTES - side)))
    return first, np.where(right, last, np.where(left, np.minimum(last, at - begins - side), -1))


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in collections of ``COLLECTION`` or a little more, cut only between groups."""
    rest: list[pa.Table] = []
    for batch in batches:
        rows = pa.concat_tables([*rest, pa.Table.from_batches([batch])])
        ends = np.flatnonzero(np.diff(rows["group"].to_numpy())) + 1
        at = 0
        while len(further := ends[ends >= at + COLLECTION]):
            yield rows[at:further[0]]
            at = int(further[0])
        rest = [rows[at:]]
    yield from (rows for rows in rest if rows.num_rows)


def _in_order(rows: pa.Table) -> pa.Table:
    """Segments in the order of their documents; those of a repeated row come once."""
    order = [("doc_id", "ascending"), ("text_hash", "ascending"), ("start", "ascending")]
    rows = rows.take(pc.sort_indices(rows, order, null_placement="at_start")).combine_chunks()
    keys = [pc.is_null(rows["doc_id"]), pc.fill_null(rows["doc_id"], 0), rows["text_hash"], rows["start"]]
    new = np.ones(rows.num_rows, bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in map(pa.ChunkedArray.to_numpy, keys)], axis=0)
    return rows if new.all() else rows.filter(pa.array(new)).combine_chunks()


def _later_bytes(segments: DataFrame, width: int) -> DataFrame:
    """Repeated spans within each collection, and single windows that others may still repeat."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = _in_order(rows)
        pieces, start, anchor = rows["piece"].to_pylist(), rows["start"].to_numpy(), rows["anchor"].to_numpy()
        _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
        whole = size[group] >= rows["branches"].to_numpy()
        first, last = _comparable(pieces, anchor, whole, width)
        kept = np.flatnonzero(last >= first)
        pieces = [pieces[i][a:b + width] for i, a, b in zip(kept, first[kept], last[kept])]
        doc, start, anchor, whole = kept, (start + first)[kept], anchor[kept], whole[kept]

        owner, offset, later = _compare(pieces, width)
        gone, left = np.flatnonzero(later), np.flatnonzero(~later & ~whole[owner])
        new = np.ones(len(gone), bool)
        new[1:] = (owner[gone][1:] != owner[gone][:-1]) | (offset[gone][1:] != offset[gone][:-1] + 1)
        head = np.flatnonzero(new)
        run = np.diff(np.append(head, len(gone)))
        found = np.concatenate([gone[head], left])
        begin = start[owner[found]] + offset[found]
        length = np.concatenate([run, np.ones(len(left), np.int64)]) + width - 1
        data, ends = _bytes(pieces)
        window = fingerprints(data, (width,))[0].view(np.int64)[(np.append(0, ends)[owner] + offset)[left]]
        return pa.RecordBatch.from_arrays(
            [*[rows[c].combine_chunks().take(pa.array(doc[owner[found]])) for c in ("doc_id", "text_hash")], pa.array(begin.astype(np.int32)),
             pa.array((begin + length).astype(np.int32)), pa.array(anchor[owner[found]]),
             pa.array(np.concatenate([np.zeros(len(head), np.int64), window]), mask=np.arange(len(found)) < len(head))],
            names=["doc_id", "text_hash", "start", "end", "anchor", "window"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(compare, _by_group(batches))
    part = F.pmod(F.xxhash64("doc_id", "text_hash", "start"), F.ceil(F.col("branches") / LARGEST_GROUP))
    grouped = segments.withColumn("group", F.xxhash64("anchor", part)).repartition("group")
    return grouped.sortWithinPartitions("group").mapInArrow(scan, _FOUND)


def repeated_byte_spans(docs: DataFrame, width: int = 100) -> DataFrame:
    """Byte spans (doc_id, text_hash, start, end) whose every string of ``width`` bytes also starts earlier."""
    docs = repeats.named(docs)
    marked = repeats.mark_repeats(repeats.path_rows(docs, _bytes, width, ANCHOR_BYTES))
    found = written(_later_bytes(_segments(docs, marked.where("not later"), width), width), "segment-repeats")
    return (repeats.spans_of(marked, width)
            .union(found.where("window is null").select("doc_id", "text_hash", "start", "end"))
            .union(repeats.later_windows(found.where("window is not null").drop("end"), width)))


def remove_repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """Each document without repeated bytes: doc_id, n_bytes, n_removed, n_spans, kept (binary)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, start, end in zip(repeats.as_bytes(batch["text"]), repeats.numbers(batch["start"]),
                                        repeats.numbers(batch["end"])):
                if not len(start):
                    rows.append((len(text), 0, 0, text))
                    continue
                gone = repeats.covered(len(text), start, end)
                runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), len(text) - len(kept), runs, kept))
            total, removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(x, pa.int64()) for x in (total, removed, spans)],
                 pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    spans = written(repeated_byte_spans(docs, width), "repeated-bytes")
    docs = repeats.named(docs)
    return (repeats.with_lists(docs, spans, ["start", "end"], "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte counts and the SHA-256 of what stays once repeated bytes are gone."""
    kept = remove_repeated_bytes(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
