"""Packs tokenised documents into training sequences of a fixed length by best-two-fit.

A document is its token ids and an end mark; one that is longer than a sequence is cut into
whole sequences and a shorter first piece. Each sequence is filled greedily, with the longest
piece that still fits, until none does. Then its smallest piece makes room for two others if
those fill the widened gap better.

Pieces of equal length are interchangeable, so packing needs only their counts per length. These
are few numbers however many documents there are, and a filling is repeated for as long as
its lengths last, so the plan stays small as well. It says which of the pieces of a length, in
order, go to which sequence and offset; a piece's number among those of its length is its place
in its task plus the pieces of earlier tasks.

Defined results for odd input: a null or empty text is the end mark alone; repeated rows are
packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancyscope.llm.stages import table, written
from vacancyscope.llm.token_ids import TextEncoder, read_ranks

VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE = 2048
END = (0).to_bytes(4, "little")
#: Rows handed back at a time.
_ROWS = 512


def cut_documents(docs: DataFrame, keep: list[str], vocabulary: str, longest: int = SEQUENCE) -> DataFrame:
    """The pieces of every document: ``doc`` (a struct of the columns in ``keep``), piece, start, length
    and ids; task and place say which of the pieces of this length it is.

    ``vocabulary`` is the path of a rank file, read once by the driver. Ids are packed as little-endian
    32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    rows = docs.select(F.struct(*keep).alias("doc"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = TextEncoder(shared.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                out = []
                for row, text in enumerate(part["text"].to_pylist()):
                    ids = encoder.encode(text or "").astype("<u4").tobytes() + END
                    n = len(ids) // 4
                    edges = [0, *range(n % longest or longest, n + 1, longest)]
                    for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                        length = end - start
                        out.append((row, piece, start, length, ids[4 * start:4 * end], seen[length]))
                        seen[length] += 1
                row, piece, start, length, ids, place = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array([task] * len(out), pa.int32()),
                     pa.array(place, pa.int64())],
                    names=["doc", "piece", "start", "length", "ids", "task", "place"])
    doc = rows.schema["doc"].dataType.simpleString()
    return written(rows.mapInArrow(cut, f"doc {doc}, piece int, start long, length long, ids binary, task int, place long"),
                   "document-pieces")


def fill_sequence(left: np.ndarray, size: int) -> Counter:
    """Lengths for one sequence; ``left`` has the number of pieces of each length."""
    free, taken, gap = left.copy(), Counter(), size

    def take(length: int, n: int) -> None:
        taken[length] += n
        free[length] -= n
    while len(fits := np.flatnonzero(free[:gap + 1])):
        length = int(fits[-1])
        n = min(gap // length, int(free[length]))
        take(length, n)
        gap -= n * length
    if gap and free.any():
        smallest = min(taken)
        room = gap + smallest
        # For each longer one of a pair, the longest free length that may join it.
        below = np.maximum.accumulate(np.where(free > 0, np.arange(size + 1), 0))
        long = np.flatnonzero(free[:room])
        short = np.where((free[long] > 1) & (2 * long <= room), long, below[np.minimum(room - long, long - 1)])
        both = np.where(short > 0, long + short, 0)
        if len(both) and both.max() > smallest:
            best = int(both.argmax())
            take(smallest, -1)
            take(int(long[best]), 1)
            take(int(short[best]), 1)
    return +taken


def plan_sequences(counts: Mapping[int, int], size: int = SEQUENCE) -> pd.DataFrame:
    """Where the pieces of each length go.

    Each row covers the pieces of one ``length`` from number ``first`` on: ``each`` of them
    go to ``sequence`` from ``offset`` on, as many to the next sequence, and so on.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, sequence, rows = Counter(), 0, []
    while left.any():
        taken = fill_sequence(left, size)
        times = min(int(left[length]) // n for length, n in taken.items())
        offset = 0
        for length, n in taken.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"], dtype="int64").sort_values(
        ["length", "first"], ignore_index=True)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with sequence_id and offset instead of task and place."""
    counts = written(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    plan = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        rows = shared.value
        key = lambda long, n: (long.to_numpy(np.int64) << 48) + n.to_numpy(np.int64)
        row = rows.iloc[np.searchsorted(key(rows["length"], rows["first"]), key(length, number), "right") - 1]
        after = number.to_numpy() - row["first"].to_numpy()
        each = row["each"].to_numpy()
        return pd.DataFrame({"sequence_id": row["sequence"].to_numpy() + after // each,
                             "offset": row["offset"].to_numpy() + after % each * length.to_numpy()})
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(starts, ["length", "task"])
            .withColumn("at", look_up("length", F.col("before") + F.col("place")))
            .select(*[c for c in pieces.columns if c not in ("task", "place")], "at.*"))


def pack_documents(docs: DataFrame, keep: list[str], vocabulary: str, size: int = SEQUENCE) -> DataFrame:
    """Every piece with its ids and its place: doc, piece, start, length, ids, sequence_id, offset."""
    return place_pieces(cut_documents(docs, keep, vocabulary, size), size)


def training_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id and ids, of at most one sequence's length."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Place and checksum of every piece of every document; ``tokenizers`` is a folder, by default that of
    TOKENIZER_DIR."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = cut_documents(table(spark, data_dir, "documents"), ["doc_id"], vocabulary)
    # Only checksums travel to the plan's rows, not the ids.
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
