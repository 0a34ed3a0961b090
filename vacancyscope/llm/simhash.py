"""SimHash fingerprints, their exact neighbours by vantage points, and the groups they form.

A document's fingerprint has a bit set where more than half of its shingles' hashes
have it set, so documents that share most shingles differ in few bits. Fingerprints are
compared with a vantage-point tree: each inner node splits them at the median Hamming
distance to one fingerprint. If x and y differ in at most r bits, their distances to
any vantage point differ by at most r, so the far side only needs the near side's last r
rings as well. Every close pair then meets in at least one shard, and nothing else is
compared. The upper levels come from a bounded sample and deal the shards out to tasks;
each task grows its shard's own tree further.

Equal fingerprints are one row from the start, and a shard yields a link to the
smallest member of each local group, not all pairs.

Defined results for odd input: texts that are null or without words get fingerprint 0
and link like any other; a text shorter than a shingle is one shingle; an empty table
gives an empty result. Rows that repeat an id are each linked by their own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.llm.repeats import as_bytes
from vacancyscope.llm.stages import table, written

#: Seed of the shingles' hash.
SEED = 42
#: Fingerprints sampled for the upper levels of the tree, and sampled ones per shard.
SAMPLE, SHARD = 65_536, 64
#: Fingerprints that are compared with one another directly.
LEAF = 256
_WIDE = 1 << 14


def _fingerprint(words: list[bytes], shingle: int) -> int:
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    begins, stops = np.append(0, ends)[:n].tolist(), (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for lo in range(0, n, _WIDE):
        marks = np.array([digest(line[a:b], SEED) for a, b in zip(begins[lo:lo + _WIDE], stops[lo:lo + _WIDE])],
                         dtype=">u8")
        votes += np.unpackbits(marks.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, keep: list[str | Column], shingle: int = 3) -> DataFrame:
    """The ``keep`` columns and 64-bit ``fingerprint`` of each text; A-Z count as a-z."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(text.lower().split(), shingle) for text in as_bytes(texts)], pa.int64())
    return docs.select(*keep, fingerprint("text").alias("fingerprint"))


def _distance(marks: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(marks ^ point)


def _split(marks: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point, and the distance that halves ``marks`` best, from several candidates."""
    best = (-1, marks[0], 0)
    for point in marks[:: max(1, len(marks) // 4)][:4]:
        away = _distance(marks, point)
        at = int(np.median(away))
        for cut in (at - 1, at):
            near = int((away <= cut).sum())
            best = max(best, (min(near, len(marks) - near), point, cut), key=lambda b: b[0])
    return best[1], best[2]


def _grow(sample: np.ndarray) -> list | None:
    """A tree of [vantage point, distance, near, far]; None is a shard."""
    if len(sample) <= SHARD:
        return None
    point, cut = _split(sample)
    near = _distance(sample, point) <= cut
    if near.all() or not near.any():
        return None
    return [point, cut, _grow(sample[near]), _grow(sample[~near])]


def _deal(tree: list | None, marks: np.ndarray, bits: int, rows: np.ndarray, name: int
          ) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard's number and the rows that belong to it, boundary rings included."""
    if tree is None or not len(rows):
        yield name, rows
        return
    point, cut, near, far = tree
    away = _distance(marks[rows], point)
    yield from _deal(near, marks, bits, rows[away <= cut], 2 * name)
    yield from _deal(far, marks, bits, rows[away > cut - bits], 2 * name + 1)


def _close_pairs(marks: np.ndarray, rows: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``rows`` that differ in at most ``bits`` bits, some of them twice."""
    if len(rows) > LEAF:
        point, cut = _split(marks[rows])
        away = _distance(marks[rows], point)
        near, far = rows[away <= cut], rows[away > cut - bits]
        if max(len(near), len(far)) < 0.95 * len(rows):
            yield from _close_pairs(marks, near, bits)
            yield from _close_pairs(marks, far, bits)
            return
    for lo in range(0, len(rows), LEAF):
        some = rows[lo:lo + LEAF]
        for at in range(lo, len(rows), _WIDE):
            left, right = np.nonzero(np.bitwise_count(marks[some][:, None] ^ marks[rows[at:at + _WIDE]]) <= bits)
            apart = some[left] != rows[at + right]
            yield some[left[apart]], rows[at + right[apart]]


def _smallest_linked(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` items the smallest item it is linked with, directly or not."""
    root = np.arange(count)
    for left, right in pairs:
        while len(left):
            a, b = root[left], root[right]
            while (root[a] != a).any() or (root[b] != b).any():
                a, b = root[a], root[b]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
    while (root[root] != root).any():
        root = root[root]
    return root


def close_links(marks: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints differing in at most ``bits`` bits."""
    spark = marks.sparkSession
    share = min(1.0, SAMPLE / max(1, marks.count()))
    picked = (marks.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30)))
              .orderBy(F.xxhash64("fingerprint")).limit(2 * SAMPLE))
    sample = np.array([r[0] for r in picked.collect()], np.int64).view(np.uint64)
    tree = spark.sparkContext.broadcast(_grow(sample))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy().view(np.uint64)
            for shard, rows in _deal(tree.value, own, bits, np.arange(len(own)), 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard)), batch["fingerprint"].take(pa.array(rows))],
                    names=["shard", "fingerprint"])

    def compare(key: tuple, shard: pa.Table) -> pa.Table:
        own = np.sort(shard["fingerprint"].to_numpy()).view(np.uint64)
        root = _smallest_linked(len(own), _close_pairs(own, np.arange(len(own)), bits))
        linked = np.flatnonzero(root != np.arange(len(own)))
        return pa.table({"a": own[linked].view(np.int64), "b": own[root[linked]].view(np.int64)})

    return (marks.mapInArrow(deal, "shard long, fingerprint long")
            .groupBy("shard").applyInArrow(compare, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node of its group.

    Links are turned into stars around ever smaller nodes, alternating between larger
    and smaller neighbours, until nothing changes. Each round is two joins with the
    nodes' minima, so a node with very many neighbours is no special case.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = (both.join(least, "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        wide = written(wide, "large-stars")
        low = wide.groupBy("a").agg(F.min("b").alias("m"))
        joined = wide.join(low, "a")
        narrow = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .union(low.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        narrow = written(narrow, "small-stars")
        if narrow.exceptAll(links).isEmpty() and links.exceptAll(narrow).isEmpty():
            return narrow.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = narrow


def _rooted(marked: DataFrame, first: str, bits: int) -> DataFrame:
    """Each distinct fingerprint, the smallest ``first`` of its rows, and the ``root`` that names its group."""
    distinct = written(marked.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    groups = components(close_links(distinct.select("fingerprint"), bits))
    return (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
            .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))


def one_of_each_group(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """One row of ``docs`` from each group of close fingerprints: that with the smallest id.

    Rows are numbered, as they may share an id or have none. A row with an id goes before those
    without; among equal ids the text's hash decides.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"),
                     F.monotonically_increasing_id().alias("row"))
    rows = docs.select(F.struct("*").alias("doc"), "text", order.alias("order"))
    marked = written(fingerprints(rows, ["doc", "order"], shingle), "fingerprinted-documents")
    chosen = _rooted(marked, "order", bits).groupBy("root").agg(F.min("first")["row"].alias("row"))
    return marked.join(chosen, F.col("order.row") == F.col("row"), "left_semi").select("doc.*")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id: the smallest id reachable over close fingerprints."""
    marked = written(fingerprints(docs, [F.col("doc_id").cast("long")], shingle), "fingerprints")
    rooted = _rooted(marked, "doc_id", bits)
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (marked.join(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group it belongs to."""
    found = near_duplicate_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
