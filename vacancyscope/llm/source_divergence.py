"""Compares the words of every source with its language's and with those of each other source.

A first pass counts exactly how many documents of a language hold each term and keeps the terms of
at least ``LEAST_DOCUMENTS``. The kept terms of a language are dealt to shards of some thousand,
and each shard gets a minimal perfect hash: it maps its n terms to the slots 0 to n-1
without gaps. The hashes go to all tasks, with the terms stored by slot, so a word that
was not kept is told from the kept one in its slot. A second pass then adds up counts in a dense
array for each language and source, without any further table of words.

Sources are compared shard by shard. Shares are whole billionths, rounded down, and all sums
are whole numbers, so the result does not depend on how the work is split.

What one pass sends to the tasks is bounded: if the hashes of all shards exceed ``SENT_BYTES``, the
texts are read once for every part of that size.

Defined results for odd input: a null language, source or text counts as an empty one; a source
without kept terms is compared with counts of zero; repeated rows count as often as they occur;
an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancyscope.llm.repeats import as_bytes
from vacancyscope.llm.stages import table, written

LEAST_DOCUMENTS = 3
#: Ranks reported for the terms of a source.
RANKS = 200
#: Kept terms per shard on average, and bytes of terms sent to the tasks at a time.
SHARD_TERMS, SENT_BYTES = 8192, 64 << 20
#: Counted terms and dense slots that a task holds before it hands them on.
_TERMS, _SLOTS = 1 << 19, 1 << 23
#: Terms are runs of ASCII letters and non-ASCII characters; only A-Z are put in lower case.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_PARTS = 10 ** 9


def terms(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _marks(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each word; the first is also what Spark's xxhash64 gives."""
    return (np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)),
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))


def _slot(first: np.ndarray, second: np.ndarray, shift: np.ndarray, size: np.ndarray) -> np.ndarray:
    mixed = first + shift.astype(np.uint64) * second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % size.astype(np.uint64)).astype(np.int64)


def _bucket(first: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return ((first >> np.uint64(32)) % buckets.astype(np.uint64)).astype(np.int64)


def perfect_hash(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Shifts of the buckets, and the slot that they give each of the distinct ``words``.

    Words fall into buckets. Full buckets come first; each tries shifts until all its words
    have free slots. A bucket with a single word names its slot outright, as a negative shift.
    """
    size = np.array(len(words))
    first, second = _marks(words)
    bucket = _bucket(first, np.maximum(size // 2, 1))
    shifts, slots = np.zeros(max(len(words) // 2, 1), np.int32), np.zeros(len(words), np.int64)
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    free = np.ones(len(words), bool)
    for group in sorted(groups, key=len, reverse=True):
        if len(group) == 1:
            break
        for start in itertools.count(0, 64):
            tried = np.arange(start, start + 64)
            found = _slot(first[group], second[group], tried[:, None], size)
            fits = free[found].all(axis=1) & (np.diff(np.sort(found, axis=1), axis=1) > 0).all(axis=1)
            if fits.any():
                best = int(fits.argmax())
                shifts[bucket[group[0]]], slots[group] = start + best, found[best]
                free[found[best]] = False
                break
    alone = np.array([g[0] for g in groups if len(g) == 1], np.int64)
    slots[alone] = np.flatnonzero(free)
    shifts[bucket[alone]] = -1 - slots[alone]
    return shifts, slots


class TermSlots:
    """The perfect hashes of some shards, joined so that all words of a text are looked up at once.

    ``shards`` has lang, shard, shards (how many the language has), shifts and terms, by slot.
    """

    def __init__(self, shards: pa.Table) -> None:
        self.lang, self.shard = shards["lang"].to_pylist(), shards["shard"].to_numpy()
        sizes, buckets = (pc.list_value_length(shards[c]).to_numpy() for c in ("terms", "shifts"))
        self.sizes, self.buckets = sizes, buckets
        self.first_slot, self.first_bucket = np.cumsum(sizes) - sizes, np.cumsum(buckets) - buckets
        self.shifts = pc.list_flatten(shards["shifts"]).to_numpy()
        self.terms = pc.list_flatten(shards["terms"]).combine_chunks().cast(pa.large_binary())
        self.of: dict[str, np.ndarray] = {}
        for row, (lang, shard, n) in enumerate(zip(self.lang, self.shard, shards["shards"].to_pylist())):
            self.of.setdefault(lang, np.full(n, -1))[shard] = row

    def slots(self, lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ``words`` were kept, and the slot of each of these among all slots."""
        shards = self.of.get(lang)
        if shards is None or not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first, second = _marks(words)
        row = shards[(first & np.uint64(len(shards) - 1)).astype(np.int64)]
        here = np.flatnonzero(row >= 0)
        row, first, second = row[here], first[here], second[here]
        shift = self.shifts[self.first_bucket[row] + _bucket(first, self.buckets[row])].astype(np.int64)
        slot = self.first_slot[row] + np.where(shift < 0, -1 - shift, _slot(first, second, shift, self.sizes[row]))
        stored = self.terms.take(pa.array(slot))
        same = pc.equal(stored, pa.array(words, pa.large_binary()).take(pa.array(here))).to_numpy(zero_copy_only=False)
        return here[same], slot[same]


def kept_terms(docs: DataFrame) -> DataFrame:
    """lang and term of every term in at least ``LEAST_DOCUMENTS`` documents of the language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def hand_on() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                    pa.array(list(counts.values()), pa.int64())], names=["lang", "term", "n"])
            found.clear()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), as_bytes(batch["text"])):
                found[lang].update(set(terms(text)))
            if sum(map(len, found.values())) > _TERMS:
                yield from hand_on()
        yield from hand_on()
    counts = docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS).select("lang", "term")


def hash_terms(kept: DataFrame) -> DataFrame:
    """The perfect hash of every shard of each language's terms, and the ``part`` in which it is sent."""
    def build(shard: pa.Table) -> pa.Table:
        words = shard["term"].cast(pa.binary()).to_pylist()
        shifts, slots = perfect_hash(words)
        by_slot = shard["term"].take(pa.array(np.argsort(slots))).to_pylist()
        return pa.table({"lang": shard["lang"][:1], "shard": shard["shard"][:1], "shards": shard["shards"][:1],
                         "size": pa.array([sum(map(len, words)) + 16 * len(words)], pa.int64()),
                         "shifts": pa.array([shifts.tolist()], pa.list_(pa.int32())),
                         "terms": pa.array([by_slot], pa.list_(pa.string()))})
    sizes = written(kept.groupBy("lang").agg(F.count("*").alias("n")).select("lang", F.pow(
        F.lit(2), F.ceil(F.log2(F.greatest(F.col("n") / SHARD_TERMS, F.lit(1))))).cast("int").alias("shards")), "term-shards")
    dealt = kept.join(sizes, "lang").withColumn("shard", F.xxhash64("term").bitwiseAND(F.col("shards") - 1).cast("int"))
    hashes = written(dealt.groupBy("lang", "shard").applyInArrow(
        build, "lang string, shard int, shards int, size long, shifts array<int>, terms array<string>"), "term-hashes")
    # One row for each shard, so few rows are put in order.
    parts = hashes.select("lang", "shard", F.floor(F.sum("size").over(Window.orderBy("lang", "shard")) / SENT_BYTES)
                          .cast("int").alias("part"))
    return written(hashes.join(parts, ["lang", "shard"]), "term-hashes")


def count_terms(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """How often each source holds each kept term: lang, shard, source, slot and n."""
    columns = ["lang", "shard", "shards", "shifts", "terms"]

    def one_part(part: int) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(hashes.where(F.col("part") == part).select(columns).toArrow())

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = TermSlots(shared.value)
            slots = len(index.terms)
            dense: dict[tuple, np.ndarray] = {}

            def hand_on() -> Iterator[pa.RecordBatch]:
                for (lang, source), counts in dense.items():
                    at = np.flatnonzero(counts)
                    row = np.searchsorted(index.first_slot, at, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(at), pa.string()), pa.array(index.shard[row], pa.int32()),
                         pa.array([source] * len(at), pa.string()), pa.array(at - index.first_slot[row], pa.int32()),
                         pa.array(counts[at], pa.int64())], names=["lang", "shard", "source", "slot", "n"])
                dense.clear()
            for batch in batches:
                found: dict[tuple, Counter] = defaultdict(Counter)
                for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), as_bytes(batch["text"])):
                    found[lang, source].update(terms(text))
                for (lang, source), counts in found.items():
                    words, at = index.slots(lang, list(counts))
                    if len(at):
                        if (lang, source) not in dense:
                            if (len(dense) + 1) * slots > _SLOTS:
                                yield from hand_on()
                            dense[lang, source] = np.zeros(slots, np.int64)
                        dense[lang, source][at] += np.fromiter(counts.values(), np.int64, len(counts))[words]
            yield from hand_on()
        return docs.mapInArrow(count, "lang string, shard int, source string, slot int, n long")
    parts = [r["part"] for r in hashes.select("part").distinct().collect()]
    counts = reduce(DataFrame.unionByName, map(one_part, parts)) if parts else docs.sparkSession.createDataFrame(
        [], "lang string, shard int, source string, slot int, n long")
    return written(counts.groupBy("lang", "shard", "source", "slot").agg(F.sum("n").alias("n")), "term-counts")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(a billion * (count + 1) / total), three digits at a time so that no product overflows."""
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest = rest % total
    return share + 1


def _divergence(share: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (share - other) ** 2 // other


def compare_shard(counts: pa.Table, shard: pa.Table) -> pa.Table:
    """Divergences in one shard: of each source from each other one, summed over the shard's terms, and of
    its most divergent terms from the language."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()),
                        ("value", pa.int64())])
    row = shard.to_pylist()[0]
    words, kept = np.array(row["terms"], object), row["kept"]
    names, totals = [g["source"] for g in row["groups"]], np.array([g["total"] for g in row["groups"]], np.int64)
    place = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(names), len(words)), np.int64)
    source = np.array([place[s] for s in counts["source"].to_pylist()], np.int64)
    table[source, counts["slot"].to_numpy()] = counts["n"].to_numpy()
    share = shares(table, (totals + kept)[:, None])
    usual = shares(table.sum(axis=0), np.array(totals.sum() + kept))
    by_name = np.empty(len(words), np.int64)
    by_name[np.array(sorted(range(len(words)), key=lambda i: words[i].encode()))] = np.arange(len(words))
    out: list[tuple] = []
    for i, name in enumerate(names):
        apart = _divergence(share[i], share).sum(axis=1).tolist()
        out += [(name, "pair", other, value) for other, value in zip(names, apart) if other != name]
        more = np.flatnonzero((table[i] > 0) & (share[i] > usual))
        values = _divergence(share[i][more], usual[more])
        top = np.lexsort((by_name[more], -values))[:RANKS]
        out += [(name, "term", word, value) for word, value in zip(words[more[top]], values[top].tolist())]
    source, part, item, value = zip(*out) if out else ([], [], [], [])
    return pa.table([[row["lang"]] * len(out), source, part, item, value], schema=schema)


def compare_sources(docs: DataFrame) -> DataFrame:
    """Ranked divergences of every source: lang, source, part, item, value and rank.

    Part ``pair`` has every other source of the language, part ``term`` the terms that the source uses more than
    the language does.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    hashes = hash_terms(written(kept_terms(docs), "kept-terms"))
    counts = count_terms(docs, hashes)
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = written(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"]),
                     "source-totals")
    languages = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("groups")).join(
        hashes.groupBy("lang").agg(F.sum(F.size("terms")).alias("kept")), "lang")
    shards = hashes.select("lang", "shard", "terms").join(languages, "lang")
    found = (counts.groupBy("lang", "shard").cogroup(shards.groupBy("lang", "shard"))
             .applyInArrow(compare_shard, "lang string, source string, part string, item string, value long"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    none = others.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = found.unionByName(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= RANKS))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of every source of ``documents`` are from its language's and from other sources'."""
    return compare_sources(table(spark, data_dir, "documents"))
