"""Finds benchmark questions and answers inside documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words; each word of the benchmark has a number, and
every run of ``width`` of an item's words is one pattern. A single pass over a
document's word numbers then reports all patterns at once, and word positions lead back
to character offsets in the original text.

The automaton is sent to every task, so its size is checked first: a benchmark of more
than ``PART_WORDS`` words is split over several automata that are run one after another.
Rows are numbered for that, and each row's findings are merged by its number, so the result
has one row for each document whatever the size of the benchmark.

Defined results for odd input: null and empty texts have no words; an item shorter than
``width`` is one pattern, an item without words none; equal items are all reported; an
item without an id goes under the empty id. Rows that share an id, or have none, are each
searched by their own text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.llm.repeats import as_bytes, numbers
from vacancyscope.llm.stages import table, written

#: Benchmark words in one automaton, about 1 GB of memory at ten words a pattern at most.
PART_WORDS = 1_000_000
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                for c in range(256))
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_SPAN = "struct<start:int,end:int>"
_FOUND = f"struct<n_words:long,hits:array<int>,spans:array<{_SPAN}>,items:array<string>>"


def words(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_NORMAL).split()


def _automaton(items: list[tuple[str, bytes]], width: int) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    known: dict[bytes, int] = {}
    patterns: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        line = tuple(known.setdefault(w, len(known) + 1) for w in words(text))
        for at in range(max(1, len(line) - width + 1) if line else 0):
            patterns.setdefault(line[at:at + width], set()).add(item)
    machine = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, ids in patterns.items():
        machine.add_word(pattern, (len(pattern), sorted(ids)))
    machine.make_automaton()
    return known, machine


def _spans(text: bytes, at: np.ndarray) -> list[dict[str, int]]:
    """Character spans of the runs of neighbouring words among the word positions ``at``."""
    if not len(at):
        return []
    places = [m.span() for m in _WORD.finditer(text.decode())]
    heads = at[np.concatenate(([True], np.diff(at) > 1))]
    tails = at[np.concatenate((np.diff(at) > 1, [True]))]
    return [{"start": places[a][0], "end": places[b][1]} for a, b in zip(heads, tails)]


def _scan(docs: DataFrame, items: list[tuple[str, bytes]], width: int) -> DataFrame:
    """All columns of ``docs`` and what was ``found`` in each row's text."""
    shared = docs.sparkSession.sparkContext.broadcast(_automaton(items, width))

    def find(text: bytes, known: dict, machine: ahocorasick.Automaton) -> tuple:
        line = tuple(map(known.get, words(text), _zeros()))
        hit, found = np.zeros(len(line), bool), set()
        if any(line) and len(machine):
            for last, (size, ids) in machine.iter(line):
                hit[last + 1 - size:last + 1] = True
                found.update(ids)
        at = np.flatnonzero(hit)
        return len(line), at.tolist(), _spans(text, at), sorted(found)

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = [find(text, *shared.value) for text in as_bytes(texts)]
        count, hits, spans, found = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(count, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(spans, _SPANS),
             pa.array(found, pa.list_(pa.string()))], names=["n_words", "hits", "spans", "items"])
    return docs.select("*", scan("text").alias("found"))


def _zeros() -> Iterator[int]:
    while True:
        yield 0


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10,
                            keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row: the ``keep`` columns, n_words, hits (positions of words inside a pattern), their
    character spans in the original text, and the items found."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0]
    parts = 1 + (total or 0) // PART_WORDS
    rows = docs.select(F.struct(*keep).alias("doc"), "text")
    if parts > 1:
        rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    found = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        found.append(_scan(rows if parts == 1 else rows.select("row", "text"),
                           [(r["item"], r["text"].encode()) for r in chosen.toLocalIterator()], width))
    if parts == 1:
        return found[0].select("doc.*", "found.*")

    @F.arrow_udf(f"array<{_SPAN}>")
    def spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array([_spans(text, at) for text, at in zip(as_bytes(texts), numbers(hits))], _SPANS)
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"found.{c}")))).alias(c) for c in ("hits", "items")]
    whole = reduce(DataFrame.unionAll, found).groupBy("row").agg(F.max("found.n_words").alias("n_words"), *merged)
    return rows.join(whole, "row").select("doc.*", "n_words", "hits", spans("text", "hits").alias("spans"), "items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("doc_id").cast("long"), "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
