"""Tells a text's language by hyperdimensional profiles of its letter trigrams.

Every letter has a random vector of +1 and -1. A trigram's vector binds its three
letters' vectors, the first rotated twice and the second once, by multiplication, so
order matters. A text's vector is the sum (bundle) of its trigrams' vectors, a
language's prototype the sum over its training texts. The prototype with the largest
cosine names the language.

Defined results for odd input: a text that is null or has no letter is ``und`` with
score 0, as is everything if there is nothing to learn from; training rows without a
language are skipped; equal cosines go to the language that sorts first.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.llm.stages import table

#: Length of the vectors, letters and texts whose trigrams are bundled at a time, and trigrams bound at a time.
DIMENSIONS, BLOCK, BLOCK_TEXTS, BLOCK_GRAMS = 1024, 1 << 18, 256, 1 << 13
UNKNOWN = "und"
_BITS = 21


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@functools.lru_cache(maxsize=20_000)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _trigrams(text: str) -> np.ndarray:
    """Codes of the letter trigrams; anything between two words is one gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points = np.concatenate(([0], points * _is_letter()[points], [0]))
    points = points[np.concatenate(([True], (points[1:] > 0) | (points[:-1] > 0)))]
    return points[:-2] << 2 * _BITS | points[1:-1] << _BITS | points[2:]


def _bundles(codes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Sum of the trigrams' vectors for each of ``count`` owners."""
    grams, which = np.unique(codes, return_inverse=True)
    letters, index = np.unique(np.stack([grams >> 2 * _BITS, grams >> _BITS, grams]) & (1 << _BITS) - 1,
                               return_inverse=True)
    vectors = np.stack([_letter(c) for c in letters.tolist()])
    first, second, third = index.reshape(3, -1)
    twice, once = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    total = np.zeros((count, DIMENSIONS), np.float32)
    for at in range(0, len(grams), BLOCK_GRAMS):
        part = slice(at, at + BLOCK_GRAMS)
        bound = twice[first[part]] * once[second[part]] * vectors[third[part]]
        here = (which >= at) & (which < at + BLOCK_GRAMS)
        often = np.bincount(owner[here] * len(bound) + which[here] - at, minlength=count * len(bound)).reshape(count, -1)
        total += often.astype(np.float32) @ bound.astype(np.float32)
    return total


def _vectors(texts: list[str | None], owners: list[int], count: int) -> np.ndarray:
    """The bundles of ``count`` owners over all their texts, a block at a time."""
    total = np.zeros((count, DIMENSIONS), np.float32)
    codes, marks, size = [], [], 0

    def add() -> None:
        named, owner = np.unique(np.concatenate(marks), return_inverse=True)
        total[named] += _bundles(np.concatenate(codes), owner, len(named))

    for text, owner in zip(texts, owners):
        for at in range(0, len(text or ""), BLOCK):
            grams = _trigrams(text[at:at + BLOCK + 2])
            if len(grams):
                codes.append(grams)
                marks.append(np.full(len(grams), owner))
                size += len(grams)
            if size >= BLOCK or len(codes) >= BLOCK_TEXTS:
                add()
                codes, marks, size = [], [], 0
    if size:
        add()
    return total


def learn_prototypes(docs: DataFrame, per_language: int = 10_000) -> dict[str, np.ndarray]:
    """One prototype per ``lang``, from about ``per_language`` of its texts, picked by hash.

    Languages are few by nature: the driver holds 4 KB for each, and every task gets their counts.
    """
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    share = docs.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    chosen = (docs.join(F.broadcast(share), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("lang", "text"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, owner = np.unique(batch["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            sums = _vectors(batch["text"].to_pylist(), owner.tolist(), len(langs)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(langs.tolist(), pa.string()), pa.array(sums.tolist(), pa.list_(pa.float64()))],
                                             names=["lang", "bundle"])
    sums = (chosen.mapInArrow(bundle, "lang string, bundle array<double>")
            .select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("bundle")))
    return {r["lang"]: np.array([x["total"] for x in r["bundle"]]) for r in sums.collect()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (the cosine, at least 0) of every text."""
    names = sorted(n for n, v in prototypes.items() if v.any())
    known = np.array([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names]).reshape(len(names), DIMENSIONS)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            vectors = _vectors(texts, list(range(len(texts))), len(texts))
            size = np.linalg.norm(vectors, axis=1)
            near = vectors @ known.T.astype(np.float32) / np.maximum(size, 1)[:, None]
            best = near.argmax(axis=1) if names else np.zeros(len(texts), int)
            found = (size > 0) & bool(names)
            score = np.where(found, near.max(axis=1, initial=0), 0.0).clip(0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([names[b] if f else UNKNOWN for b, f in zip(best, found)], pa.string()),
                 pa.array(score.astype(np.float64))], names=["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(name, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that state one."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    named = identify_language(docs, learn_prototypes(docs.where(~held_out)))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
