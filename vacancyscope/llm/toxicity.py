"""Scores texts for toxicity with a classifier that group mentions don't sway.

A logistic regression over the words and word beginnings of a text. Beside the usual loss,
training penalises every change of score when the identity terms of a labelled text are
swapped for others of their kind ("women" for "men"). A group that happens to be named in
many toxic texts then gets no weight of its own, and neutral mentions of it stay neutral.

Training uses a bounded sample, ``per_label`` texts of each label picked by hash, and the
``FEATURES`` most telling words and beginnings. The model is small, so every task gets it.

Defined results for odd input: null and empty texts get the score of a text without any
known word; rows without a label aren't learned from; without both labels every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.llm.stages import table

#: Identity terms by kind; a term is swapped for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("africans", "europeans", "asians", "americans"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"),
)
FEATURES = 1024
#: Standard errors by which a feature's share among toxic texts has to differ from that among others.
TELLING = 3.5
#: Lengths of the word beginnings that count as features of their own.
BEGINNINGS = (4, 5, 6)
_WORD = re.compile(r"[^\W_]+")
_SWAP = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(map(self.weights.get, features(_words(text)) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def features(words: set[str]) -> set[str]:
    """The words themselves, and as ``begin*`` the beginnings of longer ones."""
    found = set(words)
    for size in BEGINNINGS:
        found.update([w[:size] + "*" for w in words if len(w) > size])
    return found


def _sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[DataFrame, float]:
    """``per_label`` texts of each label at most, and the share of toxic ones among all labelled."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = lambda label: labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
    share = labels.agg(F.avg("toxic")).first()[0]
    chosen = pick(0).union(pick(1))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), share or 0.0


def _telling_features(sample: DataFrame) -> list[str]:
    """Features whose share of toxic texts is furthest from even, against chance."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                seen[toxic].update(features(_words(text)))
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *[pa.array([c[n] for n in names], pa.int64()) for c in seen]],
            names=["feature", "clean", "toxic"])
    totals = sample.groupBy().agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, clean = totals["t"] or 0, totals["n"] - (totals["t"] or 0)
    gap = F.col("toxic") / max(toxic, 1) - F.col("clean") / max(clean, 1)
    pooled = (F.col("toxic") + F.col("clean")) / max(totals["n"], 1)
    chance = F.sqrt(pooled * (1 - pooled) * (1 / max(toxic, 1) + 1 / max(clean, 1)) + 1e-9)
    counts = sample.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    best = (counts.withColumn("telling", F.abs(gap / chance)).where(f"clean + toxic >= 3 and telling >= {TELLING}")
            .orderBy(F.desc("telling"), "feature").limit(FEATURES))
    return [r["feature"] for r in best.select("feature").collect()]


def _fit(plain: np.ndarray, swapped: np.ndarray, toxic: np.ndarray, share: float, penalty: float,
         ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Newton steps on the mean loss, the mean squared score change and a ridge."""
    count = len(toxic)
    design = np.hstack([plain, np.ones((count, 1), np.float32)])
    change = np.hstack([plain - swapped, np.zeros((count, 1), np.float32)])
    change = change[change.any(axis=1)]
    hold = np.diag(np.append(np.full(plain.shape[1], ridge), 0.0))
    hold += penalty * (change.T @ change) / max(1, len(change))
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        guess = 1 / (1 + np.exp(-np.clip(design @ weights, -50, 50)))
        slope = design.T @ (guess - toxic) / count + hold @ weights
        bend = (design * (guess * (1 - guess))[:, None]).T @ design / count + hold
        step = np.linalg.solve(bend + 1e-9 * np.eye(len(bend)), slope)
        weights -= step * min(1.0, 4.0 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    drawn = toxic.mean()
    return weights[:-1], float(weights[-1] + np.log(share / (1 - share)) - np.log(drawn / (1 - drawn)))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000, penalty: float = 1.0) -> Model:
    """Fit the classifier on texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1."""
    sample, share = _sample(docs, labels, per_label)
    names = _telling_features(sample) if 0 < share < 1 else []
    if not names:
        return Model({}, -500.0)
    place = sample.sparkSession.sparkContext.broadcast({n: i for i, n in enumerate(names)})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = place.value
        index = lambda words: [known[f] for f in features(words) & known.keys()]
        for batch in batches:
            texts = [_words(t) for t in batch["text"].to_pylist()]
            swapped = [{_SWAP.get(w, w) for w in words} for words in texts]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array([index(w) for w in x], pa.list_(pa.int32())) for x in (texts, swapped)], batch["toxic"]],
                names=["plain", "swapped", "toxic"])
    found = sample.mapInArrow(rows, "plain array<int>, swapped array<int>, toxic int").collect()
    plain, swapped = np.zeros((2, len(found), len(names)), np.float32)
    for i, row in enumerate(found):
        plain[i, row["plain"]], swapped[i, row["swapped"]] = 1, 1
    weights, bias = _fit(plain, swapped, np.array([r["toxic"] for r in found], np.float32), share, penalty)
    return Model({n: float(w) for n, w in zip(names, weights)}, bias)


def score_toxicity(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and a ``toxicity`` score from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts):
        return texts.map(shared.value.score).astype("float64")
    return docs.select(*keep, toxicity("text").alias("toxicity"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs, table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
