"""Word divergence of sources against plain counting; all texts are made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vacancyscope.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, item string, value long"


def _words(text):
    found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in word) for word in found]


def _rows():
    random.seed(4)
    words = [f"{a}{b}É{c}" for a in "abCd" for b in "efgh" for c in "xyz"] + ["the", "OF", "中文", "ß"]
    rows = []
    for i in range(400):
        source = random.choice(["hot"] * 4 + ["b", "c", None, ""])
        own = words if source == "hot" else words[::3]
        text = random.choice([" ", "1", "-"]).join(random.choices(own, k=random.randrange(30))) + f" once{i}"
        rows.append((i, text, random.choice(["en", "en", "de", None]), source, "x", 1))
    # A source without any term, languages without kept terms, and a very long term in three documents.
    return rows + [(400, "123 456", "en", "digits", "x", 1), (401, None, "en", "nothing", "x", 1), (402, "Solo", "xx", "a", "x", 1),
                   (403, "", "xx", "b", "x", 1)] + [(404, "ü" * 70_000, "de", "c", "x", 1)] * 3


def _expected(rows):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        documents[lang or ""].update(set(_words(text)))
        counts[lang or "", source or ""].update(_words(text))
    for lang, found in documents.items():
        kept = [w for w, n in found.items() if n >= 3]
        own = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[w] for w in kept) + len(kept)
            return [1 + 10**9 * (count[w] + 1) // total for w in kept]
        usual, share = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for s, mine in share.items():
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(mine, share[o])), o.encode()) for o in share if o != s]
            more = [(-((p - q) ** 2 // q), w.encode()) for w, p, q in zip(kept, mine, usual) if own[s][w] and p > q]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(more)[:source_divergence.RANKS])):
                yield from ((lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(values))


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_plain_counting(spark, tmp_path, monkeypatch, small):
    if small:  # several shards for each language, sent in several parts
        monkeypatch.setattr(source_divergence, "SHARD_TERMS", 8)
        monkeypatch.setattr(source_divergence, "SENT_BYTES", 600)
        monkeypatch.setattr(source_divergence, "RANKS", 5)
    spark.createDataFrame(_rows(), SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = source_divergence.source_divergence(spark, str(tmp_path)).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, found.collect())) == sorted(_expected(_rows()))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert source_divergence.source_divergence(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("n", [1, 2, 3, 7, 500, 9000])
def test_perfect_hash_uses_each_slot_once(n):
    shifts, slots = source_divergence.perfect_hash([f"term{i}".encode() for i in range(n)])
    assert sorted(slots.tolist()) == list(range(n)) and len(shifts) == max(n // 2, 1)


def test_shares_are_exact_for_large_counts():
    counts = [0, 1, 10**13, 7 * 10**14 + 1]
    total = 9 * 10**14 + 7
    found = source_divergence.shares(np.array(counts), np.array(total))
    assert found.tolist() == [1 + 10**9 * (n + 1) // total for n in counts]
