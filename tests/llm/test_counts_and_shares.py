"""Token lengths, source mixing, text rules and sharding; all texts are made up here."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from vacancyscope.llm import mixture, sharding, text_outliers, token_lengths

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def _rows() -> list[tuple]:
    random.seed(6)
    rows = []
    for i in range(900):
        n = random.choice([1, 12, 40, 90, 200])
        source = random.choice(["a", "a", "a", "a", "b", "c", None, "Z"])
        rows.append((i, " ".join(random.choice("abcdefgh") * 4 + str(random.randrange(10**6)) for _ in range(n)), "en", source, "x"))
    return rows + [(900, None, None, None, None), (901, "", "en", "empty", None), (5, "again", "en", "b", "x"), (5, "again", "en", "b", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(6).persist()


def test_length_table_answers_every_limit(spark):
    counts = [3, 3, 0, 10, 7, 7, 7]
    table = token_lengths.length_table(spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "doc_id long, n_tokens long"))
    for r in table.collect():
        limit = r["n_tokens"]
        assert r["documents"] == counts.count(limit) and r["longer"] == sum(n > limit for n in counts)
        assert r["kept_tokens"] == sum(min(n, limit) for n in counts)
        assert r["quantile"] == pytest.approx(sum(n <= limit for n in counts) / len(counts))


def test_token_counts_of_whole_texts(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_lengths.VOCABULARY)
    found = {r["doc_id"]: r["n_tokens"] for r in token_lengths.token_counts(docs, vocabulary).collect()}
    assert found[900] == found[901] == 0 and found[5] >= 1
    assert all(found[i] >= len((text or "").split()) for i, text, *_ in _rows()[:900] if i != 5)


def _shared(sizes: dict, weights: tuple) -> dict:
    """Targets by handing out again, round by round, what sources at their limit leave over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        level = left / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and weight[s] * level > 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in full else weight[s] * level for s in order}
        full |= more


@pytest.mark.parametrize("block_rows", [100_000, 50])
def test_mixture_reaches_its_targets(docs, monkeypatch, block_rows):
    monkeypatch.setattr(mixture, "BLOCK_ROWS", block_rows)
    taken = mixture.mix_sources(docs, ["doc_id", "source"]).collect()
    assert len(taken) == len(_rows())
    sizes, words, targets = Counter(), Counter(), {}
    for r in taken:
        source = r["doc"]["source"]
        sizes[source] += r["size"]
        words[source] += r["size"] * r["copies"]
        targets[source] = r["target"]
        assert 0 <= r["copies"] <= 3
    expected = _shared(dict(sizes), mixture.WEIGHTS)
    assert targets == pytest.approx(expected)
    assert all(abs(words[s] - targets[s]) <= max(250, 0.1 * targets[s]) for s in targets)
    again = mixture.mix_sources(docs.repartition(3), ["doc_id", "source"]).collect()
    key = lambda rows: Counter((r["doc"]["doc_id"], r["copies"]) for r in rows)
    assert key(taken) == key(again)
    assert mixture.mixed_documents(docs).columns == docs.columns


def test_large_documents_leave_the_target_in_reach(spark):
    """One document is most of its source, or larger than what the mix may take."""
    random.seed(9)
    sizes = {"a": [30] * 40, "b": [5000] + [20] * 300, "c": [6000, 2500, 10, 10], "d": [900] * 12, "e": [1, 2], "f": [0, 0]}
    rows = [(100 * i + k, "w " * n, source) for i, (source, own) in enumerate(sizes.items()) for k, n in enumerate(own)]
    taken = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["source"]).collect()
    words, targets = Counter(), {}
    for r in taken:
        words[r["doc"]["source"]] += r["size"] * r["copies"]
        targets[r["doc"]["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    for source, own in sizes.items():
        assert abs(words[source] - targets[source]) <= max(0.1 * targets[source], sorted(own)[len(own) // 2] / 2), source


def _statistics(text: str | None) -> tuple:
    words = (text or "").split()
    often = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if often[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_statistics_and_verdicts(spark):
    random.seed(8)
    line = lambda n: " ".join("".join(random.choices("etaoinshr", k=random.randint(2, 8))) for _ in range(n))
    rows = [(i, f"{line(60)}\n{line(40)}", "en", random.choice("ab")) for i in range(200)]
    odd = [(500, " ".join(w + "%%%" for w in line(80).split()), "en", "a"), (501, (line(9) + "\n") * 12, "en", "a"),
           (502, None, "en", "a"), (503, " \n ", None, None), (504, line(50), None, None), (505, line(20_000), "en", "b"),
           (506, "a b c d e f a b c d e g h i " + line(90), "en", "b"), (507, "\t a b # c\x0bd\n\n", "en", "b")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r for r in text_outliers.judge_documents(docs, ["doc_id"]).collect()}
    for doc_id, text, *_ in rows + odd:
        r = found[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _statistics(
            (text or "").replace(" ", "_")), doc_id
    assert all(found[i]["kept"] for i, *_ in rows) and found[504]["kept"]
    assert not any(found[i]["kept"] for i in (500, 501, 502, 503, 507))
    assert text_outliers.judge_documents(docs.limit(0), ["doc_id"]).count() == 0


def test_outliers_of_small_sources(spark):
    """Texts full of symbols are made up here: alone in their source, and in a language of few documents."""
    random.seed(4)
    line = lambda mark: " ".join("".join(random.choices("etaoinshr", k=random.randint(2, 8))) + mark for _ in range(90))
    rows = [(i, line(""), "en", "large") for i in range(60)] + [(100 + i, line(""), "en", f"small {i}") for i in range(9)]
    rows += [(200, line("%%%"), "en", "alone"), (201, line("%%%"), "fr", "alone"), (202, line(""), "fr", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = text_outliers.judge_documents(docs, ["doc_id"]).collect()
    assert len(found) == len(rows) and {r["doc_id"] for r in found if not r["kept"]} == {200, 201}


def test_shards_are_even_and_gapless(docs):
    placed = sharding.shard_documents(docs, ["doc_id", "size"], 5).collect()
    assert len(placed) == len(_rows())
    load, places = Counter(), defaultdict(list)
    for r in placed:
        load[r["shard"]] += r["size"]
        places[r["shard"]].append(r["position"])
    assert max(load.values()) - min(load.values()) <= 0.02 * max(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.shard_documents(docs.limit(0), ["doc_id"]).count() == 0


def test_next_run_starts_from_the_stored_map(docs, tmp_path):
    """A second collection, with half the documents and one more shard, hardly moves what stays."""
    maps = f"{tmp_path}/maps"
    place = lambda rows: {(r["doc"]["doc_id"], r["text_crc32"]): r["shard"] for r in rows.collect()}
    first = place(sharding.shard_documents(docs, ["doc_id"], 4, maps))
    same = place(sharding.shard_documents(docs, ["doc_id"], 4, maps))
    half = place(sharding.shard_documents(docs.where("doc_id % 2 = 0"), ["doc_id"], 4, maps))
    grown = place(sharding.shard_documents(docs, ["doc_id"], 5, maps))
    assert same == first and sharding.newest_map(docs.sparkSession, maps)[0] == 4
    assert sum(first[d] != shard for d, shard in half.items()) < 0.2 * len(half)
    assert set(grown.values()) == set(range(5)) and sum(first[d] != shard for d, shard in grown.items()) < 0.4 * len(grown)


def test_rebalancing_moves_few_slots(docs, tmp_path):
    first = sharding.plan_shards(sharding.slot_sizes(docs), 4)
    grown = sharding.plan_shards(first, 5)
    moved = [b for a, b in zip(first, grown) if a.shard != b.shard]
    assert len(moved) < 0.3 * len(first)
    load = Counter()
    for slot in grown:
        load[slot.shard] += slot.size
    assert len(load) == 5 and max(load.values()) <= 1.02 * min(load.values())
    stored = sharding.store_map(docs.sparkSession, grown, str(tmp_path), 2)
    again = sharding.slot_sizes(docs, stored)
    assert [(s.slot, s.shard) for s in again] == [(s.slot, s.shard) for s in grown]


def test_estimates_do_not_depend_on_other_groups(spark):
    """A skewed group settles later than thousands of even ones beside it."""
    rng = np.random.default_rng(1)
    late = [("late", [*map(float, x)]) for x in rng.lognormal(0, 1, (400, 5)) * [1, 2, 3, 4, 5]]
    even = [(f"even {i % 40}", [*map(float, x)]) for i, x in enumerate(rng.normal(0, 3, (1600, 5)))]
    alone, beside = (text_outliers.usual_documents(spark.createDataFrame(rows, "group string, x array<double>"))
                     .where("group = 'late'").first() for rows in (late, late + even))
    assert np.allclose(alone["centre"], beside["centre"]) and alone["volume"] == pytest.approx(beside["volume"])
