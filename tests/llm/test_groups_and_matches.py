"""SimHash groups and benchmark passages against plain searches; all texts are made up here."""

import random
import re

import xxhash

import corpus_pipeline
from vacancyscope.llm import decontaminate, simhash

SCHEMA = "doc_id long, text string"


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    marks = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(m >> b & 1 for m in marks) > len(marks))


def test_groups_match_all_comparisons(spark):
    random.seed(5)
    words = [f"v{i}" for i in range(300)]
    rows = [(i, " ".join(random.choices(words, k=random.randint(1, 40)))) for i in range(150)]
    for i in range(60):
        text = random.choice(rows)[1].split() * 6
        text[random.randrange(len(text))] = "Changed"
        rows += [(1000 + i, " ".join(text)), (2000 + i, " ".join(text + ["end"]).upper())]
    rows += [(5000, None), (5001, ""), (5002, rows[0][1])]
    marks = {i: _fingerprint(t) for i, t in rows}
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r["doc_id"]: (r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in found} == {
        i: (marks[i], group[i]) for i in marks}
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, a shared id, and groups in which no row has an id."""
    rows = [(1, "a b c d")] * 3 + [(2, "a b c d"), (None, "a b c d"), (3, "e f g h"), (3, "i j k l")]
    rows += [(None, "m n o p")] * 2 + [(None, "q r s t")] * 2 + [(None, None), (None, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [
        (0, ""), (0, "m n o p"), (0, "q r s t"), (1, "a b c d"), (3, "e f g h"), (3, "i j k l")]


def test_vantage_tree_finds_every_close_pair(spark):
    """A sample of many fingerprints, so that the tree has several levels and boundary rings."""
    random.seed(9)
    marks = {random.getrandbits(64) for _ in range(3000)}
    pairs = {(m, m ^ 1 << random.randrange(64) ^ 1 << random.randrange(64)) for m in random.sample(sorted(marks), 500)}
    marks |= {b for _, b in pairs}
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    links = simhash.close_links(spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long"), 2).collect()
    linked = {frozenset((r["a"], r["b"])) for r in links}
    assert all(a == b or frozenset((signed(a), signed(b))) in linked for a, b in pairs)


def test_long_chains_are_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200), (200, 150)], "a long, b long")
    roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {150: 100, 200: 100}


def test_benchmark_passages_and_offsets(spark, monkeypatch):
    item = "one two THREE four five, six seven eight nine ten eleven twelve"
    docs = [(1, f"Before. ÉTÉ {item.upper()} after"), (2, "one two three four five six seven eight nine"),
            (3, "so: Short-answer!"), (4, None), (5, ""), (6, item + " " + item)]
    benchmark = [(7, item), (8, "short answer"), (9, None), (10, " - "), (11, item), (None, "ÉTÉ one")]
    docs = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()}
    assert {i: (r["n_words"], len(r["hits"]), r["items"]) for i, r in found.items()} == {
        1: (15, 13, ["", "11", "7"]), 2: (9, 0, []), 3: (3, 2, ["8"]), 4: (0, 0, []), 5: (0, 0, []),
        6: (24, 24, ["11", "7"])}
    text = f"Before. ÉTÉ {item.upper()} after"
    (span,) = found[1]["spans"]
    assert re.fullmatch("ÉTÉ ONE.*TWELVE", text[span["start"]:span["end"]])
    monkeypatch.setattr(decontaminate, "PART_WORDS", 5)
    parts = {r["doc_id"]: r for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()}
    assert {i: (r["n_words"], r["hits"], r["items"]) for i, r in parts.items()} == {
        i: (r["n_words"], r["hits"], r["items"]) for i, r in found.items()}


def test_benchmark_rows_without_own_ids(spark, monkeypatch):
    """Each row is searched by itself, whatever the size of the benchmark."""
    item = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(None, item), (None, item.replace("one", "none").replace("six", "sixth")), (4, item), (4, item), (4, "clean")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    benchmark = spark.createDataFrame([(1, item), (2, "four five six"), (3, "seven eight"), (4, "none")], "item_id long, text string")
    plain = lambda found: sorted(map(str, found.collect()))
    whole = plain(decontaminate.find_benchmark_passages(docs, benchmark))
    assert len(whole) == len(rows)
    monkeypatch.setattr(decontaminate, "PART_WORDS", 3)
    assert plain(decontaminate.find_benchmark_passages(docs, benchmark)) == whole


def test_clean_rows_stay_beside_leaked_ones(spark, tmp_path):
    """A clean row stays, though one with the same id, or also without one, holds a passage."""
    item = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(None, item), (None, "nothing of it"), (4, item), (4, "clean")]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert {tuple(r) for r in clean} == {rows[1], rows[3]} and len(clean) == 2
