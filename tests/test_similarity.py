"""Near-duplicate pairs against a brute-force Jaccard over all pairs.

The documents are made-up word sequences built by the test.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

from vacancyscope.operators import similarity, vacancies
from vacancyscope.operators.groups import connected_groups
from vacancyscope.sources.tables import SearchTerms


def _docs():
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    base = [rng.choice(vocab) for _ in range(300)]
    other = [rng.choice(vocab) for _ in range(300)]
    docs = {
        "A001": base,
        "A002": list(base),                       # exact copy
        "A003": list(base),                       # exact copy
        "A004": base[:150] + ["edit"] + base[151:],  # one word changed
        "A005": base[:200] + other[:100],         # about half shared
        "B001": other,
        "B002": other[:299] + ["tail"],
        "C001": ["short", "text"],                # fewer than five words: no shingles
        "D001": [rng.choice(vocab) for _ in range(300)],
    }
    return {k: "<p>" + " ".join(v) + "</p>" for k, v in docs.items()}


def _brute(texts):
    sets = {}
    for name, text in texts.items():
        words = re.findall(r"[^\W_]+", re.sub(r"<[^>]*>", "", text).lower())
        if len(words) >= 5:
            sets[name] = {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        out[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    return out


def test_pairs_match_brute_force(spark):
    texts = _docs()
    docs = spark.createDataFrame(sorted(texts.items()), "filename string, text string")
    got = {(r.filename_a, r.filename_b): r.similarity
           for r in similarity.near_duplicate_pairs(similarity.shingle_sets(docs)).collect()}
    want = _brute(texts)
    for pair, j in want.items():
        if j >= 0.9:
            assert pair in got, pair
        if j < 0.7:
            assert pair not in got, pair
    for pair, s in got.items():
        assert abs(s - want[pair]) <= 1e-9
    assert ("A001", "A002") in got and ("A002", "A003") in got
    assert len(got) == len(set(got))


def test_hot_groups_are_split(spark):
    texts = _docs()
    docs = spark.createDataFrame(sorted(texts.items()), "filename string, text string")
    sets = similarity.shingle_sets(docs)
    plain = {tuple(r) for r in similarity.near_duplicate_pairs(sets).collect()}
    salted = {tuple(r) for r in similarity.near_duplicate_pairs(sets, block=1).collect()}
    assert plain == salted


def test_pairs_within_groups(spark):
    rows = [("g1", f"k{i:02d}") for i in range(12)] + [("g2", "x"), ("g2", "y"), ("g3", "z")]
    df = spark.createDataFrame(rows, "g string, k string")
    want = {("k%02d" % i, "k%02d" % j) for i in range(12) for j in range(i + 1, 12)} | {("x", "y")}
    for block in (100, 2):
        got = [(r.k_a, r.k_b) for r in similarity.pairs_within(df, ["g"], "k", block=block).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_short_pages_are_compared_as_strictly(spark):
    """Short made-up pages with one phrase in common: near copies are found, and nothing else becomes a candidate."""
    rng = random.Random(3)
    pages = {f"P{i:04d}": "apply now via our web site " + " ".join(f"{rng.randrange(10**6)}" for _ in range(18)) for i in range(2000)}
    pages |= {f"Q{i:04d}": pages[f"P{i:04d}"] + " x" for i in range(100)}
    docs = spark.createDataFrame(sorted(pages.items()), "filename string, text string")
    sets = similarity.shingle_sets(docs).withColumnRenamed("filename", "set_id")
    keys = [tuple(r.k) for r in sets.select(similarity.band_keys("shingles", 20, 5).alias("k")).collect()]
    shared = sum(len(list(own)) - 1 for band in range(20) for _, own in itertools.groupby(sorted(k[band] for k in keys)))
    assert shared <= 100 * 20
    found = {(r.filename_a, r.filename_b) for r in similarity.near_duplicate_pairs(similarity.shingle_sets(docs)).collect()}
    assert found == {(f"P{i:04d}", f"Q{i:04d}") for i in range(100)}


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(40)]
    rows = chain + [(100, 101), (102, 101), (7, 5), (200, 200)]
    random.Random(1).shuffle(rows)
    found = {r.node: r.root for r in connected_groups(spark.createDataFrame(rows, "a int, b int"), "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100, 200: 200}
    assert connected_groups(spark.createDataFrame([], "a int, b int"), "a", "b").collect() == []


def test_reposts(spark):
    texts = _docs() | {f"Z{i:04d}": "<p>this vacancy is closed now</p>" for i in range(3000)} | {"C002": "", "C003": "short text"}
    docs = spark.createDataFrame(sorted(texts.items()), "filename string, text string")
    groups = similarity.repost_groups(docs, similarity.shingle_sets(docs))
    found = {r.filename: (r.group_id, r.n_adverts) for r in groups.collect()}
    assert found == ({f"A00{i}": ("A001", 4) for i in range(1, 5)} | {n: (n, 1) for n in ("A005", "C001", "C002", "C003", "D001")}
                     | {"B001": ("B001", 2), "B002": ("B001", 2)} | {f"Z{i:04d}": ("Z0000", 3000) for i in range(3000)})
    page = "<h1>{}</h1><table><tr><td>Placed on:</td><td>{}</td></tr></table>"
    adverts = {"A001": ("data engineer", "2 May 2021"), "A002": ("data engineer", "1 May 2021"), "A003": ("nurse", "3 May 2021"),
               "A004": ("data engineer", "1 May 2022"), "B001": ("nurse", "1 May 2021"), "B002": ("nurse", "")}
    when = dt.datetime(2023, 1, 1)
    files = spark.createDataFrame([(f"/c/{n}123", f"{n}123", "c", when, bytearray(page.format(*a).encode())) for n, a in adverts.items()],
                                  "file_path string, file_name string, crawl string, modified_at timestamp, content binary")
    groups = spark.createDataFrame([(f"{n}123", found[n][0]) for n in adverts], "filename string, group_id string")
    rates = vacancies.repost_rates(files, groups, SearchTerms(("data engineer",), ())).collect()
    assert {(r.year, r.cohort): (r.n_adverts, r.n_reposts, r.pct_reposts) for r in rates} == {
        (2021, "all"): (4, 2, 50.0), (2021, "matches"): (2, 1, 50.0), (2022, "all"): (1, 1, 100.0), (2022, "matches"): (1, 1, 100.0)}
