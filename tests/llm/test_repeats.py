"""Repeated passages and bytes against a plain search; all texts are made up here."""

import hashlib
import random

import numpy as np
import pytest

from vacancyscope.llm import repeated_bytes, repeated_passages
from vacancyscope.llm.column_bwt import build

SCHEMA = "doc_id long, text string, kept string"


def _texts() -> list[tuple[int, str | None]]:
    random.seed(3)
    words = [f"w{i}é" for i in range(400)]
    line = lambda n: " ".join(random.choices(words, k=n))
    shared, license_line = line(120), line(21)
    rows = [(i, f"{line(30)} {license_line}\n{line(random.randint(0, 60))}") for i in range(40)]
    rows += [(100 + i, shared) for i in range(5)]
    rows += [(200 + i, f"{shared[:300 + 7 * i]} {line(5)} {shared[320:]}") for i in range(8)]
    return rows + [(300, None), (301, ""), (302, " \t\n"), (303, "x"), (304, "ab " * 900), (305, "a" * 1500),
                   (306, line(9000))]


def _expected(rows, width, split, join):
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        units = split((text or "").encode())
        gone = [False] * len(units)
        for at in range(len(units) - width + 1):
            window = tuple(units[at:at + width])
            if window in seen:
                gone[at:at + width] = [True] * width
            seen.add(window)
        kept = join([u for u, g in zip(units, gone) if not g])
        found[doc_id] = (len(units), sum(gone), hashlib.sha256(kept).hexdigest())
    return found


def _sha(value) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else bytes(value)).hexdigest()


def test_passages_match_a_plain_search(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, "other column") for i, t in rows], SCHEMA).repartition(5)
    found = repeated_passages.remove_repeated_passages(docs, 20).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], _sha(r["kept"])) for r in found} == _expected(
        rows, 20, bytes.split, b" ".join)


@pytest.mark.parametrize("largest_group", [10_000, 3])
def test_bytes_match_a_plain_search(spark, monkeypatch, largest_group):
    """With a small largest group, groups are split and their windows compared once more."""
    monkeypatch.setattr(repeated_bytes, "LARGEST_GROUP", largest_group)
    rows = _texts()
    docs = spark.createDataFrame([(i, t, "other column") for i, t in rows], SCHEMA).repartition(5)
    found = repeated_bytes.remove_repeated_bytes(docs, 100).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], _sha(r["kept"])) for r in found} == _expected(
        rows, 100, list, bytes)


def test_no_documents_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0
    twice = spark.createDataFrame([(None, "n o " * 30, "")] * 2 + [(1, "q " * 10, "")], SCHEMA)
    removed = {(r["doc_id"], r["n_removed"]) for r in repeated_passages.remove_repeated_passages(twice).collect()}
    assert {d for d, _ in removed} == {None, 1} and len(removed) == 2


def test_texts_that_share_an_id_or_have_none(spark):
    """Each text loses its own repeats only, and a repeated row counts once."""
    line = lambda letter, n: " ".join(f"{letter}{i}" for i in range(100, 100 + n))
    p, q = line("p", 40), line("q", 40)
    rows = [(None, f"{p} {line('a', 30)}", 0, 0)] * 2 + [(None, f"{q} {q}", 40, len(q)), (None, line("b", 200), 0, 0)]
    rows += [(9, f"{p} {line('c', 30)}", 40, len(p) + 1), (9, "d e", 0, 0), (9, line("f", 90), 0, 0)]
    docs = spark.createDataFrame([(i, text, "") for i, text, *_ in rows], SCHEMA).repartition(3)
    found = repeated_passages.remove_repeated_passages(docs, 20).collect()
    assert sorted((r["n_words"], r["n_removed"]) for r in found) == sorted((len(t.split()), n) for _, t, n, _ in rows)
    found = repeated_bytes.remove_repeated_bytes(docs, 100).collect()
    assert sorted((r["n_bytes"], r["n_removed"]) for r in found) == sorted((len(t), n) for _, t, _, n in rows)


def test_columnwise_transform_sorts_all_suffixes():
    random.seed(1)
    for _ in range(40):
        texts = [bytes(random.choices(b"ab\x00", k=random.randint(0, 9))) for _ in range(random.randint(1, 8))]
        data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
        starts, _, common = build(data, ends)
        owners = [next((e for e in ends if p < e), p) for p in starts]
        suffixes = [b"" if i < len(texts) else bytes(data[p:e]) for i, (p, e) in enumerate(zip(starts, owners))]
        assert suffixes == sorted(suffixes)
        for above, here, shared in zip(suffixes, suffixes[1:], common[1:]):
            same = next((i for i, (a, b) in enumerate(zip(above, here)) if a != b), min(len(above), len(here)))
            assert same == shared
