"""Packing of tokenised documents into sequences; all texts are made up here."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vacancyscope.llm import packing

SCHEMA = "doc_id long, text string, length string, piece int"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    """The same vocabulary in another library's format."""
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _rows():
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["data", "of", "unlikelihood", "x1", "\n"], n)) for n in rng.integers(0, 60, 400)]
    odd = [None, "", "", "<|endoftext|> again", " " * 900, "word " * 500, "word " * 500, "é中" * 300]
    return [(i if i != 7 else None, text, "x", 1) for i, text in enumerate(texts + odd)] + [(3, texts[3], "x", 1)]


def test_sequences_hold_every_document_once(spark, vocabulary, tokenizer):
    size = 64
    packed = packing.pack_documents(spark.createDataFrame(_rows(), SCHEMA).repartition(5), ["doc_id", "length"], vocabulary, size).persist()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.training_sequences(packed).collect()}
    found, held = defaultdict(list), defaultdict(int)
    for r in packed.collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and sequences[r["sequence_id"]][r["offset"]:r["offset"] + len(ids)] == ids
        held[r["sequence_id"]] += len(ids)
        found[r["doc"]["doc_id"]].append((r["piece"], r["start"], tuple(ids)))
    assert held == {s: len(ids) for s, ids in sequences.items()} and max(held.values()) <= size
    wanted = Counter()
    for doc_id, text, *_ in _rows():
        ids = (*_ids(tokenizer, text), 0)
        first = len(ids) % size or size
        cuts = [0, *range(first, len(ids) + 1, size)]
        wanted.update((doc_id, i, a, ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((d, *piece) for d, pieces in found.items() for piece in pieces) == wanted
    assert len(sequences) <= 1.02 * math.ceil(sum(held.values()) / size)


def test_two_pieces_replace_the_smallest():
    left = np.zeros(11, np.int64)
    left[[6, 3, 2]] = 1, 1, 2
    # 6 and 3 leave a gap of 1; 2 and 2 close it in place of 3.
    assert packing.fill_sequence(left, 10) == {6: 1, 2: 2}


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1))
def test_plan_covers_every_piece_with_few_rows(counts):
    plan = packing.plan_sequences(counts, 40)
    assert len(plan) < 40 * 40
    for length, rows in plan.groupby("length"):
        ends = [*rows["first"].tolist()[1:], counts[length]]
        assert rows["first"].iloc[0] == 0 and all((e - f) % n == 0 for f, n, e in zip(rows["first"], rows["each"], ends))
    assert set(plan["length"]) == set(counts)


def test_registered_columns_and_empty_table(spark, tmp_path, vocabulary):
    spark.createDataFrame(_rows()[:50], SCHEMA).write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    found = packing.packed_documents(spark, f"{tmp_path}/some")
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert found.count() == 50 and packing.packed_documents(spark, f"{tmp_path}/none").collect() == []
