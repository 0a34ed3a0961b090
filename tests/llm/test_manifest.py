"""The Merkle manifest against trees built one node at a time; all texts are made up here."""

import hashlib
import random
import zlib
from collections import Counter

from vacancyscope.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, path int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _tree(nodes):
    """The top, and for each node the siblings before and after it on every level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append(("".join(nodes[k] for k in run if k < i), "".join(nodes[k] for k in run if k > i)))
        nodes, under = [_hash(*[nodes[i] for i in run]) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return nodes[0], paths


def _rows():
    random.seed(5)
    # A source of 300 documents, 20 of a few, one alone, and documents without source, id or text.
    sources = ["hot"] * 300 + [f"é{i % 20}" for i in range(60)] + ["alone", None, None, ""]
    rows = [(i, random.choice(["Some Text", "plain", "", None, "É " * i]), random.choice(["en", None]), s, i, "x", 1)
            for i, s in enumerate(sources)]
    return rows + [(None, "No Id", "en", "hot", 1, "x", 1), (None, None, None, None, None, None, None), rows[0], rows[0]]


def _expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, _leaf(*row[:5]), row))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    leaves = [sorted(by_source[s], key=lambda x: x[:3]) for s in order]
    trees = [_tree([x[2] for x in own]) for own in leaves]
    root, upper = _tree([top for top, _ in trees])
    for own, (top, paths), above in zip(leaves, trees, upper):
        for (_, _, leaf, row), path in zip(own, paths):
            path = path + above
            node = leaf
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1]:
                node = _leaf(row[0], "".join(c.lower() if c.isascii() else c for c in row[1]), *row[2:5])
            for left, right in path:
                node = _hash(left, node, right)
            yield row[0], leaf, top, root, _hash(*[a + b for a, b in path]), node, node == root


def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path):
    spark.createDataFrame(_rows(), SCHEMA).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.manifest_check(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = Counter(map(tuple, found.collect()))
    assert found == Counter(_expected(_rows()))
    assert 0 < sum(not row[-1] for row in found.elements()) < len(_rows()) / 3


def test_single_document_and_empty_table(spark, tmp_path):
    for name, rows in (("one", _rows()[:1]), ("none", [])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert list(map(tuple, manifest.manifest_check(spark, f"{tmp_path}/one").collect())) == list(_expected(_rows()[:1]))
    assert manifest.manifest_check(spark, f"{tmp_path}/none").collect() == []


def test_rows_carry_any_column(spark):
    docs = spark.createDataFrame(_rows()[:40], SCHEMA)
    found = manifest.document_proofs(docs, ["doc_id", "tree", "path"]).select("doc.*", manifest.fold("leaf", "path").alias("to"), "root")
    assert found.where("tree = 'x' and path = 1 and to = root").count() == 40
