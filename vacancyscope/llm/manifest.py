"""A Merkle manifest of a document collection, and a proof for every document.

Every document is hashed to a leaf. The leaves of a source, in order of their ids, are hashed in
runs of ``FANOUT`` to parents, these again, until one hash stands for the source; the
sources' hashes are joined to the root in the same way. A document is proven by the hashes
beside its own on each level: folding them with its leaf must give the root, so a changed text
is found without reading any other document.

A level is built by a pivot. Each node's place in its run is its slot, conditional aggregates
spread the slots of a run over columns, and the columns in a row are the input of the parent's
hash. Leaving out a slot's own column gives its siblings. On the way back from the root, each
parent hands its children the siblings collected so far, so they are joined once for a run and
never for single documents.

Defined results for odd input: a null is hashed as '-' and an empty text as '0:'; documents without a source come
first and form a source of their own, as do those without an id within their source; rows of
equal id are ordered by their leaf; an empty table gives an empty manifest.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancyscope.llm.stages import table, written

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def hash_of(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated parts; nulls are left out."""
    return F.sha2(F.concat(*[F.coalesce(p, F.lit("")) for p in parts]), 256)


def leaf_hash(fields: dict[str, Column]) -> Column:
    """A document's hash; each field carries its length, so no two documents read the same."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return hash_of(*[field(value) for value in fields.values()])


def number_nodes(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree``, from 0 in the order of the columns ``order``, and its ``size``.

    Ranges of the order are sorted in parallel. A node's place in its range is moved on by what
    the tree has in earlier ranges.
    """
    ranges = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumns({"range": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    ranges = written(ranges, "manifest-order")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .select("tree", "range", F.sum("n").over(tree).alias("size"),
                      (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (ranges.join(starts, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift"))
            .select("tree", "size", "place", "node"))


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def grow_trees(nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """The runs of each level from the lowest up, and for each number of levels the trees that have so many.

    ``nodes`` has tree, size, place and node, a struct with ``hash``. A run is one row with what is in its
    slot i in column ``c{i}``; a tree of a single node has none, and that node is its top.
    """
    levels, tops = [], []
    while True:
        tops.append(nodes.where("size = 1").select("tree", "node"))
        slot = F.pmod("place", F.lit(FANOUT))
        runs = (nodes.where("size > 1")
                .groupBy("tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.floor(F.col("place") / FANOUT).alias("place"))
                .agg(*[F.first(F.when(slot == i, F.col("node")), ignorenulls=True).alias(f"c{i}") for i in range(FANOUT)]))
        runs = written(runs, "manifest-level")
        if runs.isEmpty():
            return levels, tops
        levels.append(runs)
        columns = F.array(*[F.col(f"c{i}.hash") for i in range(FANOUT)])
        nodes = runs.select("tree", "size", "place", F.struct(F.sha2(_joined(columns), 256).alias("hash")).alias("node"))


def _with_siblings(parents: DataFrame, runs: DataFrame) -> DataFrame:
    """The nodes in ``runs``, each with its own siblings in front of its parent's ``path``."""
    slots = F.array(*[F.col(f"c{i}") for i in range(FANOUT)])
    spread = (runs.join(parents.drop("node"), ["tree", "place"])
              .select("tree", "place", "path", "top", slots.alias("run"))
              .select("*", F.posexplode("run").alias("slot", "node")).where("node is not null"))
    hashes = F.transform("run", lambda node: node["hash"])
    beside = F.struct(_joined(F.slice(hashes, F.lit(1), F.col("slot"))).alias("left"),
                      _joined(F.slice(hashes, F.col("slot") + 2, F.lit(FANOUT))).alias("right"))
    return spread.select("tree", (F.col("place") * FANOUT + F.col("slot")).alias("place"), "node", "top",
                         F.concat(F.array(beside), F.col("path")).alias("path"))


def sibling_paths(levels: list[DataFrame], tops: list[DataFrame]) -> DataFrame:
    """The lowest nodes with ``path``, the siblings on each level up to the top.

    ``tops`` has tree, node, top and path (what leads on from the tree's top) for each number of levels.
    """
    at_top = [t.withColumn("place", F.lit(0).cast("long")).select("tree", "place", "node", "top", "path") for t in tops]
    nodes = at_top[-1]
    for runs, lower in zip(reversed(levels), reversed(at_top[:-1])):
        nodes = _with_siblings(nodes, runs).unionByName(lower)
    return nodes


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def document_proofs(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Each row's ``doc`` (a struct of the columns in ``keep``), leaf, subroot, root, and path, which proves the leaf."""
    # Sources as trees: a letter in front keeps their order and tells an empty name from none.
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", F.struct(
        leaf_hash({name: F.col(name) for name in FIELDS}).alias("hash"), F.struct(*keep).alias("doc")).alias("node"))
    leaves = written(leaves, "manifest-leaves").withColumn("hash", F.col("node.hash"))
    levels, tops = grow_trees(number_nodes(leaves, ["doc_id", "hash"]))

    sources = reduce(DataFrame.unionByName, [t.select("tree", "node.hash") for t in tops])
    sources = sources.select(F.lit("").alias("tree"), F.struct("hash", F.col("tree").alias("source")).alias("node"),
                             F.col("tree").alias("source"))
    upper_levels, upper_tops = grow_trees(number_nodes(sources, ["source"]))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    upper = written(sibling_paths(upper_levels, [t.select("tree", "node", F.col("node.hash").alias("top"), no_path.alias("path"))
                                                 for t in upper_tops]), "manifest-sources")
    upper = upper.select(F.col("node.source").alias("tree"), F.struct(F.col("node.hash").alias("subroot"), F.col("top").alias("root"))
                         .alias("top"), "path")
    paths = sibling_paths(levels, [t.join(upper, "tree") for t in tops])
    return paths.select("node.doc", F.col("node.hash").alias("leaf"), "top.*", "path")


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, tried on a copy in which every fifth document's text was put in lower case."""
    docs = table(spark, data_dir, "documents").select(*FIELDS)
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = {name: F.col(name) for name in FIELDS} | {"text": lower}
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf_hash(fields))
    proofs = document_proofs(docs.withColumn("changed_leaf", changed), ["doc_id", "changed_leaf"])
    siblings = _joined(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])))
    folded = fold(F.coalesce("doc.changed_leaf", "leaf"), F.col("path"))
    return (proofs.select("doc.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
