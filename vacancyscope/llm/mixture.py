"""Mixes sources to target weights by systematic sampling.

Each source gets a target in words and its documents expected copies, which add up to the target.
Running through a source's documents, the expected copies add up; with one random offset
added, a document is emitted once for every whole number that the sum passes at it. So no
document is taken more often than its expected copies rounded up, and a rerun takes the same ones.

Chance must not decide about a document that is a large part of the target. Such documents, from the
largest to the smallest, get whole numbers of expected copies that keep their words closest to
their share; the sum passes exactly as many numbers at them. All others share what is left of the target
evenly. A source has few large ones: their number is bounded by the number of sources, not of documents.

The running sum is a document's position in its source times the expected copies. Each
source is cut into blocks by a hash of its rows; positions are counted within blocks and
moved on by the earlier blocks' counts, so a source with a third of all rows becomes many
small windows. Within a block, documents go from small to large and back to small, which
keeps the words taken close to the target whatever the offset.

Defined results for odd input: a null text has size 0; rows without a source are a
source of their own, the last in order; repeated rows are counted and taken one by one; a
source without words has target 0 and none of its documents is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancyscope.llm.stages import table, word_count, written

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Documents above this share of their source's target get whole numbers of copies.
LARGE = 0.05
#: Rows, on average, whose positions are counted in one window.
BLOCK_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Per source: blocks, source_size and target, from rows of (source, size).

    Sources share the total size by weight. A target stops at ``most`` times its source's
    size, and what that leaves over goes to the others by weight. Taken in order of limit
    per weight, the level at which the rest is shared rises as long as sources reach their
    limit and falls afterwards, so its maximum is the final level.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int")).cast("double")
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sizes.groupBy("source")
            .agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.sum("size").alias("source_size"))
            .withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most))})
            .withColumn("level", left / sharing).withColumn("level", F.max("level").over(everything))
            .select("source", "blocks", "source_size",
                    F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def large_documents(dealt: DataFrame, most: float) -> DataFrame:
    """Copies of the documents that are a large part of their source's target, by source and mark.

    ``dealt`` has _source, mark, size, source_size and target. Rows of equal mark are one document repeated.
    """
    large = (dealt.where(F.col("size") > F.col("target") * LARGE)
             .groupBy("_source", "mark", "size", (F.col("target") / F.col("source_size")).alias("share")).agg(F.count("*").alias("n"))
             .groupBy("_source", "share").agg(F.sort_array(F.collect_list(F.struct("size", "mark", "n")), asc=False).alias("documents")))
    start = F.struct(F.lit(0.0).alias("missing"), F.array().cast("array<struct<mark:bigint,size:bigint,n:bigint,whole:bigint>>").alias("chosen"))

    def choose(state: Column, document: Column) -> Column:
        words = document["size"] * document["n"]
        missing = state["missing"] + words * F.col("share")
        whole = F.greatest(F.least(F.floor(missing / words + 0.5), F.lit(int(most))), F.lit(0)).cast("long")
        chosen = F.struct(document["mark"].alias("mark"), document["size"].alias("size"), document["n"].alias("n"), whole.alias("whole"))
        return F.struct((missing - words * whole).alias("missing"), F.concat(state["chosen"], F.array(chosen)).alias("chosen"))
    return large.select("_source", F.inline(F.aggregate("documents", start, choose)["chosen"]))


def mix_sources(docs: DataFrame, keep: list[str], weights: tuple[int, ...] = WEIGHTS, most: float = 3.0,
                seed: int = 7) -> DataFrame:
    """How often the mix takes each row: ``doc`` (a struct of the columns in ``keep``), size,
    source_size, target and copies."""
    sized = docs.select(F.struct(*keep).alias("doc"), "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("mark"))
    # A letter in front tells an empty name from none.
    sized = sized.withColumn("_source", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))
    targets = written(source_targets(sized.select("source", "size"), weights, most), "source-targets")
    targets = targets.select(F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("_source"), "blocks", "source_size", "target")
    large = written(large_documents(sized.select("_source", "mark", "size").join(targets, "_source"), most), "large-documents")
    fixed = large.groupBy("_source").agg(F.sum(F.col("size") * F.col("n")).alias("large_size"),
                                         F.sum(F.col("size") * F.col("n") * F.col("whole")).alias("large_words"))
    left = F.col("target") - F.coalesce("large_words", F.lit(0))
    expected = F.try_divide(left, F.col("source_size") - F.coalesce("large_size", F.lit(0)))
    targets = written(targets.join(fixed, "_source", "left").select(
        "_source", "blocks", "source_size", "target",
        F.greatest(F.least(F.coalesce(expected, F.lit(0.0)), F.lit(float(most))), F.lit(0.0)).alias("expected")), "expected-copies")

    dealt = (sized.join(targets, "_source").join(large.select("_source", "mark", "whole"), ["_source", "mark"], "left")
             .withColumns({"block": F.pmod("mark", "blocks"), "small": F.col("whole").isNull()}))
    counts = written(dealt.where("small").groupBy("_source", "block").agg(F.count("*").alias("block_rows")), "source-blocks")
    earlier = Window.partitionBy("_source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_source", "block", "block_rows", F.coalesce(F.sum("block_rows").over(earlier), F.lit(0)).alias("rows_before"))

    rank = F.row_number().over(Window.partitionBy("_source", "block", "small").orderBy("size", "mark"))
    there_and_back = F.when(F.col("rank") % 2 == 1, (F.col("rank") + 1) / 2).otherwise(
        F.col("block_rows") + 1 - F.col("rank") / 2)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    passed = F.floor(offset + F.col("expected") * F.col("position"))
    passed_before = F.floor(offset + F.col("expected") * (F.col("position") - 1))
    return (dealt.withColumn("rank", rank).join(counts, ["_source", "block"], "left")
            .withColumn("position", F.col("rows_before") + there_and_back)
            .select("doc", "size", "source_size", "target", F.coalesce("whole", passed - passed_before).alias("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with every row as often as it is taken."""
    taken = mix_sources(docs, docs.columns)
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, beside its source's size and target."""
    return mix_sources(table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
