"""Prepares a document collection for training, stage by stage.

Each stage gets the documents that the stage before it kept, is written as Parquet and read
back, so a failed run continues from written data and no stage is computed twice:
toxic documents go, one document of each group of near duplicates stays, documents that hold
benchmark passages go, sources are mixed to their target weights, and the mix is dealt out to shards.

Defined results for odd input: repeated rows, and all documents with null, empty or wordless texts, are near duplicates, of which
one stays; it has no words, so the mix doesn't take it. Documents without an id or source are
treated like others. Further columns are kept, whatever they are called. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.llm import decontaminate, mixture, sharding, simhash, toxicity
from vacancyscope.llm.stages import table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier scores below 0.7; it learns from those that are labelled."""
    model = toxicity.train(docs.select("doc_id", "text"), table(spark, sf_dir, "labels").select("doc_id", "toxic"))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return toxicity.score_toxicity(rows, model, ["doc"]).where("toxicity < 0.7").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of close fingerprints."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    found = decontaminate.find_benchmark_passages(rows, table(spark, sf_dir, "benchmark"), keep=("doc",))
    return found.where(F.size("hits") == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixture.mixed_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their position in it; a column that has such a name keeps it,
    and the new one gets underscores in front."""
    def free(name: str) -> str:
        return free(f"_{name}") if name.lower() in map(str.lower, docs.columns) else name
    return sharding.shard_documents(docs, docs.columns).select(
        "doc.*", F.col("shard").alias(free("shard")), F.col("position").alias(free("position")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
