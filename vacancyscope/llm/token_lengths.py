"""Answers questions about token counts from one exact histogram of document lengths.

Every text is encoded once; documents are then counted by length. Sums over all longer
lengths turn the histogram into a table that gives, for every context limit, how many
documents exceed it, how many tokens remain if texts are cut there, and quantiles.

Defined results for odd input: null and empty texts have length 0; an empty table gives an
empty histogram.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancyscope.llm.stages import table
from vacancyscope.llm.token_ids import TextEncoder, read_ranks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and n_tokens; ``vocabulary`` is the path of a rank file, read once by the driver."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        for batch in batches:
            sizes = [len(encoder.encode(text or "")) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def length_table(counts: DataFrame) -> DataFrame:
    """One row per occurring length, which serves as context limit.

    documents, tokens: of exactly this length. longer: documents above it. kept_tokens: all tokens
    if every document is cut at this length. quantile: share of documents up to this length.
    """
    exact = counts.groupBy("n_tokens").agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    above = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = exact.withColumns({
        "longer": F.coalesce(F.sum("documents").over(above), F.lit(0)),
        "longer_tokens": F.coalesce(F.sum("tokens").over(above), F.lit(0)),
        "all_documents": F.sum("documents").over(Window.partitionBy()),
        "all_tokens": F.sum("tokens").over(Window.partitionBy())})
    return summed.select("n_tokens", "documents", "tokens", "longer",
                         (F.col("all_tokens") - F.col("longer_tokens") + F.col("longer") * F.col("n_tokens")).alias("kept_tokens"),
                         (1 - F.col("longer") / F.col("all_documents")).alias("quantile"))


def document_lengths(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The length table of all documents; ``tokenizers`` is a folder, by default that of TOKENIZER_DIR."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return length_table(token_counts(table(spark, data_dir, "documents"), vocabulary))
