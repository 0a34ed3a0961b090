"""Near-duplicate adverts: MinHash locality-sensitive hashing, verified exactly.

Each advert's newest page becomes a set of 5-word shingles (64-bit hashes).
Adverts with identical sets are grouped first: their pairs all have
similarity 1, and the group is represented by one set in the rest of the
job, so a text copied thousands of times never builds a huge LSH bucket.
Distinct sets get a MinHash signature: for each of ``bands * rows`` hash functions, the smallest
hash of any shingle. Short pages have as many values as long ones, so they are compared as
strictly. Sets that agree on all values of some band become
candidates, and every candidate's Jaccard similarity is computed exactly
from the two shingle arrays. Only pairs at or above ``threshold`` are kept.

``near_duplicate_pairs`` expands these pairs to adverts; ``repost_groups`` only needs the pairs between
different texts and follows them to connected groups, so a text that thousands of adverts
share is one node and never thousands of pairs.

Pairs inside a group (identical sets, or sets sharing an LSH bucket) come
from ``pairs_within``, which deals groups out to parts of bounded size, so even a text copied by a third of all adverts has its pairs
produced by many tasks.

With the defaults (20 bands of 5 rows) a pair at similarity 0.9 is missed
with probability below 1e-7 and a pair at 0.8 with about 4e-4; pairs below
the threshold never appear because the check is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyscope.functions.html import strip_tags
from vacancyscope.operators.groups import connected_groups
from vacancyscope.session import checkpoint_root

WORD_RE = r"[\p{L}\p{Nd}]+"


def shingle_sets(docs: DataFrame, text: str = "text", key: str = "filename", size: int = 5) -> DataFrame:
    """(key, shingles): distinct hashed runs of ``size`` consecutive words, sorted.

    Each word is hashed once; a shingle's hash combines the hashes of its
    words, so no shingle text is ever built.
    """
    words = F.regexp_extract_all(F.lower(strip_tags(F.col(text))), F.lit(WORD_RE), 0)
    hashed = docs.select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("wh"))
    wh = F.col("wh")
    n = F.size(wh) - (size - 1)
    shingles = F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                           lambda i: F.xxhash64(*[wh[i + k] for k in range(size)]))
    return (hashed.where(F.size(wh) >= size)
            .select(key, F.array_sort(F.array_distinct(shingles)).alias("shingles")))


def pairs_within(df: DataFrame, group: list[str], item: str, block: int = 1000) -> DataFrame:
    """All pairs (item_a < item_b) of items sharing ``group``.

    A group is dealt out to one part for every ``block`` items. Each row is copied once
    per part of the other side and the join key becomes (group, part_a, part_b), so no
    task pairs more than about ``block`` items with ``block`` others.
    """
    parts = df.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block).alias("_parts"))
    dealt = df.select(*group, item).join(parts, group).withColumn("_part", F.pmod(F.xxhash64(item), F.col("_parts")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    a, b = f"{item}_a", f"{item}_b"
    left = dealt.select(*group, F.col(item).alias(a), F.col("_part").alias("_pa"), every.alias("_pb"))
    right = dealt.select(*group, F.col(item).alias(b), every.alias("_pa"), F.col("_part").alias("_pb"))
    return left.join(right, [*group, "_pa", "_pb"]).where(F.col(a) < F.col(b)).drop("_pa", "_pb")


def band_keys(shingles: str, bands: int, rows: int) -> Column:
    """One key per band from the smallest hashes of a non-empty set of 64-bit shingle hashes."""
    @F.arrow_udf("array<long>")
    def keys(sets: pa.Array) -> pa.Array:
        starts = sets.offsets.to_numpy()[:-1]
        hashes = sets.flatten().to_numpy(zero_copy_only=False).astype(np.uint64)
        rng = np.random.default_rng(1)
        found = np.zeros((len(sets), bands), np.uint64)
        for at in range(bands * rows if len(sets) else 0):
            flip, factor, spread = rng.integers(0, 1 << 64, 3, np.uint64) | np.uint64(1)
            mixed = (hashes ^ flip) * factor
            mixed = (mixed ^ (mixed >> np.uint64(32))) * spread
            found[:, at // rows] = (found[:, at // rows] ^ np.minimum.reduceat(mixed, starts - starts[0])) * factor
        return pa.array(list(found.view(np.int64)), pa.list_(pa.int64()))
    return keys(shingles)


def _distinct_sets(sets: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Which set each ``key`` has (set_id), and the shingles of each distinct set.

    The search reads them several times, so ``sets`` are checkpointed to the shared folder first.
    """
    checkpoint_root(sets.sparkSession)
    named = sets.select(key, "shingles", F.xxhash64(F.concat_ws(",", F.col("shingles").cast("array<string>")))
                        .alias("set_id")).checkpoint()
    return named.select("set_id", key), named.groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def similar_sets(distinct_sets: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5,
                 block: int = 1000) -> DataFrame:
    """Pairs sa < sb of different sets with their similarity, if that is at least ``threshold``."""
    keys = distinct_sets.select("set_id", F.posexplode(band_keys("shingles", bands, rows)).alias("band", "bucket"))
    candidates = (pairs_within(keys, ["band", "bucket"], "set_id", block=block)
                  .select(F.col("set_id_a").alias("sa"), F.col("set_id_b").alias("sb"))
                  .distinct())
    sa = distinct_sets.select(F.col("set_id").alias("sa"), F.col("shingles").alias("ha"))
    sb = distinct_sets.select(F.col("set_id").alias("sb"), F.col("shingles").alias("hb"))
    inter = F.size(F.array_intersect("ha", "hb"))
    return (candidates.join(sa, "sa").join(sb, "sb")
            .select("sa", "sb", (inter / (F.size("ha") + F.size("hb") - inter)).cast("double").alias("similarity"))
            .where(F.col("similarity") >= threshold))


def near_duplicate_pairs(sets: DataFrame, key: str = "filename", threshold: float = 0.8,
                         bands: int = 20, rows: int = 5, block: int = 1000) -> DataFrame:
    """Pairs (key_a < key_b) whose shingle sets have Jaccard similarity >= threshold."""
    members, distinct_sets = _distinct_sets(sets, key)
    # Pairs of adverts with identical sets: similarity 1.
    same = (pairs_within(members, ["set_id"], key, block=block)
            .select(f"{key}_a", f"{key}_b", F.lit(1.0).alias("similarity")))
    ma = members.select(F.col("set_id").alias("sa"), F.col(key).alias("ka"))
    mb = members.select(F.col("set_id").alias("sb"), F.col(key).alias("kb"))
    across = (similar_sets(distinct_sets, threshold, bands, rows, block).join(ma, "sa").join(mb, "sb")
              .select(F.least("ka", "kb").alias(f"{key}_a"), F.greatest("ka", "kb").alias(f"{key}_b"), "similarity"))
    return same.unionByName(across)


def repost_groups(adverts: DataFrame, sets: DataFrame, key: str = "filename", threshold: float = 0.8) -> DataFrame:
    """Each advert's group of near copies: ``key``, group_id (the group's smallest key) and n_adverts.

    Adverts are in one group if a chain of pairs at ``threshold`` or more joins them. ``adverts`` has every
    key once; one that is not in ``sets``, as its text is too short, is a group of its own.
    """
    members, distinct_sets = _distinct_sets(sets, key)
    roots = connected_groups(similar_sets(distinct_sets, threshold), "sa", "sb").withColumnRenamed("node", "set_id")
    placed = members.join(roots, "set_id", "left").select(key, F.coalesce("root", "set_id").alias("root"))
    groups = placed.groupBy("root").agg(F.min(key).alias("group_id"), F.count("*").alias("n_adverts"))
    found = placed.join(groups, "root").select(key, "group_id", "n_adverts")
    return adverts.select(key).join(found, key, "left").select(
        key, F.coalesce("group_id", key).alias("group_id"), F.coalesce("n_adverts", F.lit(1)).alias("n_adverts"))
