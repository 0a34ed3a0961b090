"""Rejects documents whose statistics are far from what is usual for their language and source.

Fixed rules come first: too few words, or too many words in repeated passages. What passes
is described by a vector of five transformed statistics. For every language and source, the
minimum covariance determinant gives a centre and a covariance that outliers can't pull:
starting from medians, the share ``CORE`` of the documents nearest to the centre is taken,
their mean and covariance become the new estimate, and so on until the determinant stops
falling. Documents at a large Mahalanobis distance from their group's centre are rejected.
A few documents are no measure of what is usual, so a group of less than ``LEAST_GROUP`` is
judged by the estimate of its whole language, or of all documents if the language is small too.

Everything is built from Spark's own functions. Statistics never leave their row, and a group
is only ever seen through sums and sketches, so one that holds a third of all rows is no
special case.

Defined results for odd input: a null text has no words and fails the fixed rules; rows
without a language or source form groups of their own; a group with nothing but equal rows
keeps them; repeated rows are judged one by one. A whole collection of less than
``LEAST_GROUP`` documents has only itself to be judged by.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.llm.stages import WORD, table, written

_SPACE = " \t\n\x0b\x0c\r"
#: Words in the passages that are looked for a second time, and the largest share of words in such.
PASSAGE, MOST_REPEATED = 5, 0.20
LEAST_WORDS = 10
#: Share of a group's documents from which centre and covariance are taken, and what makes the
#: covariance of that share of five normal variables come out right.
CORE, CORE_SCALE = 0.75, 1.41
#: Documents from which a group has an estimate of its own: five for each statistic.
LEAST_GROUP = 25
#: Standard deviations below which a difference means nothing, for each transformed statistic.
RESOLUTION = (0.5, 0.1, 0.25, 0.5, 0.7)
#: Squared distance beyond which a document is rejected.
FARTHEST = 45.0
_SIZE = len(RESOLUTION)


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns (as struct ``doc``) with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(WORD))
    split = docs.select(F.struct(*keep).alias("doc"), words.alias("words"), lines.alias("lines"),
                        F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"))
    passage = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(PASSAGE)])
    marked = split.select(
        "doc", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= PASSAGE, F.transform(F.sequence(F.lit(0), F.size("words") - PASSAGE), passage))
        .alias("marks"))
    # Equal passages lie side by side once sorted; their starts then say which words they cover.
    sorted_marks = F.when(F.size(F.array_distinct("marks")) < F.size("marks"),
                          F.sort_array(F.transform("marks", lambda m, i: F.struct(m.alias("m"), i.alias("i")))))
    repeated = marked.withColumn("sorted", sorted_marks)
    same = lambda x, at: F.coalesce(F.get("sorted", at)["m"] == x["m"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter("sorted", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    repeated = repeated.withColumn("starts", starts)
    reach = F.transform("starts", lambda s, k: F.least(F.lit(PASSAGE), F.coalesce(F.get("starts", k + 1) - s, F.lit(PASSAGE))))
    n_repeat = F.coalesce(F.aggregate(reach, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")
    return repeated.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", n_repeat.alias("n_repeat_words"))


def _vector() -> Column:
    percent = lambda part, whole: F.log1p(F.lit(100.0) * F.col(part) / F.col(whole))
    return F.array(F.log("n_words"), F.log(F.col("word_chars") / F.col("n_words")), percent("n_symbols", "word_chars"),
                   percent("n_dup_lines", "n_words"), percent("n_repeat_words", "n_words"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` under the joined ``centre`` and ``inverse``."""
    away = F.zip_with("x", "centre", lambda a, b: a - b)
    return _sum(F.zip_with(F.transform("inverse", lambda row: _sum(F.zip_with(row, away, lambda a, b: a * b))),
                           away, lambda a, b: a * b))


def _with_inverse(groups: DataFrame) -> DataFrame:
    """Gauss-Jordan elimination on [covariance | 1]; ``volume`` is the logarithm of the determinant."""
    beside = F.transform("covariance", lambda row, i: F.concat(row, F.transform(
        F.sequence(F.lit(0), F.lit(_SIZE - 1)), lambda j: (i == j).cast("double"))))
    start = F.struct(beside.alias("m"), F.lit(0.0).alias("volume"))

    def eliminate(state: Column, k: Column) -> Column:
        pivot = F.get(F.get(state["m"], k), k)
        row = F.transform(F.get(state["m"], k), lambda x: x / pivot)
        rest = F.transform(state["m"], lambda r, i: F.when(i == k, row).otherwise(
            F.zip_with(r, row, lambda a, b: a - b * F.get(r, k))))
        return F.struct(rest.alias("m"), (state["volume"] + F.log(pivot)).alias("volume"))
    done = F.aggregate(F.sequence(F.lit(0), F.lit(_SIZE - 1)), start, eliminate)
    return (groups.withColumn("done", done)
            .select("group", "centre", F.col("done.volume").alias("volume"),
                    F.transform("done.m", lambda row: F.slice(row, _SIZE + 1, _SIZE)).alias("inverse")))


def _floor(i: int) -> float:
    return RESOLUTION[i] ** 2


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Medians, and variances from the middle half of each statistic."""
    parts = [F.percentile_approx(F.col("x")[i], F.lit([0.25, 0.5, 0.75]), 1000).alias(f"q{i}") for i in range(_SIZE)]
    spread = [((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 + _floor(i) for i in range(_SIZE)]
    return rows.groupBy("group").agg(*parts).select(
        "group", F.array(*[F.col(f"q{i}")[1] for i in range(_SIZE)]).alias("centre"),
        F.array(*[F.array(*[spread[i] if i == j else F.lit(0.0) for j in range(_SIZE)]) for i in range(_SIZE)])
        .alias("covariance"))


def _concentrate(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Centre and covariance of the documents nearest to the present centre."""
    near = rows.join(groups, "group").select("group", "x", _distance().alias("distance"))
    limit = near.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
    core = near.join(limit, "group").where("distance <= limit")
    pairs = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]
    sums = core.groupBy("group").agg(
        *[F.avg(F.col("x")[i]).alias(f"a{i}") for i in range(_SIZE)],
        *[F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}{j}") for i, j in pairs])
    cell = lambda i, j: F.col(f"c{min(i, j)}{max(i, j)}") * CORE_SCALE + (_floor(i) if i == j else 0.0)
    return sums.select("group", F.array(*[F.col(f"a{i}") for i in range(_SIZE)]).alias("centre"),
                       F.array(*[F.array(*[cell(i, j) for j in range(_SIZE)]) for i in range(_SIZE)]).alias("covariance"))


def usual_documents(rows: DataFrame) -> DataFrame:
    """Per ``group`` of the vectors ``x``: centre and inverse covariance of minimum determinant.

    Each group keeps its best estimate and goes on for as long as its own determinant falls, however many
    other groups there are.
    """
    found = written(_with_inverse(_first_estimate(rows)).withColumns(
        {"volume": F.lit(float("inf")), "settled": F.lit(False)}), "usual-documents")
    while not found.where("not settled").isEmpty():
        open_groups = found.where("not settled").drop("settled")
        better = _with_inverse(_concentrate(rows, open_groups.drop("volume"))).alias("new")
        old = open_groups.alias("old").join(better, "group", "left")
        falls = F.coalesce(F.col("new.volume") < F.col("old.volume") - 1e-3, F.lit(False))
        now = old.select("group", *[F.when(falls, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                                    for c in ("centre", "volume", "inverse")], (~falls).alias("settled"))
        found = written(found.where("settled").unionByName(now), "usual-documents")
    return found.drop("settled")


def _estimates_for(rows: DataFrame) -> DataFrame:
    """Per ``group``: the estimate it is judged by (``usual``), and those that its documents count for (``feeds``)."""
    sizes = written(rows.groupBy("group", "language").agg(F.count("*").alias("n")), "group-sizes")
    languages = sizes.groupBy("language").agg(F.sum("n").alias("language_n"), F.min("n").alias("least"))
    own, wide = F.col("n") >= LEAST_GROUP, F.col("language_n") >= LEAST_GROUP
    small_language = not languages.where(~wide).isEmpty()
    feeds = F.array(F.when(own, F.col("group")), F.when(wide & (F.col("least") < LEAST_GROUP), F.col("language")),
                    F.when(F.lit(small_language), F.lit("all")))
    return sizes.join(languages, "language").select(
        "group", F.when(own, F.col("group")).when(wide, F.col("language")).otherwise("all").alias("usual"),
        F.array_compact(feeds).alias("feeds"))


def judge_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Statistics of each row with base_failed, its squared ``distance`` from what is usual, and kept."""
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(100 * MOST_REPEATED))
    stats = text_statistics(docs.withColumn("_group", F.struct("lang", "source")), [*keep, "_group"])
    language = F.concat(F.lit("language "), F.to_json(F.struct("doc._group.lang")))
    stats = written(stats.select("*", F.to_json("doc._group").alias("group"), language.alias("language"),
                                 failed.alias("base_failed"))
                    .withColumn("x", F.when(~F.col("base_failed"), _vector())), "text-statistics")
    passed = stats.where("not base_failed")
    chosen = written(_estimates_for(passed), "chosen-estimates")
    usual = usual_documents(written(passed.join(chosen, "group").select(F.explode("feeds").alias("group"), "x"),
                                    "text-vectors"))
    usual = chosen.select("group", "usual").join(usual.withColumnRenamed("group", "usual"), "usual").drop("usual")
    judged = stats.join(usual, "group", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    return judged.select(*[F.col("doc")[c].alias(c) for c in keep], "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "distance",
                         F.coalesce(F.col("distance") <= FARTHEST, F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge_documents(table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
