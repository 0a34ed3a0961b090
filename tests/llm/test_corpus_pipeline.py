"""The corpus pipeline from documents to shards; all texts, toxic ones too, are made up here."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, toxicity double, shard string, position int, "
          "Doc string, copies int, label int, toxic int")
EXTRA = (0.5, "own", 7, "d", 9, 1, 1)


def _line(n: int) -> str:
    return " ".join("".join(random.choices("etaoinshr", k=random.randint(3, 8))) for _ in range(n))


def _tables():
    random.seed(12)
    clean = [(i, _line(60), "en", random.choice("abc"), 1, *EXTRA) for i in range(150)]
    toxic = [(200 + i, _line(30) + " blargish zonkhead " + _line(20), "en", "a", 1, *EXTRA) for i in range(60)]
    question = _line(14)
    odd = [(300, clean[5][1], "en", "a", 1, *EXTRA), clean[6], (301, _line(30) + " " + question + " " + _line(30), "en", "b", 1, *EXTRA),
           (302, None, None, None, None, *[None] * 7), (303, "", "en", "c", 0, *EXTRA), (None, _line(50), "en", None, 1, *EXTRA),
           (None, _line(50), "en", None, 1, *EXTRA)]
    labels = [(row[0], 1, int(row[0] >= 200)) for row in clean + toxic]
    return clean + toxic + odd, labels, [("q1", question)]


def _write(spark, folder, rows, labels, questions):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(questions, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_decides(spark, tmp_path):
    rows, labels, questions = _tables()
    _write(spark, tmp_path, rows, labels, questions)
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*[c.split()[0] for c in SCHEMA.split(", ")], "_shard", "_position"]
    found = found.collect()
    texts = Counter(r["text"] for r in found)
    ids = {r["doc_id"] for r in found}
    # Toxic documents, the benchmark's passage, the later copy and texts without words are gone.
    assert not ids & {*range(200, 260), 300, 301, 302, 303}
    kept = {row[1] for row in rows[:150]} | {row[1] for row in rows[-2:]}
    assert set(texts) <= kept and max(texts.values()) <= 3 and len(texts) > 0.5 * len(kept)
    assert all((r["toxicity"], r["shard"], r["position"], r["copies"]) == (0.5, "own", 7, 9) for r in found)
    places = [(r["_shard"], r["_position"]) for r in found]
    assert len(set(places)) == len(places)


def test_stages_in_order_and_empty_tables(spark, tmp_path):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "near duplicates", "benchmark decontamination", "source mixture", "sharding"]
    _write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
