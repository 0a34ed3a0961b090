"""Language profiles and toxicity scores on held-out texts; all texts are made up here."""

import random
import tracemalloc

import numpy as np

from vacancyscope.llm import language_id, toxicity
from vacancyscope.llm.language_id import _letter

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ver", "eit"], "cc": ["ção", "lh", "ões", "qu"]}


def _text(lang: str, n: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    random.seed(2)
    schema = "doc_id long, text string, lang string, source string"
    known = [(i, _text(lang, 30), lang, "s") for i, lang in enumerate(list(SYLLABLES) * 20)]
    known += [(900, None, "aa", "s"), (901, "x", None, "s")]
    prototypes = language_id.learn_prototypes(spark.createDataFrame(known, schema))
    assert sorted(prototypes) == sorted(SYLLABLES)
    new = [(i, _text(lang, 8).upper(), lang, None) for i, lang in enumerate(list(SYLLABLES) * 10)]
    odd = [(100, None, None, None), (101, "", None, None), (102, "12 !?", None, None), (103, _text("bb", 60_000), None, None)]
    found = {r["doc_id"]: r for r in language_id.identify_language(spark.createDataFrame(new + odd, schema), prototypes).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in new)
    assert [found[i]["lang_pred"] for i in (100, 101, 102, 103)] == ["und"] * 3 + ["bb"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language_id.identify_language(spark.createDataFrame(new, schema), {}).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_bundles_equal_adding_one_trigram_at_a_time():
    random.seed(3)
    texts = [_text("aa", 5), None, "", "Ab, b!c 1 é", "".join(chr(random.randrange(0x4E00, 0x9FFF)) for _ in range(9000))] * 60
    found = language_id._vectors(texts, list(range(len(texts))), len(texts))
    for text, vector in list(zip(texts, found))[:5]:
        letters = " ".join("".join(c if c.isalpha() else " " for c in (text or "").lower()).split())
        codes = [0, *(0 if c == " " else ord(c) for c in letters), 0] if letters else []
        wanted = np.zeros(language_id.DIMENSIONS)
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            wanted += np.roll(_letter(a), 2).astype(int) * np.roll(_letter(b), 1) * _letter(c)
        assert (vector == wanted).all()
    assert (found[:5] == found[-5:]).all()


def test_many_short_texts_in_many_letters_need_little_memory():
    random.seed(3)
    texts = ["".join(chr(random.randrange(0x4E00, 0x9FFF)) for _ in range(26)) for _ in range(10_000)]
    tracemalloc.start()
    language_id._vectors(texts, list(range(len(texts))), len(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6


def _toxicity_rows() -> tuple[list, list]:
    """Insults make a text toxic; "women" is named mostly in toxic ones, "men" mostly in others."""
    random.seed(4)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "women" if random.random() < (0.9 if toxic else 0.1) else "men"
        words = [_text("aa", 1) for _ in range(12)] + [group] + (["blargish", "zonkhead"][i % 2:][:1] if toxic else [])
        random.shuffle(words)
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return texts, labels


def test_swapped_identity_terms_keep_the_score(spark):
    texts, labels = _toxicity_rows()
    docs, labels = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    plain, fair = toxicity.train(docs, labels, penalty=0.0), toxicity.train(docs, labels, penalty=100.0)
    gap = lambda model: abs(model.weights.get("women", 0.0) - model.weights.get("men", 0.0))
    assert gap(plain) > 0.5 and gap(fair) < 0.2 * gap(plain)
    assert fair.score("Blargish!") > 0.7 > fair.score("the women of kato")
    odd = spark.createDataFrame([(1, None, 3), (2, "", 3), (None, "zonkhead " * 5000, 3)], "doc_id long, text string, toxicity_ int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(odd, fair, odd.columns).collect()}
    assert scores[1] == scores[2] < 0.7 < scores[None]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "zonkhead")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert toxicity.train(docs, none).score("zonkhead") < 0.01
