from __future__ import annotations

import os

from epicohort.llm.language import held_out, identify_language, language_profiles
from epicohort.llm.tables import read_table

# Made-up sentences for the test.
WORDS = {"en": "the weather was quite warm that morning and they walked", "de": "das Wetter war schön und wir gingen durch die Straße", "fr": "il faisait très beau ce matin et nous marchions"}


def test_held_out_accuracy(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    found = identify_language(docs, language_profiles(docs.where(~held_out()))).where(held_out()).where("lang IS NOT NULL").collect()
    assert len(found) > 100
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97


def test_odd_rows(spark):
    known = language_profiles(spark.createDataFrame([(t, k) for k, t in WORDS.items()] + [(None, "en"), ("text", None)], "text string, lang string"))
    assert sorted(known) == ["de", "en", "fr"]
    texts = [*WORDS.values(), None, "", "123 !?", WORDS["de"] * 5000, "漢字" * 3000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    found = {r.doc_id: r for r in identify_language(rows, known).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["en", "de", "fr", "und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].score for i in (3, 4, 5)] == [0, 0, 0]
    assert identify_language(rows.where("doc_id > 99"), known).collect() == []


def test_nothing_to_learn_from(spark):
    assert language_profiles(spark.createDataFrame([("a", None)], "text string, lang string")) == {}
    assert identify_language(spark.createDataFrame([("some text",)], "text string"), {}).first().lang_pred == "und"
