from __future__ import annotations

import os

import corpus_pipeline
from epicohort.llm.byte_bpe import decode
from epicohort.llm.queries import tokenizer_file


def test_stages_keep_columns_and_drop_what_they_should(spark):
    text = "some words that stand in a row and make a text of its own number"
    rows = [(i, f"{text} {i} {i * 7} {i * 11} and {i * 13} to the end {i}", "en" if i % 5 else None, f"s{i % 3}", 1) for i in range(60)]
    rows += [(100 + i, rows[3][1], "en", "s1", 1) for i in range(10)] + [(200, None, None, None, None), (201, "123 456", "en", "s1", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept, texts = [], {r[0]: r[1] for r in rows}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        docs = after
        kept.append([r.doc_id for r in docs.collect()])
    assert sorted(kept[0]) == [*range(60), *range(100, 110)]
    assert sorted(kept[1]) == [*range(60)]
    assert set(kept[2]) <= set(range(60))
    last = decode(corpus_pipeline.STAGES[-1][1](spark, docs, ""), tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    assert sorted(r.doc_id for r in last) == sorted(kept[2])
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] for r in last)


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "語", None), (3, "12 + 3", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.in_a_language(spark, docs, "").collect()) == [1, 2]


def test_four_fifths_alike_is_a_near_duplicate(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:91] + [f"x{i}" for i in range(9)])), (3, " ".join(words[:80] + [f"y{i}" for i in range(20)]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_input_columns_come_through_unchanged(spark):
    names = ("score", "lang_pred", "size", "source_size", "target", "copies")
    rows = [(i, f"some words number {i} and more of them", "en", "s", *range(90, 96)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} int" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.count() and {tuple(r[n] for n in names) for r in docs.collect()} == {(90, 91, 92, 93, 94, 95)}


def test_one_row_of_a_group_stays_where_ids_repeat(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "another text"), (2, "one text"), (3, "third"), (None, "x"), (None, "x"), (None, "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(k or 0 for k, _ in found) == [0, 0, 1, 3] and {t for k, t in found if k is None} == {"x", "y"}


def test_whole_run(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() > 0
