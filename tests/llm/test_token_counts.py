from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epicohort.llm.token_counts import longest_prefix, prefix_token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "don't they're he'll 'r 's 're're", "a" * 300, "x <|endoftext|>!! !!<|startoftext|>a", "İstanbul ΣΑΣ ½a ２x",
    "a  b\x1cc", "日本語テキスト、です。", "😂😂😂 🤦🏽‍♂️", "1234 12a3", "\n\n a  b\t", " ", "!'t !!'s", "Été été",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def counts(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r.doc_id: r for r in prefix_token_counts(rows, FILE).collect()}


def test_every_prefix_has_the_count_of_a_fresh_encoding(spark, library):
    pick = random.Random(3)
    texts = ODD + ["".join(pick.choice("abeinrsth' .,!éü1A😂<|>") for _ in range(pick.randint(1, 40))) for _ in range(150)]
    found = counts(spark, texts)
    for i, text in enumerate(texts):
        assert found[i].prefix_tokens == [library(text[: k + 1]) for k in range(len(text))], text
        assert found[i].n_tokens == library(text)
        assert found[i].n_bytes == len(text.encode())


def test_decomposed_letters_count_as_in_the_library(spark, library):
    text = "café résumé <|endoftext|≯"
    assert counts(spark, [text])[0].n_tokens == library(text)


def test_null_empty_repeated_and_very_long_texts(spark, library):
    long = "word another, " * 20_000
    rows = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "same text", "x"), (3, "same text", "x"), (None, "no key", "x"), (5, long, "x")],
        "doc_id bigint, text string, n_tokens string",
    )
    found = sorted(((r.doc_id or 0, r.n_tokens) for r in prefix_token_counts(rows, FILE).collect()))
    assert found == [(0, 2), (1, 0), (2, 0), (3, 2), (3, 2), (5, library(long))]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id bigint, text string")
    assert prefix_token_counts(rows, FILE).collect() == []


def test_longest_prefix_within_a_budget(spark, library):
    text = "Unbelievable prefixes, don't they shrink?"
    rows = prefix_token_counts(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), FILE)
    for budget in range(0, 14):
        kept = rows.select(longest_prefix(F.col("prefix_tokens"), budget).alias("kept")).first().kept
        assert kept == max([0, *(k for k in range(1, len(text) + 1) if library(text[:k]) <= budget)])
