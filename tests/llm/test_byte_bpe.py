from __future__ import annotations

import os
import random

import pytest
import tiktoken

from epicohort.llm import byte_bpe
from epicohort.llm.byte_bpe import PATTERN, decode, encode, token_bytes

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=token_bytes(FILE), special_tokens={})


def test_same_ids_as_the_library_and_exact_round_trip(spark, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 500)
    pick = random.Random(8)
    texts = ["".join(pick.choice("ab the  'sé\n漢😂1<|>") for _ in range(pick.randint(0, 80))) for _ in range(200)]
    texts += [None, "", "<|endoftext|>", "  two  spaces ", "x" * 5000, "the same"] + ["the same"] * 20 + ["once more, " * 20_000]
    rows = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id int, text string, ids array<int>").repartition(5)
    found = {r.doc_id: r for r in decode(encode(rows, FILE), FILE).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode_ordinary(text or ""), text
        assert bytes(found[i].decoded) == (text or "").encode()


def test_empty_table_repeated_rows_and_null_keys(spark):
    rows = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b")], "doc_id int, text string")
    assert len(encode(rows, FILE).collect()) == 3
    assert encode(rows.where("doc_id > 9"), FILE).collect() == []
    assert decode(spark.createDataFrame([(None,)], "ids array<int>"), FILE).first().decoded == b""
