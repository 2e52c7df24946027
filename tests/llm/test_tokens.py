"""Token counts and ids by pieces against the tokenizer run on whole texts."""

from __future__ import annotations

import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from viewtally.llm.tokens import count_tokens, load_tokenizer, token_ids, with_token_counts

WORDS, BYTES, RANKS = "word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
ODD = [
    None, "", " ", "\n\n", "  two  spaces ", "tab\tand no-break   x", "a  b　\nc \u0085 d  e",
    "don't we'll", "İstanbul ΣΑΣ. ΣΑΣ", "e ́x", "<|endoftext|> in <|startoftext|>it", "x" * 5000, "no end \n",
    "日本語 の 文章。 中文 字", "\x1c \x1f x\x00 y", "🙂 🙂🙂  👩‍👩‍👧 z", "1234 5 678", " \n lead", "word " * 3000,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_ids(name, texts):
    return [e.ids for e in load_tokenizer(path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check(texts):
    column = pa.array(texts, pa.string())
    assert count_tokens(column, path(WORDS)).tolist() == [len(ids) for ids in whole_ids(WORDS, texts)]
    assert [ids.tolist() for ids in token_ids(column, path(RANKS))] == whole_ids(BYTES, texts)


def test_odd_texts():
    check(ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sΣéÀß× \n\t   　́\x1c1.<|🙂字"), max_size=30), max_size=4))
def test_any_texts(texts):
    check(texts)


def test_counts_on_spark_keep_rows_and_columns(spark):
    rows = [(i, t, 9, "x") for i, t in enumerate([*ODD, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, `a b` string")
    found = with_token_counts(docs, path(WORDS)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == count_tokens(pa.array([*ODD, *ODD]), path(WORDS)).tolist()
    assert found[0]["a b"] == "x"
    assert with_token_counts(docs.limit(0), path(WORDS)).collect() == []
