"""Byte-level BPE against the public tokenizer library."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from oriel.llm.byte_pairs import SPLIT_PATTERN, TextEncoder, decode_ids, encode_texts, read_ranks
from oriel.llm.queries import tokenizer_path

RANKS = tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_ranks(RANKS))


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("aeinorst  \n\t.,'sA1é\xa0 \x1c"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_gets_the_librarys_ids(library, encoder, text):
    assert ids(encoder.encode(text)) == library.encode_ordinary(text)


def test_long_pieces_and_other_vocabularies(library, encoder):
    rng = np.random.default_rng(3)
    for text in ["a" * 50_000, " " * 5_000 + "x", "".join(rng.choice(list("abetion"), 20_000)), "é中" * 3_000]:
        assert ids(encoder.encode(text)) == library.encode_ordinary(text)
    assert os.path.exists(many := tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    other = tiktoken.Encoding("many", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(many), special_tokens={})
    text = "Über die 12,50 €: señales, réseaux and <|endoftext|> неделя"
    assert ids(TextEncoder(read_ranks(many)).encode(text)) == other.encode_ordinary(text)


def test_documents_come_back_from_their_ids(spark, library):
    texts = [(1, "Two  words.\nNext"), (1, "Two  words.\nNext"), (2, ""), (3, None), (None, "no id"), (4, "x" * 100_000)]
    docs = spark.createDataFrame([(i, t, "n") for i, t in texts], "doc_id long, text string, ids string")
    rows = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert sorted((r.doc_id or 0, hashlib.sha256(r.decoded).hexdigest()) for r in rows) == sorted(
        (i or 0, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts)
    assert {r.doc_id: ids(r.ids) for r in rows} == {i: library.encode_ordinary(t or "") for i, t in texts}
    assert decode_ids(encode_texts(docs.limit(0), RANKS), RANKS).count() == 0
