"""Byte-level BPE against the tiktoken library, and exact round trips."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.byte_bpe import Encoder, encode_and_decode, read_ranks
from quayside.llm.token_ids import SPLIT_PATTERN, tokenizer_file
from quayside.sources.tables import read_table

PATH = tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder():
    return Encoder(PATH)


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(PATH), special_tokens={})


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.none() | st.text(max_size=60) | st.text("abcdeé ", max_size=80), min_size=1, max_size=5))
def test_equals_the_library(encoder, library, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [library.encode_ordinary(t or "") for t in texts]
    assert encoder.decode(ids, bounds) == [(t or "").encode() for t in texts]


def test_documents_equal_the_library(spark, odd, library):
    docs = read_table(spark, odd, "documents")
    got = sorted(tuple(r) for r in encode_and_decode(docs).collect())
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode_ordinary(text or "")
        digests = (",".join(map(str, ids)), text or "")
        want.append((doc_id, len(ids), *(hashlib.sha256(d.encode()).hexdigest() for d in digests)))
    assert got == sorted(want)


def test_long_pieces_and_empty_table(spark, library, encoder):
    text = "xy" * 3000
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == library.encode_ordinary(text)
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string")).count() == 0
