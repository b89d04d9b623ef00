"""Token store: exact round trips, order, and damaged blocks."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.range_coder import decode_blocks, encode_blocks
from quayside.llm.token_ids import tokenizer_file
from quayside.llm.token_store import from_segment, read_tokens, to_segment, write_tokens


@settings(max_examples=40, deadline=None)
@given(st.sampled_from([2, 300, 50257, 1 << 20]), st.integers(0, 3000), st.integers(1, 50), st.integers(0, 9))
def test_blocks_round_trip(ids_below, count, kinds, seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, ids_below, kinds)[rng.integers(0, kinds, count)]
    length, blocks, checksums = encode_blocks(ids, ids_below)
    assert (decode_blocks(blocks, checksums, length, count, ids_below) == ids).all()


def test_repeating_ids_take_few_bits():
    ids = np.tile(np.random.default_rng(1).integers(0, 50257, 50), 400)
    assert len(to_segment(ids, np.array([len(ids)]), 50257)) < len(ids)


def test_damage_is_found():
    ids = np.random.default_rng(2).integers(0, 500, 2000)
    segment = bytearray(to_segment(ids, np.array([2000]), 500))
    segment[-300] ^= 1
    with pytest.raises(ValueError):
        from_segment(bytes(segment))


def test_store_gives_back_all_documents_in_order(spark, scratch):
    rng = random.Random(6)
    docs = [(d, rng.choice([None, "", "a text", "é " * rng.randint(1, 900)])) for d in range(-20, 60)] + [(None, "no id"), (7, "again")]
    rng.shuffle(docs)
    write_tokens(spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, start int").repartition(5),
                 f"{scratch}/store", segment_ids=1000)
    rows = sorted(read_tokens(spark, f"{scratch}/store").collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert [r["doc_id"] for r in rows] == sorted((d for d, _ in docs), key=lambda d: (d is not None, d or 0))
    wanted = sorted((d is not None, d or 0, [*tokenizer.encode(t or "").ids, 0]) for d, t in docs)
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["ids"]) for r in rows) == wanted
    at = 0
    for r in rows:
        assert r["start"] == at and r["n_tokens"] == len(r["ids"])
        at += r["n_tokens"]


def test_empty_table(spark, scratch):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none")
    assert read_tokens(spark, f"{scratch}/none").count() == 0
