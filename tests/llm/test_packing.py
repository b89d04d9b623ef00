"""Packing: ids against plain calls of the tokenizers library, places against the definition of a packing."""

import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.packing import best_fit, pack
from quayside.llm.token_ids import encode, tokenizer_file

VOCABULARY = tokenizer_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY)
TOKENIZER.encode_special_tokens = True


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from(" \n\t 　\x1c\x85a'sé1,<|endoftext|>日"), max_size=30), max_size=8))
def test_encoding_by_chunks_equals_encoding_whole_texts(texts):
    ids, bounds = encode(pa.array(texts, pa.string()), VOCABULARY)
    got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert got == [TOKENIZER.encode(t or "", add_special_tokens=False).ids for t in texts]


@given(st.lists(st.integers(1, 64), max_size=200))
def test_best_fit_overlaps_nowhere(lengths):
    bins, offsets = best_fit(np.array(lengths, np.int64), 64)
    taken = sorted(zip(bins.tolist(), offsets.tolist(), lengths))
    ends = {}
    for at, offset, length in taken:
        assert offset == ends.get(at, 0)
        ends[at] = offset + length
    assert all(e <= 64 for e in ends.values())


def test_pieces_and_sequences(spark):
    rng = random.Random(4)
    texts = [None, "", "  ", "end"] + [" ".join(rng.choice("the of zyx Überall 12 é".split()) for _ in range(rng.choice([5, 40, 200, 3000])))
                                       for _ in range(150)]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, length string").repartition(20)
    rows = pack(frame, capacity=256, residual=8, fan_in=4, share=32).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(by_doc) == {d for d, _ in docs}
    for d, t in docs:
        ids = np.array(TOKENIZER.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        parts = sorted(by_doc[d], key=lambda r: r["piece"])
        assert [p["piece"] for p in parts] == list(range(-(-len(ids) // 256)))
        assert all(p["length"] == 256 for p in parts[1:])
        at = 0
        for p in parts:
            assert p["start"] == at and p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(r["length"] for r in rows)
    assert len(by_sequence) <= 1.05 * total / 256 + 1


def test_documents_ordered_by_length_are_packed_together(spark):
    docs = [(i, "the" + " the" * (n - 2)) for n in (700, 300) for i in range(40)]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(docs, 2), "doc_id long, text string")
    rows = pack(frame, capacity=1024, share=20).collect()
    assert sorted(r["length"] for r in rows) == [300] * 40 + [700] * 40
    assert len({r["sequence_id"] for r in rows}) == 40


def test_repeated_rows_and_empty_table(spark):
    got = pack(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")).collect()
    assert len(got) == 3 and len({(r["sequence_id"], r["offset"]) for r in got}) == 3
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
