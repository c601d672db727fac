"""Tests for encoding against the reference tokenizer, cut points against brute force, and packing round trips."""

import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from embergrid.llm import packing, queries
from embergrid.llm.packing import (
    PackingRules,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from embergrid.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t  　\u0085\x1cab1.é😀—",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_sequence_lengths(segments):
    lengths = defaultdict(int)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert segment.offset == lengths[segment.sequence_id]
        assert segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_encoder_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_with_eos(tokenizer, text)[:-1] for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 2, 25])),
        min_size=1,
        max_size=9,
    )
)
def test_cuts_have_minimum_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else float("inf")
            for start, end in pairwise(cuts)
        )

    candidates = (
        [0, *inner_cuts, positions[-1]]
        for n in range(len(steps))
        for inner_cuts in combinations(positions[1:-1], n)
    )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1], compute_cost(cuts)) == (
        0,
        positions[-1],
        min(map(compute_cost, candidates)),
    )


def test_query_packs_every_token_once_with_little_padding(
    spark, medium_data, given_rows, tokenizer
):
    segments = (
        queries.sequence_packing(spark, medium_data)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    tokens_by_doc = {
        doc_id: encode_with_eos(tokenizer, text) for doc_id, text in given_rows
    }
    packed_counts = Counter()
    for segment in segments:
        segment_tokens = tokens_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(tokens_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            struct.pack(f"<{segment.length}I", *segment_tokens)
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert list(packed_counts) == sorted(tokens_by_doc)
    lengths = get_sequence_lengths(segments)
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.99 * 2048 * len(lengths)


@pytest.mark.parametrize("max_tokens", [20, 2048])
def test_edge_case_rows_round_trip_in_document_order(
    spark, tokenizer, monkeypatch, max_tokens
):
    monkeypatch.setattr(packing, "_TEXT_BYTES", 300)
    docs = with_clashing_columns(documents(spark, make_edge_case_rows(), 1))
    segments = spark.createDataFrame(
        pack_documents(
            docs, PackingRules(max_tokens), min_shard_bytes=100_000
        ).toArrow()
    )
    assert max(get_sequence_lengths(segments.collect())) <= max_tokens
    sequences = (
        assemble_sequences(segments, max_tokens, pad_id=-1)
        .orderBy("sequence_id")
        .collect()
    )
    sorted_rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode()),
    )
    expected = [
        token for _, text in sorted_rows for token in encode_with_eos(tokenizer, text)
    ]
    assert [
        token for sequence in sequences for token in sequence.ids if token != -1
    ] == expected
    assert all(
        len(sequence.ids)
        == (sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else max_tokens)
        for sequence in sequences
    )


def test_cuts_align_with_document_or_sentence_boundaries(spark, tokenizer):
    rows = [
        (i, " ".join(f"{generate_text(100 * i + n, 3)}." for n in range(i % 30 + 1)))
        for i in range(60)
    ]
    segments = pack_documents(documents(spark, rows), PackingRules(100)).collect()
    non_final_segments = [
        segment
        for segment in segments
        if segment.start + segment.length < segment.doc_tokens
    ]
    assert non_final_segments
    assert {tokenizer.decode(segment.ids[-1:]) for segment in non_final_segments} == {
        "."
    }


def test_empty_table(spark):
    assert to_sorted_rows(pack_documents(documents(spark, []))) == []
