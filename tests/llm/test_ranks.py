"""Tests for rank-based BPE encoding against the reference tokenizer."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from embergrid.llm.ranks import build_rank_encoder
from embergrid.llm.tokens import read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def ranks(tokenizer):
    return build_rank_encoder(tokenizer)


def make_small_tokenizer(tokens, merges):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            [*pre_tokenizers.ByteLevel.alphabet(), *tokens]
        )
    }
    return Tokenizer(models.BPE(vocabulary, merges))


def test_supported_character_classes_match_tokenizer(tokenizer, ranks):
    # Whether "'s" is encoded as a single token reveals whether the preceding character is classified as punctuation.
    probes = [
        f"a{char}'s 1{char}1 {char}"
        for char in map(chr, range(sys.maxunicode + 1))
        if ranks.suits(char)
    ]
    texts = [
        "".join(probes[start : start + 200]) for start in range(0, len(probes), 200)
    ]
    assert len(probes) > 100_000
    assert not [
        text
        for text in texts
        if ranks.encode(text) != tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_encoding_of_concatenated_vocabulary_tokens_matches_tokenizer(tokenizer, ranks):
    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.integers(0, tokenizer.get_vocab_size() - 1)))
    def assert_encodings_match(token_ids):
        text = "".join(
            filter(
                ranks.suits,
                (tokenizer.decode([token_id]).strip() for token_id in token_ids),
            )
        )
        assert (
            ranks.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_encodings_match()


@pytest.mark.parametrize("text", ["a<|endoftext|>", "a\x1cb", "\U0010fffd", "a" * 5000])
def test_unsupported_texts_require_tokenizer_fallback(ranks, text):
    assert not ranks.suits(text)


def test_rejects_vocabularies_with_merges_inconsistent_with_ranks():
    assert build_rank_encoder(
        make_small_tokenizer(["ab", "bc", "abc"], [("a", "b"), ("b", "c"), ("ab", "c")])
    ).encode("abc") == [258]
    assert (
        build_rank_encoder(make_small_tokenizer(["bc", "ab"], [("a", "b"), ("b", "c")]))
        is None
    )
    assert (
        build_rank_encoder(
            make_small_tokenizer(
                ["ab", "bc", "abc"], [("a", "b"), ("b", "c"), ("a", "bc")]
            )
        )
        is None
    )
