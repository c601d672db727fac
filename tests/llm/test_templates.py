"""Tests for the verbatim, token-level and phrase-level template views. All texts are synthetic."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm.templates import (
    BY_PHRASE,
    BY_TOKEN,
    LITERAL,
    NAME,
    NUMBER,
    UNIT,
    VERBATIM,
    VIEWS,
    build_template_views,
)

FRAGMENTS = [*" \n,.$-/é😀", " Ann", " Lee", " 12", " five", " km", " has"]


def tokenize_texts(texts, view):
    templates = build_template_views(pa.array(texts, pa.string()))[view]
    tokens = list(zip(templates.kinds.tolist(), templates.values.tolist()))
    return [tokens[start:end] for start, end in pairwise(templates.first)]


def get_token_kinds(text, view):
    return [kind for kind, _ in tokenize_texts([text], view)[0]]


@pytest.mark.parametrize(
    ("text", "by_token", "by_phrase"),
    [
        (
            "Ann Lee has $5",
            [NAME, NAME, LITERAL, UNIT, NUMBER],
            [NAME, LITERAL, NUMBER, UNIT],
        ),
        ("twenty-five km/h", [NUMBER, NUMBER, UNIT, UNIT], [NUMBER, UNIT]),
        ("2 hours 30 minutes", [NUMBER, UNIT, NUMBER, UNIT], [NUMBER, UNIT]),
        ("Ann, Ben. Cem", [NAME, NAME, NAME], [NAME, NAME, NAME]),
        ("The old road", [LITERAL, LITERAL, LITERAL], [LITERAL, LITERAL, LITERAL]),
        ("... !", [], []),
        (None, [], []),
    ],
)
def test_token_kinds_per_view(text, by_token, by_phrase):
    assert get_token_kinds(text, VERBATIM) == [LITERAL] * len(by_token)
    assert get_token_kinds(text, BY_TOKEN) == by_token
    assert get_token_kinds(text, BY_PHRASE) == by_phrase


@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5),
    st.sampled_from(VIEWS),
)
def test_batch_tokenization_matches_per_text_tokenization(texts, view):
    assert tokenize_texts(texts, view) == [
        tokenize_texts([text], view)[0] for text in texts
    ]
