"""Batch encoding of texts to token ids using a `tokenizers` vocabulary file."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from embergrid.llm.arrays import (
    lengths_to_offsets,
    strings_from_buffers,
    get_text_buffers,
)
from embergrid.llm.ranks import build_rank_encoder
from embergrid.llm.words import SPACE

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WORDS_PER_CALL = 150
_SENTENCE_END_PATTERN = re.compile(r"""[.!?…。！？]["'”’)\]]*$""")

# Lookup table of bytes that can start a UTF-8 whitespace character.
_MAY_BE_WHITESPACE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, by default from `$TOKENIZER_DIR`. Tasks receive the contents rather than the path."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def build_sentence_boundary_flags(tokenizer_json: str) -> np.ndarray:
    """Return three flags per token id: sentence-ending punctuation, leading whitespace and trailing newline."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokens = (
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    )
    return np.array(
        [
            (bool(_SENTENCE_END_PATTERN.search(s)), s[:1].isspace(), s.endswith("\n"))
            for s in tokens
        ]
    ).T.copy()


class Encoder:
    """Produces the same ids as tokenizing each full text, without added special tokens, padding or truncation.

    Byte-level tokenizers never merge across the space before a word, so for them each distinct word in a batch
    is encoded only once, using the rank encoder where it gives the same ids. Build the encoder once and send it
    to the tasks, which lazily load the underlying tokenizer only if a text needs it.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        can_encode_by_word = _splits_before_words(tokenizer)
        self._definition = tokenizer_json
        self._tokenizer = None
        self._token_bytes = (
            _get_token_byte_lengths(tokenizer) if can_encode_by_word else None
        )
        self._ranks = build_rank_encoder(tokenizer) if can_encode_by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Nulls are treated as empty strings."""
        if self._token_bytes is None:
            ids = [self._ids(text or "") for text in texts.to_pylist()]
            return np.concatenate([self._ids(""), *ids]), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == SPACE) & ~_MAY_BE_WHITESPACE[data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = strings_from_buffers(data, bounds).dictionary_encode()
        encoded_words = self._encode_words(words.dictionary).take(words.indices)
        return (
            encoded_words.values.to_numpy(),
            encoded_words.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in chunks, then split the ids back into words using each token's byte length."""
        data, offsets = get_text_buffers(words)
        padded = np.append(data, np.uint8(SPACE))
        starts = offsets[:-1]
        can_concat = (
            (padded[starts] == SPACE)
            & ~_MAY_BE_WHITESPACE[padded[starts + 1]]
            & (np.diff(offsets) > 1)
        )
        can_concat[::_WORDS_PER_CALL] = False
        chunks = strings_from_buffers(data, np.append(starts[~can_concat], offsets[-1]))
        ids = np.concatenate([self._ids(text) for text in ("", *chunks.to_pylist())])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _ids(self, text: str) -> np.ndarray:
        if self._ranks and self._ranks.suits(text):
            return np.array(self._ranks.encode(text), np.int32)
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_padding()
            self._tokenizer.no_truncation()
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_contextual_tokens = any(
        token.lstrip or token.rstrip or token.single_word or " " in token.content
        for token in added_tokens
    )
    covers_all_bytes = all(
        tokenizer.token_to_id(byte) is not None
        for byte in pre_tokenizers.ByteLevel.alphabet()
    )
    return (
        is_plain_byte_level
        and covers_all_bytes
        and not has_contextual_tokens
        and tokenizer.normalizer is None
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length. Byte-level vocabularies use one character per byte, except in added tokens."""
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    byte_lengths = np.array([len(token or "") for token in tokens])
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(added_token.content.encode())
    return byte_lengths
