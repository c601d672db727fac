"""Fast path for byte-level BPE vocabularies that produces identical token ids with `tiktoken`'s rank-based merging.

Merging the adjacent pair with the lowest id reproduces a vocabulary's merge list exactly if the merges produce strictly
increasing ids and every token's string encodes back to that token. Both are verified before the ranks are used.
"""

import json
from itertools import pairwise

import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

# Pre-tokenization regex that byte-level tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_UNSUPPORTED_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_MAX_TEXT_LENGTH = 4096


class RankEncoder:
    """BPE encoder that uses token ids as merge ranks. Added tokens are unsupported because no merge produces them."""

    def __init__(self, ranks: dict[bytes, int], added_tokens: tuple[str, ...]):
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._added = added_tokens

    def suits(self, text: str) -> bool:
        """Return whether `encode` is both correct and fast for `text`.

        Encoding time is quadratic in word length, and `tiktoken` and `tokenizers` may classify control characters
        or characters from newer Unicode versions differently.
        """
        if len(text) > _MAX_TEXT_LENGTH or any(token in text for token in self._added):
            return False
        return text.replace("\n", "").replace("\r", "").replace("\t", "").isprintable()

    def encode(self, text: str) -> list[int]:
        """Return the token ids of `text`, which must pass the `suits` check."""
        return self._encoding.encode_ordinary(text)


def build_rank_encoder(tokenizer: Tokenizer) -> RankEncoder | None:
    """Build a `RankEncoder` for a plain byte-level tokenizer, or return None if their token ids could differ."""
    model = json.loads(tokenizer.to_str())["model"]
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_BPE_OPTIONS
    ):
        return None
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    has_increasing_ids = all(
        vocab[earlier] < vocab[later] for earlier, later in pairwise(merged_tokens)
    )
    if not has_increasing_ids or any(
        len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens
    ):
        return None
    # The byte-level alphabet maps printable bytes to themselves and the rest, in order, to code points from 256 up.
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    codepoint_to_byte = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in (*alphabet, *merged_tokens)
    }
    return RankEncoder(
        ranks,
        tuple(token.content for token in tokenizer.get_added_tokens_decoder().values()),
    )
