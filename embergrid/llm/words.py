"""Split batches of texts into words on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from embergrid.llm.arrays import concat_ranges, strings_from_buffers, get_text_buffers

SPACE = ord(" ")
_TAB, _CARRIAGE_RETURN = ord("\t"), ord("\r")


@dataclass(frozen=True)
class Words:
    """The words of a batch, stored in order in the `data` buffer with one trailing space each.

    Word i starts at byte offset `bounds[i]`, and text j at word index `first[j]`. Both arrays end with the total.
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def vocabulary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the codes and the distinct words (with trailing spaces)."""
        encoded = strings_from_buffers(self.data, self.bounds).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a hash for each word that is deterministic across tasks."""
        codes, distinct_words = self.vocabulary()
        return hash_strings(distinct_words)[codes]

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the text of each span of one or more words, joined by single spaces."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.bounds[starts].tolist(), (self.bounds[starts + lengths] - 1).tolist()
        )
        return [data[begin:end] for begin, end in byte_ranges]

    def texts_of(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by `keep_mask`, with one trailing space per word."""
        sizes = np.diff(self.bounds)
        removed_before = np.concatenate([[0], np.cumsum(sizes * ~keep_mask)])
        return strings_from_buffers(
            self.data[np.repeat(keep_mask, sizes)],
            (self.bounds - removed_before)[self.first],
        )


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. Null texts have no words."""
    data, offsets = get_text_buffers(texts)
    data = np.insert(data, offsets[1:], SPACE)
    is_whitespace = (data == SPACE) | ((data >= _TAB) & (data <= _CARRIAGE_RETURN))
    is_redundant = is_whitespace.copy()
    is_redundant[1:] &= is_whitespace[:-1]
    offsets = offsets + np.arange(len(offsets))
    offsets -= np.searchsorted(np.flatnonzero(is_redundant), offsets)
    data = data[~is_redundant]
    separators = np.flatnonzero(is_whitespace[~is_redundant])
    data[separators] = SPACE
    bounds = np.concatenate([[0], separators + 1])
    return Words(data, bounds, np.searchsorted(bounds, offsets))


def find_word_windows(
    text_offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start word index of each sliding window. Windows never cross text boundaries."""
    counts = np.maximum(np.diff(text_offsets) - window_size + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        text_offsets[:-1], counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
