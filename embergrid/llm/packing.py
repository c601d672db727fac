"""Order-preserving packing of documents into token sequences of bounded length.

Documents are concatenated into one token stream. Dynamic programming selects the cut points that minimize
total padding plus a penalty for each cut inside a document. A cut at a document boundary is free, one at a
sentence boundary has a small penalty, and one inside a long sentence has a larger penalty.
"""

import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    bit_count,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from embergrid.llm.arrays import (
    split_batches_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from embergrid.llm.documents import limit_arrow_batches
from embergrid.llm.shards import MIN_SHARD_BYTES, shard_by_doc_id
from embergrid.llm.tokens import Encoder, read_tokenizer, build_sentence_boundary_flags

_TEXT_BYTES = 3 << 20
_SHARD_SHIFT = 32
_PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class PackingRules:
    """Packing settings: maximum sequence length, end-of-document token id, and cut penalties in padding tokens.

    A sentence can be cut every `sentence_step` tokens, which guarantees that any text can be packed.
    """

    max_tokens: int = 2048
    end_id: int = 1
    sentence_penalty: int = 8
    truncation_penalty: int = 48
    sentence_step: int = 32

    def __post_init__(self):
        if (
            min(self.max_tokens, self.sentence_step) < 1
            or min(self.sentence_penalty, self.truncation_penalty) < 0
        ):
            raise ValueError(
                "lengths must be positive and penalties must not be negative"
            )


def pack_documents(
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    tokenizer_path: str | None = None,
    with_ids: bool = True,
    min_shard_bytes: int = MIN_SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences in `doc_id` order and return one row per document piece.

    Output columns are `doc_id`, `start` and `length` within the document's tokens, `ids_crc32` (over the piece's
    token ids as little-endian int32), `doc_tokens`, `sequence_id`, `offset` within the sequence, and `ids` if
    `with_ids` is set. Sequence ids increase in stream order, with gaps between shards. Each shard is a `doc_id`
    range packed by one task and ends with one short sequence. Output is deterministic for a given table and settings.

    A null or empty text yields only the end-of-document token. All rows are packed, including duplicates, and
    rows with a null id come first. Other columns are ignored.
    """
    limit_arrow_batches(docs.sparkSession)
    tokenizer_definition = read_tokenizer(tokenizer_path)
    encoder = Encoder(tokenizer_definition)
    marks = build_sentence_boundary_flags(tokenizer_definition)
    pack_fn = partial(
        _pack_shard, rules=rules, encoder=encoder, marks=marks, with_ids=with_ids
    )
    return shard_by_doc_id(docs, min_shard_bytes).mapInArrow(
        pack_fn, _PIECES_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def assemble_sequences(
    pieces: DataFrame, max_tokens: int = PackingRules.max_tokens, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces' `ids` into (sequence_id, n_tokens, ids), padding unless the length is a power of two."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("ids")
    )
    length = array_size("ids")
    padding = array_repeat(
        lit(pad_id), when(bit_count(length) == 1, 0).otherwise(max_tokens - length)
    )
    return sequences.select(
        "sequence_id", length.alias("n_tokens"), concat("ids", padding).alias("ids")
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Return the minimum-cost path from the first to the last ascending position, in steps of at most `max_tokens`.

    A step costs its padding plus the penalty at its end position. Total padding is `max_tokens` per step
    minus a constant, so the best predecessor is the lowest-cost one within range. A monotonic queue
    keeps it at the front, so the search runs in linear time.
    """
    predecessors = [0] * len(positions)
    candidates = deque([(0, positions[0] + max_tokens, 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while candidates[0][1] < position:
            candidates.popleft()
        min_cost, _, predecessors[index] = candidates[0]
        cost = min_cost + max_tokens + penalties[index]
        while candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append((cost, position + max_tokens, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


@dataclass(frozen=True)
class _Stream:
    """Buffer of tokens to pack, with document ids, sizes and end offsets. The first document may be partly packed."""

    ids: np.ndarray
    doc_ids: pa.Array
    sizes: np.ndarray
    ends: np.ndarray

    def extended(
        self, ids: np.ndarray, doc_ids: pa.Array, sizes: np.ndarray
    ) -> "_Stream":
        """Return a new stream with the given complete documents appended."""
        ends = np.append(self.ends, len(self.ids) + lengths_to_offsets(sizes)[1:])
        doc_ids = pa.concat_arrays([self.doc_ids, doc_ids])
        return _Stream(
            np.append(self.ids, ids), doc_ids, np.append(self.sizes, sizes), ends
        )

    def after(self, position: int) -> "_Stream":
        """Return the remainder of the stream starting at `position`."""
        remaining = slice(int(np.searchsorted(self.ends, position, "right")), None)
        return _Stream(
            self.ids[position:].copy(),
            self.doc_ids[remaining],
            self.sizes[remaining],
            self.ends[remaining] - position,
        )

    def cuts(self, rules: PackingRules, marks: np.ndarray) -> list[int]:
        """Select the optimal cuts from document boundaries, sentence boundaries and fixed steps in long sentences."""
        ends_sentence, starts_sentence, ends_line = (
            flags.take(self.ids, mode="clip") for flags in marks
        )
        sentence_ends = (
            np.flatnonzero((ends_sentence[:-1] & starts_sentence[1:]) | ends_line[:-1])
            + 1
        )
        boundaries = np.union1d(np.append(0, self.ends), sentence_ends)
        step = min(rules.sentence_step, rules.max_tokens)
        n_steps = (np.diff(boundaries) - 1) // step
        positions = np.sort(
            np.append(
                boundaries,
                np.repeat(boundaries[:-1], n_steps) + step * concat_ranges(1, n_steps),
            )
        )
        penalties = np.full(len(positions), rules.truncation_penalty)
        penalties[np.searchsorted(positions, sentence_ends)] = rules.sentence_penalty
        penalties[np.searchsorted(positions, self.ends)] = 0
        return find_optimal_cuts(
            positions.tolist(), penalties.tolist(), rules.max_tokens
        )

    def pieces(
        self, cuts: list[int], first_sequence_id: int, with_ids: bool
    ) -> pa.RecordBatch:
        """Return one row per document piece for the sequences delimited by `cuts`."""
        cuts = np.array(cuts)
        boundaries = np.union1d(cuts, self.ends[self.ends <= cuts[-1]])
        starts = boundaries[:-1]
        doc_idx = np.searchsorted(self.ends, starts, "right")
        sequence_idx = np.searchsorted(cuts, starts, "right") - 1
        ids_le32 = self.ids.astype("<i4", copy=False)
        columns = {
            "doc_id": self.doc_ids.take(doc_idx),
            "start": starts - (self.ends - self.sizes)[doc_idx],
            "length": np.diff(boundaries),
            "ids_crc32": pa.array(
                [
                    zlib.crc32(ids_le32[start:end])
                    for start, end in zip(boundaries, boundaries[1:])
                ],
                pa.int64(),
            ),
            "doc_tokens": self.sizes[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(boundaries, self.ids)
        return pa.record_batch(columns)


def _pack_shard(
    batches: Iterator[pa.RecordBatch],
    rules: PackingRules,
    encoder: Encoder,
    marks: np.ndarray,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    """Pack one shard batch by batch. Each batch's last sequence is carried over and repacked with the next batch."""
    sequence_id = TaskContext.get().partitionId() << _SHARD_SHIFT
    stream = _Stream(
        np.empty(0, np.int32),
        pa.array([], pa.int64()),
        np.empty(0, np.int64),
        np.empty(0, np.int64),
    )
    for batch in split_batches_by_size(batches, _TEXT_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        stream = stream.extended(
            np.insert(ids, offsets[1:], rules.end_id),
            batch["doc_id"],
            np.diff(offsets) + 1,
        )
        committed_cuts = stream.cuts(rules, marks)[:-1]
        yield stream.pieces(committed_cuts, sequence_id, with_ids)
        sequence_id += len(committed_cuts) - 1
        stream = stream.after(committed_cuts[-1])
    yield stream.pieces([0, len(stream.ids)], sequence_id, with_ids)
