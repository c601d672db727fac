"""Substring deduplication using super-k-mer partitioning.

A window's minimiser is the minimum hash of its word n-grams, so identical windows share a minimiser
and adjacent windows usually do. Consecutive windows with the same minimiser form a super-k-mer, which is
shuffled to that minimiser's bucket as one string, about a quarter the size of its windows. Each bucket then
finds exact duplicate windows by sorting; hashes are only used for partitioning and candidate filtering.
The approach comes from k-mer counting (Deorowicz et al., "KMC 2", 2015).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, length, struct

from embergrid.llm.arrays import (
    split_batches_by_size,
    mark_run_starts,
    mix64,
    concat_ranges,
    shifted_views,
    window_hashes,
)
from embergrid.llm.documents import (
    shuffle_cleanup,
    to_keyed_texts,
    limit_arrow_batches,
    total_text_bytes,
)
from embergrid.llm.words import split_words, find_word_windows
from embergrid.operators.joins import disable_broadcast
from embergrid.session import get_shuffle_partitions
from embergrid.sources.workspace import materialize_as_table

WINDOW_WORDS = 13
MINIMISER_WORDS = 4
BUCKET_BYTES = 12 << 20

_SAMPLE_FRACTION = 0.02
_LEAST_HEAVY_BYTES = 64 << 10
_MAX_HEAVY_MINIMISERS = 1_000_000
_HELD_SUPER_KMERS = 200_000
_TRAINING_BYTES = 4 << 20
# Zstandard's trainer can crash the process when given only a handful of examples.
_FEWEST_EXAMPLES, _MOST_EXAMPLES = 2000, 50_000
_DICTIONARY_BYTES = 192 << 10
_COMPRESSION_LEVEL = 6

# The location of a super-k-mer: document key, start word index and length in words.
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("length", "<i4")]
)
_SPAN_SCHEMA = "doc_id long, variant long, start int, length int"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    minimiser: int = MINIMISER_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns (doc_id, text, n_words, n_removed) for each row, where `text` is the remaining words joined by single
    spaces. Windows are matched against the original input. Null or blank text is returned as an empty string.
    Duplicates within a document, or among rows with the same id, are not removed. Rows with a null id are
    excluded from matching. Other columns are ignored.
    """
    spans_df = find_repeated_spans(docs, window, minimiser, bucket_bytes)
    doc_spans_df = spans_df.groupBy(struct("doc_id", "variant").alias("document")).agg(
        collect_list(struct("start", "length")).alias("spans")
    )
    # Materialize the spans so the super-k-mer shuffle can be cleaned up before the text shuffle starts.
    with shuffle_cleanup(docs.sparkSession):
        doc_spans_df = materialize_as_table(doc_spans_df)
    joined_df = to_keyed_texts(docs).join(
        disable_broadcast(doc_spans_df), "document", "left"
    )
    return joined_df.select("document.doc_id", "text", "spans").mapInArrow(
        _remove_spans, "doc_id long, text string, n_words long, n_removed long"
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    minimiser: int = MINIMISER_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return (doc_id, variant, start, length) for word spans that also occur in a document with a smaller id.

    Spans may overlap. `minimiser` and `bucket_bytes` only affect partitioning. A longer minimiser shuffles
    more bytes but reduces skew.
    """
    if window < 1 or minimiser < 1:
        raise ValueError("windows and minimisers need at least one word")
    limit_arrow_batches(docs.sparkSession)
    router = _SuperKmerPartitioner(window, min(minimiser, window))
    texts_df = to_keyed_texts(docs.filter(col("doc_id").isNotNull())).select(
        "document.*", "text"
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    shuffle_bytes = total_text_bytes(texts_df) * router.expansion
    buckets = num_partitions * max(
        1, math.ceil(shuffle_bytes / bucket_bytes / num_partitions)
    )
    sample_df = _sample_super_kmers(texts_df, router)
    router = replace(
        router, heavy=_find_heavy_minimisers(sample_df, shuffle_bytes / buckets / 4)
    )
    dictionary = _train_dictionary(sample_df, shuffle_bytes * _SAMPLE_FRACTION)
    encode_payloads = partial(
        _encode_bucket_payloads, router=router, buckets=buckets, dictionary=dictionary
    )
    # Payloads depend on which rows share a batch, so a retried task must see its rows in the same order.
    return (
        texts_df.sortWithinPartitions("doc_id", "variant")
        .mapInArrow(encode_payloads, "bucket int, places binary, words binary")
        .repartitionById(num_partitions, col("bucket") % num_partitions)
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_search_buckets, window=window, dictionary=dictionary), _SPAN_SCHEMA
        )
    )


@dataclass(frozen=True)
class _SuperKmerPartitioner:
    """Splits texts into super-k-mers. Windows with a skewed (`heavy`) minimiser are partitioned by their own hash."""

    window: int
    minimiser: int
    heavy: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @property
    def choices(self) -> int:
        """The number of candidate n-grams for a window's minimiser."""
        return self.window - self.minimiser + 1

    @property
    def expansion(self) -> float:
        """The expected number of super-k-mers that contain a given word."""
        return 1 + 2 * (self.window - 1) / (self.choices + 1)

    def super_kmers(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the partition key, span and text of each super-k-mer."""
        words = split_words(batch["text"])
        text_idx, start = find_word_windows(words.first, self.window)
        keys = self._routes(words.hashes(), start)
        # Periodic text keeps the same minimiser indefinitely. Capping runs yields identical chunks that deduplicate.
        run_lengths = np.diff(
            np.flatnonzero(mark_run_starts(keys, text_idx)), append=len(keys)
        )
        kmer_starts = np.flatnonzero(concat_ranges(0, run_lengths) % self.choices == 0)
        text_idx = text_idx[kmer_starts]
        start = start[kmer_starts]
        places = np.empty(len(kmer_starts), _SPAN_DTYPE)
        places["doc_id"] = batch["doc_id"].to_numpy()[text_idx]
        places["variant"] = batch["variant"].to_numpy()[text_idx]
        places["start"] = start - words.first[text_idx]
        places["length"] = np.diff(kmer_starts, append=len(keys)) + self.window - 1
        return (
            keys[kmer_starts],
            places,
            np.array(words.phrases(start, places["length"]), object),
        )

    def _routes(self, hashes: np.ndarray, start: np.ndarray) -> np.ndarray:
        keys = reduce(
            np.minimum,
            shifted_views(window_hashes(hashes, self.minimiser), self.choices),
        )[start]
        is_skewed = np.isin(keys, self.heavy)
        if is_skewed.any():
            keys[is_skewed] = window_hashes(hashes, self.window)[start[is_skewed]]
        return keys


class _SuperKmerCodec:
    """Compresses and decompresses the spans and text of super-k-mers.

    A larger corpus needs more buckets, which makes each payload smaller. A shared `dictionary`, which may be
    empty, keeps even the smallest payloads compressible.
    """

    def __init__(self, dictionary: bytes):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compress_words = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        ).compress
        self._decompress_words = zstandard.ZstdDecompressor(zstd_dict).decompress
        self._compress = zstandard.ZstdCompressor().compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, places: np.ndarray, kmers: np.ndarray) -> tuple[bytes, bytes]:
        """Compress spans and text. Spans are byte-transposed first to group their many zero bytes."""
        transposed = places.view(np.uint8).reshape(-1, _SPAN_DTYPE.itemsize).T
        return self._compress(transposed.tobytes()), self._compress_words(
            b"\n".join(kmers)
        )

    def unpack(self, places: bytes, words: bytes) -> tuple[bytes, list[bytes]]:
        """Decompress a payload into raw span bytes and the text of each super-k-mer."""
        transposed = np.frombuffer(self._decompress(places), np.uint8).reshape(
            _SPAN_DTYPE.itemsize, -1
        )
        return transposed.T.tobytes(), self._decompress_words(words).split(b"\n")


def _sample_super_kmers(
    texts_df: DataFrame, router: _SuperKmerPartitioner
) -> DataFrame:
    """Return (route, words) for the super-k-mers of sampled texts. Only used to tune partitioning and compression."""

    def extract_super_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            keys, places, kmers = router.super_kmers(batch)
            keep = ~_has_earlier_copy(places, kmers)
            yield pa.record_batch(
                {
                    "route": keys[keep].view(np.int64),
                    "words": pa.array(kmers[keep], pa.binary()),
                }
            )

    return materialize_as_table(
        texts_df.sample(_SAMPLE_FRACTION, seed=1).mapInArrow(
            extract_super_kmers, "route long, words binary"
        )
    )


def _find_heavy_minimisers(sample_df: DataFrame, threshold_bytes: float) -> np.ndarray:
    """Return the skewed minimisers, which occur in enough distinct contexts to make their bucket oversized."""
    sizes_df = sample_df.groupBy("route").agg(
        (F.sum(length("words")) / _SAMPLE_FRACTION).alias("size")
    )
    skewed_df = sizes_df.filter(
        col("size") > max(threshold_bytes, _LEAST_HEAVY_BYTES)
    ).orderBy(desc("size"))
    return np.array(
        [row.route for row in skewed_df.take(_MAX_HEAVY_MINIMISERS)], np.int64
    ).view(np.uint64)


def _train_dictionary(sample_df: DataFrame, sample_bytes: float) -> bytes:
    """Train a compression dictionary on a few megabytes of the sample. Returns empty bytes if none can be trained."""
    short_kmers_df = sample_df.select("words").filter(length("words") < 1000)
    examples = short_kmers_df.sample(
        _TRAINING_BYTES / max(sample_bytes, _TRAINING_BYTES), seed=1
    ).take(_MOST_EXAMPLES)
    if len(examples) < _FEWEST_EXAMPLES:
        return b""
    try:
        zstd_dict = zstandard.train_dictionary(
            _DICTIONARY_BYTES, [bytes(row.words) for row in examples], k=64, d=6
        )
    except zstandard.ZstdError:
        return b""
    return zstd_dict.as_bytes()


def _encode_bucket_payloads(
    batches: Iterator[pa.RecordBatch],
    router: _SuperKmerPartitioner,
    buckets: int,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Build one compressed payload per batch and bucket.

    A super-k-mer with an earlier copy in the same batch is a known duplicate. Only its span is sent, to an
    arbitrary bucket, so even a passage found in a third of all documents reaches its bucket once per batch.
    """
    pack = _SuperKmerCodec(dictionary).pack
    for batch in split_batches_by_size(batches):
        keys, places, kmers = router.super_kmers(batch)
        if not len(keys):
            continue
        duplicate_idx = np.flatnonzero(_has_earlier_copy(places, kmers))
        kmers[duplicate_idx] = b""
        keys[duplicate_idx] += duplicate_idx.astype(np.uint64)
        bucket_ids = (mix64(keys) % buckets).astype(np.int32)
        order = np.argsort(bucket_ids, kind="stable")
        starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
        packed_spans, packed_words = zip(
            *(pack(places[rows], kmers[rows]) for rows in np.split(order, starts[1:]))
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]],
                "places": packed_spans,
                "words": packed_words,
            }
        )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window: int, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    unpack = _SuperKmerCodec(dictionary).unpack
    rows = (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for _, bucket_rows in groupby(rows, key=itemgetter(0)):
        for spans in _search_bucket(
            (unpack(places, words) for _, places, words in bucket_rows), window
        ):
            yield pa.record_batch(
                {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}
            )


def _search_bucket(
    payloads: Iterable[tuple[bytes, list[bytes]]], window: int
) -> Iterator[np.ndarray]:
    """Yield a bucket's repeated spans, flushing exact duplicates early so memory scales with the distinct text."""
    span_buffer = bytearray()
    kmer_buffer = []
    flush_threshold = _HELD_SUPER_KMERS

    def flush_duplicates() -> np.ndarray:
        spans = np.frombuffer(bytes(span_buffer), _SPAN_DTYPE)
        kmers = np.array(kmer_buffer, object)
        is_duplicate = (kmers == b"") | _has_earlier_copy(spans, kmers)
        span_buffer[:], kmer_buffer[:] = (
            spans[~is_duplicate].tobytes(),
            kmers[~is_duplicate],
        )
        return spans[is_duplicate]

    for payload_spans, payload_kmers in payloads:
        span_buffer.extend(payload_spans)
        kmer_buffer.extend(payload_kmers)
        if len(kmer_buffer) > flush_threshold:
            yield flush_duplicates()
            flush_threshold = max(flush_threshold, 2 * len(kmer_buffer))
    yield flush_duplicates()
    yield _find_repeated_windows(
        np.frombuffer(span_buffer, _SPAN_DTYPE),
        pa.array(kmer_buffer, pa.large_binary()),
        window,
    )


def _find_repeated_windows(
    places: np.ndarray, kmers: pa.Array, window: int
) -> np.ndarray:
    """Sort the super-k-mers' windows to find those in an earlier document, merging consecutive matches into spans."""
    words = split_words(kmers)
    codes, _ = words.vocabulary()
    kmer_idx, start = find_word_windows(words.first, window)
    _, hash_groups = np.unique(
        window_hashes(mix64(codes.astype(np.uint64) + 1), window)[start],
        return_inverse=True,
    )
    doc_id = places["doc_id"][kmer_idx]
    is_candidate = np.isin(
        hash_groups,
        hash_groups[_has_earlier_doc_in_group(hash_groups, doc_id)],
        kind="table",
    )
    if not is_candidate.any():
        return places[:0]
    kmer_idx = kmer_idx[is_candidate]
    start = start[is_candidate]
    window_codes = np.lib.stride_tricks.sliding_window_view(codes, window)[start]
    _, exact_groups = np.unique(
        window_codes.view(f"V{window * codes.itemsize}").ravel(), return_inverse=True
    )
    is_duplicate = _has_earlier_doc_in_group(exact_groups, doc_id[is_candidate])
    kmer_idx = kmer_idx[is_duplicate]
    start = start[is_duplicate]
    run_starts = np.flatnonzero(
        mark_run_starts(kmer_idx, start - np.arange(len(start)))
    )
    spans = places[kmer_idx[run_starts]]
    spans["start"] += (start - words.first[kmer_idx])[run_starts]
    spans["length"] = np.diff(run_starts, append=len(start)) + window - 1
    return spans


def _has_earlier_copy(places: np.ndarray, kmers: np.ndarray) -> np.ndarray:
    codes = pa.array(kmers, pa.large_binary()).dictionary_encode().indices.to_numpy()
    return _has_earlier_doc_in_group(codes, places["doc_id"])


def _has_earlier_doc_in_group(group_ids: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose group contains a smaller `doc_id`. Group ids must be contiguous from 0."""
    min_doc_id = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, group_ids, np.ascontiguousarray(doc_id))
    return doc_id > min_doc_id[group_ids]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        spans = batch["spans"].flatten()
        span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        begin = (
            np.repeat(words.first[:-1], span_counts) + spans.field("start").to_numpy()
        )
        end = begin + spans.field("length").to_numpy()
        n_bounds = len(words.bounds)
        is_removed = (
            np.cumsum(
                np.bincount(begin, minlength=n_bounds)
                - np.bincount(end, minlength=n_bounds)
            )[:-1]
            > 0
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.ascii_rtrim(words.texts_of(~is_removed), " ").cast(
                    pa.string()
                ),
                "n_words": words.counts,
                "n_removed": np.diff(
                    np.searchsorted(np.flatnonzero(is_removed), words.first)
                ),
            }
        )
