"""Detect benchmark items in a corpus, either verbatim or with substituted numbers, names and units.

Items and documents are converted to templates, whose token windows (n-grams) are joined by hash. A document is
contaminated if it contains

- a window with the same words as an item's window, ignoring case and punctuation; or
- windows with the same template and consistent slot substitutions: each item value always maps to the same
  replacement, and distinct names remain distinct. A replacement may have a different number of words.

The benchmark side of the join has one row per distinct window, however many items share it. Document windows are
prefiltered with a fixed-size Bloom filter of the benchmark, so the corpus itself is never shuffled.

A membership table then maps each window to its items, and each item is verified against its own slots. Documents
with the same matching windows are verified only once, so a passage shared by many documents and items does not
cause a join explosion.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    bit_or,
    bit_xor,
    bool_or,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    greatest,
    struct,
    when,
    xxhash64,
)

from embergrid.llm.arrays import (
    split_batches_by_size,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)
from embergrid.llm.documents import (
    DOCUMENT_KEY_TYPE,
    to_keyed_rows,
    to_keyed_texts,
    limit_arrow_batches,
)
from embergrid.llm.templates import (
    LITERAL,
    NAME,
    VERBATIM,
    VIEWS,
    Templates,
    build_template_views,
)
from embergrid.llm.words import find_word_windows
from embergrid.operators.joins import lookup_join
from embergrid.session import get_shuffle_partitions
from embergrid.sources.workspace import materialize_as_table

WINDOW_TOKENS = 13
MIN_ITEM_TOKENS = 6
BLOOM_FILTER_WORDS = 1 << 20

_BITS_PER_WINDOW = 4
_TEXT_BYTES = 1 << 20
_WINDOW_KEY = ("hash", "width", "view")
_WINDOWS_SCHEMA = "position int, width int, view tinyint, hash long, slots array<struct<kind tinyint, value long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    shortest_item: int = MIN_ITEM_TOKENS,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return one row per contaminated document: (doc_id, n_items, first_item_id, n_windows, verbatim).

    `benchmark` must have `item_id` and `text`. `n_windows` is the document's highest count of matching windows in
    any token view, and `verbatim` is false if it matches only with substituted slot values. A window shared by
    several items counts for each of them.

    Items shorter than `window` are matched in full. Items with fewer than `shortest_item` tokens and templates that
    are mostly slots are skipped as too generic to indicate contamination. Null and empty texts never match,
    duplicate rows count once, null ids are reported as null, and other columns are ignored. `filter_words` is the
    Bloom filter size in 64-bit words; an undersized filter slows the job but never misses a match.
    """
    contaminated = _find_contaminated_documents(
        docs, benchmark, window, shortest_item, filter_words
    )
    return contaminated.select(
        "document.doc_id", "n_items", "first_item_id", "n_windows", "verbatim"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    shortest_item: int = MIN_ITEM_TOKENS,
) -> DataFrame:
    """Drop the documents that `find_contamination` reports, preserving all columns."""
    matches = _find_contaminated_documents(
        docs, benchmark, window, shortest_item, BLOOM_FILTER_WORDS
    ).select("document")
    return lookup_join(
        to_keyed_rows(docs), materialize_as_table(matches), ["document"], "left_anti"
    ).select("row.*")


def _find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_tokens: int,
    filter_words: int,
) -> DataFrame:
    if not 1 <= min_tokens <= window:
        raise ValueError(
            "the shortest item must have between one token and a whole window"
        )
    limit_arrow_batches(docs.sparkSession)
    item_windows = materialize_as_table(
        _build_item_windows(benchmark, window, min_tokens)
    )
    window_keys = materialize_as_table(item_windows.select(*_WINDOW_KEY).distinct())
    widths = dict(window_keys.groupBy("view").agg(collect_set("width")).collect())
    extract = partial(
        _extract_document_windows,
        widths=widths,
        bloom=_build_bloom_filter(window_keys, filter_words),
    )
    candidates = to_keyed_texts(docs).mapInArrow(
        extract, f"document {DOCUMENT_KEY_TYPE}, {_WINDOWS_SCHEMA}"
    )
    hits = materialize_as_table(
        _with_match_fingerprint(
            lookup_join(materialize_as_table(candidates), window_keys, _WINDOW_KEY)
        )
    )
    verified_matches = materialize_as_table(_verify_fingerprints(hits, item_windows))
    return lookup_join(
        hits.select("document", "footprint").distinct(), verified_matches, ["footprint"]
    )


def _with_match_fingerprint(hits: DataFrame) -> DataFrame:
    """Make positions relative to each document's first match and add a fingerprint of its matches as `footprint`."""
    by_document = Window.partitionBy("document")
    return (
        hits.repartition("document")
        .distinct()
        .withColumn("position", col("position") - F.min("position").over(by_document))
        .withColumn(
            "footprint",
            bit_xor(xxhash64(*_WINDOW_KEY, "position", "slots")).over(by_document),
        )
    )


def _verify_fingerprints(hits: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return one row per match fingerprint whose slot substitutions are consistent with a benchmark item."""
    windows = (
        hits.drop("document")
        .distinct()
        .repartition(get_shuffle_partitions(hits.sparkSession), "footprint")
    )
    matches = lookup_join(windows, item_windows, _WINDOW_KEY)

    offset = col("position") - col("item.position")
    replacements = collect_set(
        arrays_zip(col("item.slots").alias("old"), col("slots").alias("new"))
    )
    alignments = matches.groupBy(
        "footprint", "item.item_id", "item.variant", "view", offset
    ).agg(
        collect_set("position").alias("positions"),
        array_distinct(flatten(replacements)).alias("replacements"),
    )
    return (
        alignments.filter(_is_consistent_mapping(col("replacements")))
        .groupBy("footprint")
        .agg(
            array_size(collect_set(struct("item_id"))).cast("long").alias("n_items"),
            F.min("item_id").alias("first_item_id"),
            greatest(*map(_count_windows, VIEWS)).cast("long").alias("n_windows"),
            bool_or(col("view") == VERBATIM).alias("verbatim"),
        )
    )


def _count_windows(view: int) -> Column:
    positions = collect_list(when(col("view") == view, col("positions")))
    return array_size(array_distinct(flatten(positions)))


def _is_consistent_mapping(replacements: Column) -> Column:
    """Check that distinct (old, new) slot pairs map each old value to one new value and keep names distinct."""
    name_replacements = F.filter(replacements, lambda pair: pair["old"]["kind"] == NAME)
    return _all_distinct(replacements["old"]) & _all_distinct(name_replacements["new"])


def _all_distinct(values: Column) -> Column:
    return array_size(array_distinct(values)) == array_size(values)


def _build_item_windows(
    benchmark: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """Return one row per (window, item) pair. `item.variant` distinguishes different texts with the same id."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _TEXT_BYTES):
            for view, templates in zip(VIEWS, build_template_views(batch["text"])):
                tokens = templates.canonical()
                widths = np.minimum(np.diff(templates.first), window)
                for width in np.unique(widths[widths >= min_tokens]).tolist():
                    text_indices, start = find_word_windows(templates.first, width)
                    start = _filter_mostly_literal(
                        templates, start[widths[text_indices] == width], width
                    )
                    yield _build_window_batch(
                        batch,
                        templates,
                        start,
                        width,
                        view,
                        window_hashes(tokens, width),
                    )

    items = benchmark.select(
        col("item_id").cast("long"), xxhash64("text").alias("variant"), "text"
    )
    windows = items.mapInArrow(
        extract_windows, f"item_id long, variant long, {_WINDOWS_SCHEMA}"
    )
    return windows.select(
        *_WINDOW_KEY, struct("item_id", "variant", "position", "slots").alias("item")
    ).distinct()


def _extract_document_windows(
    batches: Iterator[pa.RecordBatch],
    widths: Mapping[int, Sequence[int]],
    bloom: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _TEXT_BYTES):
        for view, templates in zip(VIEWS, build_template_views(batch["text"])):
            tokens = templates.canonical()
            for width in widths.get(view, ()):
                hashes = window_hashes(tokens, width)
                start = _probe_bloom_filter(bloom, hashes)
                start = start[
                    start + width
                    <= templates.first[np.searchsorted(templates.first, start, "right")]
                ]
                if len(start):
                    yield _build_window_batch(
                        batch, templates, start, width, view, hashes
                    )


def _filter_mostly_literal(
    templates: Templates, start: np.ndarray, width: int
) -> np.ndarray:
    literal_prefix_sums = lengths_to_offsets(templates.kinds == LITERAL)
    return start[
        2 * (literal_prefix_sums[start + width] - literal_prefix_sums[start]) > width
    ]


def _build_window_batch(
    batch: pa.RecordBatch,
    templates: Templates,
    start: np.ndarray,
    width: int,
    view: int,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch with one row per window offset in `start`, including the source row's columns except `text`."""
    text_indices = np.searchsorted(templates.first, start, "right") - 1
    token_indices = concat_ranges(start, np.full(len(start), width)).reshape(-1, width)
    is_slot = templates.kinds[token_indices] != LITERAL
    slots = token_indices[is_slot]
    slot_values = pa.record_batch(
        {
            "kind": templates.kinds[slots],
            "value": templates.values[slots].view(np.int64),
        }
    )
    source_rows = batch.drop_columns("text").take(text_indices)
    return pa.record_batch(
        {
            **dict(zip(source_rows.schema.names, source_rows.columns)),
            "position": (start - templates.first[text_indices]).astype(np.int32),
            "width": np.full(len(start), width, np.int32),
            "view": np.full(len(start), view, np.int8),
            "hash": hashes[start].view(np.int64),
            "slots": pa.ListArray.from_arrays(
                lengths_to_offsets(is_slot.sum(axis=1)), slot_values.to_struct_array()
            ),
        }
    )


def _build_bloom_filter(window_keys: DataFrame, n_words: int) -> np.ndarray:
    """Build a blocked Bloom filter. A hash's upper 32 bits select the word and its low bits select the bits to set."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int((hash >>> {6 * probe}) & 63))"
        for probe in range(_BITS_PER_WINDOW)
    )
    words = (
        window_keys.groupBy(expr(f"(hash >>> 32) % {n_words}"))
        .agg(bit_or(expr(mask_sql)))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""
    words = bloom[((hashes >> 32) % len(bloom)).view(np.int64)]
    candidates = np.flatnonzero(words)
    for probe in range(_BITS_PER_WINDOW):
        candidates = candidates[
            (words[candidates] >> ((hashes[candidates] >> 6 * probe) & 63)) & 1 == 1
        ]
    return candidates
