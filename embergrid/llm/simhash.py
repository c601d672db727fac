"""SimHash near-duplicate detection using a byte-position inverted index and count filtering.

Fingerprints at Hamming distance d match in at least 8 - d of their eight bytes. The index keys fingerprints
by byte value and position. Candidate pairs from a posting list are filtered by their number of matching
bytes, then verified by Hamming distance.

A single byte has only 256 values, so its posting lists grow with the corpus. The lists are therefore intersected:
a pair that passes the count filter appears in the list keyed by its first two, three or four matching positions.
The number of positions per key affects the cost but never the matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from embergrid.functions.numbers import ceil_div
from embergrid.llm.arrays import (
    split_batches_by_size,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
)
from embergrid.llm.documents import (
    document_sort_key,
    to_keyed_rows,
    to_keyed_texts,
    limit_arrow_batches,
    spread_join,
)
from embergrid.llm.words import split_words
from embergrid.operators.graphs import connected_components
from embergrid.operators.joins import lookup_join, disable_broadcast
from embergrid.operators.union_find import union_sets
from embergrid.session import get_shuffle_partitions
from embergrid.sources.workspace import materialize_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1024

_SEED = 42
_BYTES = 8
_MEAN_LIST_LENGTH = 128
_TEXT_BYTES = 1 << 20
_POSTING_LIST_KEYS = ("positions", "bytes")
_TILE_KEYS = (*_POSTING_LIST_KEYS, "block", "probe_block")


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row, with the fingerprint as a signed 64-bit integer.

    Documents match if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Null or blank texts have fingerprint zero and are matched as usual.
    Rows with a null id are also matched; their `component_id` is null if the component has no non-null id.
    Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints, groups = _build_fingerprint_groups(docs, shingle, max_distance)
    grouped = spread_join(fingerprints, groups, ["fingerprint"])
    return grouped.select(
        "document.doc_id",
        "fingerprint",
        col("leader.document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row with the smallest id per `find_near_duplicate_groups` group, preserving all columns."""
    _, groups = _build_fingerprint_groups(docs, shingle, max_distance)
    representatives = groups.filter("leader = first").select("leader.document")
    distinct_docs = to_keyed_rows(docs).dropDuplicates(["document"])
    return distinct_docs.join(
        disable_broadcast(representatives), "document", "left_semi"
    ).select("row.*")


def compute_fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its word shingles.

    ASCII letters are lowercased first. Every occurrence of a shingle counts, and a text with fewer than
    `shingle` words is treated as a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    shingles = words.phrases(
        concat_ranges(words.first[:-1], counts),
        np.repeat(np.minimum(words.counts, shingle), counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(shingles)
    )
    has_shingles = counts > 0
    starts = lengths_to_offsets(counts)[:-1][has_shingles]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, starts).astype(np.int64)
        fingerprints[has_shingles] |= (2 * votes > counts[has_shingles]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the connected `component` of each fingerprint with a match. The input must be distinct and materialized.

    A posting list longer than `block_size`, as produced by a large near-duplicate cluster, is first searched
    block by block, which connects most of the cluster in linear time. Any missing edge has an endpoint outside
    the list's largest component, so only those fingerprints are then compared against all blocks.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"a shared byte is guaranteed only for distances from 0 to {_BYTES - 1}"
        )
    masks = _build_position_masks(fingerprints.count(), max_distance)
    postings = fingerprints.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("positions")
    )
    postings = postings.withColumn(
        "bytes", col("fingerprint").bitwiseAND(col("positions"))
    )
    block_counts = postings.groupBy(*_POSTING_LIST_KEYS).agg(
        ceil_div(count("*"), block_size).alias("blocks")
    )
    oversized_lists = materialize_as_table(block_counts.filter("blocks > 1"))
    postings = lookup_join(
        postings, oversized_lists, _POSTING_LIST_KEYS, "left"
    ).withColumn("block", _block_id("blocks"))

    components = _label_components(
        _find_edges(
            postings.withColumns({"probe_block": lit(0), "probes": lit(1)}),
            max_distance,
        )
    )
    if oversized_lists.isEmpty():
        return components
    missing_edges = _find_edges(
        _build_cross_component_tiles(
            postings.filter("blocks > 1"), components, block_size
        ),
        max_distance,
    )
    return _label_components(missing_edges.union(components))


def _build_fingerprint_groups(
    docs: DataFrame, shingle: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's `first` document and group representative (`leader`)."""
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _TEXT_BYTES):
            batch_fingerprints = pa.array(compute_fingerprints(batch["text"], shingle))
            yield batch.drop_columns("text").append_column(
                "fingerprint", batch_fingerprints
            )

    limit_arrow_batches(docs.sparkSession)
    texts = to_keyed_texts(docs).select("document.*", "text")
    fingerprints = texts.mapInArrow(
        add_fingerprints, "doc_id long, variant long, fingerprint long"
    )
    fingerprints = materialize_as_table(
        fingerprints.select(
            struct("doc_id", "variant").alias("document"), "fingerprint"
        )
    )
    first_doc = F.min(document_sort_key(col("document"))).alias("first")
    distinct_fingerprints = materialize_as_table(
        fingerprints.groupBy("fingerprint").agg(first_doc)
    )
    matched = distinct_fingerprints.join(
        disable_broadcast(
            find_fingerprint_components(distinct_fingerprints, max_distance)
        ),
        "fingerprint",
    )
    matched = materialize_as_table(matched)
    representatives = matched.groupBy("component").agg(F.min("first").alias("leader"))
    representative_lookup = spread_join(matched, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    groups = distinct_fingerprints.join(
        disable_broadcast(representative_lookup), "fingerprint", "left"
    )
    return fingerprints, groups.withColumn("leader", coalesce("leader", "first"))


def _build_position_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return the byte-position combinations that key the posting lists, as signed bit masks.

    At most `max_distance` bytes differ, so at least `key_bytes` of the first `max_distance + key_bytes` bytes match.
    """
    key_bytes = 1
    while (
        key_bytes < _BYTES - max_distance
        and n_fingerprints > _MEAN_LIST_LENGTH * 256**key_bytes
    ):
        key_bytes += 1
    return [
        int.from_bytes(
            bytes(0xFF * (position in key_positions) for position in range(_BYTES)),
            "little",
            signed=True,
        )
        for key_positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]


def _block_id(n_blocks_col: str) -> Column:
    return zeroifnull(pmod(xxhash64("fingerprint", "positions"), col(n_blocks_col)))


def _build_cross_component_tiles(
    postings: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles in which fingerprints outside a posting list's largest component probe every block of that list."""
    members = postings.join(disable_broadcast(components), "fingerprint", "left")
    members = materialize_as_table(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    n_probe_blocks = ceil_div(F.sum("count") - F.max("count"), block_size).alias(
        "probe_blocks"
    )
    component_sizes = members.groupBy(*_POSTING_LIST_KEYS, "component").count()
    list_stats = component_sizes.groupBy(*_POSTING_LIST_KEYS).agg(
        max_by("component", "count").alias("main"), n_probe_blocks
    )
    members = lookup_join(
        members,
        materialize_as_table(list_stats.filter("probe_blocks > 0")),
        _POSTING_LIST_KEYS,
    )

    def explode_block_ids(n_blocks_col: str) -> Column:
        return explode(sequence(lit(0), col(n_blocks_col) - 1))

    probe_members = members.filter("component != main").withColumn(
        "probe_block", _block_id("probe_blocks")
    )
    probe_side = probe_members.withColumn(
        "block", explode_block_ids("blocks")
    ).withColumn("probes", lit(1))
    index_side = members.withColumn(
        "probe_block", explode_block_ids("probe_blocks")
    ).withColumn("probes", lit(0))
    return probe_side.unionByName(index_side)


def _find_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning forest edges (a, b) for the matches within each tile that involve at least one probe row."""
    return (
        tiles.select(*_TILE_KEYS, "probes", "fingerprint")
        .repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions("bytes", *_TILE_KEYS, desc("probes"))
        .mapInArrow(
            partial(_find_tile_edges, max_distance=max_distance), "a long, b long"
        )
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("vertex", "fingerprint")


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each tile. Input is sorted, so only a batch's last tile is buffered for the next batch."""
    buffered_rows = np.empty((len(_TILE_KEYS) + 2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [buffered_rows, np.stack([column.to_numpy() for column in batch.columns])],
            axis=1,
        )
        complete_tiles, buffered_rows = np.split(
            rows,
            [np.flatnonzero(mark_run_starts(*rows[: len(_TILE_KEYS)]))[-1]],
            axis=1,
        )
        yield _build_spanning_forest(complete_tiles, max_distance)
    yield _build_spanning_forest(buffered_rows, max_distance)


def _build_spanning_forest(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest of the matches between each probe row and the later rows in its tile.

    Rows are compared one offset at a time to avoid materializing all candidate pairs.
    """
    *tile_keys, is_probe, fingerprints = rows
    tile_ids = np.cumsum(mark_run_starts(*tile_keys))
    max_offsets = (
        np.searchsorted(tile_ids, tile_ids, "right") - np.arange(len(tile_ids)) - 1
    )
    vertices, vertex_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(vertices))
    probe_idx = np.flatnonzero(is_probe)
    for offset in range(1, max_offsets[probe_idx].max(initial=0) + 1):
        probe_idx = probe_idx[max_offsets[probe_idx] >= offset]
        diff_bits = (fingerprints[probe_idx] ^ fingerprints[probe_idx + offset]).view(
            np.uint64
        )
        n_matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidate_idx = np.flatnonzero(n_matching_bytes >= _BYTES - max_distance)
        match_idx = probe_idx[
            candidate_idx[np.bitwise_count(diff_bits[candidate_idx]) <= max_distance]
        ]
        roots = union_sets(roots, vertex_idx[match_idx], vertex_idx[match_idx + offset])
    is_non_root = roots != np.arange(len(vertices))
    return pa.record_batch(
        {"a": vertices[roots[is_non_root]], "b": vertices[is_non_root]}
    )
