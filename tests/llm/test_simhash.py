"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from embergrid.llm import queries, simhash
from embergrid.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    to_sorted_rows,
    with_clashing_columns,
    words_of,
)


def fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def signed(value):
    return value - 2**64 * (value >= 2**63)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def compute_expected_rows(rows):
    doc_fingerprints = [(doc_id, signed(fingerprint(text))) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    min_doc_ids = {}
    for doc_id, value in sort_rows(doc_fingerprints):
        min_doc_ids.setdefault(components[value], doc_id)
    return sort_rows(
        (doc_id, value, min_doc_ids[components[value]])
        for doc_id, value in doc_fingerprints
    )


def test_query_matches_brute_force(spark, medium_data, given_rows):
    expected = [
        (doc_id, f"{value % 2**64:016x}", min_doc_id)
        for doc_id, value, min_doc_id in compute_expected_rows(given_rows)
    ]
    assert to_sorted_rows(queries.simhash_near_dedup(spark, medium_data)) == expected
    assert len({min_doc_id for _, _, min_doc_id in expected}) < len(
        {value for _, value, _ in expected}
    )


def test_handles_edge_case_rows_and_many_near_duplicates(spark, as_if_huge):
    base_text = generate_text(9, 400)
    rows = [
        *make_edge_case_rows(),
        *(
            (i, f"{base_text} {i % 40}".upper() if i % 2 else f"{base_text} {i % 40}")
            for i in range(120)
        ),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected = compute_expected_rows(rows)
    assert to_sorted_rows(find_near_duplicate_groups(docs)) == expected
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    fingerprints = [value for _, value, _ in expected]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    representative_counts = Counter(
        (row.doc_id, components[signed(fingerprint(row.text))])
        for row in deduplicated.collect()
    )
    assert representative_counts == {
        (min_doc_id, components[value]): 1 for _, value, min_doc_id in expected
    }


@pytest.mark.parametrize(
    "distance, list_length, block_size",
    [(4, 128, 1024), (4, 1, 16), (4, 0, 8), (7, 0, 64), (1, 0, 64), (0, 1, 64)],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, list_length, block_size
):
    monkeypatch.setattr(simhash, "_MEAN_LIST_LENGTH", list_length)
    rng, fingerprints = random.Random(distance), set()
    for positions in [
        *combinations(range(8), distance),
        *combinations(range(8), distance + 1),
    ]:
        base_fingerprint = rng.getrandbits(64)
        fingerprints |= {
            base_fingerprint,
            base_fingerprint
            ^ sum(1 << 8 * position + rng.randrange(8) for position in positions),
        }
    cluster_centre = rng.getrandbits(64)
    fingerprints |= {
        cluster_centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(200)
    }
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_fingerprint_components(fingerprints_df, distance, block_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_empty_table(spark):
    assert to_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []
