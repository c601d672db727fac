"""Tests for substring deduplication against a brute-force lookup of all word windows."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import queries, substrings
from embergrid.llm.documents import to_keyed_texts
from embergrid.llm.substrings import remove_repeated_passages
from embergrid.llm.words import split_words
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    query_sorted_rows,
    to_sorted_rows,
    with_clashing_columns,
    words_of,
)


def compute_expected_rows(rows, window=13):
    min_doc_ids = {}
    for doc_id, text in rows:
        words = words_of(text)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            key = tuple(words[start : start + window])
            min_doc_ids[key] = min(doc_id, min_doc_ids.get(key, doc_id))
    results = []
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[tuple(words[start : start + window])] < doc_id:
                removed.update(range(start, start + window))
        cleaned_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results.append((doc_id, cleaned_text, len(words), len(removed)))
    return sort_rows(results)


def generate_repetitive_rows(seed, vocabulary="abc"):
    rng = random.Random(seed)
    return [
        (i, " ".join(rng.choices(vocabulary, k=rng.randrange(60))))
        for i in rng.sample(range(500), 120)
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\r\x0b\x0c\x1cab é 😀"), max_size=6))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    codes, vocabulary = words.vocabulary()
    assert vocabulary.take(codes).to_pylist() == [
        f"{word} " for text in texts for word in words_of(text)
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


def test_query_matches_brute_force(spark, medium_data, given_rows):
    expected = [
        (i, n_words, n_removed, hashlib.sha256(text.encode()).hexdigest())
        for i, text, n_words, n_removed in compute_expected_rows(given_rows)
    ]
    assert to_sorted_rows(queries.substring_dedup(spark, medium_data)) == expected
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


def test_query_matches_sql(spark, tmp_path):
    docs = documents(
        spark, [*make_edge_case_rows(), *generate_repetitive_rows(1, "ab")]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = query_sorted_rows(queries.SUBSTRING_DEDUP_SQL, documents=docs)
    assert to_sorted_rows(queries.substring_dedup(spark, str(tmp_path))) == expected


def test_edge_case_rows_match_brute_force(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assert to_sorted_rows(remove_repeated_passages(docs)) == compute_expected_rows(
        make_edge_case_rows()
    )


def test_minimum_duplicate_length_is_thirteen_words(spark):
    passage = generate_text(1, 13).split()
    rows = [
        (1, " ".join(passage)),
        (2, "x\n" + "\t".join(passage) + " y"),
        (3, " ".join([*passage[:12], "z"])),
    ]
    assert to_sorted_rows(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "n_removed"
    ) == [(1, 0), (2, 13), (3, 0)]


@pytest.mark.parametrize(
    "window, minimiser, bucket_bytes", [(7, 2, 500), (8, 8, 1 << 20), (1, 4, 1 << 20)]
)
def test_result_is_independent_of_partitioning(
    spark, monkeypatch, window, minimiser, bucket_bytes
):
    monkeypatch.setattr(substrings, "_HELD_SUPER_KMERS", 2)
    rows = generate_repetitive_rows(window)
    cleaned = remove_repeated_passages(
        documents(spark, rows), window, minimiser, bucket_bytes
    )
    assert to_sorted_rows(cleaned) == compute_expected_rows(rows, window)


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    original_window_hashes = substrings.window_hashes
    monkeypatch.setattr(
        substrings,
        "window_hashes",
        lambda values, width: original_window_hashes(values, width) % 5,
    )
    rows = generate_repetitive_rows(3)
    assert to_sorted_rows(
        remove_repeated_passages(documents(spark, rows), 7)
    ) == compute_expected_rows(rows, 7)


def test_phrase_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_LEAST_HEAVY_BYTES", 0)
    rows = [
        (
            i,
            f"{generate_text(i, 8)} {generate_text(-1, 10, 'qrstuvw')} {generate_text(10_000 + i, 8)}",
        )
        for i in range(3000)
    ]
    assert to_sorted_rows(
        remove_repeated_passages(documents(spark, rows + make_edge_case_rows()))
    ) == compute_expected_rows(rows + make_edge_case_rows())

    texts = to_keyed_texts(documents(spark, rows)).select("document.*", "text")
    heavy_minimisers = substrings._find_heavy_minimisers(
        substrings._sample_super_kmers(texts, substrings._SuperKmerPartitioner(13, 4)),
        20_000,
    )
    batch = texts.toArrow().combine_chunks().to_batches()[0]
    skewed_counts, balanced_counts = (
        Counter(
            substrings._SuperKmerPartitioner(13, 4, minimisers).super_kmers(batch)[0]
        )
        for minimisers in (heavy_minimisers[:0], heavy_minimisers)
    )
    assert max(skewed_counts.values()) > 1000
    assert max(balanced_counts.values()) < 400


def test_trained_compression_dictionary_does_not_change_result(
    spark, given_rows, monkeypatch
):
    monkeypatch.setattr(substrings, "_SAMPLE_FRACTION", 0.5)
    docs = documents(spark, given_rows[:300])
    sample = substrings._sample_super_kmers(
        to_keyed_texts(docs).select("document.*", "text"),
        substrings._SuperKmerPartitioner(13, 4),
    )
    assert substrings._train_dictionary(sample, 0)
    assert not substrings._train_dictionary(sample.limit(7), 0)
    assert to_sorted_rows(remove_repeated_passages(docs)) == compute_expected_rows(
        given_rows[:300]
    )


def test_empty_table(spark):
    assert to_sorted_rows(remove_repeated_passages(documents(spark, []))) == []
