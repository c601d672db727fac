"""Tests for content-defined line chunking and chunk deduplication."""

import random
import struct
from itertools import accumulate, combinations, pairwise

import pytest
import xxhash
from pyspark.sql.functions import length

from embergrid.llm import line_chunks as chunking
from embergrid.llm import queries
from embergrid.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    to_sorted_rows,
    with_clashing_columns,
    words_of,
)


def lines(seed, count):
    return "\n".join(generate_text(seed * 1000 + i, 4) for i in range(count))


def split_chunks(text):
    text_lines = text.split("\n")
    line_hashes = [
        struct.pack("<Q", xxhash.xxh64_intdigest(line.encode(), 42))
        for line in text_lines
    ]
    rolling_hashes = [
        xxhash.xxh64_intdigest(line_hash, 42) for line_hash in line_hashes
    ]
    rolling_hashes[1:] = [
        xxhash.xxh64_intdigest(prev_hash, seed)
        for prev_hash, seed in zip(line_hashes, rolling_hashes[1:])
    ]
    sort_keys = [value ^ 2**63 for value in rolling_hashes]
    starts = [
        i + 1
        for i in range(1, len(text_lines) - 2)
        if sort_keys[i] < min(sort_keys[i - 1], sort_keys[i + 1])
    ]
    return [
        "\n".join(text_lines[start:end])
        for start, end in pairwise([0, *starts, len(text_lines)])
    ]


def enumerate_spans(text):
    """Return the sorted candidate line spans that contain at least two non-blank lines.

    Candidates are every passage that starts and ends on a non-blank line, each chunk, and the whole text.
    """
    text_lines = text.split("\n")
    non_blank_indices = [i for i, line in enumerate(text_lines) if words_of(line)]
    spans = {(start, last + 1) for start, last in combinations(non_blank_indices, 2)}
    chunk_spans = pairwise(
        accumulate((chunk.count("\n") + 1 for chunk in split_chunks(text)), initial=0)
    )
    spans |= {
        (start, end)
        for start, end in (*chunk_spans, (0, len(text_lines)))
        if sum(start <= i < end for i in non_blank_indices) > 1
    }
    return sorted(spans)


def compute_expected_rows(rows):
    first_seen, results = {}, {}
    for rank, (doc_id, text) in enumerate(sort_rows(set(rows))):
        text_lines, removed_indices = [] if text is None else text.split("\n"), set()
        for start, end in enumerate_spans(text or ""):
            if first_seen.setdefault(tuple(text_lines[start:end]), (rank, end)) <= (
                rank,
                start,
            ):
                removed_indices.update(range(start, end))
        retained_lines = [
            line for i, line in enumerate(text_lines) if i not in removed_indices
        ]
        n_lines = 0 if text is None else text.count("\n") + 1
        results[doc_id, text] = (
            doc_id,
            None if text is None else "\n".join(retained_lines),
            n_lines,
            n_lines - len(retained_lines),
        )
    return sort_rows(results[row] for row in rows)


@pytest.fixture
def rows():
    passage = lines(1, 30)
    shifted_rows = [
        (
            10 + shift,
            f"{lines(20 + shift, shift + 1)}\n{passage}\n{lines(40 + shift, 3)}",
        )
        for shift in range(6)
    ]
    whitespace_rows = [
        (30, "title\n\n"),
        (31, "title\n\n"),
        (32, "\n" * 9),
        (33, "\n" * 9),
        (34, "a\r\nb"),
        (35, "a\nb"),
    ]
    duplicate_rows = [
        (40, f"{lines(2, 20)}\n{lines(2, 20)}"),
        (41, lines(3, 9)),
        (41, lines(3, 9)),
        (42, lines(3, 9)),
    ]
    return [
        *shifted_rows,
        *whitespace_rows,
        *duplicate_rows,
        (None, passage),
        *make_edge_case_rows(),
    ]


def test_query_matches_brute_force(spark, medium_data, given_rows):
    expected = compute_expected_rows(given_rows)
    assert to_sorted_rows(queries.line_dedup(spark, medium_data)) == expected
    assert any(0 < n_removed < n_lines for _, _, n_lines, n_removed in expected)


def test_edge_case_rows_match_brute_force_and_preserve_columns(spark, rows):
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = remove_repeated_chunks(docs)
    assert to_sorted_rows(
        deduplicated, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == compute_expected_rows(rows)
    assert deduplicated.columns == [*docs.columns, "n_removed_lines"]
    assert set(to_sorted_rows(deduplicated, "row", "chunks", "`odd.name`")) == {
        ("own row", "own chunks", "own odd.name")
    }


def test_detects_duplicate_passages_at_any_offset(spark, rows):
    removed_counts = dict(
        to_sorted_rows(
            remove_repeated_chunks(documents(spark, rows)), "doc_id", "n_removed_lines"
        )
    )
    assert (
        removed_counts[10]
        == removed_counts[31]
        == removed_counts[33]
        == removed_counts[35]
        == removed_counts[41]
        == 0
    )
    assert all(20 <= removed_counts[doc_id] <= 30 for doc_id in range(11, 16))
    assert removed_counts[40] >= 10
    assert removed_counts[42] == 9


@pytest.mark.parametrize("gap", ["\n", "\n\n \n"])
def test_fully_removes_short_duplicate_passages_between_unique_lines(spark, gap):
    rows, expected = [], []
    for case in range(80):
        passage = lines(100 + case, 2 + case % 4).replace("\n", gap)
        prefix = lines(200 + case, 1 + case % 3)
        suffix = lines(300 + case, 1 + case % 5)
        original = (case, f"{lines(400 + case, 2)}\n{passage}\n{lines(500 + case, 2)}")
        rows += [original, (100 + case, f"{prefix}\n{passage}\n{suffix}")]
        expected += [original, (100 + case, f"{prefix}\n{suffix}")]
    assert to_sorted_rows(
        remove_repeated_chunks(documents(spark, rows)), "doc_id", "text"
    ) == sort_rows(expected)


def test_keeps_first_occurrences_and_single_lines_but_empties_duplicate_texts(spark):
    padded = f"\n\n\n{lines(4, 7)}\n\n\n"
    cases = [
        ("a\na\na", "a\na\na"),
        ("b\nb\nb\nb\nb", "b\nb"),
        ("c\na\nd", "c\na\nd"),
        (padded, padded),
        (padded, ""),
    ]
    texts, expected = zip(*cases)
    deduplicated = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert to_sorted_rows(deduplicated, "doc_id", "text") == list(enumerate(expected))


def test_texts_with_few_distinct_lines_match_brute_force(spark):
    rng = random.Random(1)
    line_pools = [
        ["", " ", *(f"{letter}{n // 4}" for letter in "abc")] for n in range(400)
    ]
    rows = [
        (n, "\n".join(rng.choices(pool, k=rng.randint(1, 14))))
        for n, pool in enumerate(line_pools)
    ]
    assert to_sorted_rows(
        remove_repeated_chunks(documents(spark, rows))
    ) == compute_expected_rows(rows)


def test_resolves_hash_collisions_by_comparing_bytes(spark, rows, monkeypatch):
    monkeypatch.setattr(chunking, "_chunk_hash", lambda chunk: length(chunk) % 3)
    assert to_sorted_rows(
        remove_repeated_chunks(documents(spark, rows))
    ) == compute_expected_rows(rows)


def test_handles_text_with_many_lines(spark):
    text = "\n".join(map(str, range(200_000)))
    docs = documents(spark, [(1, text), (2, text)])
    assert to_sorted_rows(remove_repeated_chunks(docs)) == [
        (1, text, 200_000, 0),
        (2, "", 200_000, 200_000),
    ]
    assert [
        chunk
        for _, chunk in to_sorted_rows(
            split_line_chunks(docs.where("doc_id = 1")), "index", "chunk"
        )
    ] == split_chunks(text)


def test_plan_has_no_python_broadcast_or_cartesian_nodes(spark, medium_data):
    plan = (
        queries.line_dedup(spark, medium_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "Broadcast", "Cartesian")
    )


def test_empty_table(spark):
    assert to_sorted_rows(remove_repeated_chunks(documents(spark, []))) == []
