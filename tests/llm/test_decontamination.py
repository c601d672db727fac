"""Tests for decontamination on synthetic questions, and on sample data against a brute-force n-gram reference."""

import re

import pytest

from embergrid.llm import queries
from embergrid.llm.decontamination import drop_contaminated, find_contamination
from embergrid.llm.documents import read_corpus_table
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    to_sorted_rows,
    with_clashing_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} to the market and {2} walks {3} to the same place. "
    "How much further does {4} walk than {5} on the way there?"
)
ITEM = QUESTION_TEMPLATE.format("Alice", "12 km", "Bob", "7 km", "Alice", "Bob")
SHORT_ITEM = "What is the boiling point of liquid nitrogen?"
BENCHMARK = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, "Is it so?"),
    (4, None),
    (5, ""),
    (None, generate_text(77, 20)),
]
BENCHMARK += [(6, "1 2 3 4 5 6 7 8 9 10 11 12 and 13")]

VERBATIM = {
    1: ITEM,
    2: ITEM.upper().replace(" ", " |\n"),
    3: ITEM.lower(),
    4: " ".join(ITEM.split()[5:18]),
    5: f"Q:{SHORT_ITEM}",
    6: generate_text(77, 20),
}
REPARAMETERISED = {
    10: QUESTION_TEMPLATE.format(
        "Priya", "3.5 miles", "Émile", "two miles", "Priya", "Émile"
    ),
    11: QUESTION_TEMPLATE.format("Bob", "1,200m", "Alice", "1,200m", "Bob", "Alice"),
    12: QUESTION_TEMPLATE.format(
        "Mary Jane",
        "twenty-five miles",
        "Li Wei",
        "two hundred miles",
        "Mary Jane",
        "Li Wei",
    ),
    13: "Question: "
    + QUESTION_TEMPLATE.format(
        "Ann Lee", "$40", "Ben Lee", "$3 million", "Ann Lee", "Ben Lee"
    ),
    14: "Exercise "
    + QUESTION_TEMPLATE.format("Priya", "3 miles", "Tom", "2 miles", "Priya", "Tom"),
}
CLEAN = {
    20: QUESTION_TEMPLATE.format("Priya", "3 miles", "Tom", "2 miles", "Zoe", "Tom"),
    21: QUESTION_TEMPLATE.format(
        "Priya", "3 miles", "Priya", "2 miles", "Priya", "Priya"
    ),
    22: QUESTION_TEMPLATE.format("Priya", "3 miles", "Tom", "2 hours", "Priya", "Tom"),
    23: " ".join(ITEM.split()[5:17]),
    24: "Is it so?",
    25: "21 22 23 24 25 26 27 28 29 30 31 32 and 33",
    26: QUESTION_TEMPLATE.format(
        "Mary Jane",
        "twenty-five miles",
        "Li Wei",
        "two hundred miles",
        "Mary Ann",
        "Li Wei",
    ),
    27: QUESTION_TEMPLATE.format(
        "Li Wei", "twenty-five miles", "Li Wei", "two hundred miles", "Li Wei", "Li Wei"
    ),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_clashing_columns(
        spark.createDataFrame(BENCHMARK, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def rows():
    cases = VERBATIM | REPARAMETERISED | CLEAN
    padded_rows = [
        (i, f"{generate_text(100 + i, 50)} {text} {generate_text(200 + i, 50)}")
        for i, text in cases.items()
    ]
    split_item_rows = [
        (30, " ".join(SHORT_ITEM.split()[:4])),
        (31, " ".join(SHORT_ITEM.split()[4:])),
    ]
    return [
        *padded_rows,
        *split_item_rows,
        (40, f"{generate_text(8, 100_000)} {ITEM}"),
        (40, "clean"),
        (None, ITEM),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_finds_verbatim_copies_and_consistent_variants(
    spark, benchmark, rows, filter_words
):
    matches_df = find_contamination(
        with_clashing_columns(documents(spark, rows, 1)),
        benchmark,
        filter_words=filter_words,
    )
    expected = [
        *((i, True) for i in (*VERBATIM, 40, None)),
        *((i, False) for i in REPARAMETERISED),
    ]
    assert to_sorted_rows(matches_df, "doc_id", "verbatim") == sort_rows(expected)


def test_drop_contaminated_preserves_clean_rows_without_broadcast(
    spark, benchmark, rows, as_if_huge
):
    docs_df = with_clashing_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs_df, benchmark)
    expected = [
        row
        for row in rows
        if row[0] not in VERBATIM | REPARAMETERISED and ITEM not in (row[1] or "")
    ]
    assert clean_df.columns == docs_df.columns
    assert to_sorted_rows(clean_df, "doc_id", "text") == sort_rows(expected)


def test_items_sharing_template_keep_separate_slot_patterns(spark):
    items = [(n, ITEM.replace("12", str(100 + n))) for n in range(300)]
    items.append(
        (300, QUESTION_TEMPLATE.format("Ann", "5 km", "Ben", "4 km", "Cem", "Dov"))
    )
    docs_df = documents(
        spark,
        [
            (1, REPARAMETERISED[10]),
            (2, QUESTION_TEMPLATE.format("Eve", "9 m", "Fay", "8 m", "Gil", "Hal")),
        ],
    )
    matches_df = find_contamination(
        docs_df, spark.createDataFrame(items, "item_id long, text string")
    )
    assert to_sorted_rows(matches_df, "doc_id", "first_item_id") == [(1, 0), (2, 300)]


def test_counts_all_items_sharing_an_ngram(spark):
    passage = generate_text(60, 20)
    items = [(n, ITEM.replace("12", str(100 + n))) for n in range(30)]
    items += [
        (30, QUESTION_TEMPLATE.format("Ann", "5 km", "Ben", "4 km", "Cem", "Dov"))
    ]
    items += [
        (40, f"{passage} {generate_text(61, 9)}"),
        (41, f"{generate_text(62, 9)} {passage}"),
        (42, passage),
        (42, passage),
    ]
    rows = [
        (1, REPARAMETERISED[10]),
        (2, passage),
        (2, passage),
        (3, f"{generate_text(63, 7)} {passage}"),
    ]
    rows.append((4, f"{passage} {REPARAMETERISED[10]}"))
    matches_df = find_contamination(
        documents(spark, rows),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert to_sorted_rows(matches_df, "doc_id", "n_items", "first_item_id") == [
        (1, 30, 0),
        (2, 3, 40),
        (3, 3, 40),
        (4, 33, 0),
    ]


@pytest.mark.parametrize("item_id", [1, 2])
def test_inconsistent_item_does_not_mask_match_with_same_ngrams(spark, item_id):
    items_df = spark.createDataFrame(
        [(1, ITEM), (item_id, ITEM.partition(" How")[0])], "item_id long, text string"
    )
    matches_df = find_contamination(documents(spark, [(1, CLEAN[20])]), items_df)
    assert to_sorted_rows(matches_df, "doc_id", "n_items", "first_item_id") == [
        (1, 1, item_id)
    ]


def test_multiword_slot_values_match_shorter_values(spark):
    items_df = spark.createDataFrame(
        [(7, REPARAMETERISED[12])], "item_id long, text string"
    )
    matches_df = find_contamination(
        documents(spark, [(1, ITEM), (2, CLEAN[20])]), items_df
    )
    assert to_sorted_rows(matches_df) == [(1, 1, 7, len(ITEM.split()) - 12, False)]


def test_query_finds_documents_with_13gram_overlap(spark, medium_data, given_rows):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in read_corpus_table(spark, medium_data, "benchmark").collect()
        )
    )
    expected = sorted(
        (doc_id,)
        for doc_id, text in given_rows
        if extract_ngrams(text) & benchmark_ngrams
    )
    assert (
        to_sorted_rows(queries.benchmark_decontamination(spark, medium_data), "doc_id")
        == expected
        != []
    )


def test_empty_tables(spark, benchmark):
    assert to_sorted_rows(find_contamination(documents(spark, []), benchmark)) == []
    assert to_sorted_rows(
        drop_contaminated(documents(spark, [(1, ITEM)]), benchmark.limit(0))
    ) == [(1, ITEM)]
