"""Tests for language identification: the kernel against an n-gram set reference, and accuracy on held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest

from embergrid.llm import queries
from embergrid.llm.documents import read_corpus_table
from embergrid.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    iter_feature_vectors,
)
from tests.llm.corpora import (
    documents,
    generate_text,
    to_sorted_rows,
    with_clashing_columns,
)

# Alphabets for three synthetic languages.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}


def labelled(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    sample_counts = {"aa": 600, "bb": 20, "cc": 20}
    rows = [
        (lang, generate_text(n, 30, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(sample_counts[lang])
    ]
    edge_case_rows = [
        (None, "no label"),
        ("dd", None),
        ("dd", "123"),
        *[("bb", generate_text(0, 30, ALPHABETS["bb"]))] * 5,
    ]
    return fit_language_model(
        labelled(spark, rows + edge_case_rows), sample_rows=200, landmarks=24
    )


def test_kernel_counts_shared_ngrams_once():
    texts = ["banana bandana", "Ban anna", "x"]
    ngram_sets = [
        {
            f" {text.lower()} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 3 - n)
        }
        for text in texts
    ]
    features = np.concatenate(
        list(iter_feature_vectors(pa.array(texts), np.arange(1 << 18)))
    )
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
        for a in ngram_sets
    ]
    assert features @ features.T == pytest.approx(np.array(expected), abs=1e-5)


def test_query_is_accurate_on_held_out_split(spark, medium_data):
    ground_truth = read_corpus_table(spark, medium_data, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_id(spark, medium_data).join(ground_truth, "doc_id").collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == ground_truth.count()
    assert 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(row.lang_pred == row.lang for row in held_out) > 0.95 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    docs = read_corpus_table(spark, small_data, "documents")
    relabelled = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        to_sorted_rows(queries.language_id(spark, str(data_dir)))
        for data_dir in (small_data, tmp_path)
    )
    assert [row[:3] for row in before] == [row[:3] for row in after]
    assert [row[3] for row in before] == pytest.approx(
        [row[3] for row in after], abs=1e-3
    )


def test_handles_edge_case_rows(spark, model):
    digit_prefixed_text = "0 " * 300_000 + generate_text(1000, 50, ALPHABETS["cc"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ☺"),
        (4, digit_prefixed_text),
        (5, "字" * 9),
    ]
    rows += [
        (None, generate_text(1001, 9, ALPHABETS["bb"])),
        *[(6, generate_text(1002, 100_000, ALPHABETS["aa"]))] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    predictions = {
        doc_id: prediction
        for doc_id, *prediction in to_sorted_rows(
            identify_languages(docs, model), "doc_id", "lang_pred", "score"
        )
    }
    assert model.languages == tuple(ALPHABETS)
    assert predictions[1] == predictions[2] == predictions[3] == ["und", 0]
    assert [predictions[doc_id][0] for doc_id in (4, 6, None)] == ["cc", "aa", "bb"]
    filtered = filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns
    assert to_sorted_rows(filtered, "doc_id", "score") == [
        (doc_id, "own score") for doc_id in (4, 6, 6, None)
    ]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(labelled(spark, []))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert (
        to_sorted_rows(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert to_sorted_rows(filter_by_language_score(docs, empty_model)) == [(1, "words")]
    assert to_sorted_rows(identify_languages(docs.limit(0), model)) == []
