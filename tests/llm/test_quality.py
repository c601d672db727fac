"""Tests for the quality classifier: the FTRL update against a scalar reference, and accuracy on held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pytest

from embergrid.llm import quality, queries
from embergrid.llm.documents import read_corpus_table
from embergrid.llm.quality import (
    FtrlParams,
    fit_quality_model,
    score_quality,
    extract_sparse_features,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_rows,
    with_clashing_columns,
)


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def test_ftrl_update_matches_published_formulas():
    ftrl = FtrlParams(alpha=0.3, beta=1, l1=0.4, l2=0.5)
    state = np.zeros((2, 6))
    rng = np.random.default_rng(1)
    z, n = [0.0] * 6, [0.0] * 6
    for _ in range(50):
        features, values, label = (
            rng.permutation(6)[:3],
            rng.normal(size=3),
            rng.integers(2),
        )
        ftrl.update(state, features, values, label)
        w = [
            (
                0
                if abs(z_i) <= 0.4
                else -(z_i - math.copysign(0.4, z_i)) / ((1 + n_i**0.5) / 0.3 + 0.5)
            )
            for z_i, n_i in zip(z, n)
        ]
        error = (
            1 / (1 + math.exp(-sum(w[i] * x for i, x in zip(features, values)))) - label
        )
        for i, x in zip(features, values):
            z[i] += (
                error * x
                - ((n[i] + (error * x) ** 2) ** 0.5 - n[i] ** 0.5) / 0.3 * w[i]
            )
            n[i] += (error * x) ** 2
    assert state == pytest.approx(np.array([z, n]))


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b b", "b c", None, "c", ""]
    offsets, features, values = extract_sparse_features(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        _, expected_features, expected_values = extract_sparse_features(
            pa.array([text], pa.string())
        )
        assert features[start:end].tolist() == expected_features.tolist()
        assert values[start:end].tolist() == expected_values.tolist()


def test_query_is_accurate_on_held_out_split(spark, medium_data, given_rows):
    scored = queries.quality_classifier(spark, medium_data).collect()
    ground_truth = dict(
        read_corpus_table(spark, medium_data, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert len(scored) == len(given_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and ground_truth.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.85 * len(predictions)


def test_word_order_is_learned_across_shards(spark, monkeypatch):
    monkeypatch.setattr(quality, "_ROWS_PER_SHARD", 150)
    rows = [
        (
            i,
            f"{generate_text(i, 3)} {('lamp oil', 'oil lamp')[i % 2]} {generate_text(-i - 5000, 3)}",
        )
        for i in range(800)
    ]
    docs = documents(spark, rows)
    model = fit_quality_model(
        docs, labels(spark, [(i, i % 2) for i in range(700)]), sample_rows=600
    )
    scored = score_quality(docs.filter("doc_id >= 700"), model)
    assert to_sorted_rows(scored, "doc_id", "predicted") == [
        (i, i % 2) for i in range(700, 800)
    ]


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    label_rows = [
        (900, 0),
        (905, 1),
        (906, 0),
        (908, 1),
        (908, 0),
        (909, None),
        (None, 1),
        (12345, 1),
    ]
    scored = score_quality(docs, fit_quality_model(docs, labels(spark, label_rows)))
    scores = to_sorted_rows(scored, "doc_id", "score")
    score_by_id = dict(scores)
    assert scored.columns == [*docs.columns, "predicted"]
    assert len(scores) == len(make_edge_case_rows())
    assert 0 < score_by_id[900] == score_by_id[901] == score_by_id[902] < 1
    assert score_by_id[907] < 0.5 < score_by_id[905]


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "text")])
    assert to_sorted_rows(
        score_quality(docs, fit_quality_model(docs, labels(spark, [])))
    ) == [(1, "text", 0.5, 0)]
    assert (
        to_sorted_rows(
            score_quality(
                docs.limit(0), fit_quality_model(docs.limit(0), labels(spark, [(1, 1)]))
            )
        )
        == []
    )
