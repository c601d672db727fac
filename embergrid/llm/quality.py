"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are n-grams of normalized lowercase words and of word shapes ("Word," becomes "Aa,", and consecutive
repeats of a word are flagged). Shape features generalize to words and languages missing from the labelled data.
Each task runs the per-coordinate updates of McMahan et al. ("Ad click prediction: a view from the trenches", 2013)
on its own shard, and Spark averages the resulting states after each pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from embergrid.llm.arrays import (
    split_batches_by_size,
    mark_run_starts,
    iter_text_slices,
    window_hashes,
)
from embergrid.llm.documents import shuffle_cleanup
from embergrid.llm.words import split_words, hash_strings, find_word_windows
from embergrid.sources.workspace import materialize

SAMPLE_ROWS = 16_000
THRESHOLD = 0.7
MAX_ORDER = 2
HASH_BITS = 20

_BIAS_INDEX = 1 << HASH_BITS
_TEXT_BYTES = 2 << 20
_ROWS_PER_SHARD = 2000


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate `alpha`, smoothing term `beta`, L1/L2 penalties and number of passes."""

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.1
    l2: float = 0.01
    passes: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulated adjusted gradients `z` and squared gradients `n`."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the z and n rows of `state` in place for one example, whose `features` must be distinct."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityModel:
    """Sparse logistic regression model holding the hashed `features` with non-zero `weights`."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        weights = np.zeros(_BIAS_INDEX + 1)
        margins = np.zeros(len(texts))
        weights[self.features] = self.weights
        for row_slice in iter_text_slices(texts, _TEXT_BYTES):
            offsets, features, values = extract_sparse_features(texts[row_slice])
            margins[row_slice] = np.add.reduceat(
                weights[features] * values, offsets[:-1]
            )
        return pa.array(_sigmoid(margins))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a classifier for the 0/1 column `label_col` on up to `sample_rows` documents, joined to `labels` on `doc_id`.

    Null labels and labels with a null id or no matching document are skipped. Duplicate ids use the mean label
    and the lexicographically greatest text. With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    n_labelled = mean_labels.count()
    sample_hash = xxhash64("doc_id")
    # Prefilter by hash so that the limit does not collect `sample_rows` rows from every task.
    prefiltered_labels = mean_labels.filter(
        sample_hash / 2.0**64 + 0.5 <= 2 * sample_rows / max(n_labelled, 1)
    )
    sampled_labels = prefiltered_labels.orderBy(sample_hash).limit(sample_rows)
    labelled_texts = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_texts.groupBy(sample_hash.alias("draw"), "label").agg(
        F.max("text").alias("text")
    )
    n_shards = max(1, math.ceil(min(n_labelled, sample_rows) / _ROWS_PER_SHARD))
    sharded = examples.repartitionById(
        n_shards, pmod("draw", lit(n_shards)).cast("int")
    )
    sharded = materialize(sharded.sortWithinPartitions("draw"))

    state = np.zeros((2, _BIAS_INDEX + 1), np.float32)
    for _ in range(ftrl.passes):
        with shuffle_cleanup(docs.sparkSession):
            deltas = sharded.mapInArrow(
                partial(_train_shard, ftrl=ftrl, start=state),
                "feature int, z float, n float",
            )
            delta_sums = (
                deltas.groupBy("feature")
                .agg(*(F.sum(name).cast("float") for name in "zn"))
                .toArrow()
            )
        features, z, n = (column.to_numpy() for column in delta_sums.columns)
        state[:, features] += np.stack([z, n]) / n_shards
    weights = ftrl.weights(*state)
    return QualityModel(np.flatnonzero(weights), weights[weights != 0])


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if `score` >= `threshold`, otherwise 0).

    The score depends only on the row's full `text`. A null, empty or blank text has no n-grams and is scored
    by the bias term alone.
    """
    scored = docs.withColumn("score", arrow_udf(model.score, "double")("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features in CSR format: (offsets, features, values). Every row includes the bias feature.

    Each value is the square root of the n-gram's relative frequency, which normalizes for text length.
    """
    words = split_words(texts)
    codes, vocab = words.vocabulary()
    is_repeat = ~mark_run_starts(codes)
    is_repeat[words.first[:-1][words.counts > 0]] = False
    word_hashes = hash_strings(pc.utf8_lower(pc.ascii_trim(vocab, f"{punctuation} ")))[
        codes
    ]
    shape_hashes = ~hash_strings(_to_word_shapes(vocab))[codes] + is_repeat

    row_keys = np.arange(len(texts) + 1) << (HASH_BITS + 1)
    keys = [row_keys[:-1] + _BIAS_INDEX]
    for order in range(1, MAX_ORDER + 1):
        text_idx, starts = find_word_windows(words.first, order)
        for hashes in (word_hashes, shape_hashes):
            keys.append(
                row_keys[text_idx]
                + (window_hashes(hashes, order)[starts] >> (64 - HASH_BITS)).view(
                    np.int64
                )
            )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(mark_run_starts(keys))
    text_idx, features = np.divmod(keys[run_starts], 2 * _BIAS_INDEX)
    frequencies = (
        np.diff(run_starts, append=len(keys)) / np.maximum(words.counts, 1)[text_idx]
    )
    return (
        np.searchsorted(keys[run_starts], row_keys),
        features,
        np.where(features == _BIAS_INDEX, 1.0, np.sqrt(frequencies)),
    )


def _to_word_shapes(words: pa.Array) -> pa.Array:
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
        (r"[\p{Lu}\p{Lt}]+", "A"),
        (r"\pN+", "0"),
    ):
        words = pc.replace_substring_regex(words, pattern, replacement)
    return words


def _train_shard(
    batches: Iterator[pa.RecordBatch], ftrl: FtrlParams, start: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Train sequentially on one shard's examples and yield the per-feature state deltas relative to `start`."""
    state = start.copy()
    for batch in split_batches_by_size(batches, _TEXT_BYTES):
        offsets, features, values = extract_sparse_features(batch["text"])
        for (begin, end), label in zip(
            pairwise(offsets.tolist()), batch["label"].to_pylist()
        ):
            ftrl.update(state, features[begin:end], values[begin:end], label)
    state -= start
    changed_features = np.flatnonzero(state.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {
            "feature": changed_features,
            "z": state[0, changed_features],
            "n": state[1, changed_features],
        }
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
