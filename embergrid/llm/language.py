"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the character n-grams of length up to `MAX_ORDER` that two texts share, and is
normalised to 1 for identical texts (Ionescu, Popescu and Cahill, "String kernels for native language
identification", 2016). The Nyström method approximates it using a small set of landmark texts, and a
one-vs-rest ridge regression is fitted for each language.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    row_number,
    struct,
    xxhash64,
)

from embergrid.llm.arrays import iter_text_slices
from embergrid.llm.documents import limit_arrow_batches
from embergrid.session import get_shuffle_partitions
from embergrid.sources.workspace import materialize_as_table

UNDETERMINED = "und"
MAX_ORDER = 4
SAMPLE_ROWS = 12_000
N_LANDMARKS = 512
RIDGE = 0.01
MIN_SCORE = 0.25

_HASH_BITS = 18
_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXT_BYTES = 1 << 20
_TEXTS_PER_BATCH = 64
_NGRAMS_PER_BATCH = 8192
_MAX_FIT_TASKS = 16
_MIN_EIGENVALUE = 1e-4
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier with one row of `weights` per hashed landmark n-gram and one column per language.

    The weights are the landmark feature vectors times the regression coefficients. Multiplying a text's feature vector
    by the weights is therefore equivalent to multiplying its kernel values by the coefficients, but much cheaper.
    """

    languages: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the top-scoring `language` and its `score` for each text, breaking ties by language name."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            outputs = np.concatenate(
                [
                    features @ self.weights
                    for features in iter_feature_vectors(texts, self.ngrams)
                ]
            )[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letter] = outputs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["language", "score"]
        )


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    landmarks: int = N_LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling up to about `sample_rows` distinct texts, balanced by language.

    The `landmarks` are divided equally among the languages. Rows with a null language or no letters are
    skipped, and duplicates count once. If no rows remain, the model has no languages.
    """
    sample = materialize_as_table(
        _draw_balanced_sample(labelled, sample_rows, landmarks)
    )
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.empty(0, np.int64), np.empty((0, 0), np.float32))
    basis = _choose_landmarks(sample, landmarks // len(languages))

    n_partitions = min(get_shuffle_partitions(labelled.sparkSession), _MAX_FIT_TASKS)
    accumulate = partial(_accumulate_normal_equations, basis=basis, languages=languages)
    partial_sums = sample.repartition(n_partitions).mapInArrow(
        accumulate, "cell int, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    gram, moments = np.split(
        totals["value"].to_numpy().reshape(len(basis), -1), [len(basis)], axis=1
    )

    eigenvalues, eigenvectors = np.linalg.eigh(
        sum((block.T @ block).astype(np.float64) for _, block in basis.blocks())
    )
    is_significant = eigenvalues > _MIN_EIGENVALUE
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    regularised_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    coefficients = (
        whitening @ np.linalg.solve(regularised_gram, whitening.T @ moments)
    ).astype(np.float32)
    return LanguageModel(
        languages,
        basis.ngrams,
        np.concatenate([block @ coefficients for _, block in basis.blocks()]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score` (0 to 1), predicted only from each row's full `text`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    limit_arrow_batches(docs.sparkSession)
    prediction = arrow_udf(model.predict, "language string, score double")("text")
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least `min_score` for one of the model's languages.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    scored = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def iter_feature_vectors(texts: pa.Array, ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of L2-normalised presence vectors, restricted to `ngrams`. Their inner products give the kernel."""
    for presence in _iter_ngram_presence(texts):
        norms = np.sqrt(
            [max(np.count_nonzero(row), 1) for row in presence], dtype=np.float32
        )
        yield presence.take(ngrams, axis=1) / norms[:, None]


def _iter_ngram_presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of boolean rows indicating which hashed n-grams occur in each lower-cased text."""
    for row_slice in iter_text_slices(
        texts, _TEXT_BYTES, _TEXT_BYTES // _TEXTS_PER_BATCH
    ):
        presence = np.zeros((row_slice.stop - row_slice.start, 1 << _HASH_BITS), bool)
        for row, text in zip(presence, texts[row_slice].fill_null("").to_pylist()):
            code_points = np.frombuffer(
                f" {text.lower()} ".replace("\n", " ").encode("utf-32-le"), "<u4"
            )
            hashes = np.ones(len(code_points) + 1, np.uint32)
            for order in range(MAX_ORDER):
                hashes = (hashes[:-1] ^ code_points[order:]) * _MULTIPLIER
                row[(hashes >> (32 - _HASH_BITS)).astype(np.intp)] = True
        yield presence


def _draw_balanced_sample(
    labelled: DataFrame, sample_rows: int, max_languages: int
) -> DataFrame:
    """Draw a sample stratified by language. Sampling by text hash makes it independent of row order and ids."""
    with_lang = labelled.select("lang", "text").filter(col("lang").isNotNull())
    counts = with_lang.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need more than {max_languages} landmarks"
        )
    fractions = create_map(
        *(
            lit(value)
            for lang, n in counts
            for value in (lang, sample_rows / len(counts) / n)
        )
    )
    hashed = with_lang.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    is_sampled = col("draw") <= fractions.cast("map<string, double>")[col("lang")]
    return hashed.filter(is_sampled & col("text").rlike(_LETTER_PATTERN)).distinct()


@dataclass(frozen=True)
class _Landmarks:
    """The union of the landmarks' `ngrams`, a presence bit per n-gram and landmark, and each landmark's L2 norm."""

    ngrams: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    def __len__(self) -> int:
        return len(self.norms)

    def blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield bounded n-gram slices, each with a matrix of the landmarks' normalised presence vectors as columns."""
        for start in range(0, len(self.ngrams), _NGRAMS_PER_BATCH):
            ngram_slice = slice(start, start + _NGRAMS_PER_BATCH)
            yield ngram_slice, np.unpackbits(
                self.bits[ngram_slice], axis=1, count=len(self)
            ) / self.norms


def _choose_landmarks(sample: DataFrame, n_per_language: int) -> _Landmarks:
    """Select each language's texts with the lowest `draw`. The driver collects only their fixed-size n-gram bitmaps."""

    def encode_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for presence in (
            matrix
            for batch in batches
            for matrix in _iter_ngram_presence(batch["text"])
        ):
            yield pa.record_batch(
                {
                    "bitmap": [
                        zlib.compress(row) for row in np.packbits(presence, axis=1)
                    ]
                }
            )

    ranked = sample.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    bitmap_rows = (
        ranked.filter(col("rank") <= n_per_language)
        .mapInArrow(encode_bitmaps, "bitmap binary")
        .collect()
    )
    packed = np.array(
        [
            np.frombuffer(zlib.decompress(bitmap), np.uint8)
            for (bitmap,) in sorted(bitmap_rows)
        ]
    )
    ngrams = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(packed)))
    bits = np.packbits([np.unpackbits(row)[ngrams] for row in packed], axis=0).T.copy()
    return _Landmarks(
        ngrams, bits, np.sqrt(np.bitwise_count(packed).sum(axis=1), dtype=np.float32)
    )


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch], basis: _Landmarks, languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of [K'K | K'Y], for landmark kernel values K and one-hot language labels Y."""
    sums = np.zeros((len(basis), len(basis) + len(languages)))
    for batch in batches:
        feature_batches = iter_feature_vectors(batch["text"], basis.ngrams)
        kernel = np.concatenate(
            [
                sum(
                    features[:, ngram_slice] @ block
                    for ngram_slice, block in basis.blocks()
                )
                for features in feature_batches
            ]
        )
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch(
        {"cell": np.arange(sums.size, dtype=np.int32), "value": sums.ravel()}
    )
