"""Main text extraction from web pages, using the maximum-scoring subsequence of words and tags.

Words have positive scores and tags negative, so the best contiguous region has a lot of text and little
markup (Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation",
2009). Each weight is the log-odds that a token is inside the article, estimated from labelled pages. A page
is labelled by wrapping its article in <article> or <main>, which many sites already do.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from embergrid.llm import markup
from embergrid.llm.arrays import iter_text_slices
from embergrid.llm.layout import Layout, find_headline_leads, remove_menus

SAMPLE_PAGES = 5000

# Default weight of each token kind, before any training.
PRIOR_WEIGHTS = {
    **dict.fromkeys(markup.INLINE_TAGS | markup.PROSE_BLOCKS, -0.1),
    **dict.fromkeys(markup.LIST_BLOCKS, -0.4),
    **dict.fromkeys(markup.LAYOUT_BLOCKS, -4.0),
    "a": -0.5,
    markup.OTHER_TAG: -0.5,
    markup.FURNITURE: -4.0,
    markup.LINK_WORD: 0.2,
    markup.WORD: 1.0,
}

_CONTRADICTED_FACTOR = 0.01
_UNLIKELY_FACTOR = 0.05
_MAX_WORD_LENGTH = 10
_PRIOR_TOKENS = 50
_MIN_TAG_COST = 0.02


def fit_weights(
    labelled: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> dict[str, float]:
    """Fit a weight for each token kind on a sample of about `sample_pages` rows with an `html` column.

    Pages without a marked article are skipped. Rare or unseen token kinds stay close to their prior.
    """
    fraction = min(1.0, sample_pages / max(labelled.count(), 1))
    partial_counts = (
        labelled.select("html")
        .sample(fraction, seed=1)
        .mapInArrow(_count_token_kinds, "kind string, inside boolean, n long")
    )
    counts = {
        (kind, inside): n
        for kind, inside, n in partial_counts.groupBy("kind", "inside")
        .sum("n")
        .collect()
    }
    return {kind: _estimate_weight(kind, counts) for kind in PRIOR_WEIGHTS}


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add or replace `text` with the blocks in each page's highest-scoring region, one per line.

    The whole page is scanned and HTML entities are decoded. Null, empty and boilerplate-only pages produce an
    empty string. Ties go to the first region. Each row is processed independently and keeps its other columns.
    """
    weights = dict(weights)

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        batches = (
            htmls[row_slice].to_pylist() for row_slice in iter_text_slices(htmls)
        )
        return pa.array(
            (
                extract_page_text(html or "", weights)
                for batch in batches
                for html in batch
            ),
            pa.string(),
        )

    return pages.withColumn("text", extract("html"))


def extract_page_text(html: str, weights: Mapping[str, float]) -> str:
    """Return the text of every block that overlaps the page's highest-scoring region."""
    tokens = remove_menus(list(markup.scan(html)))
    best_region = find_best_region(
        [
            weights[token.kind] * _amount(token) * factor
            for token, factor in zip(tokens, _iter_weight_factors(tokens))
        ]
    )
    block_ids = list(accumulate(token.breaks_block for token in tokens))
    block_texts = {block_id: [] for block_id in block_ids[best_region]}
    for block_id, token in zip(block_ids, tokens):
        if block_id in block_texts:
            block_texts[block_id].append(token.text)
    return "\n".join(
        filter(
            None, (" ".join("".join(texts).split()) for texts in block_texts.values())
        )
    )


def find_best_region(scores: Sequence[float]) -> slice:
    """Find the first maximum-sum subarray (Kadane's algorithm). The slice is empty if no score is positive."""
    best_region, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_region = slice(start, end)
            best_sum = running_sum
    return best_region


def _iter_weight_factors(tokens: Sequence[markup.Token]) -> Iterator[float]:
    """Yield a weight multiplier for each token.

    If the page marks its article, words outside it and tags inside it are heavily down-weighted. Words outside the
    element containing the headline and the most text are down-weighted less, unless the marked article excludes that
    element. A headline is scored as part of the text it introduces, and the tags between them are down-weighted.
    """
    layout = Layout(tokens)
    leads = find_headline_leads(tokens)
    in_marked_article = layout.marked_article()
    likely_box = layout.likely_article()
    use_likely_box = likely_box and (
        not in_marked_article or in_marked_article(likely_box)
    )
    for index, token in enumerate(tokens):
        is_word = token.kind in markup.WORDS
        box = leads.get(index, token.box)
        if in_marked_article and not in_marked_article(box):
            yield _CONTRADICTED_FACTOR if is_word else 1.0
        elif use_likely_box and not likely_box.holds(box):
            yield _UNLIKELY_FACTOR if is_word else 1.0
        else:
            yield (
                _CONTRADICTED_FACTOR
                if (in_marked_article or index in leads) and not is_word
                else 1.0
            )


def _amount(token: markup.Token) -> int:
    """Return 1 for a tag, or the word count for text. For scripts without spaces, estimate it from the length."""
    if token.kind not in markup.WORDS:
        return 1
    words = token.text.split()
    return max(len(words), sum(map(len, words)) // _MAX_WORD_LENGTH)


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for html in (value.as_py() for batch in batches for value in batch["html"]):
        tokens = list(markup.scan(html or ""))
        in_marked_article = Layout(tokens).marked_article()
        for token in tokens if in_marked_article else ():
            counts[token.kind, in_marked_article(token.box)] += _amount(token)
    if counts:
        kinds, inside = zip(*counts)
        yield pa.record_batch(
            {"kind": kinds, "inside": inside, "n": list(counts.values())}
        )


def _estimate_weight(kind: str, counts: Mapping[tuple[str, bool], int]) -> float:
    """Estimate a token kind's log-odds, clamped to the prior's sign and smoothed towards the prior.

    Word weights are capped at 1. Otherwise, clean training pages would let a few isolated words outweigh any markup.
    """
    prior = PRIOR_WEIGHTS[kind]
    n_inside = counts.get((kind, True), 0)
    n_outside = counts.get((kind, False), 0)
    log_odds = math.log((n_inside + 1) / (n_outside + 1))
    clamped = (
        min(max(log_odds, prior / 2), 1.0)
        if prior > 0
        else min(log_odds, -_MIN_TAG_COST)
    )
    return ((n_inside + n_outside) * clamped + _PRIOR_TOKENS * prior) / (
        n_inside + n_outside + _PRIOR_TOKENS
    )
