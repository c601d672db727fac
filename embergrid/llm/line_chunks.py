"""Deduplication of multi-line passages by content-defined chunking, using only DataFrame functions.

Texts are chunked in two ways. Both depend only on nearby lines, so a passage is split the same way at any position:

- Every non-blank line starts a chunk that ends at the next non-blank line. These pairs overlap and cover a
  passage from its first word to its last, so no duplicate is missed, regardless of its length or context.
- A chunk ends at a line whose rolling hash is a local minimum (Bjørner, Blass and Gurevich,
  "Content-dependent chunking for differential compression, the local maximum approach", 2010). These chunks have at
  least two lines and three on average. They cover the leading and trailing blank lines that the pairs miss.

Chunks are only compared in aggregations, which combine frequent chunks before the shuffle; every join is on the
document key. Texts are shuffled once, without the other columns, and both comparison and removal reuse that shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from embergrid.llm.documents import document_sort_key, to_keyed_rows, to_keyed_texts
from embergrid.operators.joins import disable_broadcast

ROLLING_LINES = 2

_MULTI_LINE_PATTERN = r"\S[^\S\n]*+\n\s*+\S"


def remove_repeated_chunks(
    docs: DataFrame, rolling_lines: int = ROLLING_LINES
) -> DataFrame:
    """Remove exact duplicate multi-line chunks, keeping the first occurrence by document id and then position.

    A fully duplicated passage leaves at most its leading and trailing blank lines. A duplicated text leaves nothing.

    Returns each row with `text` deduplicated, and `n_lines` and `n_removed_lines` added or replaced. Lines are split
    on line feeds. Duplicates with fewer than two non-blank lines are always kept. A null text stays null and has no
    lines; an empty text has one. A text with all its lines removed becomes empty. Rows with the same id and
    text get the same result, and rows with a null id rank last.
    """
    if rolling_lines < 1:
        raise ValueError("the rolling hash needs at least one line")
    texts = to_keyed_texts(docs).dropDuplicates(["document"])
    texts = texts.join(
        disable_broadcast(
            _find_unique_hash_chunks(to_keyed_texts(docs), rolling_lines)
        ),
        "document",
        "left",
    )
    texts = texts.join(
        disable_broadcast(_find_first_occurrences(texts, rolling_lines)),
        "document",
        "left",
    )
    duplicate_indexes = _indexes_except(
        "unique", "first", _chunks_overlapping_first_occurrence()
    )
    removed_line_numbers = flatten(
        transform(duplicate_indexes, lambda index: _line_numbers(get("spans", index)))
    )
    retained_line_numbers = array_except(
        transform("lines", lambda _, line_no: line_no), removed_line_numbers
    )
    deduplicated = _with_spans(texts, rolling_lines).select(
        "document", "n_lines", _lines_at(retained_line_numbers).alias("kept")
    )

    text = array_join("kept", "\n")
    n_retained_lines = zeroifnull(array_size("kept"))
    updated_row = (
        col("row")
        .withField("text", text)
        .withField("n_lines", col("n_lines").cast("long"))
        .withField("n_removed_lines", (col("n_lines") - n_retained_lines).cast("long"))
    )
    rows_without_text = to_keyed_rows(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    return (
        rows_without_text.join(disable_broadcast(deduplicated), "document", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def split_line_chunks(docs: DataFrame, rolling_lines: int = ROLLING_LINES) -> DataFrame:
    """Split texts at hash minima into (doc_id, index, chunk). Joining the chunks with line feeds restores the text."""
    chunks = posexplode(transform("cuts", _chunk_text)).alias("index", "chunk")
    return _with_spans(to_keyed_texts(docs), rolling_lines).select(
        "document.doc_id", chunks
    )


def _chunk_hash(chunk: Column) -> Column:
    return xxhash64(chunk)


def _find_unique_hash_chunks(rows: DataFrame, rolling_lines: int) -> DataFrame:
    """Find each document's chunks whose hash is globally unique, so they need no comparison. No text is shuffled."""
    hashes = transform("spans", lambda span: _chunk_hash(_chunk_text(span)))
    hashed_chunks = _with_spans(rows, rolling_lines).select(
        "document.*", posexplode(hashes).alias("index", "hash")
    )
    location_aggs = (F.min(name).alias(name) for name in ("doc_id", "variant", "index"))
    unique_chunks = (
        hashed_chunks.groupBy("hash")
        .agg(count("*").alias("copies"), *location_aggs)
        .filter("copies = 1")
    )
    return unique_chunks.groupBy(struct("doc_id", "variant").alias("document")).agg(
        collect_list("index").alias("unique")
    )


def _find_first_occurrences(rows: DataFrame, rolling_lines: int) -> DataFrame:
    """Among each document's chunks with a non-unique hash, find those that are the first occurrence of their text."""

    def build_candidate(index: Column) -> Column:
        return struct(
            index.alias("index"), _chunk_text(get("spans", index)).alias("chunk")
        )

    first_occurrences = (
        _with_spans(rows, rolling_lines)
        .select(
            "document", inline(transform(_indexes_except("unique"), build_candidate))
        )
        .groupBy(_chunk_hash(col("chunk")), "chunk")
        .agg(F.min(document_sort_key(col("document"), col("index"))).alias("place"))
    )
    return first_occurrences.groupBy("place.document").agg(
        collect_list("place.index").alias("first")
    )


def _chunks_overlapping_first_occurrence() -> Column:
    """Return the indexes of chunks that share a line with their first occurrence, as in three identical lines.

    Removing them would also remove part of the first occurrence.
    """

    def overlaps_duplicate(index: Column) -> Column:
        span = get("spans", index)
        next_span = get("spans", index + 1)
        return (span["last"] == next_span["start"]) & (
            _chunk_text(span) == _chunk_text(next_span)
        )

    return transform(F.filter("first", overlaps_duplicate), lambda index: index + 1)


def _with_spans(rows: DataFrame, rolling_lines: int) -> DataFrame:
    """Add `lines`, `n_lines`, and (start, last) line ranges: `cuts` between hash minima, and `spans` to compare.

    A cut or the full text is only compared if it starts or ends with a blank line. Otherwise the line pairs cover it.

    Arrays that a step uses more than once are stored as named columns. Spark would otherwise inline them into
    the lambda and recompute them for every line.
    """

    def rolling_hash(_: Column, line_no: Column) -> Column:
        return xxhash64(
            *(get("hashes", line_no - offset) for offset in range(rolling_lines))
        )

    def mark_chunk_start(_: Column, line_no: Column) -> Column:
        left_hash, boundary_hash, right_hash = (
            get("rolling", line_no + offset) for offset in (-2, -1, 0)
        )
        return when(
            (line_no == 0)
            | (
                (boundary_hash < left_hash)
                & (boundary_hash < right_hash)
                & (line_no < col("n_lines") - 1)
            ),
            line_no,
        )

    def build_chunk_span(start: Column, index: Column) -> Column:
        return _span(start, coalesce(get("starts", index + 1), col("n_lines")) - 1)

    def is_non_blank(line_no: Column) -> Column:
        return get("lines", line_no).rlike(r"\S")

    def is_blank_padded_multiline(span: Column) -> Column:
        return ~(
            is_non_blank(span["start"]) & is_non_blank(span["last"])
        ) & _chunk_text(span).rlike(_MULTI_LINE_PATTERN)

    candidate_pairs = transform(
        "filled", lambda start, index: _span(start, get("filled", index + 1))
    )
    pairs = F.filter(candidate_pairs, lambda span: span["last"].isNotNull())
    full_text_span = _span(lit(0), col("n_lines") - 1)
    candidate_spans = when(
        array_size("cuts") > 1, array_append("cuts", full_text_span)
    ).otherwise(col("cuts"))
    return (
        rows.withColumn("lines", split("text", "\n"))
        .withColumn("n_lines", zeroifnull(array_size("lines")))
        .withColumn("hashes", transform("lines", lambda line: xxhash64(line)))
        .withColumn("rolling", transform("hashes", rolling_hash))
        .withColumn("starts", array_compact(transform("rolling", mark_chunk_start)))
        .withColumn("cuts", transform("starts", build_chunk_span))
        .withColumn(
            "filled",
            F.filter(transform("lines", lambda _, line_no: line_no), is_non_blank),
        )
        .withColumn(
            "spans", concat(pairs, F.filter(candidate_spans, is_blank_padded_multiline))
        )
    )


def _span(start: Column, last: Column) -> Column:
    return struct(start.alias("start"), last.alias("last"))


def _line_numbers(span: Column) -> Column:
    return sequence(span["start"], span["last"])


def _lines_at(line_numbers: Column) -> Column:
    return transform(line_numbers, lambda line_no: get("lines", line_no))


def _chunk_text(span: Column) -> Column:
    return array_join(_lines_at(_line_numbers(span)), "\n")


def _indexes_except(*index_arrays: Column | str) -> Column:
    """Return a row's chunk indexes in order, excluding those in `index_arrays`. Null arrays are treated as empty."""
    excluded = concat(*(coalesce(indexes, array()) for indexes in index_arrays))
    return array_except(transform("spans", lambda _, index: index), excluded)
