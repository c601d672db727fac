"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2

from embergrid.llm.capture_index import index_captures
from embergrid.llm.decontamination import find_contamination
from embergrid.llm.documents import read_corpus_table
from embergrid.llm.extraction import extract_main_text, fit_weights
from embergrid.llm.language import fit_language_model, identify_languages
from embergrid.llm.line_chunks import remove_repeated_chunks
from embergrid.llm.packing import pack_documents
from embergrid.llm.quality import fit_quality_model, score_quality
from embergrid.llm.search import quantise, top_k_inner_products
from embergrid.llm.simhash import find_near_duplicate_groups
from embergrid.llm.substrings import remove_repeated_passages
from embergrid.llm.warc import write_archives
from embergrid.sources.workspace import create_workspace_path

# DuckDB SQL equivalent of `substring_dedup`.
SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT row_id, word, place, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats IS TRUE) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_id)
GROUP BY row_id, doc_id
"""

# DuckDB SQL equivalent of `exact_top_k`.
EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document; return word counts and the SHA-256 of each remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen multi-line chunks and return each document's remaining text and line counts."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return the position of each document piece."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), with_ids=False
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights fitted on the pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top k other vectors by quantised inner product for each id that is a multiple of `query_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("vector"))
    return top_k_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return each page's entry in the merged capture index."""
    archive_dir = create_workspace_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    index = index_captures(spark, archive_dir)
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs, fit_quality_model(docs, labels.filter(~_is_held_out()))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of ids held out from training for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
