"""Document keys and shared helpers for joining operator results back to the input rows.

A document is identified by its `doc_id` and `text`. Rows that match on both are the same document and get the
same result. Rows with different texts are different documents, even if their ids are equal or null.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, xxhash64

from embergrid.operators.joins import find_hot_keys, salted_join
from embergrid.session import session_settings
from embergrid.sources.dataset import table_path
from embergrid.sources.workspace import materialize_as_table

# Use this exact type everywhere: even a nullability mismatch in the join key causes a cast and an extra shuffle.
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 12 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `labels`, `benchmark`, `pages` or `embeddings` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Build the non-null document key struct (doc_id, variant).

    The variant is a text hash that distinguishes different texts with the same id. It is 64 bits because millions of
    rows may share an id or have a null id, and 32-bit hashes start to collide at tens of thousands of values.
    """
    return struct("doc_id", xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def document_sort_key(document: Column, *tiebreakers: Column) -> Column:
    """Build a sort key that orders document keys with null ids last."""
    return struct(
        document["doc_id"].isNull().alias("unnamed"),
        document.alias("document"),
        *tiebreakers
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Project rows to (document, text)."""
    return docs.select(document_key().alias("document"), "text")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Wrap rows as (document, row), so input column names cannot collide with an operator's own columns."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of all texts in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def spread_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized DataFrame to a lookup that scales with it, salting hot keys across several tasks.

    The lookup is materialized first, because Spark only handles the remaining skew in a join of two plain shuffles.
    """
    return salted_join(df, materialize_as_table(lookup), find_hot_keys(df, keys), how)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    An executor holds several off-heap copies of each task's batch. The setting is not restored, because Spark
    only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted when each query ends, not at a later garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
