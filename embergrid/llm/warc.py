"""Write pages to WARC archives with payload deduplication, and read the archives back."""

import gzip
import math
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    sha2,
    struct,
    timestamp_add,
    to_timestamp_ntz,
    translate,
    try_divide,
    unhex,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from embergrid.llm.arrays import iter_text_slices
from embergrid.llm.warc_records import Capture, decode_records, encode_record
from embergrid.operators.joins import lookup_join
from embergrid.sources.folders import Folder, escape_glob, parallel_map
from embergrid.sources.workspace import materialize_as_table

ARCHIVE_PAYLOAD_BYTES = 64 << 20

RECORD_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
        "archive": pa.string(),
    }
)

_RECORDS_PER_BATCH = 256
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column | None = None,
    archive_bytes: int = ARCHIVE_PAYLOAD_BYTES,
) -> None:
    """Write one record per (page_id, url, html) row to `.warc.gz` files in the new directory `path`.

    Among pages with identical payloads, the one with the largest id is written as a response and the others as
    revisits; exact duplicates of that row are also responses. Null ids sort lowest. Null html becomes an empty
    payload, and a null or empty URL becomes `about:blank`. `captured_at` is the capture timestamp, truncated to
    seconds, and defaults to the Unix epoch. Each file covers about `archive_bytes` of input pages on average.
    """
    epoch_seconds = (
        zeroifnull(unix_seconds(captured_at)) if captured_at is not None else lit(0)
    )
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, to_timestamp_ntz(lit("1970-01-01"))
    )
    date = concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z"))
    capture = struct(
        col("page_id").cast("long").alias("page_id"), "url", date.alias("date")
    )
    captures_df = pages.select(
        capture.alias("capture"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    captures_df = captures_df.withColumn("content", unhex(sha2("payload", 256)))

    stats_df = captures_df.groupBy("content").agg(
        F.max("capture").alias("original"),
        count("*").alias("copies"),
        F.sum(length("payload")).alias("bytes"),
    )
    stats_df = materialize_as_table(stats_df)
    mean_bytes = (
        stats_df.agg(try_divide(F.sum("bytes"), F.sum("copies"))).first()[0] or 1
    )
    joined_df = lookup_join(
        captures_df,
        stats_df.where("copies > 1").select("content", "original"),
        ["content"],
        "left",
    )
    members_df = joined_df.select("capture", "payload", "original").mapInArrow(
        _encode_batches, "member binary"
    )

    # The text sink passes bytes through and commits whole tasks on any file system. It appends a line separator
    # to each row, which restores the trailing zero byte that `_encode_batches` strips from each gzip member.
    writer = members_df.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", math.ceil(archive_bytes / mean_bytes)).text(
        path, "none", "\0"
    )
    folder = Folder(pages.sparkSession, path)
    parallel_map(
        lambda name: folder.move(name, name.replace(".txt", ".warc.gz")),
        folder.glob("part-*.txt"),
    )


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one (path, content) row per archive in a directory."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    return reader.load(escape_glob(path)).select("path", "content")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from a directory of archives, using `RECORD_SCHEMA`.

    `offset` and `length` locate a record in its `archive`. A revisit's `payload` is null. A corrupt archive
    fails the job, and a directory without archives returns an empty DataFrame.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in iter_archives(batches):
            records = ((*record, name) for record in decode_records(content))
            while rows := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch(list(zip(*rows)), schema=RECORD_SCHEMA)

    return archive_files(spark, path).mapInArrow(
        decode_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def iter_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, memoryview]]:
    """Yield the file name and contents for each row of `archive_files`."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield path.rpartition("/")[2], memoryview(content.as_buffer())


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["payload"]):
            members = []
            for capture, payload, original in zip(
                *(column.to_pylist() for column in batch[row_slice].columns)
            ):
                refers_to = (
                    Capture(**original) if original and original != capture else None
                )
                member = encode_record(Capture(**capture), payload, refers_to)
                # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
                members.append((member + _EMPTY_MEMBER if member[-1] else member)[:-1])
            yield pa.record_batch({"member": members})
