"""Executor-side download logic that streams lines from URLs into Arrow batches."""

import io
from collections.abc import Iterator
from http import HTTPStatus
from itertools import islice
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa

TIMEOUT_S = 60

_LINES_PER_BATCH = 50_000


def read_lines(url: str) -> Iterator[str | None]:
    """Yield a file's lines, header first. An empty file yields a single None; a missing file yields nothing."""
    try:
        response = urlopen(quote(url, safe=":/@%"), timeout=TIMEOUT_S)
    except URLError as error:
        is_http_404 = (
            isinstance(error, HTTPError) and error.code == HTTPStatus.NOT_FOUND
        )
        if is_http_404 or isinstance(error.reason, FileNotFoundError):
            return
        raise
    with io.TextIOWrapper(response, "utf-8-sig", errors="replace") as stream:
        lines = (line.removesuffix("\n") for line in stream)
        yield next(lines, None)
        yield from lines
        if getattr(response, "length", None):
            raise ConnectionError(f"{url} ended {response.length} bytes early")


def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Download each (file_path, source_url) row as (file_path, number, line_text) rows. Line 0 is the header."""
    for file in (row for batch in batches for row in batch.to_pylist()):
        numbered_lines = enumerate(read_lines(file["source_url"]))
        while chunk := list(islice(numbered_lines, _LINES_PER_BATCH)):
            line_numbers, lines = zip(*chunk, strict=True)
            columns = [
                [file["file_path"]] * len(chunk),
                list(line_numbers),
                pa.array(lines, pa.string()),
            ]
            yield pa.record_batch(columns, names=["file_path", "number", "line_text"])
