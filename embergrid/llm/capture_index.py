"""Build an index of all captures in a folder of WARC archives, sorted by URL key and timestamp.

The index is built with an external merge sort. Each archive is sorted into a run by the task that reads it, and
the runs are materialized. Spark then range-partitions the keys into partitions of bounded size, and each task
merges its slices of all runs with a loser tree (Knuth, "The Art of Computer Programming", 5.4.1).
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from embergrid.llm.arrays import mark_run_starts
from embergrid.llm.warc import RECORD_SCHEMA, archive_files, iter_archives
from embergrid.llm.warc_records import Capture, decode_records
from embergrid.session import get_shuffle_partitions
from embergrid.sources.workspace import materialize_as_table

CAPTURES_PER_MERGE = 250_000

# page_id breaks ties between captures in the same second. The last two columns only guarantee a total order.
SORT_COLUMNS = ("url_key", "date", "page_id", "archive", "offset")

_RUN_SCHEMA = pa.schema(
    [
        ("url_key", pa.string()),
        *(field for field in RECORD_SCHEMA if field.name != "payload"),
    ]
)
_INDEX_SCHEMA = _RUN_SCHEMA.append(pa.field("position", pa.int64()))
_URL_PATTERN = re.compile(
    r"""(?:[a-z][a-z0-9+.-]*://)? (?:[^/?#]*@)?
    (?P<host>[^/?#]*?) \.? (?P<port>:\d+)? (?P<path>/[^?#]*)? (?:\?(?P<query>[^#]*))? (?:\#.*)?""",
    re.DOTALL | re.VERBOSE,
)
_KEYS_PER_READ = 256
_RANGE_SHIFT = 32


def index_captures(
    spark: SparkSession, path: str, captures_per_merge: int = CAPTURES_PER_MERGE
) -> DataFrame:
    """Return all records in a folder's archives, without payloads and with `url_key` and `position` added.

    Positions increase in `SORT_COLUMNS` order, with gaps between partitions. Rows are sorted within and across
    partitions, so a URL's history is contiguous, and a frequently captured URL may span several partitions.
    Null page ids sort first and duplicate captures are kept. A folder without archives gives an empty result.
    """
    runs = materialize_as_table(
        archive_files(spark, path).mapInArrow(
            _build_sorted_runs, from_arrow_schema(_INDEX_SCHEMA)
        )
    )
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(runs.count() / captures_per_merge)
    )
    run_slices = runs.repartitionByRange(
        n_partitions, *SORT_COLUMNS
    ).sortWithinPartitions("archive", "position")
    return run_slices.mapInArrow(_merge_range, runs.schema)


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return the captures matching a URL's canonical key, oldest first. A persisted index allows file skipping."""
    return index.where(col("url_key") == url_key(Capture(None, url, "").uri)).orderBy(
        "position"
    )


def url_key(url: str) -> str:
    """A form that sorts by site: `https://www.Example.org/a?y=2&x=1#top` is `org,example)/a?x=1&y=2`."""
    host, port, path, query = _URL_PATTERN.fullmatch(url.lower()).groups("")
    labels = re.sub(r"^www\d*\.", "", host).split(".")
    host_key = host if labels[-1].isdigit() else ",".join(reversed(labels))
    params = "&".join(sorted(filter(None, query.split("&"))))
    return f"{host_key}{'' if port in (':80', ':443') else port}){path or '/'}{'?' if params else ''}{params}"


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Perform a stable k-way merge of sorted runs, breaking ties in favor of the earlier run.

    Each internal node of the loser tree stores the run that lost the comparison there. After the winning run
    advances, it is compared only with the losers on its path to the root: one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    k = len(iterators)

    def read_next(run_index: int) -> tuple:
        item = next(iterators[run_index], None)
        return (False, item, run_index) if item is not None else (True, (), run_index)

    winners = [None] * k + [read_next(run_index) for run_index in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_index = winners[1] if k else (True, (), 0)
    while not exhausted:
        yield item
        winner = read_next(run_index)
        node = (run_index + k) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_index = winner


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive_name, content in iter_archives(batches):
        if rows := [
            (url_key(record.url), *record[:-1], archive_name)
            for record in decode_records(content)
        ]:
            run = pa.record_batch(list(zip(*rows)), schema=_RUN_SCHEMA)
            run = run.sort_by(
                [(column, "ascending") for column in SORT_COLUMNS],
                null_placement="at_start",
            )
            yield run.append_column("position", pa.array(np.arange(len(run))))


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted run slices in one range partition. Input rows must be grouped by run."""
    captures = pa.Table.from_batches(
        [batch.cast(_INDEX_SCHEMA) for batch in batches], _INDEX_SCHEMA
    ).combine_chunks()
    page_id = captures["page_id"]
    key_columns = [
        captures["url_key"],
        captures["date"],
        page_id.is_valid(),
        page_id.fill_null(0),
    ]

    def iter_keys(run_start: int, run_end: int) -> Iterator[tuple]:
        for start, stop in pairwise(
            [*range(run_start, run_end, _KEYS_PER_READ), run_end]
        ):
            yield from zip(
                *(column[start:stop].to_pylist() for column in key_columns),
                range(start, stop),
            )

    run_ids = (
        captures["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    offsets = [*np.flatnonzero(mark_run_starts(run_ids)).tolist(), len(captures)]
    order = np.fromiter(
        (
            key[-1]
            for key in merge_runs([iter_keys(*bounds) for bounds in pairwise(offsets)])
        ),
        np.int64,
    )
    positions = (TaskContext.get().partitionId() << _RANGE_SHIFT) + np.arange(
        len(order)
    )
    yield from captures.drop_columns("position").take(order).append_column(
        "position", [positions]
    ).to_batches(10_000)
