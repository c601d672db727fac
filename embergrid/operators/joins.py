"""Join helpers that broadcast based on measured size and salt hot keys to mitigate skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from embergrid.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 200_000

_SAMPLE_FRACTION = 0.01
_SAMPLE_HITS = 20
_MAX_HOT_KEYS = 1000
_WORD_BYTES = 8


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether the DataFrame is small enough to broadcast. Scans it once to measure its size."""
    row_bytes = sum(
        (
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in rows.schema
        ),
        _WORD_BYTES,
    )
    return (rows.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= max_bytes


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the data.

    Spark estimates its size from the compressed source, which is often far too low.
    """
    return rows.hint("merge")


@dataclass(frozen=True)
class HotKeys:
    """Values of `keys` that are too frequent for one task. `tasks` maps each value's hash to its task count."""

    keys: tuple[str, ...]
    tasks: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def contains_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.tasks)
        return (
            expr(f"xxhash64({', '.join(self.keys)}) IN ({hashes})")
            if self
            else lit(False)
        )

    def tasks_for_row(self) -> Column:
        """Return the number of tasks a row's key is split across, which is 1 unless the key is hot."""
        entries = ", ".join(
            f"{key_hash}L, {n_tasks}" for key_hash, n_tasks in self.tasks.items()
        )
        return when(
            self.contains_row(), expr(f"map({entries})")[xxhash64(*self.keys)]
        ).otherwise(1)

    def salt(self, rows: DataFrame) -> Column:
        """Return the salt that assigns a row to one of its key's tasks.

        The salt hashes the row's values and its input partition ID. This spreads exact duplicates
        from different partitions too, and is deterministic across task retries.
        """
        return pmod(F.hash(*rows.columns, spark_partition_id()), self.tasks_for_row())


def estimate_frequent_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Sample the input and return the values of `keys` whose `estimated_rows` exceeds `min_rows`.

    The estimate only affects work distribution. Missing or overestimating a key does not change query results.
    """
    fraction = min(1.0, max(_SAMPLE_FRACTION, _SAMPLE_HITS / min_rows))
    estimates = (
        rows.sample(fraction, seed=1)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("estimated_rows"))
    )
    return estimates.filter(col("estimated_rows") > min_rows)


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    max_tasks: int | None = None,
) -> HotKeys:
    """Find the most frequent keys estimated to exceed `rows_per_task` rows. All other keys are left unsalted."""
    task_limit = lit(max_tasks or 4 * get_shuffle_partitions(rows.sparkSession))
    n_tasks = least(ceil(col("estimated_rows") / rows_per_task), task_limit)
    frequent_keys = estimate_frequent_keys(rows, keys, rows_per_task).orderBy(
        desc("estimated_rows")
    )
    return HotKeys(
        tuple(keys),
        dict(
            map(
                tuple,
                frequent_keys.select(xxhash64(*keys), n_tasks).take(_MAX_HOT_KEYS),
            )
        ),
    )


def salted_join(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join on `hot_keys.keys`, salting each hot key's left rows and replicating its right rows for every salt."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched right rows of a hot key"
        )
    _require_same_key_types(left, right, hot_keys.keys)
    if not hot_keys:
        return left.join(disable_broadcast(right), list(hot_keys.keys), how)

    def repartition_with_salt(side: DataFrame, salt: Column) -> DataFrame:
        salted = side.withColumn("_salt", salt).withColumn(
            "_route", xxhash64(*hot_keys.keys, "_salt")
        )
        return salted.drop("_salt").repartition(
            get_shuffle_partitions(side.sparkSession), "_route"
        )

    right_aliases = {name: f"_right_{name}" for name in (*hot_keys.keys, "_route")}
    replicated = repartition_with_salt(
        right, explode(sequence(lit(0), hot_keys.tasks_for_row() - 1))
    ).withColumnsRenamed(right_aliases)
    # Keep `_route` as the only equi-join key. More equality conditions would make Spark reshuffle and coalesce partitions.
    route_condition = col("_route") == col(right_aliases["_route"])
    key_conditions = [
        col(key).between(col(right_aliases[key]), col(right_aliases[key]))
        for key in hot_keys.keys
    ]
    joined = repartition_with_salt(left, hot_keys.salt(left)).join(
        disable_broadcast(replicated), [route_condition, *key_conditions], how
    )
    return joined.select(
        *hot_keys.keys, *joined.drop(*right_aliases, *right_aliases.values()).columns
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large DataFrame to a lookup table, using a broadcast join if it fits and a salted join otherwise.

    The lookup is scanned twice, so it should be a stored table or a materialized DataFrame.
    """
    _require_same_key_types(rows, lookup, keys)
    if fits_broadcast(lookup, max_broadcast_bytes):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, find_hot_keys(rows, keys), how)


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise `TypeError` if the join key types differ between the two sides.

    Equal numbers of different types hash differently, so they would fail to match in a salted join.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the two sides have different types for {', '.join(mismatched_keys)}"
        )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes as one word plus any variable-length content."""
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            _WORD_BYTES,
        )
    if isinstance(kind, ArrayType):
        content_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda total, item: total + _estimate_value_bytes(item, kind.elementType),
        )
        return zeroifnull(content_bytes) + _WORD_BYTES
    if isinstance(kind, StringType | BinaryType | MapType):
        return zeroifnull(octet_length(value.cast("string"))) + _WORD_BYTES
    return _WORD_BYTES
