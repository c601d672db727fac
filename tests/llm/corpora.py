"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their own intermediate or result columns.
CLASHING_NAMES = (
    "document row variant spans lines hashes rolling starts chunks unique first kept index chunk hash n_lines odd.name "
    "fingerprint component leader score label draw rank split position slots content capture payload shard block"
).split()

# Two texts that collide under Spark's 32-bit `hash`.
SHORT_HASH_COLLISION = ("text 30965", "text 390187")


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with the given number of partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        n_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's intermediate or result columns."""
    return df.withColumns(
        {name: lit(f"own {name}") for name in CLASHING_NAMES if name not in df.columns}
    )


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate space-separated random words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, blanks, unusual characters, a very long text, duplicate rows and duplicate IDs."""
    shared_text = generate_text(1, 40)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "one"),
        (904, "Ünï cödé 😀 \x00 a b\x1cc İ " * 9),
        (905, generate_text(2, 60_000)),
        (906, "again " * 5000),
        (907, "again " * 300),
        (908, shared_text),
        (908, shared_text),
        (908, f"{generate_text(3, 20)} {shared_text}"),
        (909, f"{shared_text}\n\n{generate_text(4, 30)}"),
        (909, generate_text(5, 70)),
        (None, shared_text),
        (None, generate_text(6, 30)),
        (None, None),
        *((None, text) for text in SHORT_HASH_COLLISION),
        (-(2**63), generate_text(7, 25)),
        (2**63 - 1, generate_text(7, 25)),
    ]


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def query_sorted_rows(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run SQL on DuckDB against the named tables and return the result as sorted tuples."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return sort_rows(connection.sql(sql).fetchall())


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
