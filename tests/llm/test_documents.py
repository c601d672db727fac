"""Tests that every operator treats rows with duplicate or null IDs as distinct documents."""

import pytest

from embergrid.llm.decontamination import drop_contaminated
from embergrid.llm.line_chunks import remove_repeated_chunks
from embergrid.llm.simhash import drop_near_duplicates
from embergrid.llm.substrings import remove_repeated_passages
from tests.llm.corpora import SHORT_HASH_COLLISION, documents, to_sorted_rows

FIRST, SECOND = SHORT_HASH_COLLISION
DUPLICATE_ID_ROWS = [(7, FIRST), (7, SECOND)]


@pytest.mark.parametrize("deduplicate", [remove_repeated_chunks, drop_near_duplicates])
def test_hash_collisions_are_not_treated_as_duplicates(spark, deduplicate):
    assert (
        to_sorted_rows(
            deduplicate(documents(spark, DUPLICATE_ID_ROWS)), "doc_id", "text"
        )
        == DUPLICATE_ID_ROWS
    )


def test_removes_only_repeated_passage_when_ids_collide(spark):
    deduplicated_df = remove_repeated_passages(
        documents(spark, [(1, FIRST), *DUPLICATE_ID_ROWS]), window=2
    )
    assert to_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, FIRST),
        (7, ""),
        (7, SECOND),
    ]


def test_drops_only_contaminated_document_when_ids_collide(spark):
    benchmark_df = spark.createDataFrame([(1, FIRST)], "item_id long, text string")
    assert to_sorted_rows(
        drop_contaminated(
            documents(spark, DUPLICATE_ID_ROWS), benchmark_df, shortest_item=2
        )
    ) == [(7, SECOND)]
