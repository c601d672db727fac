"""Tests for running corpus queries from the command line."""

import pandas as pd

from embergrid.llm.__main__ import main


def test_writes_query_result_to_output_folder(spark, small_data, tmp_path):
    main(["exact_top_k", "--data", small_data, "--output", str(tmp_path / "hits")])
    assert set(pd.read_parquet(tmp_path / "hits")["rank"]) == {1, 2, 3, 4, 5}
