"""Tests for each stage of the corpus pipeline, using dataset documents plus injected test cases."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from embergrid.llm.documents import read_corpus_table
from tests.llm.corpora import make_edge_case_rows, with_clashing_columns

NO_LETTERS, NEAR_COPY, SHARED_LINES, LEAK = range(5000, 5004)


def write_dataset(data_dir, docs, benchmark):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_takes_effect(spark, small_data, tmp_path):
    source_docs, benchmark = (
        read_corpus_table(spark, small_data, name)
        for name in ("documents", "benchmark")
    )
    words = " ".join(
        row.text
        for row in source_docs.filter("lang = 'en'").orderBy("doc_id").collect()
    ).split()
    words = list(dict.fromkeys(word for word in reversed(words) if word.isalpha()))
    lines = [" ".join(words[start : start + 20]) for start in range(0, 1400, 20)]
    single_line = " ".join(words[1400:3400])
    injected_rows = [
        (4000, "\n".join(lines[:30])),
        (4001, single_line),
        (NO_LETTERS, "123 456"),
        (NEAR_COPY, f"{single_line} more"),
        (SHARED_LINES, "\n".join(lines[5:60])),
        (LEAK, " ".join([*lines[60:], benchmark.first().text])),
    ]
    extra_docs = spark.createDataFrame(
        injected_rows + make_edge_case_rows(), "doc_id long, text string"
    )
    docs = with_clashing_columns(
        source_docs.unionByName(extra_docs.withColumn("n_chars", length("text")), True)
    )
    data_dir = write_dataset(tmp_path / "data", docs, benchmark)

    segments = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    lang_filtered, line_deduped, near_deduped, decontaminated = (
        {row.doc_id: row for row in df.collect()} for df in stage_outputs
    )
    assert (
        lang_filtered.keys()
        >= line_deduped.keys()
        >= near_deduped.keys()
        >= decontaminated.keys()
        >= {4000, 4001, SHARED_LINES}
    )
    assert lang_filtered.keys() >= {
        row.doc_id for row in source_docs.filter("n_chars > 100").collect()
    }
    assert not lang_filtered.keys() & {NO_LETTERS, 900, 901, 902}
    assert line_deduped[4000] == lang_filtered[4000]
    assert (
        line_deduped[SHARED_LINES].n_chars
        == len(line_deduped[SHARED_LINES].text)
        < lang_filtered[SHARED_LINES].n_chars
    )
    assert NEAR_COPY in line_deduped.keys() - near_deduped.keys()
    assert LEAK in near_deduped.keys() - decontaminated.keys()
    assert {row.doc_id for row in segments.collect()} == decontaminated.keys()
    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).inputFiles()
        == segments.inputFiles()
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_empty_or_all_null_input_produces_no_rows(spark, small_data, tmp_path, rows):
    docs = spark.createDataFrame(
        rows, read_corpus_table(spark, small_data, "documents").schema
    )
    data_dir = write_dataset(
        tmp_path, docs, read_corpus_table(spark, small_data, "benchmark")
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0
