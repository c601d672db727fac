"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full output of the
previous stage. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, lit, struct, when

from embergrid.llm.decontamination import drop_contaminated
from embergrid.llm.documents import read_corpus_table
from embergrid.llm.language import fit_language_model, filter_by_language_score
from embergrid.llm.line_chunks import remove_repeated_chunks
from embergrid.llm.packing import pack_documents
from embergrid.llm.simhash import drop_near_duplicates
from embergrid.session import build_session
from embergrid.sources.folders import Folder, escape_glob
from embergrid.sources.workspace import create_workspace_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the `lang` column.

    Rows with a null `lang` are scored on their text like any other. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence, and drop documents that become empty.

    `n_chars` is recomputed for modified texts. All other rows, including null and empty texts, are unchanged.
    """
    metadata = struct("*").withField("text", lit(""))
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    is_modified = col("n_removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, text_length).otherwise(col("row.n_chars"))
        )
    # Drop rows with explode: a filter would be pushed down below the chunking and recompute it; a generator is not.
    retained_rows = when(~is_modified | (col("text") != ""), array(row))
    return deduped_df.select(explode(retained_rows).alias("kept")).select("kept.*")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Texts without words form a single group."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the data directory's benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the document segments with their token IDs."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the data directory's documents, write each result as Parquet, and return the final one.

    Each stage writes to its own subdirectory of `output_dir`, which defaults to a new directory in the cluster's
    shared workspace. Rerunning with the same `output_dir` resumes after the last completed stage.
    """
    folder = Folder(spark, output_dir or create_workspace_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folder.exists(name):
            with folder.staging_area() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(
                    folder / f"{staging_dir}/{name}", compression="zstd"
                )
                folder.move(f"{staging_dir}/{name}", name)
        docs = spark.read.parquet(escape_glob(folder / name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the data folder")
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
