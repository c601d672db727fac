"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from embergrid.session import UNSORTED_WRITE_SETTINGS, is_local, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="embergrid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to compute it once and truncate its lineage, for reuse or iterative algorithms."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, so that Spark plans with the actual file size instead of an estimate.

    The checkpoint in `materialize` keeps the size estimate, which iterative joins multiply until planning stalls.
    `split_by` names a boolean column to partition by, so that filters on it benefit from partition pruning.
    """
    path = create_workspace_path(rows.sparkSession, "step")
    if split_by:
        with session_settings(rows.sparkSession, UNSORTED_WRITE_SETTINGS):
            rows.write.partitionBy(split_by).parquet(path)
    else:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
