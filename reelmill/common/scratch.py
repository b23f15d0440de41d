"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Every executor can reach that folder, so whatever lies there outlives the loss of any of them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmill.common import files
from reelmill.errors import JobError


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise JobError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return files.join_path(
        get_checkpoint_folder(spark), f"{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the checkpoint folder and delete it recursively on exit."""
    folder = new_scratch_path(spark, purpose)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    spark = df.sparkSession
    folder = files.qualify_path(spark, get_checkpoint_folder(spark))
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(folder):
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
