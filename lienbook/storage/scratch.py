"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lienbook.session import configured
from lienbook.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, a completed query's shuffle files stay on disk until its plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Set up and return the ``spark.checkpoint.dir`` folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_folder and not is_local:
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="lienbook-"))
    return configured_folder or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = f"{_get_checkpoint_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch folder and delete it on context exit. Use for results too large to keep until shutdown."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. Best for results that are read back in full."""
    _get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_scratch(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table. Best for large results that benefit from column pruning."""
    return materialize(frame, scratch_folder(frame.sparkSession, purpose), "rows")


def materialize_parts_to_scratch(
    frames: Sequence[DataFrame], purpose: str
) -> DataFrame:
    """Materialize DataFrames into one scratch table sequentially, so only one has shuffle files on disk at a time."""
    spark = frames[0].sparkSession
    table_path = f"{scratch_folder(spark, purpose)}/rows"
    with configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        for frame in frames:
            frame.write.mode("append").parquet(table_path)
    return spark.read.schema(frames[0].schema).parquet(table_path)


def materialize(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame as Parquet to ``<folder>/<name>``, overwriting existing data, and read it back."""
    frame.write.mode("overwrite").parquet(f"{folder}/{name}")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")
