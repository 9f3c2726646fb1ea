"""Materialize intermediate results in the cluster's shared checkpoint directory.

Parquet files survive executor loss. Unlike a cache, they also support column pruning on read and give
the planner accurate size statistics, which Spark uses to decide whether to broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reliefledger.storage.files import OwnedFolder


def shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reliefledger-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    folder = OwnedFolder(spark, shared_root(spark), label)
    folder.remove_at_exit()
    return str(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The files are kept until the application exits."""
    return _write_and_read(
        rows.sparkSession,
        rows,
        f"{create_scratch_folder(rows.sparkSession, label)}/rows",
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    folder = OwnedFolder(spark, shared_root(spark), label)
    try:
        yield _write_and_read(spark, rows, str(folder))
    finally:
        folder.remove()


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
