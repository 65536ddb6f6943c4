"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallystar.storage.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return str(TemporaryFolder(spark, _checkpoint_root(spark), f"tallystar-{purpose}"))


class Scratch:
    """A temporary folder for intermediate tables.

    It is deleted when the application exits or, if used as a context manager, when the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(
            spark, _checkpoint_root(spark), "tallystar-steps"
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Compute ``rows`` once, write the result to the scratch folder and read it back.

        Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark
        accurate size statistics, so later joins broadcast the table only if it really is small.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Run :meth:`Scratch.materialize`, retaining the files so lazy results can read them later."""
    return Scratch(rows.sparkSession).materialize(rows)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"
