"""Where jobs keep intermediate tables, stream checkpoints and run outputs.

On a cluster this must be shared storage that every executor and the driver
can reach, never a machine-local temporary folder, because a lost executor's
local files go with it. The cluster names that folder in
``spark.checkpoint.dir``; this module reads it from the session. Only a
local-mode session without the setting (as in tests) gets a fresh folder of
its own.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when the setting is missing on a cluster. In local mode a missing
    setting is filled with a new temporary folder, which is then also used
    by ``DataFrame.checkpoint``.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage reachable from all executors"
        )
    root = tempfile.mkdtemp(prefix="employer-metrics-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/employer-metrics/{name}-{uuid.uuid4().hex}"


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back, so that its work is done once."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextlib.contextmanager
def written_once(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a Parquet table that lasts for the ``with`` block and is then deleted."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
