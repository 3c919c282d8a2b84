"""Session helpers: where a run may write its scratch tables.

Loads that append and then read back need a folder every executor can
reach. The library takes it from the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage. Only a
session running in local mode without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="docland-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/docland-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table that a job reads several times to the shared checkpoint folder, and read it back.

    The files stay for as long as results that read them may be used; the folder's
    owner clears old runs.
    """
    path = new_run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    return spark.read.parquet(table_path(tables_dir, name))


def existing_table(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None if nothing is there yet.

    Any other failure to read, such as storage that doesn't answer, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
