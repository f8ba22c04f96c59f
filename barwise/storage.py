"""Where jobs write their tables.

Jobs that must persist a table (merged bars, adjusted panels, updated order
books) write under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Each run writes to its own fresh sub-folder, so a
rerun never overwrites or deletes what another run wrote, and reading the
written table back cuts the lineage of long plans.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``).  A
    local-mode session without one gets a private temporary folder, which is
    also registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        path = tempfile.mkdtemp(prefix="barwise-")
        sc.setCheckpointDir(path)
        _LOCAL_FALLBACK[key] = sc.getCheckpointDir() or path
    return _LOCAL_FALLBACK[key].rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{storage_root(spark)}/barwise/{job}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
