"""Where a job keeps its intermediate and published data.

Everything a job writes lives under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared by all executors. A local session
without that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class ConfigurationError(RuntimeError):
    """The session lacks a setting the job needs."""


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# The temporary folder chosen for each local application that names none.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; for local sessions without one, a temporary folder."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise ConfigurationError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
        )
    if sc.applicationId not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="salesdock-checkpoint-")
    return _LOCAL_ROOTS[sc.applicationId]


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return "/".join([root, "salesdock", *parts, uuid.uuid4().hex])


def materialize(df: DataFrame, purpose: str, made: list[str] | None = None) -> DataFrame:
    """Write `df` once as a Parquet table in the shared checkpoint folder and read it back.

    Later reads see exactly the rows written, even when `df` holds values that
    would differ if recomputed (partition ids, row positions), and its lineage is
    cut. One columnar write, where an RDD checkpoint would compute `df` twice. The folder
    is added to `made`, for `discard`.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files in `folder`."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def discard(spark: SparkSession, made: list[str]) -> None:
    """Delete the folders that this job wrote and listed in `made`, once nothing reads them any more."""
    while made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
