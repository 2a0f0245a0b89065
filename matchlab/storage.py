"""Where jobs write their tables, models and streaming checkpoints.

All durable output goes below the shared folder that the cluster names in
``spark.checkpoint.dir`` (or ``matchlab.output.dir`` when set), so every
executor can read what another wrote and a lost executor never takes data
with it.  Only a local-mode session without either setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "matchlab.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


_local_fallback: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for durable output.

    Reads ``matchlab.output.dir`` first, then ``spark.checkpoint.dir``, then
    the checkpoint folder already set on the context.  When none is set, a
    local-mode session gets one fresh temporary folder per application (used
    as its checkpoint folder too); any other master raises, because a
    machine-local folder is invisible to the other executors.
    """
    path = (_setting(spark, OUTPUT_CONF) or _setting(spark, CHECKPOINT_CONF)
            or spark.sparkContext.getCheckpointDir())
    if path:
        return str(path).rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or matchlab.output.dir) to a shared "
            "folder; a machine-local folder cannot serve a cluster")
    app = sc.applicationId
    if app not in _local_fallback:
        _local_fallback[app] = tempfile.mkdtemp(prefix="matchlab-")
    sc.setCheckpointDir(_local_fallback[app])
    return _local_fallback[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = _setting(spark, CHECKPOINT_CONF) or shared_dir(spark)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/matchlab/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as parquet and return a DataFrame that reads it back.

    Reading the written table back cuts the lineage, so later stages and
    retries after an executor loss start from durable files instead of
    recomputing the whole plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of the files of one table; empty if there is none."""
    files, hadoop_path = _file_system(spark, path)
    if not files.exists(hadoop_path):
        return ()
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(hadoop_path)))
