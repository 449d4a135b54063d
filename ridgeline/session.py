"""Session settings and the shared working folder used by the jobs.

Jobs that write tables or keep streaming checkpoints need a folder every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and only when it is
unset does the job fall back to the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings every job relies on.

    Times are read and formatted in UTC, and adaptive execution stays on so
    shuffles are coalesced and skewed join partitions split at run time.
    ANSI mode is left as configured: parsers use ``try_`` functions so junk
    input never fails a job in either mode.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def with_shuffle_partitions(spark: SparkSession, partitions: int) -> SparkSession:
    """A session sharing ``spark``'s context and settings, with ``partitions`` shuffle partitions.

    A streaming aggregation fixes its state partition count when it first
    starts; building it in such a session sizes the state to the number of
    groups it keeps rather than to the batch jobs' shuffle setting.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    configure(session)
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs, checkpoints and state."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_ridgeline"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a configured folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark) + "/rdd"
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ridgeline-runs/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system, such as a table of part files."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one Parquet table from a folder of ``<name>.parquet`` tables."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))
