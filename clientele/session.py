"""Spark session and shared-storage helpers.

Every job that persists something (curated tables, reports, fitted models,
streaming state) writes below one shared root: the directory the cluster
names in ``spark.checkpoint.dir``.  The root is read from the session; a
private one is created only for a local-mode session that has none (tests,
notebooks on a laptop), never for a cluster session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings that keep local runs small and predictable.  On a cluster the
# defaults of the deployment apply; only AQE is forced on because skewed
# keys (a house account) rely on its skew-join and partition coalescing.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app_name: str = "clientele",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**LOCAL_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint root, creating a private one only locally.

    ``spark.checkpoint.dir`` wins when set.  A local-mode session without it
    gets a fresh temporary directory; a cluster session without it is an
    error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a shared folder (HDFS, S3, ...)")
        configured = tempfile.mkdtemp(prefix="clientele-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once and return a frame that reads the stored copy.

    With a checkpoint folder the rows are written there by one eager job (a
    reliable checkpoint, which survives lost executors).  Without one the
    rows are only cached.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df.cache()
    return df.checkpoint()


def storage_root(spark: SparkSession) -> str:
    """Shared folder under which the library keeps its tables.

    It sits next to (not inside) the per-application checkpoint folder that
    Spark creates, so tables survive the application and a rerun finds them.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_KEY, None)
    if not configured:
        ensure_checkpoint_dir(spark)
        configured = spark.conf.get(CHECKPOINT_KEY)
    return configured.rstrip("/") + "/clientele"


def dataset_tag(data_dir: str) -> str:
    """Short stable tag naming the input a table was derived from."""
    absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return hashlib.sha1(absolute.encode()).hexdigest()[:12]


def table_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Location of a job's persistent table for one input dataset."""
    return f"{storage_root(spark)}/{job}/{dataset_tag(data_dir)}"


def run_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """A fresh, never-reused location for one run's output."""
    return f"{table_path(spark, job, data_dir)}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    As Parquet it takes a fraction of a checkpoint's disk, and the planner knows
    its true size.  The folder goes when the driver's JVM ends.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/intermediate/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
