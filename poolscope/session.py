"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution (runtime
# broadcast of small sides, partition coalescing, skew-join splitting).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Of the tables that jobs write: hashes and addresses are hex digits, which zstd halves and the default codec keeps.
COMPRESSION = "zstd"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "poolscope") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in REQUIRED_CONF.items():
        builder = builder.config(k, v)
    builder = (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset and
    the session runs in local mode (one machine, as in tests) is a private
    folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not current.isDefined():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if current.isDefined():
        return current.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="poolscope-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df, partition_by: str | None = None):
    """Write a shared intermediate result as a Parquet table in the shared
    folder and read it back.

    Later steps then read files instead of recomputing the plan (a lost
    executor does not replay it either), and Spark sees the table's real size:
    a small dimension is broadcast by the planner, a large one is shuffled.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/tables/{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
