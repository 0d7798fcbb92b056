"""File system helpers built on the Hadoop FileSystem API that Spark itself uses."""

import tempfile
import uuid

from pyspark.sql import SparkSession

from fondsmith.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with the scheme and host Spark resolves it to."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_small_file(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Return whether the path is a single file no larger than ``max_bytes``."""
    fs, hadoop_path = _locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.isFile() and status.getLen() <= max_bytes


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which also stores the session's checkpoints.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only a local session falls back to a
    temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fondsmith-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{get_shared_folder(spark)}/fondsmith-{uuid.uuid4().hex}"
