"""File-system checks through Spark's Hadoop configuration (works for any Hadoop file system)."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def finished_parts(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers n of the folders ``column=n`` under ``path`` that a Spark job has written whole."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(p))
    return sorted(int(name.partition("=")[2]) for name in names if name.startswith(f"{column}=")
                  and path_exists(spark, f"{path}/{name}/_SUCCESS"))


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file and its folders; false if it exists.  Of several writers, only one gets true."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p.getParent())
    if fs.getScheme() == "file":
        # Hadoop's local file system checks and creates in two steps.
        return spark.sparkContext._jvm.java.io.File(p.toUri().getPath()).createNewFile()
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True
