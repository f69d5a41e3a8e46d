"""Path and directory helpers for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def absolute_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, as resolved by Spark's readers and writers."""
    file_system, path = hadoop_path(spark, uri)
    return file_system.makeQualified(path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    file_system, path = hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of a file or directory tree, or 0 if it does not exist."""
    file_system, path = hadoop_path(spark, folder)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )
