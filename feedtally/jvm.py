"""Py4J wrappers for JVM functionality that PySpark does not expose."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_regex(spark: SparkSession, pattern: str) -> bool:
    """Return whether ``pattern`` is a valid regex in Spark, which uses Java's syntax rather than Python's."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def get_time_zone_ids(spark: SparkSession) -> set[str]:
    """Return the time zone IDs that Spark supports."""
    java = spark._jvm.java
    return set(
        java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    )


def quote_identifier(spark: SparkSession, url: str, name: str) -> str:
    """Quote ``name`` using the JDBC dialect for ``url``."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(
        name
    )


def set_system_property(spark: SparkSession, name: str, value: str) -> None:
    spark._jvm.System.setProperty(name, value)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` (local, HDFS or object store) and ``Path`` that Spark would use for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
