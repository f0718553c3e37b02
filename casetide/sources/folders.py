"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Raised on read when a file or its checksum file was only partially written.
_CORRUPT_FILE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory so that all of its files appear at ``target`` at once."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended only for directories created by the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file. Return "" if it is missing or was corrupted by a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() in _CORRUPT_FILE_ERRORS:
            return ""
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())
