"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from contextlib import closing
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession

# By default, a file stream skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``. The catalog and file readers resolve relative paths differently."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(
    spark: SparkSession, pattern: str, are_folders: bool | None = None
) -> list[str]:
    """Return the sorted paths matching a glob pattern, optionally limited to directories or to files."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = (
        status
        for status in fs.globStatus(hadoop_path) or []
        if are_folders in (None, status.isDirectory())
    )
    return sorted(status.getPath().toString() for status in statuses)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a directory (empty if it is missing), skipping those starting with ``.`` or ``_``."""
    fs, hadoop_path = _resolve(spark, folder)
    names = (
        (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else ()
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed. The file must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _path_class(jvm: JVMView) -> JavaClass:
    # Cached because each attribute lookup is a Py4J round trip to the JVM.
    return jvm.org.apache.hadoop.fs.Path
