"""Helpers for any Hadoop-compatible file system (HDFS, object stores, local disks)."""

from collections.abc import Callable
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modified_time(spark: SparkSession, path: str) -> datetime:
    """Return a file's last modification time in UTC."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return datetime.fromtimestamp(
        fs.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def list_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Return sorted entry names starting with ``prefix``, or ``[]`` if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def find_any_file(spark: SparkSession, path: str) -> str | None:
    """Return the path of an arbitrary file in the directory, or None if it is empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    return statuses.next().getPath().toString() if statuses.hasNext() else None


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as the state of a two-phase write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def merge_part_files(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Concatenate a directory's Spark part files into a single file using buffered streaming."""
    fs, hadoop_path = _resolve_hadoop_path(spark, output_path)
    with closing(fs.create(hadoop_path, True)) as output_stream:
        for name in list_names(spark, source_dir, "part-"):
            source_fs, part_path = _resolve_hadoop_path(spark, f"{source_dir}/{name}")
            with closing(source_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text_file``, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory that is deleted on application exit; return an early cleanup callback."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True) and fs.cancelDeleteOnExit(hadoop_path)
