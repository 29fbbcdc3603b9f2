"""File utilities for any Hadoop file system that Spark is configured to use."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return "".join(f"\\{char}" if char in "*?[]{}" else char for char in path)


def _glob(spark: SparkSession, root: str, pattern: str):
    fs, hadoop_path = resolve(spark, f"{escape_glob(root)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def find(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `root` that match a glob pattern."""
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in _glob(spark, root, pattern)
    )


def iter_names_descending(
    spark: SparkSession, root: str, pattern: str
) -> Iterator[str]:
    """Iterate in descending order over names in `root` matching a glob, fetching each lazily from the JVM."""
    statuses = _glob(spark, root, pattern)
    return (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file using `write_bytes`."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file via a temporary file and rename, so `path` never holds a partial write."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to `new_path`, which must not already exist."""
    fs, source = resolve(spark, path)
    _, target = resolve(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")
