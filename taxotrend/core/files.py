"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 16


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or directory."""
    return len(_glob_status(spark, path)) > 0


def require(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` with the given description if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark would resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories matching the glob pattern, in path order."""
    return [status.getPath().getName() for status in _glob_status(spark, pattern)]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


class UniqueFolder:
    """A new, uniquely named directory under ``parent``. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)


class SessionFolder(UniqueFolder):
    """A temporary directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._file_system.deleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small file atomically. Fail if it already exists and ``replace`` is false."""
    with _open_atomic(spark, path, replace) as target:
        target.write(text.encode())


def concatenate_files(
    spark: SparkSession, pattern: str, path: str, header: str, footer: str
) -> None:
    """Stream the matching files into one file in name order, between ``header`` and ``footer``."""
    copy_bytes = _hadoop_class(spark, "io.IOUtils").copyBytes
    fs, _ = _get_fs_and_path(spark, pattern)
    with _open_atomic(spark, path, replace=True) as target:
        target.write(header.encode())
        for status in _glob_status(spark, pattern):
            with closing(fs.open(status.getPath())) as source:
                copy_bytes(source, target, _COPY_BUFFER_BYTES)
        target.write(footer.encode())


@contextmanager
def _open_atomic(spark: SparkSession, path: str, replace: bool) -> Iterator[JavaObject]:
    """Yield an output stream to a hidden temporary file that is renamed to ``path`` on success."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    temp_path = _hadoop_class(spark, "fs.Path")(
        hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        yield stream

    rename_enum = _hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    file_context = _hadoop_class(spark, "fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(temp_path, hadoop_path, options)


def _glob_status(spark: SparkSession, pattern: str) -> list[JavaObject]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.{name}")
