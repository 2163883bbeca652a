"""File operations missing from the DataFrame API, for any Hadoop file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_path_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the modification time and non-recursive length of a file or folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names in `folder` that match a glob pattern, or an empty list if it does not exist."""
    file_system, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().getName() for status in file_system.globStatus(glob_path) or []
    ]


def get_last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last entry of `list_names`, if any, without fetching the others from the JVM."""
    file_system, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    statuses = file_system.globStatus(glob_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` instead of overwriting an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


class ManagedFolder:
    """A new, uniquely named folder. This is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The folder path. The folder is not created until the first write."""
        return self._path

    def discard(self) -> None:
        """Recursively delete the folder and everything this run wrote to it."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)
