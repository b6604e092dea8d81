"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write options that ensure a ``_SUCCESS`` marker is created, since some clusters omit it by default.
FOLDER_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def child(folder: str, *names: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def _list_file_statuses(
    spark: SparkSession, folder: str, *glob_parts: str
) -> list[JavaObject]:
    fs, hadoop_path = _get_filesystem_and_path(
        spark, child(escape_glob(folder), *glob_parts)
    )
    return list(fs.globStatus(hadoop_path) or ())


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    return sorted(
        status.getPath().getName()
        for status in _list_file_statuses(spark, folder, pattern)
    )


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the modification time of each file in a folder, in epoch milliseconds."""
    return {
        status.getPath().getName(): status.getModificationTime()
        for status in _list_file_statuses(spark, folder, "*")
    }


def list_subfolders_containing(
    spark: SparkSession, folder: str, name: str
) -> list[str]:
    """Return the sorted names of subfolders that contain a file or folder with the given name."""
    return sorted(
        status.getPath().getParent().getName()
        for status in _list_file_statuses(spark, folder, "*", name)
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Check whether the folder has a ``_SUCCESS`` marker from a completed Spark write."""
    return exists(spark, child(folder, "_SUCCESS"))


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subfolders that have a ``_SUCCESS`` marker."""
    return list_subfolders_containing(spark, folder, "_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class CreatedFolderTracker:
    """Tracks folders created by this run for later cleanup. Folders from earlier runs are never deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def add(self, path: str) -> None:
        """Register a folder created by this run."""
        self._paths.add(path)

    def remove_any(self, paths: Iterable[str]) -> None:
        """Delete the given folders, skipping any that this run did not create."""
        for path in self._paths.intersection(paths):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


class TemporaryFolder:
    """A uniquely named temporary folder that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = child(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
