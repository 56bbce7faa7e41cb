"""File operations that the DataFrame API lacks, for any file system that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class EmptyFile(NamedTuple):
    uri: str
    modified_millis: int


class TempFolder:
    """A randomly named temporary path under ``parent``. No other kind of path is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join(parent, uuid4().hex)
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. A path with no scheme uses the default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Like ``uri``, but without percent-encoding, as Spark's readers and writers expect."""
    return unquote(uri(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def file_size(spark: SparkSession, file_uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(file_uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def get_file_version(spark: SparkSession, file_uri: str) -> tuple[int, int]:
    """Return the ``file_size`` and the modification time in epoch milliseconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(file_uri))
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the full contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. The file must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a folder's non-hidden entries, or nothing if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        names = (
            status.getPath().getName()
            for status in _iter_entries(file_system, hadoop_path)
        )
        yield from (name for name in names if not _is_hidden(name))


def find_empty_files(spark: SparkSession, pattern: str) -> Iterator[EmptyFile]:
    """Recursively yield the non-hidden, zero-byte files at or below a path or glob pattern.

    Listings are paginated and only one is open per directory level, so memory use does not depend
    on the number of files.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def walk(status, is_root: bool) -> Iterator[EmptyFile]:
        is_folder = status.isDirectory()
        if not is_folder and status.getLen():
            return
        path = status.getPath()
        if not is_root and _is_hidden(path.getName()):
            return
        if is_folder:
            for entry in _iter_entries(file_system, path):
                yield from walk(entry, is_root=False)
        else:
            normalized_uri = path.toUri().toString().replace(":///", ":/", 1)
            yield EmptyFile(normalized_uri, status.getModificationTime())

    for root in file_system.globStatus(hadoop_path) or []:
        yield from walk(root, is_root=True)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = join(parent, f"lotcheck-{uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def flatten_partition_folders(
    spark: SparkSession, source: TempFolder, column: str, target: str
) -> None:
    """Move each ``column=value`` partition's single file into ``target``, named after the value.

    Py4J calls cost far more than the moves themselves, so most are made once rather than per file.
    """
    file_system, pattern = _resolve_hadoop_path(
        spark, join(_escape_glob(source.path), "*", "part-*")
    )
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    statuses_to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    existing_names = set(list_names(spark, target))
    for part_file in statuses_to_paths(file_system.globStatus(pattern)):
        name = unquote(part_file.toString().split("/")[-2].removeprefix(f"{column}="))
        if name in existing_names or not file_system.rename(
            part_file, path_class(join(target, name))
        ):
            raise OSError(f"cannot move {part_file.toString()} to {join(target, name)}")
        existing_names.add(name)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _iter_entries(file_system, folder) -> Iterator:
    listing = file_system.listStatusIterator(folder)
    while listing.hasNext():
        yield listing.next()


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip this name: a marker, checksum or in-progress upload."""
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")
