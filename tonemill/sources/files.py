"""Helpers for small files, such as manifests and markers, on any Hadoop-compatible file system."""

import hashlib
import json
import re
import uuid
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

# Matches the string form of Hadoop's FileStatus. Folders have no length field.
_FILE_STATUS_PATTERN = re.compile(
    r"path=([^\0]*); isDirectory=(true|false)(?:; length=(\d+))?[^\0]*?; modification_time=(\d+)"
)


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    jpath = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def resolve_in_task(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path with PyArrow when no session is available. Schemeless paths are local."""
    if (local_path := path.removeprefix("file:")).startswith("/"):
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(path.replace("s3a:", "s3:", 1))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    filesystem, jpath = resolve(spark, path)
    return filesystem.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, jpath = resolve(spark, path)
    return filesystem.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    filesystem, jpath = resolve(spark, path)
    return filesystem.exists(jpath) and filesystem.getFileStatus(jpath).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    filesystem, jpath = resolve(spark, folder)
    if not filesystem.exists(jpath):
        return []
    # Join the paths in the JVM to avoid a Py4J round trip per entry.
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(jpath)
    )
    joined = _jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in joined.split("\0"))
    return sorted(name for name in names if name and not name.startswith("."))


def list_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the byte size of each data file matching a glob or directly in a matching folder."""
    filesystem, jpath = resolve(spark, pattern)
    if not (matches := filesystem.globStatus(jpath)):
        return {}
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    statuses = _jvm_class(spark, "scala.Predef").genericWrapArray(
        filesystem.listStatus(paths)
    )
    return {
        path: int(length)
        for path, is_folder, length, _ in _FILE_STATUS_PATTERN.findall(
            statuses.mkString("\0")
        )
        if is_folder == "false" and not path.rpartition("/")[2].startswith((".", "_"))
    }


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Recursively hash the names, sizes and modification times of all files at a path."""
    filesystem, jpath = resolve(spark, path)
    digest = hashlib.sha256()
    if filesystem.exists(jpath):
        statuses = _jvm_class(spark, "scala.Predef").genericWrapArray(
            filesystem.listStatus(jpath)
        )
        for entry in sorted(_FILE_STATUS_PATTERN.findall(statuses.mkString("\0"))):
            name, is_folder = entry[0], entry[1] == "true"
            digest.update(
                repr(
                    (name, fingerprint_path(spark, name)) if is_folder else entry
                ).encode()
            )
    return digest.hexdigest()


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> str:
    """Return the folder if it is new or contains only Spark output; otherwise raise.

    Reruns overwrite their output, so this guards against data loss from a mistyped path.
    """
    names = list_names(spark, folder)
    unknown = [
        name
        for name in names
        if not name.startswith(("part-", "_")) and "=" not in name
    ]
    if unknown:
        raise FileExistsError(
            f"{folder} is not an earlier output: it holds {unknown[0]}"
        )
    return folder


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    filesystem, jpath = resolve(spark, path)
    if not filesystem.exists(jpath):
        raise FileNotFoundError(path)
    stream = filesystem.open(jpath)
    try:
        # Strings transfer from the JVM faster than bytes, and Latin-1 round-trips bytes losslessly.
        text = _jvm_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "ISO-8859-1"
        )
        return text.encode("latin-1")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    filesystem, jpath = resolve(spark, path)
    stream = filesystem.create(jpath, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    filesystem, jpath = resolve(spark, path)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, content)
    if filesystem.exists(jpath) or not filesystem.rename(
        resolve(spark, temp_path)[1], jpath
    ):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def _jvm_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)
