"""Executor-side access to individual objects by bucket and key.

Object stores use keys verbatim. A hierarchical file system cannot represent every set of keys, so
two kinds of names are escaped:

* An invalid file name (empty, ``.``, ``..`` or over 255 bytes) is replaced by its SHA-256.
* In a result key, a folder named like ``a.out`` or ``a.out~`` gets an extra ``~``. This prevents
  the results for the inputs ``a`` and ``a.out/x`` from colliding.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

from tonemill.functions.keys import OUTPUT_PREFIX, RESULT_SUFFIX
from tonemill.sources.files import resolve_in_task

_OBJECT_STORES = ("s3:", "s3a:", "gs:", "gcs:", "abfs:", "abfss:")
_MAX_NAME_BYTES = 255


class Buckets:
    """Client for the buckets under a root. With ``root_exists``, a missing local root raises."""

    def __init__(self, root: str, root_exists: bool = False):
        self._root = root
        self._root_exists = root_exists
        self._connected: dict[str, tuple[fs.FileSystem, str]] = {}

    def location(self, bucket: str, key: str) -> str:
        """Return an object's full storage path."""
        return self._root + "/".join(self._stored_as(bucket, key))

    def entries(self, bucket: str, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(key, is_folder)`` for each direct child of a folder."""
        filesystem, base = self._connect(_file_name(bucket))
        selector = fs.FileSelector(
            posixpath.join(base, folder).rstrip("/"), allow_not_found=True
        )
        for entry in filesystem.get_file_info(selector):
            yield entry.path[len(base) + 1 :], not entry.is_file

    def has(self, bucket: str, key: str) -> bool:
        """Return whether the object exists."""
        return self.size(bucket, key) is not None

    def size(self, bucket: str, key: str) -> int | None:
        """Return the object's size in bytes, or None if it does not exist."""
        filesystem, path = self._locate(bucket, key)
        return filesystem.get_file_info(path).size

    def get(self, bucket: str, key: str) -> bytes | None:
        """Return the object's full contents, or None if it does not exist."""
        filesystem, path = self._locate(bucket, key)
        try:
            with filesystem.open_input_file(path) as file:
                return file.read()
        except OSError:
            if self.has(bucket, key):
                raise
            return None

    def open(self, bucket: str, key: str, expected_size: int) -> pa.NativeFile:
        """Open an object for range reads across tasks. Raise if its size changed since listing."""
        filesystem, path = self._locate(bucket, key)
        file = filesystem.open_input_file(path)
        if file.size() != expected_size:
            raise OSError(f"{path} was replaced while it was being read")
        return file

    def put(self, bucket: str, key: str, chunks: Iterable[bytes]) -> None:
        """Write an object via a temporary file, so it only becomes visible once complete."""
        filesystem, path = self._locate(bucket, key)
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        if not self._root.startswith(_OBJECT_STORES):
            filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as out:
            out.writelines(chunks)
        filesystem.move(temp_path, path)

    def _stored_as(self, bucket: str, key: str) -> tuple[str, str]:
        if self._root.startswith(_OBJECT_STORES):
            return _file_name(bucket), key
        *folders, name = key.split("/")
        if key.startswith(OUTPUT_PREFIX) and key.endswith(RESULT_SUFFIX):
            folders = [f + "~" * f.rstrip("~").endswith(RESULT_SUFFIX) for f in folders]
        return _file_name(bucket), "/".join(map(_file_name, [*folders, name]))

    def _locate(self, bucket: str, key: str) -> tuple[fs.FileSystem, str]:
        bucket, key = self._stored_as(bucket, key)
        filesystem, base = self._connect(bucket)
        return filesystem, f"{base}/{key}"

    def _connect(self, bucket: str) -> tuple[fs.FileSystem, str]:
        if bucket not in self._connected:
            if self._root.startswith("file:"):
                local_fs = fs.LocalFileSystem()
                root = self._root.removeprefix("file:")
                if (
                    self._root_exists
                    and local_fs.get_file_info(root).type == fs.FileType.NotFound
                ):
                    raise FileNotFoundError(f"{root} is not shared with every executor")
                self._connected[bucket] = local_fs, root + bucket
            else:
                uri = self._root.replace("s3a:", "s3:", 1) + bucket
                self._connected[bucket] = fs.FileSystem.from_uri(uri)
        return self._connected[bucket]


class HashedBuckets(Buckets):
    """Objects stored under a hash of their bucket and key, so any key maps to a valid path."""

    def _stored_as(self, bucket: str, key: str) -> tuple[str, str]:
        name = _digest(repr((bucket, key)))
        return "copies", f"{name[:2]}/{name}"


class PlainFiles(Buckets):
    """Adapter for plain files, using the full path as the key."""

    def __init__(self) -> None:
        super().__init__("")

    def _locate(self, bucket: str, key: str) -> tuple[fs.FileSystem, str]:
        return resolve_in_task(key)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _file_name(name: str) -> str:
    is_invalid = name in ("", ".", "..") or "/" in name or "\0" in name
    return _digest(name) if is_invalid or len(name.encode()) > _MAX_NAME_BYTES else name
