"""File I/O on shared storage for landed inputs, published pages and small marker files."""

import io
import posixpath
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerogrid.session import unique_folder_path

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_CONTENTS_SCHEMA = "file_name string, content binary"

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "file_name": pa.string(), "byte_count": pa.int64()}
)

# Folders created by this process and not yet deleted. Only these are eligible for deletion.
_own_folders: set[str] = set()


class Storage:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        if not self._fs.isDirectory(self._path(folder)):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(filter(_is_visible, names))

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the last name in sort order matching ``pattern``, without fetching the rest."""
        sorted_matches = self._fs.globStatus(self._path(f"{folder}/{pattern}"))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def own_folder(self, parent: str, label: str) -> str:
        """Return a unique path under ``parent``, registered for :meth:`remove_if_own`."""
        folder = unique_folder_path(parent, label)
        _own_folders.add(folder)
        return folder

    def remove_if_own(self, folder: str) -> None:
        """Delete ``folder`` only if this process owns it or its immediate parent."""
        if folder in _own_folders or posixpath.dirname(folder) in _own_folders:
            self._fs.delete(self._path(folder), True)
            _own_folders.discard(folder)


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List the ``path``, ``file_name`` and ``byte_count`` of a file or of the files in a folder.

    Names are relative to the folder, and a ``pattern`` such as ``*/*`` searches subfolders.
    The listing runs on an executor and, unlike Spark's file sources, includes empty files.
    """
    qualified_path = Storage(spark, path).qualified(path)

    def build_listing(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_path(qualified_path)
        if (root_info := filesystem.get_file_info(root)).is_file:
            files = [(qualified_path, root_info.base_name, root_info.size)]
        else:
            entries = filesystem.get_file_info(
                arrow_fs.FileSelector(root, recursive="/" in pattern)
            )
            sizes = {
                posixpath.relpath(x.path, root): x.size for x in entries if x.is_file
            }
            names = (
                name
                for name in sizes
                if _is_safe_relative_path(name) and fnmatchcase(name, pattern)
            )
            files = [(f"{qualified_path}/{name}", name, sizes[name]) for name in names]
        yield pa.RecordBatch.from_struct_array(
            pa.array(files, pa.struct(_LISTING_SCHEMA))
        )

    return spark.range(1, numPartitions=1).mapInArrow(
        build_listing, from_arrow_schema(_LISTING_SCHEMA)
    )


def to_file_listing(binary_files: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` rows to the :func:`list_files` schema without reading the files."""
    name = F.substring_index("path", "/", -1).alias("file_name")
    return binary_files.select("path", name, F.col("length").alias("byte_count"))


def open_file(path: str, buffer_bytes: int = io.DEFAULT_BUFFER_SIZE) -> BinaryIO:
    """Open a listed file of any size as a buffered, seekable stream for use in a task."""
    filesystem, fs_path = resolve_arrow_path(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), buffer_bytes)


def save_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``file_name`` in ``folder`` from the executors.

    Returns the rows without ``content``; files are written lazily, when that result is evaluated.
    Each file is renamed into place atomically, so task retries and speculative execution are safe.
    """
    storage = Storage(files.sparkSession, folder)
    storage.make_folder(folder)
    qualified_path = storage.qualified(folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_arrow_path(qualified_path)
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if not _is_safe_relative_path(name):
                    raise ValueError(f"not a plain file name: {name!r}")
                if subfolder := posixpath.dirname(name):
                    filesystem.create_dir(f"{path}/{subfolder}")
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{path}/{name}")
            yield batch.drop_columns("content")

    return files.mapInArrow(write_batches, files.drop("content").schema)


def resolve_arrow_path(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a :meth:`Storage.qualified` path to an Arrow file system and path for a task."""
    scheme = urlsplit(qualified_path).scheme
    path = qualified_path.removeprefix(f"{scheme}:")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        f"s3:{path}" if scheme == "s3a" else qualified_path
    )


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def _is_safe_relative_path(name: str) -> bool:
    """Return whether a relative path stays inside its folder and has no hidden components."""
    return all(component and _is_visible(component) for component in name.split("/"))
