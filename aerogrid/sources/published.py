"""Versioned Parquet tables with atomic commits, so readers always see a consistent snapshot.

Overwriting a Parquet folder is not atomic, and a job that fails midway loses the old rows.
Instead, Spark always writes to a new folder, and a numbered manifest under ``_versions`` then
lists the folders that make up the table. Orphaned output from a failed job is not in any manifest
and is never read. Each table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogrid.session import create_local_dataframe
from aerogrid.sources.files import Storage
from aerogrid.sources.parquet import PARTITION_COLUMN, Layout, write_with_layout

# A table's data folders, keyed by partition name.
PartitionFolders = dict[str, list[str]]

# Partition name used for unpartitioned tables.
UNPARTITIONED = ""

# Once a partition has this many folders, the next append compacts them into one.
MAX_FOLDERS_PER_PART = 32

# The folder name that Spark gives to a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` holds commit metadata that jobs use to record their progress."""

    number: int = 0
    parts: PartitionFolders = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def list_partition_folders(parts: PartitionFolders) -> list[str]:
    return [folder for folders in parts.values() for folder in folders]


class PublishedTable:
    """A versioned table at ``path``, empty until its first commit.

    A process deletes the folders it wrote once they are two versions out of date, which gives
    active readers a grace period of one commit. It never deletes folders written by another
    process; :meth:`unused_folders` lists those for the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._storage = Storage(spark, path)
        self.path = self._storage.qualified(path)

    def current(self) -> TableVersion:
        """Return the latest committed version, or an empty version 0 if there is none."""
        name = self._storage.last_name(f"{self.path}/_versions", "*.json")
        return self._version(int(name.removesuffix(".json")) if name else 0)

    def exists(self) -> bool:
        return self.current().number > 0

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the named partitions."""
        partition_folders = self.current().parts
        if parts is not None:
            partition_folders = {
                name: partition_folders[name]
                for name in parts
                if name in partition_folders
            }
        return self.read_folders(partition_folders)

    def read_overlapping(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to, which is all a merge needs to scan."""
        if not self.current().parts:
            return self.read_folders({})
        partition_names = rows.select(
            F.expr(self.layout.part_by).cast("string")
        ).distinct()
        return self.read(name for (name,) in partition_names.collect())

    def read_folders(self, parts: PartitionFolders) -> DataFrame:
        """Read the given folders, whether staged or committed."""
        folders = list_partition_folders(parts)
        if not folders:
            return create_local_dataframe(self.spark, [], self.layout.schema)
        return self.spark.read.schema(self.layout.schema).parquet(*folders)

    def stage(self, rows: DataFrame, part_by: str | None = None) -> PartitionFolders:
        """Write ``rows`` to new folders, one per partition, that are not yet visible to readers."""
        self._refuse_plain_parquet()
        layout = replace(self.layout, part_by=part_by or self.layout.part_by)
        folder = self._storage.own_folder(self.path, "data")
        write_with_layout(rows, folder, layout)
        if not layout.part_by:
            return {UNPARTITIONED: [folder]}
        return {
            _parse_partition_name(name): [f"{folder}/{name}"]
            for name in self._storage.names(folder)
        }

    def discard(self, staged: PartitionFolders) -> None:
        """Delete staged folders that will not be committed."""
        self._drop_own(list_partition_folders(staged))

    def discard_leftovers(self) -> None:
        """Delete orphaned folders that this process staged for an aborted write."""
        self._drop_own(self.unused_folders())

    def publish(self, parts: PartitionFolders, notes: Mapping | None = None) -> None:
        """Commit ``parts`` as the entire contents of the table."""
        self._refuse_plain_parquet()
        self._succeed(self.current(), parts, notes)

    def create(self, adopting: str | None = None) -> None:
        """Create the table if it does not exist, optionally from the Parquet data at ``adopting``.

        Existing files are referenced in place. They are never copied, modified or deleted.
        """
        if not self.exists():
            source = (
                Storage(self.spark, adopting).qualified(adopting) if adopting else None
            )
            self.publish({UNPARTITIONED: [source]} if source else {})

    def replace(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self.publish(self.stage(rows), notes)

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``rows`` to the table, compacting any fragmented partitions."""
        base = self.current()
        parts = {
            name: paths
            for name, paths in base.parts.items()
            if len(paths) < MAX_FOLDERS_PER_PART
        }
        if fragmented := base.parts.keys() - parts.keys():
            rows = rows.select(*self.layout.columns).unionByName(self.read(fragmented))
        for name, folders in self.stage(rows).items():
            parts[name] = parts.get(name, []) + folders
        self._succeed(base, parts, notes)

    def replace_parts(
        self, rows: DataFrame, emptied: Iterable[str] = (), notes: Mapping | None = None
    ) -> list[str]:
        """Overwrite the partitions present in ``rows`` and return their names.

        Other partitions are dropped if listed in ``emptied`` and are otherwise left unchanged.
        """
        base, emptied = self.current(), set(emptied)
        retained = {
            name: folders for name, folders in base.parts.items() if name not in emptied
        }
        staged = self.stage(rows)
        self._succeed(base, retained | staged, notes)
        return list(staged)

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the current or previous version."""
        latest = self.current()
        referenced = list_partition_folders(latest.parts) + list_partition_folders(
            self._version(latest.number - 1).parts
        )
        referenced_roots = {
            folder.removeprefix(f"{self.path}/").partition("/")[0]
            for folder in referenced
        }
        unused = (
            name
            for name in self._storage.names(self.path)
            if name not in referenced_roots
        )
        return [f"{self.path}/{name}" for name in unused if name.startswith("data-")]

    def _refuse_plain_parquet(self) -> None:
        """Raise if the path holds unversioned Parquet, which a commit would hide from readers."""
        names = [] if self.exists() else self._storage.names(self.path)
        if any(name.endswith(".parquet") or "=" in name for name in names):
            raise FileExistsError(
                f"{self.path} holds plain Parquet; adopt it from a new table"
            )

    def _succeed(
        self, base: TableVersion, parts: PartitionFolders, notes: Mapping | None
    ) -> None:
        # Store folders under the table root as relative paths so the table can be moved or copied.
        relative_parts = _map_folders(
            parts, lambda folder: folder.removeprefix(f"{self.path}/")
        )
        version = TableVersion(base.number + 1, relative_parts, dict(notes or {}))
        self._storage.create_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        superseded = set(list_partition_folders(self._version(base.number - 1).parts))
        self._drop_own(
            superseded.difference(
                list_partition_folders(base.parts), list_partition_folders(parts)
            )
        )

    def _drop_own(self, folders: Iterable[str]) -> None:
        for folder in folders:
            self._storage.remove_if_own(folder)

    def _version(self, number: int) -> TableVersion:
        if number < 1:
            return TableVersion()
        manifest = TableVersion(
            **json.loads(self._storage.read_text(self._version_file(number)))
        )
        return replace(manifest, parts=_map_folders(manifest.parts, self._absolute))

    def _absolute(self, folder: str) -> str:
        return folder if urlsplit(folder).scheme else f"{self.path}/{folder}"

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"


def _map_folders(
    parts: PartitionFolders, change: Callable[[str], str]
) -> PartitionFolders:
    return {name: list(map(change, folders)) for name, folders in parts.items()}


def _parse_partition_name(folder_name: str) -> str:
    name = unquote(folder_name.removeprefix(f"{PARTITION_COLUMN}="))
    return UNPARTITIONED if name == _HIVE_DEFAULT_PARTITION else name
