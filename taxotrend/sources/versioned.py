"""Versioned tables: plain Parquet at a fixed path, with merge-on-read upserts in a hidden folder.

A write is committed only when its small version manifest is published::

    daily/level=s1/...               snapshot from the last full write
    daily/_history/changes-2-<id>/   rows that supersede all earlier rows with the same key
    _versions/daily/2.json           manifest listing the folders in version 2

If a job fails midway, ``read`` therefore returns either the old or the new version. Reading the
path directly returns the last full write, with no duplicates from the history. History is retained
until the next ``overwrite`` or ``flatten``, both of which replace the table's folder.
"""

import bisect
import itertools
import json
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxotrend.core import files
from taxotrend.core.joins import (
    join_null_safe,
    join_strategy,
    get_range_filter_and_join_hint,
    split_by_bloom_filter,
)

# Optional boolean column that marks an upserted row as a tombstone, deleting its key.
REMOVED = "_removed"
# Once this many change folders accumulate, an upsert compacts the newer ones into one.
MAX_CHANGE_FOLDERS = 16

_HISTORY = "_history"
_LAYOUT_FIELDS = ("keys", "partitions", "file_format", "compression")

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class _Version:
    number: int
    # Unique ID generated by each ``overwrite``.
    build: str
    # The oldest readable version, and the base version that now stores its rows.
    oldest: int
    base: int
    schema: dict
    layout: Mapping[str, Any]
    # The snapshot, then change folders from oldest to newest, relative to the table's parent folder.
    folders: Sequence[str]
    marks: CommitMetadata
    # The change folder written for this version, if it was created by an upsert.
    upserted: str | None = None


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table that supports a single writer and concurrent readers.

    ``keys`` are the upsert key columns; their values need not be unique and may be null.
    ``partitions`` maps each partition column to its values, each of which always gets a folder.

    A write can record commit metadata (``marks``), such as the last processed micro-batch or source
    version. It is committed atomically with the rows, so a restarted job knows where to resume.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partitions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    file_format: str = "parquet"
    compression: str = "snappy"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open the existing table at ``path`` using its stored layout."""
        table = cls(spark, path)
        return replace(table, **table._load(table.require()).layout)

    def version(self) -> int:
        """Return the current version number, or 0 if the table does not exist."""
        number = self._last_number()
        snapshot_path = number and self._path_of(self._load(number).folders[0])
        return (
            number if snapshot_path and files.exists(self.spark, snapshot_path) else 0
        )

    def require(self) -> int:
        """Return the current version number, or raise ``FileNotFoundError`` if there is none."""
        if number := self.version():
            return number
        raise FileNotFoundError(f"Stored table not found: {self.path}")

    def marks(self) -> CommitMetadata:
        """Return the commit metadata from the last overwrite and subsequent upserts."""
        number = self.version()
        return self._load(number).marks if number else {}

    def build(self) -> str | None:
        """Return the ID generated by the last overwrite, or None if the table does not exist."""
        number = self.version()
        return self._load(number).build if number else None

    def remembers(self, version: int) -> bool:
        """Check whether a version is still readable and can be compared with the current one."""
        return version >= self._load(self.require()).oldest

    def folders(self) -> list[str]:
        """Return the paths of the current snapshot and its change folders."""
        number = self.version()
        return list(map(self._path_of, self._load(number).folders)) if number else []

    def folder_bytes(self) -> list[int]:
        """Return the size in bytes of each current folder, excluding any nested history."""
        get_size = partial(files.stored_bytes, self.spark)
        return [
            get_size(path) - get_size(f"{path}/{_HISTORY}") for path in self.folders()
        ]

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a version of the table, defaulting to the current one.

        ``matching`` filters the result to the given values of some or all key columns.
        It is evaluated several times, so it should be materialized or cached.
        """
        manifest = self._load(self.require())
        if version and version < manifest.oldest:
            raise ValueError(f"Version {version} of {self.path} has been replaced")
        if version:
            manifest = self._load(max(version, manifest.base))
        return _drop_tombstones(self._latest(manifest.folders, manifest, matching))

    def written_since(self, since: int, until: int) -> DataFrame:
        """Return the rows in version ``until`` that were written after version ``since``."""
        manifest = self._load(until)
        if since < manifest.oldest:
            return self.read(until)
        folders = self._upserted(since, until)
        return (
            _drop_tombstones(self._latest(folders, manifest))
            if folders
            else self.read(until).limit(0)
        )

    def keys_changed_since(self, since: int, until: int) -> DataFrame:
        """Return the keys upserted or deleted between two versions, including duplicates."""
        manifest = self._load(until)
        if since < manifest.oldest:
            raise ValueError(f"Version {since} of {self.path} has been replaced")
        folders = self._upserted(since, until)
        changes_df = (
            self._stack(folders, manifest) if folders else self.read(until).limit(0)
        )
        return changes_df.select(*self.keys)

    def difference(
        self, since: int, until: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the (removed, added) rows from ``since`` to ``until`` or the current version."""
        until = until or self.require()
        added_df = self.written_since(since, until)
        if not since:
            return added_df.limit(0), added_df
        return (
            self.read(since, matching=self.keys_changed_since(since, until)),
            added_df,
        )

    def overwrite(self, rows: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Replace all rows, commit metadata and history."""
        layout = {name: getattr(self, name) for name in _LAYOUT_FIELDS}
        number = self._last_number() + 1
        schema = rows.schema.jsonValue()
        self._rewrite(
            rows,
            _Version(
                number,
                uuid.uuid4().hex,
                number,
                number,
                schema,
                layout,
                [],
                marks or {},
            ),
        )

    def flatten(self) -> None:
        """Rewrite the current rows to the table path for direct readers and discard the history.

        Refresh downstream tables first, or they will have to be rebuilt.
        """
        current = self._load(self.require())
        if list(current.folders) != [self._name]:
            upsert_versions = (
                n
                for n in range(current.number, current.oldest, -1)
                if self._load(n).upserted
            )
            oldest = next(upsert_versions, current.oldest)
            self._rewrite(
                self.read(),
                replace(
                    current, number=current.number + 1, oldest=oldest, upserted=None
                ),
            )

    def upsert(self, rows: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Insert or replace rows by key. The cost scales with the size of ``rows``.

        A row with ``REMOVED`` set to true is a tombstone: it deletes its key and is not read back.
        """
        if REMOVED not in rows.columns:
            rows = rows.withColumn(REMOVED, F.lit(False))
        number = self.version() + 1
        if number == 1:
            self.overwrite(_drop_tombstones(rows), marks)
            return
        current = self._load(number - 1)
        cast_cols = (
            F.col(f.name).cast(f.dataType) for f in StructType.fromJson(current.schema)
        )
        folder = self._write(
            rows.select(*cast_cols, REMOVED), self._history_folder("changes", number)
        )
        folders = [*current.folders, folder]
        marks = {**current.marks, **(marks or {})}
        self._commit(
            replace(
                current, number=number, folders=folders, marks=marks, upserted=folder
            )
        )
        if len(folders) > MAX_CHANGE_FOLDERS:
            self.compact(keep=self._settled_folder_count())

    def follow(
        self, source: "VersionedTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to unprocessed rows from ``source`` and upsert the result."""
        last_processed = self.marks().get("followed", 0)
        latest = source.version()
        if last_processed < latest:
            self.upsert(
                transform(source.written_since(last_processed, latest)),
                {"followed": latest},
            )

    def compact(self, keep: int = 0) -> None:
        """Compact all folders except the first ``keep`` into one, retaining the history."""
        current = self._load(self.require())
        if len(current.folders) > keep + 1:
            number = current.number + 1
            rows = self._latest(current.folders[keep:], current)
            if keep:
                folder = self._write(rows, self._history_folder("changes", number))
            else:
                folder = self._write_snapshot(
                    _drop_tombstones(rows), self._history_folder("snapshot", number)
                )
            folders = [*current.folders[:keep], folder]
            self._commit(
                replace(current, number=number, folders=folders, upserted=None)
            )

    def _rewrite(self, rows: DataFrame, version: _Version) -> None:
        """Write rows to the table path. If the table exists, a staging copy serves reads meanwhile."""

        def commit_snapshot(folder: str, number: int) -> None:
            self._commit(replace(version, number=number, base=number, folders=[folder]))

        self._claim()
        if not self.version():
            commit_snapshot(self._write_snapshot(rows, self._name), version.number)
            return
        staging_folder = files.UniqueFolder(
            self.spark, self._path_of(self._log), "draft"
        )
        staging_name = f"{self._log}/{posixpath.basename(staging_folder.path)}/rows"
        try:
            self._write_snapshot(rows, staging_name)
        except BaseException:
            staging_folder.remove()
            raise
        commit_snapshot(staging_name, version.number)
        commit_snapshot(
            self._write_snapshot(self.read(), self._name), version.number + 1
        )
        staging_folder.remove()

    def _claim(self) -> None:
        """Write an ownership marker for the table path so unrelated files are never overwritten."""
        marker_path = self._path_of(f"{self._log}/claim")
        if not files.exists(self.spark, marker_path):
            if files.stored_bytes(self.spark, self.path):
                raise ValueError(f"{self.path} holds files that are not this table's")
            files.write_text(self.spark, marker_path, "")

    def _settled_folder_count(self) -> int:
        """Count the oldest folders that are each larger than all newer folders combined.

        Excluding these from compaction keeps write amplification logarithmic.
        """
        sizes = self.folder_bytes()
        max_count = len(sizes) - 2
        return next(
            (n for n in range(max_count) if sizes[n] <= sum(sizes[n + 1 :])), max_count
        )

    def _latest(
        self, names: Sequence[str], version: _Version, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows and tombstones from the latest given folder containing that key."""
        union_df = rows = self._stack(names, version)
        if matching is not None:
            range_filter, strategy = get_range_filter_and_join_hint(matching)
            union_df = union_df.filter(range_filter)
            keys_df = matching.distinct().hint(strategy)
            rows = join_null_safe(union_df, keys_df, matching.columns, "left_semi")
        if len(names) > 1:
            folder_index = F.col("_step")
            changes_df = union_df.filter(folder_index > 0).select(
                *self.keys, folder_index
            )
            latest_df = changes_df.groupBy(*self.keys).agg(
                F.max(folder_index).alias("_last")
            )
            strategy = join_strategy(changes_df)
            unchanged_df = rows.limit(0)
            # Unless most of the table has changed, shuffle only rows that may match a changed key.
            if (
                strategy == "merge"
                and matching is None
                and rows.count() > 2 * changes_df.count()
            ):
                rows, unchanged_df = split_by_bloom_filter(
                    rows, changes_df.select(*self.keys)
                )
            is_superseded = folder_index < F.col("_last")
            rows = join_null_safe(
                rows, latest_df.hint(strategy), self.keys, "left_anti", is_superseded
            )
            rows = rows.unionByName(unchanged_df)
        return rows.select(*StructType.fromJson(version.schema).names, REMOVED)

    def _stack(self, names: Sequence[str], version: _Version) -> DataFrame:
        """Union the rows of the given folders, adding each folder's index as ``_step``."""
        schema = StructType.fromJson(version.schema).add(REMOVED, "boolean")
        reader = self.spark.read.format(self.file_format).schema(schema)
        folder_dfs = (
            reader.load(self._path_of(name)).withColumn("_step", F.lit(folder_index))
            for folder_index, name in enumerate(names)
        )
        return reduce(DataFrame.unionByName, folder_dfs)

    def _write_snapshot(self, rows: DataFrame, name: str) -> str:
        self._write(rows, name, list(self.partitions))
        # Write empty partitions explicitly to distinguish them from missing ones.
        for values in itertools.product(*self.partitions.values()):
            partition = "/".join([name, *map("{}={}".format, self.partitions, values)])
            if not files.exists(self.spark, self._path_of(partition)):
                self._write(rows.drop(*self.partitions).limit(0), partition)
        return name

    def _write(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> str:
        writer = rows.write.options(
            compression=self.compression, partitionOverwriteMode="static"
        )
        writer.partitionBy(*partition_by).save(
            self._path_of(name), self.file_format, "overwrite"
        )
        return name

    def _load(self, number: int) -> _Version:
        return _Version(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def _upserted(self, since: int, until: int) -> list[str]:
        """Return the folders written by upserts between two versions, even if since compacted."""
        manifests = (self._load(number) for number in range(since + 1, until + 1))
        return [manifest.upserted for manifest in manifests if manifest.upserted]

    def _commit(self, version: _Version) -> None:
        """Publish the manifest. Fails if another writer already committed this version number."""
        manifest_json = json.dumps(asdict(version))
        files.write_text(
            self.spark, self._version_file(version.number), manifest_json, replace=False
        )

    def _last_number(self) -> int:
        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        # Streams create a version per micro-batch, so use exponential search instead of listing.
        bound = next(filter(is_unused, (2**exponent for exponent in itertools.count())))
        return (
            bisect.bisect_left(range(bound), True, lo=bound // 2 + 1, key=is_unused) - 1
        )

    def _version_file(self, number: int) -> str:
        return self._path_of(f"{self._log}/{number}.json")

    def _history_folder(self, kind: str, number: int) -> str:
        """Generate a folder name that does not collide with aborted attempts at the same version."""
        return f"{self._name}/{_HISTORY}/{kind}-{number}-{uuid.uuid4().hex[:8]}"

    def _path_of(self, name: str) -> str:
        return posixpath.join(posixpath.dirname(self.path.rstrip("/")), name)

    @property
    def _name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def _log(self) -> str:
        return f"_versions/{self._name}"


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(REMOVED).eqNullSafe(True)).drop(REMOVED)
