"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes before it writes, so a failed job loses data and a job
cannot read the table it replaces. Instead, each write goes to a new folder and is then committed
by writing a small manifest that lists the table's current folders::

    <table>/version=<id>/[<partition>/]part-*.parquet
    <table>/_current/<number>.json

An interrupted job leaves an orphaned folder. Nothing is ever deleted; `unused_folders` lists
what a retention policy may remove. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.balance import rebalance_partitions
from headroom.sources.files import HIVE_DEFAULT_PARTITION, Folder, escape_glob
from headroom.sources.schemas import ColumnTypes, conform, to_ddl
from headroom.sources.tables import create_empty_df

_MANIFEST_GLOB = "_current/*.json"


def _parse_partition_values(partition_path: str) -> tuple[str, ...]:
    values = (segment.partition("=")[2] for segment in partition_path.split("/"))
    return tuple(
        "" if value == HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )


@dataclass(frozen=True)
class _Manifest:
    """Table metadata as of commit `number`.

    `versions` maps each part to its version folder. A part is a partition or, for an
    unpartitioned table, an entire version folder.
    """

    columns: dict[str, str]
    partition_by: list[str]
    versions: dict[str, str]
    number: int = 0
    label: str | None = None

    def folder(self, part: str) -> str:
        return (
            f"{self.versions[part]}/{part}"
            if self.partition_by
            else self.versions[part]
        )


class VersionedTable:
    """A versioned Parquet table at `path`. Partition columns must not contain nulls."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a target table is needed")
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._folder.last(_MANIFEST_GLOB) is not None

    @property
    def partition_by(self) -> list[str]:
        return self._current().partition_by

    @property
    def is_new(self) -> bool:
        """Whether the current manifest references no data folders."""
        return not self._current().versions

    def written_by(self, label: str | None) -> bool:
        """Check whether the latest commit has `label`, so restarted jobs can skip finished work."""
        return label is not None and self.exists() and self._current().label == label

    def create(self, columns: ColumnTypes, partition_by: Sequence[str] = ()) -> Self:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._switch_to(_Manifest(dict(columns), list(partition_by), versions={}))
        return self

    def seed(self, df: DataFrame) -> Self:
        """Initialize the table from `df` if it is new; otherwise leave it unchanged."""
        if self.is_new and not df.isEmpty():
            self.replace_partitions(df)
        return self

    def read(self, partitions_of: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, which is isolated from later commits.

        If `partitions_of` is given, read only the partitions present in that DataFrame.
        """
        manifest = self._current()
        if manifest.versions and manifest.partition_by and partitions_of is not None:
            partition_values_df = partitions_of.selectExpr(
                *(f"CAST({name} AS STRING)" for name in manifest.partition_by)
            )
            requested_partitions = {
                tuple(values) for values in partition_values_df.distinct().collect()
            }
            folders = {
                manifest.folder(part)
                for part in manifest.versions
                if _parse_partition_values(part) in requested_partitions
            }
        elif len(set(manifest.versions.values())) == 1:
            # With a single version, none of its parts have been replaced, so read the whole folder.
            folders = set(manifest.versions.values())
        else:
            folders = {manifest.folder(part) for part in manifest.versions}
        return self._read_folders(manifest, sorted(folders))

    def read_with(self, hidden_columns: ColumnTypes) -> DataFrame:
        """Read the current snapshot, including stored `hidden_columns` omitted from the schema."""
        manifest = self._current()
        extended_manifest = replace(
            manifest, columns=manifest.columns | dict(hidden_columns)
        )
        return self._read_folders(
            extended_manifest, [manifest.folder(part) for part in manifest.versions]
        )

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        manifest = self._current()
        return self._read_folders(manifest, [manifest.folder(part) for part in parts])

    def part_sizes(self) -> dict[str, int]:
        """Return the size of each part in bytes."""
        manifest = self._current()
        return {
            part: self._folder.size(manifest.folder(part)) for part in manifest.versions
        }

    def replace_all(
        self,
        df: DataFrame,
        label: str | None = None,
        hidden_columns: Collection[str] = (),
    ) -> None:
        """Overwrite the table with `df`, creating the table if it does not exist."""
        columns = {
            name: dtype for name, dtype in df.dtypes if name not in hidden_columns
        }
        empty_manifest = replace(
            self.create(columns)._current(), columns=columns, versions={}
        )
        self._write(empty_manifest, df, label)

    def replace_partitions(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        manifest = self._current()
        base_manifest = (
            manifest if manifest.partition_by else replace(manifest, versions={})
        )
        self._write(base_manifest, conform(df, manifest.columns, self.path), label)

    def append(
        self, df: DataFrame, label: str | None = None, replacing: Collection[str] = ()
    ) -> None:
        """Append `df` to an unpartitioned table as a new part, superseding those in `replacing`."""
        manifest = self._current()
        if manifest.partition_by:
            raise ValueError(
                f"{self.path} is partitioned, so its partitions must be replaced"
            )
        retained_versions = {
            part: version
            for part, version in manifest.versions.items()
            if part not in replacing
        }
        self._write(
            replace(manifest, versions=retained_versions),
            conform(df, manifest.columns, self.path),
            label,
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or failed writes. Do not call during a write."""
        manifest = self._current()
        referenced_folders = {manifest.folder(part) for part in manifest.versions}
        all_folders = self._partition_folders("version=*", manifest.partition_by)
        return [
            f"{self.path}/{name}"
            for name in all_folders
            if name not in referenced_folders
        ]

    def _current(self) -> _Manifest:
        filename = self._folder.last(_MANIFEST_GLOB)
        if not filename:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return _Manifest(**json.loads(self._folder.read_text(f"_current/{filename}")))

    def _switch_to(self, manifest: _Manifest) -> None:
        manifest_path = f"_current/{manifest.number:010d}.json"
        self._folder.create_text(manifest_path, json.dumps(asdict(manifest)))

    def _partition_folders(
        self, version: str, partition_by: Sequence[str]
    ) -> list[str]:
        return self._folder.glob(
            "/".join([version, *(f"{name}=*" for name in partition_by)])
        )

    def _read_folders(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, manifest.columns)
        reader = self.spark.read.schema(to_ddl(manifest.columns)).option(
            "basePath", self.path
        )
        df = reader.parquet(*(escape_glob(f"{self.path}/{name}") for name in folders))
        # Spark reads empty-string partition values back as null.
        return df.fillna("", manifest.partition_by).select(*manifest.columns)

    def _write(
        self, base_manifest: _Manifest, df: DataFrame, label: str | None
    ) -> None:
        commit_number = base_manifest.number + 1
        version = f"version=v{commit_number}-{uuid.uuid4().hex[:12]}"
        if base_manifest.partition_by:
            df = rebalance_partitions(df, base_manifest.partition_by)
        writer = df.write.partitionBy(*base_manifest.partition_by)
        writer.parquet(f"{self.path}/{version}", compression="zstd")

        written_folders = self._partition_folders(version, base_manifest.partition_by)
        new_parts = {
            name.removeprefix(f"{version}/"): version for name in written_folders
        }
        versions = base_manifest.versions | new_parts
        self._switch_to(
            replace(base_manifest, versions=versions, number=commit_number, label=label)
        )
