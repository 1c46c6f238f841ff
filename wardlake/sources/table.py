"""Partitioned, copy-on-write Parquet tables with atomic commits.

``replace`` writes plain Parquet to the table's folder. Later writes scan only the partitions of the incoming keys,
rewrite only the files that contain those keys, and put the new files under ``_changes``. A numbered manifest in
``_versions`` then lists the table's data files. Reads scan the files in the latest manifest, so a job that fails
midway leaves the table unchanged. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, equal_null, isnull, lit, struct

from wardlake.entities import Schema, to_ddl
from wardlake.operators.joins import null_safe_semi_join, null_safe_anti_join
from wardlake.sources.files import PARQUET_CODEC, Folder
from wardlake.sources.scratch import Materialized, measured, snapshot

CommitMetadata = Mapping[str, Any]


def _new_uuid() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Version:
    """The manifest of a table version. ``note`` is commit metadata in which a job records its input progress.

    ``stamp`` changes whenever the data changes; ``lineage`` changes only when rows are removed or replaced.
    """

    files: list[str]
    note: CommitMetadata = field(default_factory=dict)
    number: int = 0
    stamp: str = field(default_factory=_new_uuid)
    lineage: str = field(default_factory=_new_uuid)


@dataclass(frozen=True)
class Change:
    """The change set between two stamps. ``rows`` has each written row with its ``previous`` value, or is None if unknown."""

    before: str | None
    after: str
    rows: DataFrame | None = None


@dataclass(frozen=True)
class Table:
    """A versioned table whose ``keys`` need not be unique. ``partition`` derives a partition number from the keys."""

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str] = ()
    partition: Callable[[], Column] | None = None
    versions_path: str | None = None

    def exists(self) -> bool:
        return self._versions.holds("0.json") or self._folder.holds("_SUCCESS")

    def create(self) -> Table:
        """Create an empty table if none exists. Raise if a failed rebuild or compaction left files behind."""
        if not self.exists():
            if (
                self._folder.exists() and not self._versions.exists()
            ) or self._spare.has_rows():
                raise FileNotFoundError(
                    f"the last rebuild or compaction of {self.path} did not finish; run it again"
                )
            self._publish(Version([]))
        return self

    def has_rows(self) -> bool:
        return self.exists() and bool(self.head().files)

    def note(self) -> CommitMetadata:
        """Return the current commit metadata, which is empty if the table does not exist."""
        return self.head().note if self.exists() else {}

    def head(self) -> Version:
        """Return the current version. Version numbers are contiguous, so exponential search finds the latest."""
        number, step = 0, 1
        while step:
            if self._versions.holds(f"{number + step}.json"):
                number, step = number + step, step * 2
            else:
                step //= 2
        if self._versions.holds(f"{number}.json"):
            return Version(**json.loads(self._versions.read(f"{number}.json")))
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        external_write_stamp = str(self._folder.modified_millis("_SUCCESS"))
        return Version(
            self._files_in(""), stamp=external_write_stamp, lineage=external_write_stamp
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version, with best-effort pruning to ``partitions``. Later merges do not affect the result."""
        return self._scan(self._files_of(self.head(), partitions))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, which is evaluated twice."""
        return null_safe_semi_join(
            self.read(keys_df.agg(self._partitions()).first()[0]), keys_df, self.keys
        )

    def unseen(self, rows: DataFrame) -> Materialized:
        """Return the distinct rows that are not already in the table."""
        incoming = snapshot(
            rows.select(*self.schema).distinct(), partitions=self._partitions()
        )
        if not self.has_rows():
            return incoming
        # Filter the existing rows with a semi join first to avoid shuffling them.
        existing_df = null_safe_semi_join(
            self.read(incoming.metrics["partitions"]), incoming.rows, self.schema
        )
        return snapshot(null_safe_anti_join(incoming.rows, existing_df, self.schema))

    def replace(
        self,
        rows: DataFrame,
        note: CommitMetadata | None = None,
        partitioned: bool = False,
    ) -> int:
        """Overwrite the whole folder with plain Parquet and return the number of rows."""
        count = self._write(rows, "", partitioned)
        self._publish(Version(self._files_in("") if count else [], note or {}))
        return count

    def append(self, rows: DataFrame, note: CommitMetadata | None = None) -> None:
        """Append rows, assuming their keys are not already in the table."""
        self._exchange(self.head(), [], rows, rows, note)

    def append_unseen(self, rows: DataFrame) -> None:
        """Idempotently append the distinct rows that are not already in the table."""
        self.append(
            self.unseen(rows).rows
            if self.has_rows()
            else rows.select(*self.schema).distinct()
        )

    def upsert(
        self,
        rows: DataFrame,
        dropping: DataFrame | None = None,
        note: CommitMetadata | None = None,
        regroup: bool = True,
    ) -> None:
        """Replace the existing rows for every key in ``rows``, and delete the keys that appear only in ``dropping``.

        Rows retained from an unpartitioned file are shuffled into partitions. If each key's rows are already
        co-located, disable ``regroup`` to copy them without repartitioning.
        """
        head = self.head()
        if not head.files:
            self.append(rows, note)
            return
        rows = snapshot(rows.select(*self.schema)).rows
        affected_keys_df = rows.select(*self.keys)
        if dropping is not None:
            affected_keys_df = affected_keys_df.union(dropping.select(*self.keys))
        keys = snapshot(affected_keys_df.distinct(), partitions=self._partitions())
        # The matched keys are often few enough to broadcast, which avoids shuffling the existing rows.
        key_files_df = (
            self._with_origin(head, keys).select(*self.keys, "_file").distinct()
        )
        matched_keys = snapshot(
            null_safe_semi_join(key_files_df, keys.rows, self.keys),
            files=collect_set("_file"),
        )
        self._exchange(
            head, matched_keys.metrics["files"], matched_keys.rows, rows, note, regroup
        )

    def compare(
        self,
        rows: DataFrame,
        update: Mapping[str, Column] | None = None,
        when: Column | bool = True,
        **metrics: Column,
    ) -> Materialized:
        """Compute the rows to insert or update, each with its ``previous`` value (the first phase of ``merge``)."""
        incoming = snapshot(rows, partitions=self._partitions())
        row_struct = struct(*self.schema)
        is_new = isnull("previous")
        existing_df = null_safe_semi_join(
            self._with_origin(self.head(), incoming), incoming.rows, self.keys
        )
        join_condition = [equal_null(key, f"previous.{key}") for key in self.keys]
        joined_df = incoming.rows.join(
            existing_df.select(row_struct.alias("previous"), "_file"),
            join_condition,
            "left",
        )
        updates = {
            name: F.when(is_new, col(name)).otherwise(value)
            for name, value in (update or {}).items()
        }
        changed_df = (
            joined_df.where(is_new | when)
            .withColumns(updates)
            .where(~equal_null(row_struct, "previous"))
        )
        return snapshot(changed_df, files=collect_set("_file"), **metrics)

    def apply(
        self, changes: Materialized, note: CommitMetadata | None = None
    ) -> Change:
        """Commit the changes computed by ``compare`` (the second phase of ``merge``)."""
        head = self.head()
        new_stamp = self._exchange(
            head, changes.metrics["files"], changes.rows, changes.rows, note
        )
        return Change(
            head.stamp, new_stamp, changes.rows.select(*self.schema, "previous")
        )

    def merge(
        self,
        rows: DataFrame,
        update: Mapping[str, Column] | None = None,
        when: Column | bool = True,
        note: CommitMetadata | None = None,
    ) -> Change:
        """Insert new keys and update existing ones, like SQL MERGE. Expects one row per key.

        ``update`` and ``when`` can reference the incoming row's columns, and the existing row as the struct ``previous``.
        Columns omitted from ``update`` take the incoming value.
        """
        head = self.head()
        if head.files:
            return self.apply(
                self.compare(rows.select(*self.schema), update, when), note
            )
        new_stamp = self._exchange(head, [], rows, rows, note)
        null_row = lit(None).cast(f"struct<{to_ddl(self.schema)}>")
        return Change(
            head.stamp, new_stamp, self.read().withColumn("previous", null_row)
        )

    def compact(self) -> None:
        """Rewrite the current rows as a plain folder that any Parquet reader can read, and delete obsolete files.

        The rows are first copied to a staging table, so the next run can resume an interrupted compaction.
        """
        staging_table = self._spare
        if self.exists() and self.head().number:
            staging_table._become(self)
        elif self.exists() or not staging_table.has_rows():
            return
        self._become(staging_table)
        staging_table.replace(self._scan([]))

    def stage(self, rows: DataFrame, folder: str) -> None:
        """Write rows to a subfolder that is invisible to readers until ``switch`` commits it."""
        self._write(rows, folder, partitioned=False)

    def switch(self, head: Version, files: list[str]) -> None:
        """Commit the version after ``head`` for all tables sharing the version log. Fails if another writer committed first."""
        self._publish(
            replace(head, files=files, number=head.number + 1, stamp=_new_uuid())
        )

    def _exchange(
        self,
        head: Version,
        uris: Iterable[str],
        keys: DataFrame,
        rows: DataFrame,
        note: CommitMetadata | None,
        regroup: bool = True,
    ) -> str:
        """Rewrite the given files, removing ``keys`` and adding ``rows``, then commit and return the resulting stamp."""

        def read_retained_rows(names: Collection[str]) -> DataFrame:
            return (
                null_safe_anti_join(self._scan(sorted(names)), keys, self.keys)
                if names
                else self._scan([])
            )

        def write_data_files(df: DataFrame, partitioned: bool) -> list[str]:
            folder = f"_changes/{_new_uuid()}"
            return (
                self._files_in(folder) if self._write(df, folder, partitioned) else []
            )

        removed_files = set(map(self._name_of, uris))
        files_to_copy = (
            set()
            if regroup
            else removed_files.intersection(self._files_of(head, partitions=()))
        )
        files = [name for name in head.files if name not in removed_files]
        files += write_data_files(
            read_retained_rows(removed_files - files_to_copy).unionByName(
                rows.select(*self.schema)
            ),
            partitioned=True,
        )
        if files_to_copy:
            files += write_data_files(
                read_retained_rows(files_to_copy), partitioned=False
            )
        stamp = head.stamp if files == head.files else _new_uuid()
        lineage = _new_uuid() if removed_files else head.lineage
        version = Version(
            files, {**head.note, **(note or {})}, head.number, stamp, lineage
        )
        if version != head:
            self._publish(replace(version, number=head.number + 1))
        return stamp

    def _become(self, other: Table) -> None:
        count = self._write(
            other.read() if self.partition else other.read().hint("rebalance"),
            "",
            partitioned=True,
        )
        self._publish(
            replace(other.head(), files=self._files_in("") if count else [], number=0)
        )

    def _write(self, rows: DataFrame, folder: str, partitioned: bool) -> int:
        rows = rows.select(
            *(col(name).cast(data_type) for name, data_type in self.schema.items())
        )
        partition_columns = []
        if partitioned and self.partition:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            rows = rows.withColumn("part", self.partition()).hint("rebalance", "part")
            partition_columns = ["part"]
        observed_df, observation = measured(rows)
        writer = observed_df.write.partitionBy(*partition_columns).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("error" if folder else "overwrite").parquet(
            f"{self.path}/{folder}", compression=PARQUET_CODEC
        )
        return observation.get["count"]

    def _publish(self, version: Version) -> None:
        self._versions.publish(f"{version.number}.json", json.dumps(asdict(version)))

    def _partitions(self) -> Column:
        return collect_set(self.partition() if self.partition else lit(0))

    def _files_of(
        self, version: Version, partitions: Collection[int] | None
    ) -> list[str]:
        """Return the files in the given partitions, plus any unpartitioned files."""
        matches = (
            (name, re.search(r"(?:^|/)part=(-?\d+)/", name)) for name in version.files
        )
        return [
            name
            for name, match in matches
            if partitions is None or not match or int(match[1]) in partitions
        ]

    def _with_origin(self, version: Version, incoming: Materialized) -> DataFrame:
        files = self._files_of(version, set(incoming.metrics["partitions"]))
        return self._scan(files).withColumn(
            "_file", col("_metadata.file_path") if files else lit("")
        )

    def _files_in(self, folder: str) -> list[str]:
        return sorted(map(self._name_of, self._scan([folder]).inputFiles()))

    def _name_of(self, uri: str) -> str:
        """Return a file's path relative to the table's folder."""
        return unquote(
            "/".join(re.split("/+", uri)[len(re.split("/+", self._folder.uri)) :])
        )

    def _scan(self, files: Sequence[str]) -> DataFrame:
        if not files:
            columns = (
                lit(None).cast(data_type).alias(name)
                for name, data_type in self.schema.items()
            )
            # The filter tells the optimizer that the relation is empty, so it can eliminate joins with it.
            return self.spark.range(0).where("false").select(*columns)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *(f"{self.path}/{name}" for name in files)
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _versions(self) -> Folder:
        return Folder(self.spark, self.versions_path or f"{self.path}/_versions")

    @property
    def _spare(self) -> Table:
        return replace(self, path=f"{self.path}.spare")
