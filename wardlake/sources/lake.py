"""The data lake's directory layout. The root may be a local path or any URI that Spark can write to."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession

from wardlake.entities import Entity, Schema
from wardlake.functions.partitions import by_delivery_month, by_id_range
from wardlake.session import sized_session
from wardlake.sources.datasets import SCHEMAS
from wardlake.sources.files import Folder
from wardlake.sources.landing import DRAFTS_FOLDER, LANDED_FILE_SCHEMA
from wardlake.sources.scratch import scratch_path
from wardlake.sources.table import Table

AREAS = ("bronze", "silver", "gold", "audit")


@dataclass(frozen=True)
class Lake:
    """Accessors for the tables shared across jobs. Use ``table`` to define job-specific tables."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return an empty lake in shared scratch space that lasts until the application exits."""
        return cls(spark, scratch_path(spark, "lake"))

    def sized_for(self, *paths: str) -> Lake:
        """Return the same lake with a session sized to read and shuffle all the data under ``paths``."""
        return Lake(
            sized_session(
                self.spark, sum(Folder(self.spark, path).size() for path in paths)
            ),
            self.root,
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.path(name))

    def table(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str] = (),
        partition: Callable[[], Column] | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, keys, partition)

    def exists(self) -> bool:
        """Return whether the bronze directory exists under the root."""
        return self.folder("bronze").exists()

    def create(self) -> Lake:
        """Create any missing lake directories and audit tables."""
        self.file_registry().create()
        self.bronze_files().create()
        audit_dirs = (
            "audit/raw_file_registry",
            "audit/ingestion_log",
            "audit/job_runs",
        )
        for name in (*AREAS, *audit_dirs, f"bronze/{DRAFTS_FOLDER}"):
            self.folder(name).create()
        return self

    def bronze_files(self) -> Table:
        """Return the table describing each bronze file's contents and the ``batch`` that ingested it."""
        schema = {**LANDED_FILE_SCHEMA, "batch": "bigint"}
        return self.table(
            "bronze/_tables/files",
            schema,
            ["file_path"],
            by_delivery_month("file_path"),
        )

    def bronze_records(self, entity: Entity) -> Table:
        """Return the table of well-formed records from the delivered files."""
        return self._records(f"bronze/_tables/{entity.name}", entity)

    def malformed_records(self, entity: Entity) -> Table:
        """Return the table of records whose field count does not match their file's header."""
        return self._records(f"quarantine/malformed/{entity.name}", entity)

    def silver(self, entity: Entity) -> Table:
        """Return the entity's silver table, with one typed row per id."""
        return self.table(
            f"silver/{entity.name}",
            entity.schema,
            [entity.key],
            by_id_range(entity.key),
        )

    def corrections(self, entity: Entity) -> Table:
        """Return the table of silver rows set by a merge. Cleaning skips their ids, and rebuilds preserve them."""
        return self.table(
            f"silver/corrections/{entity.name}",
            entity.schema,
            [entity.key],
            by_id_range(entity.key),
        )

    def file_registry(self) -> Table:
        """Return the registry, one row per delivered file. It shares versions with the ingestion log to stay in sync."""
        return self._ingest_audit("raw_file_registry")

    def ingestion_log(self) -> Table:
        """Return the table recording the landing time and row count of each delivered file."""
        return self._ingest_audit("ingestion_log")

    def _ingest_audit(self, name: str) -> Table:
        # Widen to bigint, since a delivered file's record count can overflow an int.
        schema = {
            column: "bigint" if dtype == "int" else dtype
            for column, dtype in SCHEMAS[name].items()
        }
        return Table(
            self.spark,
            self.path(f"audit/{name}"),
            schema,
            versions_path=self.path("audit/_versions"),
        )

    def _records(self, name: str, entity: Entity) -> Table:
        lineage_schema = {
            "file_name": "string",
            "record_number": "bigint",
            "landed_at": "timestamp_ntz",
        }
        schema = {
            **lineage_schema,
            "ingest_date": "date",
            "batch": "bigint",
            **entity.text_schema,
        }
        return self.table(name, schema, ["file_name"], by_delivery_month("file_name"))
