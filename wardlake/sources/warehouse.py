"""The warehouse that analysts query: a database in Spark's catalog, or a relational database over JDBC."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Protocol

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.sources.files import PARQUET_CODEC, Folder
from wardlake.sources.scratch import measured, scratch_path, snapshot


class Warehouse(Protocol):
    """The warehouse interface used by the jobs."""

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table or view."""

    def load(self, name: str, df: DataFrame) -> int:
        """Overwrite a table with ``df``, whose rows must be distinct, and return the row count.

        A missing table is created; an existing one is never dropped.
        """

    def create_view(self, name: str, table: str, columns: Sequence[str]) -> None:
        """Create or replace a non-materialized view that selects the given columns from a table."""


class CatalogWarehouse:
    """A warehouse of external Parquet tables and views in a session catalog database. Scales with the data lake."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = Folder(spark, location).uri
        self._views = Folder(spark, f"{self.location}/_views")
        # Dropping a database deletes its folder, so the tables are stored outside that folder.
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [database, f"{self.location}/_database"],
        )

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[CatalogWarehouse]:
        """Yield an empty warehouse that is dropped from the catalog on exit. DataFrames read from it stay usable."""
        warehouse = cls(
            spark, f"wardlake_{uuid.uuid4().hex}", scratch_path(spark, "warehouse")
        )
        try:
            yield warehouse
        finally:
            spark.sql("DROP DATABASE IDENTIFIER(?) CASCADE", [warehouse.database])

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._registered(name))

    def load(self, name: str, df: DataFrame) -> int:
        Folder(self.spark, f"{self.location}/{name}").create()
        table = self._registered(name, df.schema)
        observed_df, observation = measured(df.select(*self.spark.table(table).columns))
        observed_df.write.insertInto(table, overwrite=True)
        return observation.get["count"]

    def create_view(self, name: str, table: str, columns: Sequence[str]) -> None:
        """Create a view and save its definition with the tables, so later applications can restore it without a metastore."""
        self._define_view(name, table, columns)
        self._views.write(
            f"{name}.json", json.dumps({"table": table, "columns": list(columns)})
        )

    def _define_view(self, name: str, table: str, columns: Sequence[str]) -> None:
        query = f"SELECT {', '.join(columns)} FROM {self._registered(table)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query}")

    def _registered(self, name: str, schema: StructType | None = None) -> str:
        """Register a table or view if needed and return its qualified name.

        Without a metastore, catalog entries do not persist between applications.
        """
        table = self._qualified(name)
        if self.spark.catalog.tableExists(table):
            return table
        if self._views.holds(f"{name}.json"):
            self._define_view(name, **json.loads(self._views.read(f"{name}.json")))
        else:
            path = f"{self.location}/{name}"
            self.spark.catalog.createTable(
                table, path, "parquet", schema, compression=PARQUET_CODEC
            )
        return table

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


class JdbcWarehouse:
    """A warehouse of tables and views in a relational database.

    ``options`` are Spark's JDBC options, including credentials. ``table_options`` adds per-table options, such as
    ``createTableColumnTypes``. Reads are range-partitioned on the first column, targeting ``rows_per_task`` rows each,
    over at most ``numPartitions`` connections. Computing the ranges requires standard SQL OFFSET and FETCH; for a
    database without them, set ``partitionColumn`` and its bounds. ``atomic`` selects the load strategy (see ``load``).
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        table_options: Mapping[str, Mapping[str, str]] | None = None,
        atomic: bool = False,
        rows_per_task: int = 100_000,
    ):
        self.spark = spark
        self._url = url
        self._atomic = atomic
        self._rows_per_task = rows_per_task
        self._options = options or {}
        self._table_options = table_options or {}

    def read(self, name: str) -> DataFrame:
        options = self._options_for(name)
        table_df = self._read(options)
        predicates = (
            []
            if "partitionColumn" in options
            else self._ranges(name, table_df, int(options["numPartitions"]))
        )
        return (
            self.spark.read.jdbc(
                self._url, name, predicates=predicates, properties=options
            )
            if predicates
            else table_df
        )

    def load(self, name: str, df: DataFrame) -> int:
        """Truncate the table and reload it from the executors. ``df`` is materialized before the old rows are deleted.

        An ``atomic`` warehouse loads a staging table instead, then replaces the target's rows in one transaction.
        This writes every row twice, but readers never see a partial load.
        """
        materialized = snapshot(df)
        options = self._options_for(name)
        staging_table = f"{name}_loading"

        def write_table(source_df: DataFrame, table: str, mode: str) -> None:
            source_df.write.format("jdbc").options(
                **{**options, "dbtable": table}
            ).mode(mode).save()

        write_table(materialized.rows.where("false"), name, "ignore")
        if not self._atomic:
            with self._transaction() as statement:
                statement.execute(f"TRUNCATE TABLE {name}")
            write_table(materialized.rows, name, "append")
        # If an executor is lost just after its transaction commits, the retried task writes duplicate rows.
        if self._atomic or self._count(name) != materialized.count:
            write_table(materialized.rows, staging_table, "overwrite")
            select = (
                "SELECT"
                if self._count(staging_table) == materialized.count
                else "SELECT DISTINCT"
            )
            with self._transaction() as statement:
                columns = _quote_columns(statement, df.columns)
                statement.execute(f"DELETE FROM {name}")
                statement.execute(
                    f"INSERT INTO {name} ({columns}) {select} {columns} FROM {staging_table}"
                )
                statement.execute(f"DROP TABLE {staging_table}")
        return materialized.count

    def create_view(self, name: str, table: str, columns: Sequence[str]) -> None:
        """Create or replace a view unless it already has these columns, since not every database can replace views."""
        try:
            existing_columns = self._read(self._options_for(name)).columns
        except (Py4JJavaError, PySparkException):
            existing_columns = None
        if existing_columns != list(columns):
            with self._transaction() as statement:
                create = (
                    "CREATE VIEW"
                    if existing_columns is None
                    else "CREATE OR REPLACE VIEW"
                )
                statement.execute(
                    f"{create} {name} AS SELECT {_quote_columns(statement, columns)} FROM {table}"
                )

    def _count(self, name: str) -> int:
        with self._transaction() as statement:
            return int(_query_scalar(statement, f"SELECT COUNT(*) FROM {name}"))

    def _ranges(self, name: str, table: DataFrame, max_connections: int) -> list[str]:
        """Build range predicates such that each row matches exactly one.

        The database computes the boundaries, so they follow its collation.
        """
        (first_column, data_type), count = table.dtypes[0], self._count(name)
        num_partitions = min(max_connections, -(-count // self._rows_per_task))
        with self._transaction() as statement:
            column = _quote_columns(statement, [first_column])
            metadata = statement.executeQuery(
                f"SELECT {column} FROM {name} WHERE 1 = 0"
            ).getMetaData()
            if metadata.getColumnTypeName(1) == "CLOB":
                column = f"CAST({column} AS VARCHAR(255))"
            ordered_query = (
                f"SELECT {column} FROM {name} WHERE {column} IS NOT NULL ORDER BY 1"
            )
            offsets = (count * i // num_partitions for i in range(1, num_partitions))
            values = [
                _query_scalar(
                    statement,
                    f"{ordered_query} OFFSET {n} ROWS FETCH FIRST 1 ROWS ONLY",
                )
                for n in offsets
            ]
        quote = "" if data_type in ("int", "bigint") else "'"
        bounds = [
            quote + value.replace("'", "''") + quote
            for value in dict.fromkeys(values)
            if value is not None
        ]
        inner_ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return (
            [
                f"{column} < {bounds[0]} OR {column} IS NULL",
                *inner_ranges,
                f"{column} >= {bounds[-1]}",
            ]
            if bounds
            else []
        )

    def _options_for(self, table: str) -> dict[str, str]:
        defaults = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            "numPartitions": "16",
        }
        return {
            **defaults,
            **self._options,
            **self._table_options.get(table, {}),
            "url": self._url,
            "dbtable": table,
        }

    def _read(self, options: Mapping[str, str]) -> DataFrame:
        return self.spark.read.format("jdbc").options(**options).load()

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, str(value))
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _query_scalar(statement: JavaObject, query: str) -> str | None:
    result = statement.executeQuery(query)
    return result.getString(1) if result.next() else None


def _quote_columns(statement: JavaObject, columns: Sequence[str]) -> str:
    """Return a quoted column list. Spark quotes the columns it creates, which makes them case-sensitive."""
    quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
    return ", ".join(f"{quote}{column}{quote}" for column in columns)
