"""Schemas and readers for the input datasets, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.entities import ENTITIES, LINEAGE_SCHEMA, Schema, to_ddl

SCHEMAS: dict[str, Schema] = {
    **{
        f"raw_{entity.name}": {**entity.text_schema, **LINEAGE_SCHEMA}
        for entity in ENTITIES
    },
    "landing_files": {
        "file_id": "bigint",
        "file_path": "string",
        "landed_at": "timestamp_ntz",
        "file_text": "string",
    },
    "patient_documents": {
        "document_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "json_text": "string",
    },
    "ingestion_log": {
        "id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "row_count": "int",
        "status": "string",
    },
    "raw_file_registry": {
        "id": "bigint",
        "source_name": "string",
        "object_path": "string",
        "file_format": "string",
        "ingest_date": "date",
        "created_at": "timestamp_ntz",
    },
    "job_runs": {
        "run_id": "string",
        "job_name": "string",
        "status": "string",
        "started_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
        "records_processed": "bigint",
        "error_message": "string",
    },
    "quality_rules": {
        "rule_id": "bigint",
        "suite_name": "string",
        "entity": "string",
        "rule_kind": "string",
        "field_name": "string",
        "min_value": "double",
        "max_value": "double",
        "allowed_values": "array<string>",
        "mostly": "double",
    },
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset stored as a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read a dataset as a file stream, processing any backlog in micro-batches of about ``batch_bytes``."""
    # The file stream source requires a directory or a glob, so use braces to turn a single file name into a glob.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[name]))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
