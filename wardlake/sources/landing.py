"""Read the landing folders where care sites deliver files, and ingest those files into bronze.

Spark's file sources skip hidden and empty files and cannot control output file names, so executors access these
folders through Arrow. Files are streamed, so only part of a file is in memory at a time.
"""

from __future__ import annotations

import os
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    startswith,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.entities import to_ddl
from wardlake.functions.columns import is_true
from wardlake.functions.csv_text import BLANK_LINES, QUOTED, UNQUOTED
from wardlake.functions.file_names import file_format, stored_name
from wardlake.functions.times import to_utc
from wardlake.session import shuffle_partitions
from wardlake.sources.shipping import ship_library

_FILE_IDENTITY_SCHEMA = {
    "file_id": "bigint",
    "file_path": "string",
    "landed_at": "timestamp_ntz",
}

# Metadata for a landed file. CSV files are divided into record-aligned chunks that tasks can read independently.
LANDED_FILE_SCHEMA = {
    **_FILE_IDENTITY_SCHEMA,
    "size_bytes": "bigint",
    "row_count": "bigint",
    "header_bytes": "bigint",
    "chunks": "array<struct<start: bigint, end: bigint, records_before: bigint>>",
}

# A line-aligned split of a CSV file. Every file has a final split, possibly empty, that carries the file size.
_FILE_SPLIT_SCHEMA = {
    **_FILE_IDENTITY_SCHEMA,
    "newest": "boolean",
    "size_bytes": "bigint",
    "start": "bigint",
    "content": "binary",
}

# Copies are staged in this bronze subfolder and renamed once complete.
DRAFTS_FOLDER = "_tables/drafts"

CHUNK_BYTES = 16 << 20
# A quote left unclosed for this many bytes is treated as a literal character, and a line this long is split.
_MAX_RECORD_BYTES = 256 << 20

_RECORD_START = rf"\G{BLANK_LINES}(?! *+\z)"
_ANY_FIELD = rf"(?:{QUOTED})?+{UNQUOTED}"
# A newline-terminated record with no unclosed quote. Scanning quote to quote is faster than field by field.
_COMPLETE_RECORD_PATTERN = (
    rf'{_RECORD_START}(?:{QUOTED}|(?!"))(?:[^"\n]++|(?<=,){QUOTED}|(?<!,)")*+\n'
)
_TRAILING_RECORDS_PATTERN = (
    rf"{_RECORD_START}{_ANY_FIELD}(?:,{_ANY_FIELD})*+(?:\r?\n|\z)"
)
# Placeholder for a counted record. No single byte decodes to it, so it cannot collide with the data.
_COUNT_MARKER = "\u0100"


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the top-level files as ``file_id, file_path, landed_at`` without opening them.

    A file's ID is stable as long as its name, modification time and size are unchanged.
    """
    file_system, path = _locate(folder)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = [
            info
            for info in file_system.get_file_info(fs.FileSelector(path))
            if info.is_file
        ]
        columns = {
            "file_path": pa.array([info.base_name for info in files], pa.string()),
            "landed_at": pa.array(
                [info.mtime_ns // 1000 for info in files], pa.timestamp("us")
            ),
            "size": pa.array([info.size for info in files], pa.int64()),
        }
        yield from pa.table(columns).to_batches(10_000)

    schema = "file_path string, landed_at timestamp_ntz, size bigint"
    files_df = spark.range(1, numPartitions=1).mapInArrow(list_files, schema)
    return files_df.select(
        xxhash64("file_path", "landed_at", "size").alias("file_id"),
        "file_path",
        "landed_at",
    )


def ingest_to_bronze(
    files_df: DataFrame,
    bronze: str,
    folder: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Compute ``LANDED_FILE_SCHEMA`` metadata, and copy the files marked ``newest`` into ``bronze`` byte for byte.

    Content is read from ``folder`` if given, otherwise from the ``file_text`` column. Copies are atomic, so tasks are
    safe to retry. ``row_count`` is the number of records after the header for a CSV file, and 1 for any other file.
    """
    ship_library(files_df.sparkSession)
    schema = StructType.fromDDL(to_ddl(_FILE_SPLIT_SCHEMA))
    ingest_file = partial(
        _ingest_file, _locate(folder) if folder else None, _locate(bronze), chunk_bytes
    )

    def ingest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for split in (
                split for file in batch.to_pylist() for split in ingest_file(file)
            ):
                if buffer and buffered_bytes + len(split["content"]) > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, to_arrow_schema(schema))
                    buffer, buffered_bytes = [], 0
                buffer.append(split)
                buffered_bytes += len(split["content"])
            yield pa.RecordBatch.from_pylist(buffer, to_arrow_schema(schema))

    content = lit(None) if folder else col("file_text")
    ingest_columns = {
        "stored_name": stored_name(),
        "is_csv": file_format() == "csv",
        "content": content.cast("binary"),
    }
    splits_df = (
        files_df.withColumns(ingest_columns)
        .select(*_FILE_IDENTITY_SCHEMA, "newest", *ingest_columns)
        .mapInArrow(ingest_batches, schema)
    )
    return _aggregate_file_stats(
        _readings(
            splits_df.repartition(
                shuffle_partitions(files_df.sparkSession), "file_id", "start"
            )
        )
    )


def read_chunks(landed_df: DataFrame, bronze: str) -> DataFrame:
    """Return one row per file chunk, with its ``file_text`` (including the file's header) and ``records_before``."""
    ship_library(landed_df.sparkSession)
    bronze_folder = _locate(bronze)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, chunk in enumerate(batch.to_pylist()):
                with bronze_folder.open(chunk["stored_name"]) as source:
                    header = source.read_at(
                        chunk["header_bytes"] if chunk["start"] else 0, 0
                    )
                    content = header + source.read_at(
                        chunk["end"] - chunk["start"], chunk["start"]
                    )
                yield batch.take([row_index]).append_column(
                    "content", pa.array([content], pa.binary())
                )

    chunks_df = landed_df.select(
        *_FILE_IDENTITY_SCHEMA,
        stored_name().alias("stored_name"),
        "header_bytes",
        inline("chunks"),
    )
    return (
        chunks_df.repartition(
            shuffle_partitions(landed_df.sparkSession), "file_id", "start"
        )
        .mapInArrow(read_batches, to_ddl(dict(chunks_df.dtypes, content="binary")))
        .select(
            *_FILE_IDENTITY_SCHEMA,
            col("content").cast("string").alias("file_text"),
            "records_before",
        )
    )


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read one JSON document per file as ``document_id, file_name, landed_at, json_text``."""
    return spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    ).select(
        xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "document_id"
        ),
        "_metadata.file_name",
        to_utc("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("json_text"),
    )


def _ingest_file(
    landing: _ExecutorFolder | None,
    bronze: _ExecutorFolder,
    chunk_bytes: int,
    file: dict,
) -> Iterator[dict]:
    staging_path = f"{DRAFTS_FOLDER}/{uuid.uuid4().hex}"
    start = 0
    buffer = b""
    with ExitStack() as stack:
        source = stack.enter_context(
            landing.open(file["file_path"])
            if landing
            else pa.BufferReader(file["content"])
        )
        sink = stack.enter_context(
            bronze.create(staging_path) if file["newest"] else pa.MockOutputStream()
        )
        while block := source.read(chunk_bytes):
            sink.write(block)
            if file["is_csv"]:
                if split_size := buffer.rfind(b"\n") + 1 or (
                    len(buffer) if len(buffer) >= _MAX_RECORD_BYTES else 0
                ):
                    yield {**file, "start": start, "content": buffer[:split_size]}
                start, buffer = start + split_size, buffer[split_size:] + block
        size = source.tell()
    if file["newest"]:
        bronze.rename(staging_path, file["stored_name"])
    yield {**file, "size_bytes": size, "start": start, "content": buffer}


def _readings(splits_df: DataFrame) -> DataFrame:
    """Count the records in each split independently, using the same parsing rules as ``csv_text``.

    It is not yet known whether a split starts inside a ``quoted`` field, so all but the first are parsed both ways.
    The text after the ``finished`` records either continues in the next split or contains ``rest_records`` more.
    """
    # ISO-8859-1 maps each byte to one character, so string lengths can be used as byte offsets.
    text = decode("content", "ISO-8859-1")
    is_first = col("start") == 0
    has_bom = is_first & startswith("content", lit(BOM_UTF8))
    candidates_df = splits_df.withColumn(
        "quoted", explode(when(is_first, lit([False])).otherwise(lit([False, True])))
    )
    parse_input = when(col("quoted"), concat(lit('"'), text))
    parse_input = parse_input.when(
        has_bom, substr(text, lit(len(BOM_UTF8) + 1))
    ).otherwise(text)
    split_stats = {
        "finished": length("tallied") - length("rest"),
        "first_end": col("end")
        - length("text")
        + length(regexp_extract("text", _TRAILING_RECORDS_PATTERN, 0)),
        "rest_start": col("end") - length("rest"),
        "rest_records": regexp_count("rest", lit(_TRAILING_RECORDS_PATTERN)),
        "ends_open": col("rest").contains('"') & col("rest").endswith("\n"),
        "closes": col("quoted") & col("text").rlike(rf"\A{QUOTED}"),
    }
    return (
        candidates_df.withColumns(
            {"text": parse_input, "end": col("start") + octet_length("content")}
        )
        .withColumn(
            "tallied", regexp_replace("text", _COMPLETE_RECORD_PATTERN, _COUNT_MARKER)
        )
        .withColumn("rest", ltrim("tallied", lit(_COUNT_MARKER)))
        .withColumns(split_stats)
        .drop("content", "text", "tallied", "rest")
    )


def _aggregate_file_stats(split_stats_df: DataFrame) -> DataFrame:
    """Aggregate split stats per file, using the parse of each split that matches the previous split's final quote state."""
    later_splits_window = (
        Window.partitionBy("file_id")
        .orderBy(-col("start"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    closing_split_start = F.min(when(col("closes"), col("start"))).over(
        later_splits_window
    )
    spans_next_split = col("ends_open") & is_true(
        closing_split_start - col("end") < _MAX_RECORD_BYTES
    )
    record_count = col("finished") + when(col("goes_on"), 0).otherwise(
        col("rest_records")
    )
    last_end = (
        when(col("goes_on"), col("rest_start")).otherwise(col("end")).alias("last_end")
    )
    split_summary = struct(
        "start",
        "end",
        "quoted",
        "goes_on",
        "first_end",
        last_end,
        record_count.alias("records"),
    )

    def build_state(
        end: Column,
        quoted: Column,
        records: Column,
        header_bytes: Column,
        boundaries: Column,
    ) -> Column:
        fields = {
            "end": end,
            "quoted": quoted,
            "records": records,
            "header_bytes": header_bytes,
            "cuts": boundaries,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def build_boundary(start: Column, records_before: Column) -> Column:
        return array(
            struct(start.alias("start"), records_before.alias("records_before"))
        )

    def merge_split(acc: Column, split: Column) -> Column:
        total = acc.records + split.records
        is_boundary = (split.records > 0) & (split.last_end < col("end"))
        header_bytes = when(
            (acc.records == 0) & (total > 0), split.first_end
        ).otherwise(acc.header_bytes)
        boundaries = when(
            is_boundary, concat(acc.cuts, build_boundary(split.last_end, total - 1))
        ).otherwise(acc.cuts)
        matches_state = (split.start == acc.end) & (split.quoted == acc.quoted)
        return when(
            matches_state,
            build_state(split.end, split.goes_on, total, header_bytes, boundaries),
        ).otherwise(acc)

    def build_chunk(boundary: Column, index: Column) -> Column:
        end = coalesce(get("whole.cuts", index + 1).start, "end")
        return struct(
            boundary.start.alias("start"),
            end.alias("end"),
            boundary.records_before.alias("records_before"),
        )

    zero = lit(0).cast("bigint")
    final_state = aggregate(
        sort_array("steps"),
        build_state(zero, lit(False), zero, zero, build_boundary(zero, zero)),
        merge_split,
    )
    file_stats = {
        "row_count": when(
            file_format() == "csv", greatest(col("whole.records") - 1, zero)
        ).otherwise(1),
        "header_bytes": col("whole.header_bytes"),
        "chunks": transform("whole.cuts", build_chunk),
    }
    return (
        split_stats_df.withColumn("goes_on", spans_next_split)
        .groupBy(*_FILE_IDENTITY_SCHEMA, "newest")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.max("end").alias("end"),
            collect_list(split_summary).alias("steps"),
        )
        .withColumn("whole", final_state)
        .withColumns(file_stats)
        .select(*LANDED_FILE_SCHEMA, "newest")
    )


class _ExecutorFolder(NamedTuple):
    """A folder that executors access through an Arrow file system."""

    file_system: fs.FileSystem
    path: str

    def open(self, name: str) -> pa.NativeFile:
        return self.file_system.open_input_file(f"{self.path}/{name}")

    def create(self, name: str) -> pa.NativeFile:
        return self.file_system.open_output_stream(
            f"{self.path}/{name}", compression=None
        )

    def rename(self, name: str, new_name: str) -> None:
        self.file_system.move(f"{self.path}/{name}", f"{self.path}/{new_name}")


def _locate(folder: str) -> _ExecutorFolder:
    if folder.startswith("file:") or ":/" not in folder:
        return _ExecutorFolder(
            fs.LocalFileSystem(), os.path.abspath(folder.removeprefix("file:"))
        )
    return _ExecutorFolder(
        *fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    )
