"""Profile raw data before cleaning: values, types, id formats and headers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    bit_and,
    coalesce,
    col,
    concat,
    count_distinct,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lpad,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
)

from wardlake.entities import ENTITIES, Entity
from wardlake.functions import csv_text
from wardlake.functions.columns import coalesce_zero, sum_where
from wardlake.functions.file_names import is_delivery_of
from wardlake.functions.parsing import read_flag, read_number, read_time
from wardlake.plans.silver import typed_columns
from wardlake.session import shuffle_partitions

# Canonical format of each id: its prefix and minimum number of digits.
ID_FORMATS = {
    "patient_id": ("P", 6),
    "encounter_id": ("E", 7),
    "provider_id": ("DR", 4),
    "observation_id": ("O", 8),
}

# One bit flag per candidate type, narrowest first.
_INTEGER = 1
_DOUBLE = 2
_BOOLEAN = 4
_DATE = 8
_TIMESTAMP = 16
_TYPE_NAMES = {
    _INTEGER: "integer",
    _DOUBLE: "double",
    _BOOLEAN: "boolean",
    _DATE: "date",
    _TIMESTAMP: "timestamp",
}

# Each task holds its partition's distinct values in memory: about this many if every value is unique.
_FIELDS_PER_TASK = 2_000_000


def _unpivot_columns(
    raw_df: DataFrame, entity: Entity, *passthrough_columns: str
) -> DataFrame:
    """Unpivot to one row per field. The column index (``place``) is cheaper to group by than the column name."""
    return raw_df.select(
        *passthrough_columns, posexplode(array(*entity.columns)).alias("place", "value")
    )


def _column_name(entity: Entity) -> Column:
    return get(lit(entity.columns), "place").alias("column_name")


def _value_counts(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the ``count`` of each ``value`` per column, keeping task memory independent of table size.

    A compressed input split can hold tens of millions of distinct values, so the scan pre-aggregates each batch.
    The number of tasks that sum the partial counts scales with the row count.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, column in enumerate(batch.columns):
                values, counts = column.value_counts().flatten()
                indices = pa.repeat(pa.scalar(index, pa.int32()), len(values))
                yield pa.record_batch(
                    {"place": indices, "value": values, "count": counts}
                )

    num_tasks = max(
        shuffle_partitions(raw_df.sparkSession),
        -(-raw_df.count() * len(entity.columns) // _FIELDS_PER_TASK),
    )
    partial_df = raw_df.select(*entity.columns).mapInArrow(
        count_per_batch, "place int, value string, count bigint"
    )
    return (
        partial_df.repartition(num_tasks, "place", "value")
        .groupBy("place", "value")
        .agg(F.sum("count").alias("count"))
    )


def column_profile(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Profile each column: null, blank, padded and distinct counts, maximum length and most frequent value.

    Value counts for all columns are computed in one scan, and every statistic is derived from them.
    """
    # A zero-count null placeholder per column keeps all columns in the result when the table is empty.
    placeholder_df = raw_df.sparkSession.range(0, len(entity.columns), 1, 1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    counts_df = _value_counts(raw_df, entity).union(placeholder_df)

    value = col("value")
    count = col("count")
    trimmed = trim("value")
    profile_df = counts_df.groupBy("place").agg(
        F.sum(count).alias("row_count"),
        sum_where(value.isNull(), count).alias("null_count"),
        sum_where(trimmed == "", count).alias("blank_count"),
        sum_where((trimmed != "") & (trimmed != value), count).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
            "top_value"
        ),
        coalesce_zero(F.max(when(value.isNotNull(), count))).alias("top_count"),
    )
    return profile_df.select(_column_name(entity), "*").drop("place")


def infer_column_types(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Infer the narrowest type compatible with all of a column's values, per source file.

    Each value maps to a bitmask of compatible types, and a file's masks are combined map-side with bitwise AND.
    """
    common_mask = bit_and("fits")
    candidates = (
        when(common_mask.bitwiseAND(bit) != 0, name)
        for bit, name in _TYPE_NAMES.items()
    )
    return (
        _unpivot_columns(raw_df, entity, "source_file")
        .withColumn("value", trim("value"))
        .withColumn("fits", _compatible_type_mask(col("value")))
        .groupBy("source_file", "place")
        .agg(
            F.count("fits").alias("value_count"),
            coalesce(*candidates, lit("string")).alias("inferred_type"),
        )
        .select("source_file", _column_name(entity), "value_count", "inferred_type")
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with a trimmed string, or null if it is null or empty.

    Most fields are ids or words that start with a letter, so they skip pattern matching unless they could be booleans.
    """
    is_number = isnotnull(read_number(text))
    length = octet_length(text)
    is_boolean = length.between(len("true"), len("false")) & isnotnull(read_flag(text))
    return (
        when(text >= "A", when(is_boolean, _BOOLEAN).otherwise(0))
        .when(
            isnotnull(read_time(text)),
            when(text.contains(":"), _TIMESTAMP).otherwise(_DATE | _TIMESTAMP),
        )
        .when(
            text.rlike(r"^[+-]?\d++\z"),
            when(is_number, _INTEGER | _DOUBLE).otherwise(_INTEGER),
        )
        .when(is_number, _DOUBLE)
        .when(length > 0, 0)
    )


def unreadable_values(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Summarize the unparseable values that cleaning silently converts to null, by column and pattern.

    Patterns replace each digit with 9 and each run of letters with A, so a site that has switched date formats
    appears as one row with many occurrences.
    """
    parse_failures = (
        when(isnull(parsed) & (trim(name) != ""), struct(lit(name), trim(name)))
        for name, parsed in typed_columns(entity).items()
        if entity.schema[name] != "string"
    )
    pattern = regexp_replace(regexp_replace("text", "[A-Za-z]+", "A"), "[0-9]", "9")
    return (
        raw_df.select(
            "source_file",
            "landed_at",
            inline(array(*parse_failures)).alias("column_name", "text"),
        )
        .where("text IS NOT NULL")
        .groupBy("column_name", pattern.alias("pattern"))
        .agg(
            F.count("*").alias("occurrences"),
            count_distinct("source_file").alias("files"),
            F.min("text").alias("example"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def malformed_ids(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return each distinct malformed id, with its canonical form if one can be derived.

    Valid ids are filtered out during the scan, so only the rare malformed ones are shuffled.
    """
    violation_exprs = {
        name: _struct_if_malformed(name, *fmt) for name, fmt in ID_FORMATS.items()
    }

    def find_malformed(entity: Entity, df: DataFrame) -> DataFrame:
        violations = array(
            *(
                violation_exprs[name]
                for name in entity.columns
                if name in violation_exprs
            )
        )
        return df.select(inline(violations).alias("id_column", "found_id")).where(
            "id_column IS NOT NULL"
        )

    alnum_id = regexp_replace("found_id", "[^A-Za-z0-9]", "")
    canonical = (
        when(col("id_column") == name, _canonical_id(alnum_id, *fmt))
        for name, fmt in ID_FORMATS.items()
    )
    return (
        reduce(
            DataFrame.union,
            (find_malformed(entity, df) for entity, df in raw_dfs.items()),
        )
        .groupBy("id_column", "found_id")
        .agg(F.count("*").alias("occurrences"))
        .select(
            "id_column",
            "found_id",
            coalesce(*canonical).alias("proper_id"),
            "occurrences",
        )
    )


def _struct_if_malformed(name: str, prefix: str, min_digits: int) -> Column:
    raw_id = col(name)
    is_valid = raw_id.rlike(
        rf"^ *{prefix}(?:\d{{{min_digits}}}|[1-9]\d{{{min_digits},}}) *\z"
    )
    return when((raw_id != "") & ~is_valid, struct(lit(name), trim(raw_id)))


def _canonical_id(alnum_id: Column, prefix: str, min_digits: int) -> Column:
    digits = regexp_replace(alnum_id, "^[A-Za-z]*0*", "")
    padded = lpad(digits, greatest(F.length(digits), lit(min_digits)), "0")
    return when(alnum_id.rlike(f"^(?i:{prefix})?[0-9]+$"), concat(lit(prefix), padded))


def header_drift(files: DataFrame) -> DataFrame:
    """Return landed CSV files whose header differs from the entity schema: missing, extra or reordered columns."""
    layouts = (
        when(
            is_delivery_of(entity),
            struct(
                lit(entity.name).alias("entity"), lit(entity.columns).alias("columns")
            ),
        )
        for entity in ENTITIES
    )
    header = col("header")
    expected = col("layout.columns")
    return (
        files.withColumn("layout", coalesce(*layouts))
        .where("layout IS NOT NULL")
        .withColumn("header", csv_text.parse_header("file_text"))
        .where(header != expected)
        .select(
            "file_id",
            "file_path",
            "layout.entity",
            array_join(array_except(expected, header), ",").alias("missing_columns"),
            array_join(
                F.filter(header, lambda name: ~array_contains(expected, name)), ","
            ).alias("extra_columns"),
            (
                array_intersect(header, expected) != array_intersect(expected, header)
            ).alias("reordered"),
        )
        # Deduplicate, since every chunk of a large file repeats its header.
        .distinct()
    )
