"""Convert between patient rows and nested JSON Patient resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from wardlake.functions.parsing import read_date

RESOURCE_SCHEMA = (
    "resourceType string, id string, name array<struct<given: array<string>, family: string>>, "
    "gender string, birthDate string, address array<struct<city: string>>"
)

DEMOGRAPHICS = ("given_name", "family_name", "gender", "birth_date", "city")


def to_resources(patients: DataFrame) -> DataFrame:
    """Convert each patient row to a Patient resource. Missing values remain null within the nested entries."""
    return patients.select(
        lit("Patient").alias("resourceType"),
        col("patient_id").alias("id"),
        array(
            struct(
                array("given_name").alias("given"), col("family_name").alias("family")
            )
        ).alias("name"),
        "gender",
        col("birth_date").cast("string").alias("birthDate"),
        array(struct("city")).alias("address"),
    )


def export_resources(
    patients: DataFrame, folder: str, limit: int | None = None
) -> None:
    """Overwrite ``<folder>/Patient`` with JSON Lines, avoiding the small files problem of one file per patient.

    If ``limit`` is set, export only that many patients, taking those with the lowest ids.
    """
    selected_patients = (
        patients if limit is None else patients.orderBy("patient_id").limit(limit)
    )
    to_resources(selected_patients).write.mode("overwrite").json(
        f"{folder}/Patient", ignoreNullFields=False
    )


def read_exported_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Patient resources written by ``export_resources``."""
    return spark.read.schema(RESOURCE_SCHEMA).json(f"{folder}/Patient", mode="FAILFAST")


def read_documents(documents: DataFrame) -> DataFrame:
    """Parse ``json_text`` and replace it with ``is_object``, ``resource_type`` and the patient columns.

    ``from_json`` would discard an entire array if one element were malformed. Casting a variant to the declared
    schema nulls only the affected field.
    """
    # Spark's JSON parsers stop after the first value. To detect trailing content, wrap the text in an array followed
    # by its own hash: the hash is the second element only if the text is exactly one JSON value.
    text_hash = xxhash64("json_text")
    wrapped_json = concat(
        lit("["), "json_text", lit(","), text_hash.cast("string"), lit("]")
    )
    is_single_value = try_variant_get("parsed", "$[1]", "bigint").eqNullSafe(text_hash)
    has_string_id = (
        schema_of_variant(try_variant_get("parsed", "$[0].id", "variant")) == "STRING"
    )
    first_name_entry = get("resource.name", 0)
    return (
        documents.withColumn("parsed", try_parse_json(wrapped_json))
        .withColumn(
            "resource", try_variant_get("parsed", "$[0]", f"struct<{RESOURCE_SCHEMA}>")
        )
        .select(
            *(name for name in documents.columns if name != "json_text"),
            (col("json_text").rlike(r"^\s*\{") & is_single_value).alias("is_object"),
            col("resource.resourceType").alias("resource_type"),
            when(has_string_id, trim("resource.id")).alias("patient_id"),
            trim(get(first_name_entry["given"], 0)).alias("given_name"),
            trim(first_name_entry["family"]).alias("family_name"),
            trim("resource.gender").alias("gender"),
            read_date(col("resource.birthDate")).alias("birth_date"),
            trim(get("resource.address", 0)["city"]).alias("city"),
        )
    )


def flatten_resources(documents: DataFrame) -> DataFrame:
    """Return one patient row per valid Patient document with an id, silently dropping all other documents."""
    parsed = read_documents(documents)
    patient_struct = struct(
        *(name for name in parsed.columns if name not in ("is_object", "resource_type"))
    )
    is_valid = (
        col("is_object") & (col("resource_type") == "Patient") & isnotnull("patient_id")
    )
    # Use a generator instead of a filter: predicate pushdown would repeat the JSON parsing for every condition.
    return parsed.select(inline(when(is_valid, array(patient_struct))))
