"""Column expressions that derive metadata from a landed file's ``file_path``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    when,
)

from wardlake.entities import ENTITIES, Entity


def is_top_level() -> Column:
    """Return whether the file is directly in the landing folder. Files in subfolders are not deliveries."""
    return ~col("file_path").contains("/")


def is_delivery_of(entity: Entity) -> Column:
    """Return whether the file is a CSV delivery for the given entity."""
    path = col("file_path")
    return is_top_level() & path.startswith(entity.name) & path.endswith(".csv")


def file_format() -> Column:
    """Return the file extension, or '' if the name has no dot or only a leading dot."""
    return regexp_extract("file_path", r"(?s)^.+\.([^.]*)\z", 1)


def object_path() -> Column:
    """Return the path recorded in the file registry."""
    return concat(lit("bronze/"), "file_path")


def stored_name() -> Column:
    """Return the file name used in bronze: the original name, or its SHA-256 hash if it is invalid or reserved."""
    path = col("file_path")
    reserved_names = ["", ".", "..", "_tables", *(entity.name for entity in ENTITIES)]
    is_invalid = (
        path.isin(reserved_names) | path.contains("\0") | (octet_length(path) > 255)
    )
    return when(is_invalid, sha2(path, 256)).otherwise(path)


def newest_first() -> list[Column]:
    """Return the sort order for delivery precedence: latest landing time first, then highest file ID."""
    return [desc("landed_at"), desc("file_id")]
