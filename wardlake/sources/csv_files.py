"""Read and write the care sites' CSV dialect: a header row, quotes escaped by doubling and multiline quoted fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.entities import Schema, to_ddl
from wardlake.session import csv_line_breaks

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read CSV files with an explicit schema, or infer one at the cost of a second scan.

    A header that does not match the schema fails the read instead of populating the wrong columns. In multiline mode,
    each file is read by a single task. If no quoted fields contain line breaks, set ``spark.wardlake.csvLineBreaks``
    to false so that Spark can split files across all cores.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=csv_line_breaks(spark), enforceSchema=False
    )
    return (
        reader.csv(path, inferSchema=True)
        if schema is None
        else reader.schema(to_ddl(schema)).csv(path)
    )


def write_csv(df: DataFrame, path: str, **options: str | int) -> None:
    """Overwrite ``path`` with UTF-8 CSV files, passing ``options`` to the writer. Null and '' become empty fields."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="", **options).csv(
        path
    )
