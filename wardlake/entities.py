"""The three entities delivered by care sites, with their silver schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]

# Source file and landing time of each raw row.
LINEAGE_SCHEMA: Schema = {"source_file": "string", "landed_at": "timestamp_ntz"}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type. The first column is its primary key, and ``time_column`` names its event time column."""

    name: str
    schema: Schema
    time_column: str

    @property
    def columns(self) -> list[str]:
        return list(self.schema)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def text_schema(self) -> Schema:
        """The raw schema, with every column as a string so that types never depend on file contents."""
        return dict.fromkeys(self.schema, "string")

    @property
    def warehouse_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def staging_view(self) -> str:
        return f"stg_{self.name}"


PATIENTS = Entity(
    "patients",
    {
        "patient_id": "string",
        "given_name": "string",
        "family_name": "string",
        "gender": "string",
        "birth_date": "date",
        "city": "string",
        "source_system": "string",
    },
    time_column="birth_date",
)

ENCOUNTERS = Entity(
    "encounters",
    {
        "encounter_id": "string",
        "patient_id": "string",
        "provider_id": "string",
        "encounter_type": "string",
        "admit_time": "timestamp_ntz",
        "discharge_time": "timestamp_ntz",
        "hospital_unit": "string",
    },
    time_column="admit_time",
)

OBSERVATIONS = Entity(
    "observations",
    {
        "observation_id": "string",
        "patient_id": "string",
        "encounter_id": "string",
        "observation_code": "string",
        "observation_value": "double",
        "unit": "string",
        "effective_time": "timestamp_ntz",
        "abnormal_flag": "boolean",
    },
    time_column="effective_time",
)

ENTITIES = (PATIENTS, ENCOUNTERS, OBSERVATIONS)
