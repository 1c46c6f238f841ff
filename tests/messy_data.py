"""Generate small, adversarial versions of the input datasets.

All data is synthetic, including the names and the deliberately corrupted text. Values come from low-cardinality
domains, so ties, duplicates and boundary values are common. The data is also skewed: one hot patient, encounter,
provider, timestamp, file and job each account for about a third of the rows.
"""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.entities import ENCOUNTERS, ENTITIES, OBSERVATIONS, PATIENTS, Entity
from wardlake.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# This time falls in the DST gap in New York, the test session's time zone.
_DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)
_BAD_TIMES = [
    "2026-02-30T01:00:00",
    "2026-03-01T25:00:00",
    "2026-03-01T24:00:00",
    "03/14/2026 08:05",
    "N/A",
    "2026",
]
_BIRTH_DATES = [
    "1980-02-29",
    "1980-02-29T10:00:00",
    "1996-03-08",
    "1996-03-09",
    "2026-03-09",
    "1950-01-01",
]
_VALUES = [
    "120",
    "121",
    "130.0",
    "1.3e2",
    "300",
    "150",
    "0",
    "36.25",
    "38.5",
    "98.69",
    "+98.87",
    ".35",
]

EDGE_CASE_TEXTS = [
    'say "hi"',
    "a,b",
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "back\\slash",
    "ends\\",
    '\\"',
    '"',
    "#hash",
    "tab\t",
    " nbsp",
    "Ünï",
    "Жук",
    "かな",
    "\U0001f600",
    "￮",
    "it's",
    "${x}",
    "null",
    "\\N",
]


def write_dataset(
    data_dir: Path, name: str, rows: Sequence[Sequence], part: str | None = None
) -> None:
    """Write rows as a single Parquet file or, if ``part`` is given, as a part file in the dataset directory."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in SCHEMAS[name].items()}
    )
    path = data_dir / f"{name}.parquet"
    if part is not None:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class MessyData:
    """Seeded generator of rows for every input dataset."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.datasets = {
            "raw_patients": self._raw(PATIENTS, 260),
            "raw_encounters": self._raw(ENCOUNTERS, 800),
            "raw_observations": self._raw(OBSERVATIONS, 1500),
            "landing_files": [self._landing_file(i) for i in range(60)],
            "patient_documents": [
                (i, f"{i % 7}.json", self._landed(), self._document())
                for i in range(150)
            ],
            "ingestion_log": [self._log_entry(i) for i in range(300)],
            "raw_file_registry": [self._registration(i) for i in range(60)],
            "job_runs": [self._job_run(i) for i in range(200)],
            "quality_rules": [self._rule(i) for i in range(90)],
        }

    def write(self, data_dir: Path) -> str:
        for name, rows in self.datasets.items():
            write_dataset(data_dir, name, rows)
        return str(data_dir)

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _hot(self, hot_value, other_value):
        return hot_value if self.random.random() < 1 / 3 else other_value

    def _rarely(self, default, *edge_cases):
        return self._pick(*edge_cases) if self.random.random() < 0.06 else default

    def _id(self, prefix: str, width: int, cardinality: int) -> str:
        number = self._hot(0, self.random.randrange(cardinality))
        valid_id = f"{prefix}{number:0{width}d}"
        return self._rarely(
            valid_id,
            valid_id.lower(),
            f"{prefix}{number}",
            f"{valid_id}\t",
            f"{valid_id}12",
            f"X-{number}",
        )

    def _instant(self) -> datetime:
        start = self._pick(datetime(2026, 1, 1), _DST_GAP_TIME, datetime(2026, 5, 30))
        hours = (
            self._pick(0, 0, 720, 1440)
            + self._pick(0, 0, 24, 48, 168)
            + self._pick(0, 0.5, 1, 3, 6, 12)
        )
        microseconds = self._pick(0, 0, 0, 1, -1, 500000)
        return self._hot(
            _DST_GAP_TIME, start + timedelta(hours=hours, microseconds=microseconds)
        )

    def _spelled(self, timestamp: datetime) -> str:
        return self._rarely(
            timestamp.isoformat(self._pick("T", " ")),
            timestamp.date().isoformat(),
            *_BAD_TIMES,
        )

    def _landed(self) -> datetime:
        return self._pick(
            self._instant(),
            self._instant(),
            datetime(2026, 6, 24),
            datetime(2026, 6, 27),
        )

    def _fields(self, entity: Entity) -> list[str | None]:
        patient_id = self._id("P", 6, 90)
        encounter_id = self._id("E", 7, 500)
        if entity is PATIENTS:
            given = self._pick(
                "Ann", "ANN", "Anne", "Anna-Lena", "Bo", "Жора", "жора", "Жо\U0001f600а"
            )
            family = self._pick(
                "Stone", "stone", "Stoen", "Stein", "Marsh", "Marsch", "Oak", "Elm"
            )
            birth_date = self._pick(*_BIRTH_DATES)
            city = self._hot("Portham", self._pick(*EDGE_CASE_TEXTS))
            gender = self._pick("male", "female", "F")
            source_system = self._pick("ehr_a", "ehr_b")
            fields = [
                patient_id,
                given,
                family,
                gender,
                self._rarely(birth_date, *_BAD_TIMES),
                city,
                source_system,
            ]
        elif entity is ENCOUNTERS:
            admitted_at = self._instant()
            discharged_at = admitted_at + timedelta(
                hours=self._pick(
                    -1, 0, 0.5, 0.5, 1, 1, 6, 21.5, 24, self._rarely(48, 900)
                )
            )
            encounter_type = self._pick(
                "inpatient", "inpatient", "outpatient", "emergency", "Emergency"
            )
            unit = self._rarely(self._pick("ICU", "ER", "Lab"), *EDGE_CASE_TEXTS[:5])
            provider_id = self._id("DR", 4, 12)
            fields = [
                encounter_id,
                patient_id,
                provider_id,
                encounter_type,
                self._spelled(admitted_at),
                self._spelled(discharged_at),
                unit,
            ]
        else:
            vitals = (
                ("heart_rate", "bpm"),
                ("spo2", "%"),
                ("resp_rate", "breaths/min"),
                ("temperature", "C"),
            )
            code, unit = self._pick(*vitals, vitals[0], ("temperature", "f"))
            base_value = self._pick(*_VALUES)
            value = self._rarely(
                base_value,
                "-1",
                "999",
                "NaN",
                "ERR",
                "37,5",
                "1e999",
                "1d",
                "Infinity",
                "0x1F",
                "7\t",
            )
            flag = self._rarely(
                self._pick("True", "False", "TRUE", "false"), "yes", "1", "t"
            )
            observation_id = self._id("O", 8, 2500)
            fields = [
                observation_id,
                patient_id,
                encounter_id,
                code,
                value,
                unit,
                self._spelled(self._instant()),
                flag,
            ]
        return [
            self._rarely(field, None, None, "", "  ", f" {field}", f"{field}  ")
            for field in fields
        ]

    def _file_name(self, entity: Entity) -> str:
        return f"{entity.name}_{self._hot(0, self.random.randrange(25))}.csv"

    def _raw(self, entity: Entity, count: int) -> list[tuple]:
        rows = [
            (*self._fields(entity), self._file_name(entity), self._landed())
            for _ in range(count)
        ]
        redelivered = [
            (*row[:-2], self._file_name(entity), self._landed())
            for row in self.random.sample(rows, count // 10)
        ]
        rows += redelivered + self.random.sample(rows, count // 20) + rows[:1] * 20
        self.random.shuffle(rows)
        return rows

    def _landing_file(self, file_id: int) -> tuple:
        entity = self._pick(*ENTITIES)
        buffer = io.StringIO()
        cols = entity.columns
        header = self._pick(
            cols, cols, cols[::-1], cols[:-1], [*cols, "note", "note"], [cols[1], *cols]
        )
        quoting = self._pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        line_end = self._pick("\n", "\r\n")
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
        buffer.write(self._pick("", "", "﻿", line_end))
        writer.writerow(header)
        for _ in range(self._pick(0, 3, 12, 12)):
            values = dict(
                zip(cols, self._fields(entity)), note=self._pick(*EDGE_CASE_TEXTS)
            )
            record = [values[name] for name in header]
            writer.writerow(self._rarely(record, record[:-2], [*record, "surplus"]))
            buffer.write(self._rarely("", line_end, f"  {line_end}"))
        name = self._file_name(entity)
        edge_case_names = (
            f"old/{name}",
            f"{name}.bak",
            name.upper(),
            ".csv",
            ".lock",
            "READY",
            "trailing.",
        )
        content = self._pick(
            buffer.getvalue(), buffer.getvalue().removesuffix(line_end)
        )
        path = self._pick(name, name, name, self._pick(*edge_case_names))
        return file_id, path, self._landed(), self._rarely(content, "", " \n")

    def _document(self) -> str:
        patient_id, given, family, gender, birth_date, city, _ = self._fields(PATIENTS)
        name = {
            "given": self._rarely([given, "Second"], [], given, None),
            "family": family,
        }
        resource = {
            "resourceType": self._rarely(
                "Patient", "patient", " Patient", "Observation"
            ),
            "id": self._rarely(patient_id, 7, None),
            "name": self._rarely(
                [name, {"family": "Later"}],
                [],
                name,
                [None, name],
                ["text", name],
                [name, 3],
            ),
            "gender": gender,
            "birthDate": birth_date,
            "address": self._rarely(
                [{"city": city}], {"city": city}, '[{"city": "Quoted"}]', [[]]
            ),
            "extra": {"id": "nested"},
        }
        resource.pop(self._rarely("extra", *resource))
        text = json.dumps(
            resource, indent=self._pick(None, 2), ensure_ascii=self._pick(True, False)
        )
        malformed = self._pick(
            "", "null", text[:-1], f"{text} x", text * 2, f"[{text}]"
        )
        return self._pick(*[text] * 12, f" {text}\n", malformed)

    def _log_entry(self, entry_id: int) -> tuple:
        name = self._rarely(
            self._file_name(self._pick(*ENTITIES)), "manifest.json", "patients.csv"
        )
        landed_at = datetime(2026, 3, 1, 2, 30) + timedelta(
            days=self.random.randrange(50)
        )
        row_count = self._pick(None, 0, 3, 9, 9, 10, 27, 28, 40)
        return (
            entry_id,
            self._pick("north", "south"),
            name,
            landed_at,
            row_count,
            self._rarely("INGESTED", "FAILED"),
        )

    def _registration(self, entry_id: int) -> tuple:
        created_at = self._landed()
        return (
            entry_id,
            "north",
            f"bronze/{self._file_name(self._pick(*ENTITIES))}",
            "csv",
            created_at.date(),
            created_at,
        )

    def _job_run(self, index: int) -> tuple:
        started_at = self._instant()
        ended_at = self._rarely(
            started_at + timedelta(seconds=self._pick(-5, 0, 1.5, 7200)), None
        )
        job = self._hot("ingest", f"job{index % 9}")
        status = self._pick("SUCCESS", "FAILED", "FAILED", "RUNNING")
        error = self._pick(None, "", "timeout", "first\nsecond", "\nblank")
        return (
            f"{self.random.getrandbits(32):08x}-{index}",
            job,
            status,
            started_at,
            ended_at,
            self._pick(None, 0, 5),
            error,
        )

    def _rule(self, rule_id: int) -> tuple:
        entity = self._pick(*ENTITIES)
        rule_type = self._rarely(
            self._pick("not_null", "unique", "between", "in_set", "row_count"), "regex"
        )
        column = self._rarely(
            self._hot("observation_value", self._pick(*entity.columns)),
            None,
            "PATIENT_ID",
            "1; --",
        )
        bounds = self._pick(None, 0.0, 120.0), self._pick(None, 300.0, 1000.0)
        allowed_values = self._pick(
            None, [], ["male", "ICU", "bpm", "P000000", None], EDGE_CASE_TEXTS
        )
        mostly = self._pick(None, 0.0, 0.5, 0.95)
        table = self._rarely(entity.name, "beds")
        return (
            rule_id,
            f"suite{rule_id % 40}",
            table,
            rule_type,
            column,
            *bounds,
            allowed_values,
            mostly,
        )
