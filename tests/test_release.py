"""Tests for the storage and shuffle cost of a research release. All personal data and the secret are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.frames import make_df
from wardlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardlake.identity.release import encounter_overview, publish, release_table
from wardlake.sources.lake import Lake

NUM_READINGS = 20_000


def key(source_id):
    return sha256(f"secret:id:{source_id}".encode()).hexdigest()


@pytest.fixture(scope="module")
def release(splitting_spark, tmp_path_factory):
    lake = Lake(splitting_spark, str(tmp_path_factory.mktemp("release")))
    unmatched_observations = [
        ("O-a", "P1", None),
        ("O-b", "P1", "E3"),
        ("O-c", "P2", "E2"),
    ]
    rows_by_entity = {
        PATIENTS: [("P1",), ("P2",)],
        ENCOUNTERS: [("E1", "P1", "DR1"), ("E2", "P1", None)],
        OBSERVATIONS: [(f"O{i}", "P1", "E1") for i in range(NUM_READINGS)]
        + unmatched_observations,
    }
    publish(
        lake,
        *(
            make_df(splitting_spark, entity.schema, rows)
            for entity, rows in rows_by_entity.items()
        ),
        secret="secret",
    )
    return lake


def test_stored_pseudonym_size_is_close_to_32_bytes(release):
    files = Path(release_table(release, OBSERVATIONS).path).glob("*.parquet")
    assert 32 < sum(file.stat().st_size for file in files) / NUM_READINGS < 40


def test_pseudonyms_are_shuffled_once_as_binary_and_returned_as_strings(
    release, capsys
):
    overview_df = encounter_overview(release)
    overview_df.explain()
    plan = capsys.readouterr().out
    (patient_join_key,) = re.findall(r"SortMergeJoin \[[^]]*\], \[(\w+#\d+)", plan)
    assert re.search(rf"unhex\(patient_key#\d+, \w+\) AS {patient_join_key}\b", plan)
    expected = [
        (key("E1"), key("P1"), key("DR1"), NUM_READINGS),
        (key("E2"), key("P1"), None, 0),
    ]
    assert_same_rows(
        overview_df.select(
            "encounter_key", "patient_key", "provider_key", "observations"
        ),
        expected,
    )
