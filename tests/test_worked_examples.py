"""Test queries against hand-computed results on small synthetic datasets that cover boundary conditions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.frames import make_df, make_raw_df
from tests.messy_data import write_dataset
from wardlake.catalog import QUERIES
from wardlake.entities import ENTITIES, OBSERVATIONS, PATIENTS
from wardlake.identity.release import release_table
from wardlake.quality import gate, rejects
from wardlake.quality.stored_rules import run_stored_rules
from wardlake.sources.datasets import SCHEMAS

SECOND = 1 / 3600


def at_hour(hours: float | None) -> datetime | None:
    """Return the timestamp ``hours`` hours after 2026-03-01 00:00."""
    return None if hours is None else datetime(2026, 3, 1) + timedelta(hours=hours)


def day(offset: int) -> date:
    return at_hour(24 * offset).date()


def text(hours: float | None) -> str | None:
    return None if hours is None else at_hour(hours).isoformat()


def person(patient, born=None, city=None, landed=0, gender="female"):
    return "raw_patients", (
        patient,
        "Ann",
        "Stone",
        gender,
        born,
        city,
        "ehr_a",
        "patients.csv",
        at_hour(landed),
    )


def encounter_row(
    encounter_id,
    admit_hour,
    discharge_hour,
    patient="P1",
    encounter_type="inpatient",
    unit="ICU",
    provider="DR1",
):
    return "raw_encounters", (
        encounter_id,
        patient,
        provider,
        encounter_type,
        text(admit_hour),
        text(discharge_hour),
        unit,
        "a.csv",
        at_hour(0),
    )


def observation_row(
    observation_id,
    hours,
    value,
    code="heart_rate",
    unit="bpm",
    patient="P1",
    stay="E1",
    file="a.csv",
    landed=0,
):
    return "raw_observations", (
        observation_id,
        patient,
        stay,
        code,
        str(value),
        unit,
        text(hours),
        "False",
        file,
        at_hour(landed),
    )


def ingestion_log_row(log_id, day_offset, row_count=10, status="INGESTED", file=None):
    return "ingestion_log", (
        log_id,
        "site",
        file or f"patients_{log_id}.csv",
        at_hour(24 * day_offset),
        row_count,
        status,
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(query_name, *rows, **options):
        data_dir = tmp_path_factory.mktemp("example")
        for dataset in SCHEMAS:
            write_dataset(
                data_dir,
                dataset,
                [row for row_dataset, row in rows if row_dataset == dataset],
            )
        return QUERIES[query_name](spark, str(data_dir), **options)

    return run_query


def test_early_warning_scores_at_band_boundaries(run):
    score_bands = {
        ("heart_rate", "bpm"): {
            40: 3,
            41: 1,
            50: 1,
            51: 0,
            90: 0,
            91: 1,
            110: 1,
            111: 2,
            130: 2,
            131: 3,
        },
        ("spo2", "%"): {91: 3, 92: 2, 93: 2, 94: 1, 95: 1, 96: 0},
        ("resp_rate", "breaths/min"): {
            8: 3,
            9: 1,
            11: 1,
            12: 0,
            20: 0,
            21: 2,
            24: 2,
            25: 3,
        },
        ("temperature", "C"): {
            35: 3,
            35.1: 1,
            36: 1,
            36.1: 0,
            38: 0,
            38.1: 1,
            39: 1,
            39.1: 2,
            40: 2,
        },
        ("temperature", "F"): {
            95: 3,
            96.8: 1,
            97: 0,
            100.4: 0,
            100.6: 1,
            102.2: 1,
            104: 2,
        },
    }
    cases = [
        (f"{value} {vital}", value, *vital, score)
        for vital, band in score_bands.items()
        for value, score in band.items()
    ]
    scores = run(
        "early_warning_scores",
        *(observation_row(name, 0, *reading, stay=name) for name, *reading, _ in cases),
    )
    assert_same_rows(
        scores,
        [
            (name, 1, score, score, at_hour(0) if score == 3 else None)
            for name, *_, score in cases
        ],
    )


def test_early_warning_scores_sum_over_four_hour_window(run):
    rows = []
    for name, last_hour in (("in time", 4), ("expired", 4 + SECOND)):
        rows += [
            observation_row(f"{name} 1", 0, 120, stay=name),
            observation_row(f"{name} 2", 1, 93, "spo2", "%", stay=name),
        ]
        rows += [
            observation_row(f"{name} 3", last_hour, 38.5, "temperature", "C", stay=name)
        ]
    assert_same_rows(
        run("early_warning_scores", *rows),
        [("in time", 3, 5, 5, at_hour(4)), ("expired", 3, 4, 3, None)],
    )


def test_readmission_is_after_discharge_and_within_720_hours(run):
    rows = (
        encounter_row("E1", 0, 10),
        encounter_row("E2", 10, None),
        encounter_row("E3", 730, 731),
        encounter_row("E4", 1451 + SECOND, 1452),
    )
    result = run("readmissions_30_day", *rows).select(
        "encounter_id", "readmission_id", "hours_to_readmission"
    )
    assert_same_rows(
        result, [("E1", "E3", 720.0), ("E3", None, None), ("E4", None, None)]
    )


def test_readmission_does_not_extend_index_admission_window(run):
    result = run(
        "index_admissions",
        encounter_row("E1", 0, 10),
        encounter_row("E2", 730, 900),
        encounter_row("E3", 730 + SECOND, 740),
    )
    assert_same_rows(
        result.drop("patient_id"),
        [("E1", True, "E1", 1), ("E2", False, "E1", 1), ("E3", True, "E3", 2)],
    )


def test_episode_gap_is_measured_from_latest_discharge(run):
    rows = (
        encounter_row("E1", 0, 50),
        encounter_row("E2", 1, 2, provider="DR2"),
        encounter_row("E3", 56, 60),
        encounter_row("E4", 66 + SECOND, 70),
    )
    expected = [
        ("E1", "P1", at_hour(0), at_hour(60), 3, 2),
        ("E4", "P1", at_hour(66 + SECOND), at_hour(70), 1, 1),
    ]
    assert_same_rows(run("care_episodes", *rows), expected)


def test_emergency_visit_window_end_is_exclusive(run):
    visits = {"P1": (0, 0, 720 - SECOND, 2000), "P2": (0, 1, 720)}
    rows = [
        encounter_row(f"{patient_id} {n}", t, None, patient_id, "emergency")
        for patient_id, times in visits.items()
        for n, t in enumerate(times)
    ]
    assert_same_rows(
        run("frequent_emergency_patients", *rows), [("P1", 3, at_hour(0), 4)]
    )


def test_percentiles_interpolate_and_discharge_estimates_round_up(run):
    rows = [encounter_row(f"E{hours}", 0, hours) for hours in (1, 1.5, 3.5, 10)]
    rows += [encounter_row("reversed", 5, 4), encounter_row("open", 7, None)]
    assert_same_rows(
        run("length_of_stay_percentiles", *rows),
        [("inpatient", "ICU", 4, 4.0, 2.5, 8.05, 9.805, 10.0)],
    )
    estimates = run(
        "estimate_missing_discharges",
        *rows,
        encounter_row("no peers", 7, None, unit="Lab"),
    )
    assert_same_rows(
        estimates,
        [
            ("open", at_hour(7), 4, 2, at_hour(9)),
            ("no peers", at_hour(7), 0, None, None),
        ],
    )


def test_expected_outcomes_are_stratified_by_age(run):
    patients = (
        person("P1", "1956-03-01"),
        person("P2", "1950-01-01"),
        person("P3", "1956-03-02"),
    )
    stays = (
        encounter_row("E1", 0, 10),
        encounter_row("E2", 0, 30, "P2", provider="DR2"),
        encounter_row("E3", 0, 5, "P3", provider="DR2"),
    )
    outcomes = run(
        "case_mix_adjusted_outcomes", *patients, *stays, encounter_row("E4", 100, None)
    )
    assert_same_rows(
        outcomes,
        [
            ("DR1", 1, 10.0, 20.0, 0.5, 1, 0.5, 2.0),
            ("DR2", 2, 35.0, 25.0, 1.4, 0, 0.5, 0.0),
        ],
    )


def test_rolling_baseline_covers_24_hours_and_excludes_current_timestamp(run):
    rows = (
        observation_row("O1", 0, 60),
        observation_row("O2", 24, 80),
        observation_row("O3", 24, 100),
        observation_row("O4", 24 + SECOND, 70),
    )
    expected = [
        ("O1", 60.0, 0, None),
        ("O2", 80.0, 1, 60.0),
        ("O3", 100.0, 1, 60.0),
        ("O4", 70.0, 2, 90.0),
    ]
    assert_same_rows(
        run("vitals_rolling_baseline", *rows, observation_row("fault", 1, 999)),
        expected,
    )


def test_sustained_high_heart_rate_tolerates_invalid_reading_and_six_hour_gap_but_ends_at_120(
    run,
):
    series = [
        (0, 121),
        (3, 999),
        (6, 150),
        (12, 130),
        (13, 120),
        (14, 130),
        (15, 130),
        (21 + SECOND, 130),
    ]
    episodes = run(
        "sustained_high_heart_rate",
        *(observation_row(f"O{n}", *reading) for n, reading in enumerate(series)),
    )
    assert_same_rows(episodes, [("O0", "P1", at_hour(0), at_hour(12), 3, 150.0)])


def test_hourly_heart_rate_is_forward_filled_for_four_hours(run):
    series = run(
        "hourly_heart_rate_series",
        observation_row("O1", 0, 60),
        observation_row("O2", 1 - SECOND, 80),
        observation_row("O3", 6, 90),
    )
    filled_rows = [(at_hour(hour), 0, 70.0, hour) for hour in (1, 2, 3, 4)]
    assert_same_rows(
        series.drop("encounter_id"),
        [(at_hour(0), 2, 70.0, 0), *filled_rows, (at_hour(6), 1, 90.0, 0)],
    )


def test_latest_vitals_and_encounter_summary(run):
    rows = (
        observation_row("O9", 1, 300),
        observation_row("O2", 2, 301),
        observation_row("O3", 2, 0),
        encounter_row("E1", 0, 5),
        encounter_row("E2", 0, 5),
    )
    assert_same_rows(
        run("latest_vitals", *rows),
        [("P1", "heart_rate", 3, "O3", at_hour(2), 0.0, "bpm", at_hour(2), 301.0)],
    )
    summary = run("encounter_vitals", *rows).select(
        "encounter_id", "observation_count", "avg_heart_rate"
    )
    assert_same_rows(summary, [("E1", 3, 150.0), ("E2", 0, None)])


def test_unlinked_observation_is_attributed_when_exactly_one_encounter_matches(run):
    readings = (
        observation_row(f"O{hours}", hours, 70, stay=None) for hours in (0, 10, 20, 21)
    )
    stays = (
        encounter_row("E1", 0, 10),
        encounter_row("E2", 10, 20),
        encounter_row("E3", 0, None),
    )
    result = run("attribute_unlinked_observations", *stays, *readings)
    assert_same_rows(
        result.drop("patient_id"),
        [("O0", 1, "E1"), ("O10", 2, None), ("O20", 1, "E2"), ("O21", 0, None)],
    )


def test_unit_transitions_care_paths_and_timeline_order(run):
    rows = (
        encounter_row("E1", 0, 6, unit="ER"),
        encounter_row("E2", 5, 8),
        encounter_row("E3", 12, None, unit="ER"),
        encounter_row("E4", 13, 13, unit="ER"),
    )
    transitions = [
        ("ER", "ICU", 1, 0.5, 0.0),
        ("ICU", "ER", 1, 1.0, 4.0),
        ("ER", "ER", 1, 0.5, None),
    ]
    assert_same_rows(run("unit_transitions", *rows), transitions)

    paths = run(
        "frequent_care_paths", *rows, encounter_row("E5", 0, 1, "P2")
    ).selectExpr("concat_ws(' ', *)")
    expected_paths = [
        "ER ICU",
        "ER ER",
        "ICU ER",
        "ER ICU ER",
        "ER ER ER",
        "ICU ER ER",
        "ER ICU ER ER",
    ]
    assert_same_rows(paths, [(f"{path} 1 0.5",) for path in expected_paths])

    timeline = run(
        "patient_timelines",
        rows[3],
        observation_row("A", 13, 70),
        observation_row("B", 12, 70),
    )
    events = [
        ("observation", "B", 1, None),
        ("admit", "E4", 2, 3600.0),
        ("observation", "A", 3, 0.0),
    ]
    assert_same_rows(
        timeline.drop("patient_id", "event_time"),
        [*events, ("discharge", "E4", 4, 0.0)],
    )


def test_census_treats_discharge_time_as_exclusive(run):
    census = run(
        "unit_daily_census",
        encounter_row("E1", 12, 24),
        encounter_row("E2", 24, 30),
        encounter_row("E3", 30, 31),
        encounter_row("E4", 73, 74),
    )
    daily_metrics = [
        (1, 0, 0, 1, 12.0),
        (2, 3, 1, 1, 7.0),
        (0, 0, 0, 0, 0.0),
        (1, 1, 0, 1, 1.0),
    ]
    assert_same_rows(
        census,
        [
            ("ICU", day(offset), *metrics)
            for offset, metrics in enumerate(daily_metrics)
        ],
    )


def test_exposure_propagates_only_forward_in_time(run):
    stays = {
        "P1": (0, 10),
        "left before": (0, 5),
        "P2": (8, 20),
        "P3": (10, 12),
        "came after": (20, 30),
    }
    fever = observation_row("O1", 5, 38.5, "temperature", "C")
    exposed = run(
        "exposure_tracing",
        fever,
        *(
            encounter_row(patient_id, *times, patient_id)
            for patient_id, times in stays.items()
        ),
    )
    assert_same_rows(
        exposed, [("P1", 0, at_hour(5)), ("P2", 1, at_hour(8)), ("P3", 2, at_hour(10))]
    )


def test_detects_time_violations_encounter_mismatches_and_orphan_references(run):
    rows = [
        person("P1", "2026-03-02"),
        encounter_row("E1", 23, 30),
        encounter_row("E2", 30, 40),
        encounter_row("E3", 38, 39),
        encounter_row("E4", 60, 57),
    ]
    rows += [
        observation_row("O1", 30, 70),
        observation_row("O2", 23 - SECOND, 70),
        observation_row("O3", 25, 70, patient="p1"),
    ]
    violations = [
        ("E1", "before_birth", "P1", 1.0),
        ("E3", "overlap", "P1", 2.0),
        ("E4", "reversed", "P1", 3.0),
    ]
    assert_same_rows(run("stay_time_violations", *rows), violations)
    mismatches = [
        ("O2", "E1", "P1", "P1", False, True, False),
        ("O3", "E1", "p1", "P1", True, False, False),
    ]
    assert_same_rows(run("observation_encounter_mismatches", *rows), mismatches)
    assert_same_rows(
        run("orphan_references", *rows),
        [("observations.patient_id", "p1", 1, at_hour(25), at_hour(25))],
    )


def test_repairs_malformed_ids_and_detects_header_drift(run):
    repairs = {
        "p12": "P000012",
        "P00-0012": "P000012",
        "P01234567": "P1234567",
        "X12": None,
    }
    result = run("repair_id_formats", *map(person, [*repairs, " P000012 ", "P1234567"]))
    assert_same_rows(result.select("found_id", "proper_id"), repairs.items())

    headers = [
        ",".join(PATIENTS.columns),
        "given_name,patient_id,family_name,gender,birth_date,City,source_system",
    ]
    drift = run(
        "csv_header_drift",
        *(
            ("landing_files", (n, "patients.csv", at_hour(0), h))
            for n, h in enumerate(headers)
        ),
    )
    assert_same_rows(drift, [(1, "patients.csv", "patients", "city", "City", True)])


def test_single_value_widens_inferred_type_and_formatting_differences_do_not_conflict(
    run,
):
    files = {
        "integer": ["70", " -1 "],
        "double": ["70", "70.0"],
        "string": ["70", "ERR"],
    }
    rows = [
        observation_row(name, 0, value, file=name)
        for name, values in files.items()
        for value in values
    ]
    inferred = run("infer_csv_column_types", *rows).where(
        "column_name = 'observation_value'"
    )
    assert_same_rows(inferred.select("source_file", "inferred_type"), zip(files, files))
    conflicts = [
        ("observations", name, 2, 2, "observation_value")
        for name in ("integer", "string")
    ]
    assert_same_rows(run("conflicting_duplicates", *rows), conflicts)


def test_quarantined_rows_preserve_raw_fields(run, lake):
    reasons = {
        observation_row(None, 0, 70): "null_id",
        observation_row("O1", 0, 70, patient=None): "null_patient",
        observation_row(" O1 ", 0, "70.0", landed=1): "repeat",
        observation_row("O1", 0, "ERR"): "conflict",
    }
    run("quarantine_rejected_rows", observation_row("O1", 0, 70), *reasons, lake=lake)
    assert_same_rows(
        rejects.quarantine(lake, OBSERVATIONS).read(),
        [(*row, reason) for (_, row), reason in reasons.items()],
    )


def test_quality_gate_accepts_one_percent_invalid_rows_and_preserves_earlier_deliveries(
    run, lake
):
    def make_delivery(file_name, row_count, invalid_count):
        return [
            observation_row(
                f"O{n}", 0, 999 if n < invalid_count else 70, file=file_name
            )
            for n in range(row_count)
        ]

    def count_rows_by_file(get_table):
        return dict(get_table(lake).read().groupBy("source_file").count().collect())

    run(
        "gate_observation_deliveries",
        *make_delivery("a", 100, 1),
        *make_delivery("b", 99, 1),
        *make_delivery("c", 1, 1),
        lake=lake,
    )
    assert count_rows_by_file(gate.published_observations) == {"a": 100}
    assert_same_rows(
        gate.held_deliveries(lake).read(),
        [row for _, row in make_delivery("b", 99, 1) + make_delivery("c", 1, 1)],
    )

    run(
        "gate_observation_deliveries",
        *make_delivery("c", 3, 0),
        *make_delivery("d", 2, 0),
        lake=lake,
    )
    assert count_rows_by_file(gate.published_observations) == {"a": 100, "c": 3, "d": 2}
    assert count_rows_by_file(gate.held_deliveries) == {"b": 99}


def test_stored_rules_are_evaluated_in_multiple_passes(spark):
    raw_df = make_raw_df(
        spark,
        OBSERVATIONS,
        *(
            (observation_id, "P1", None, None, value)
            for observation_id, value in zip("aabc", "0129")
        ),
    )
    rules = [
        (
            1,
            "soft",
            "observations",
            "between",
            "observation_value",
            0.0,
            2.0,
            None,
            0.75,
        ),
        (2, "soft", "observations", "row_count", None, 4.0, 4.0),
        (3, "hard", "observations", "unique", "observation_id"),
        (4, "hard", "observations", "in_set", "patient_id", None, None, ["P1"]),
        (5, "hard", "observations", "not_null", "no_such_column"),
    ]
    report = run_stored_rules(
        make_df(spark, SCHEMAS["quality_rules"], rules),
        {OBSERVATIONS: raw_df},
        rules_per_pass=2,
    )
    expected_soft = [(1, 4, 1, True), (2, 4, 0, True)]
    expected_hard = [(3, 4, 2, False), (4, 4, 0, True), (5, None, None, False)]
    assert_same_rows(
        report.drop("suite_name"),
        [(*row, True) for row in expected_soft]
        + [(*row, False) for row in expected_hard],
    )


def test_delivery_gaps_volume_anomalies_and_arrival_lateness(run):
    log = (
        ingestion_log_row(1, 0),
        ingestion_log_row(2, 1, file="patients_1.csv"),
        ingestion_log_row(3, 3),
        ingestion_log_row(4, 4, status="FAILED"),
    )
    gaps = [(day(1), day(2), 2, False), (day(4), day(4), 1, True)]
    assert_same_rows(run("delivery_gaps", *log).drop("source_name", "entity"), gaps)

    expected_volumes = [
        *[(30, "no_baseline")] * 7,
        (90, "normal"),
        (91, "spike"),
        (10, "normal"),
        (9, "drop"),
    ]
    volumes = run(
        "delivery_volume_anomalies",
        *(
            ingestion_log_row(n, n, row_count)
            for n, (row_count, _) in enumerate(expected_volumes)
        ),
    )
    assert_same_rows(volumes.select("delivered_rows", "verdict"), expected_volumes)

    arrivals = [
        observation_row(f"O{delay}", -delay, 70) for delay in (-1, 2, 48, 49)
    ] + [observation_row("O2", -2, 70, landed=99)]
    assert_same_rows(
        run("arrival_lateness", *arrivals), [(day(0), 4, 1, 1, 2.0, 49.0, 49.0)]
    )


def test_patient_history_versions_reverted_values_and_ignores_unchanged_records(run):
    rows = [
        person("P1", city=city, landed=10 * n)
        for n, city in enumerate(["Elmby", "Elmby", "Oakton", "Elmby"])
    ]
    history = run("patient_history", *rows).select(
        "version", "city", "valid_from", "valid_to"
    )
    assert_same_rows(
        history,
        [
            (1, "Elmby", at_hour(0), at_hour(20)),
            (2, "Oakton", at_hour(20), at_hour(30)),
            (3, "Elmby", at_hour(30), None),
        ],
    )
    stays = (
        encounter_row("E1", -5, None),
        encounter_row("E2", 20 - SECOND, None),
        encounter_row("E3", 20, None),
        encounter_row("E4", None, None),
    )
    versions = run("encounters_with_patient_as_of", *rows, *stays).select(
        "encounter_id", "version"
    )
    assert_same_rows(versions, [("E1", 1), ("E2", 1), ("E3", 2), ("E4", None)])


def test_research_extract_suppresses_small_groups_and_preserves_intervals(run, lake):
    cities = ["Elmby"] * 5 + ["Oakton"] * 4 + ["Portham"]
    patients = [
        person(f"P{n}", f"198{n}-01-01", city) for n, city in enumerate(cities)
    ] + [person("P99", "1990-01-01")]
    clinical_rows = (
        encounter_row("E1", 0, 9),
        observation_row("O1", 2, 70),
        encounter_row("E2", 0, 9, "unknown"),
        observation_row("O2", 2, 70, patient="unknown"),
    )
    overview = run(
        "pseudonymized_research_extract", *patients, *clinical_rows, lake=lake
    )

    groups = (
        release_table(lake, PATIENTS)
        .read()
        .groupBy("gender", "birth_decade", "city")
        .count()
    )
    assert_same_rows(
        groups,
        [
            ("female", 1980, "Elmby", 5),
            ("female", 1980, None, 5),
            (None, None, None, 1),
        ],
    )
    (shifted,) = overview.collect()
    assert at_hour(-24 * 365) <= shifted.admit_time <= at_hour(-24)
    assert shifted.last_observed - shifted.admit_time == timedelta(hours=2)
    stored_tables = [
        lake.spark.read.parquet(release_table(lake, entity).path).collect()
        for entity in ENTITIES
    ]
    assert list(map(len, stored_tables)) == [11, 1, 1]
    assert not {value for rows in stored_tables for row in rows for value in row} & {
        "Ann",
        "Stone",
        "P1",
        "E1",
        "DR1",
        "O1",
    }
