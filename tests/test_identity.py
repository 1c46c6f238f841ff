"""Tests for record linkage on registrations with known ground truth. All patients are synthetic."""

from __future__ import annotations

import random
import string
from datetime import date, timedelta
from itertools import combinations
from unittest.mock import Mock

import pytest

from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.frames import make_df
from wardlake.entities import PATIENTS
from wardlake.identity import linkage
from wardlake.identity.linkage import (
    COMPARISON_LEVELS,
    expand_links_to_pairs,
    probabilistic_linkage,
)


def make_registrations(num_people=1500, num_duplicates=200):
    """Generate one registration 'A<n>' per person, plus a perturbed duplicate 'B<n>' for the first `num_duplicates`."""
    rng = random.Random(1)
    given_names, family_names, cities = (
        ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]
        for count in (150, 400, 30)
    )
    rows = []
    for i in range(num_people):
        person = {
            "given_name": rng.choice(given_names),
            "family_name": rng.choice(family_names),
            "gender": rng.choice(["male", "female"]),
            "birth_date": date(1940, 1, 1) + timedelta(days=rng.randrange(25_000)),
            "city": rng.choice(cities),
        }
        rows.append({**person, "patient_id": f"A{i}", "source_system": "ehr_a"})
        perturbations = [
            {"given_name": person["given_name"][:-1].upper()},
            {
                "family_name": f"x{person['family_name'][1:]}",
                "city": rng.choice(cities),
            },
            {"birth_date": person["birth_date"] + timedelta(days=1)},
            {"city": None, "gender": person["gender"][0].upper()},
        ]
        if i < num_duplicates:
            rows.append(
                {
                    **person,
                    **rng.choice(perturbations),
                    "patient_id": f"B{i}",
                    "source_system": "ehr_b",
                }
            )
    return rows


def test_linkage_finds_injected_duplicates_without_labels(spark):
    scored_df, model = probabilistic_linkage(
        make_df(spark, PATIENTS.schema, make_registrations())
    )
    pairs = collect_records(scored_df)
    true_positives = sum(
        pair.patient_id_a[1:] == pair.patient_id_b[1:] for pair in pairs
    )
    assert true_positives >= 0.95 * 200 and true_positives >= 0.95 * len(pairs)
    assert all(0.5 <= pair.match_probability <= 1 for pair in pairs)

    equal = COMPARISON_LEVELS.index("equal")
    different = COMPARISON_LEVELS.index("different")
    assert (
        model.weights["birth_date"][equal]
        > model.weights["city"][equal]
        > model.weights["gender"][equal]
        > 0
    )
    assert all(weights[different] < 0 for weights in model.weights.values())


@pytest.mark.parametrize("namesake_prefix", ["Y", "ZZ"])
def test_finds_match_among_same_name_records_without_comparing_all_pairs(
    spark, namesake_prefix
):
    def make_row(patient_id, birth_date):
        return patient_id, "Ann", "Stone", "female", birth_date, "Elmby", "ehr_a"

    true_pair = [make_row("Z2", date(1988, 5, 1)), make_row("Z3", date(1988, 5, 2))]
    same_name = [
        make_row(f"{namesake_prefix}{n}", date(1900, 1, 1) + timedelta(days=97 * n))
        for n in range(300)
    ]
    scored_df, _ = probabilistic_linkage(
        make_df(spark, PATIENTS.schema, make_registrations() + true_pair + same_name), 0
    )
    pairs = {
        (row.patient_id_a, row.patient_id_b): row for row in collect_records(scored_df)
    }
    assert (
        pairs["Z2", "Z3"].birth_date_agreement == "close"
        and pairs["Z2", "Z3"].match_probability > 0.5
    )
    assert len(pairs) < 5 * len(same_name)


def test_record_with_null_birth_date_is_scored_against_all_same_name_records(spark):
    birth_dates = {
        "Z1": date(1950, 3, 9),
        "Z2": date(1988, 5, 1),
        "Z3": None,
        "Z4": date(2001, 11, 20),
    }
    rows = [
        (patient_id, "Ann", "Stone", "female", dob, "Elmby", "ehr_a")
        for patient_id, dob in birth_dates.items()
    ]
    scored_df, _ = probabilistic_linkage(
        make_df(spark, PATIENTS.schema, make_registrations() + rows), 0
    )
    null_dob_df = scored_df.where("birth_date_agreement = 'unknown'").select(
        "patient_id_a", "patient_id_b"
    )
    assert_same_rows(null_dob_df, [("Z1", "Z3"), ("Z2", "Z3"), ("Z3", "Z4")])


def test_misspelled_name_is_scored_against_all_correctly_spelled_records_across_cities(
    spark,
):
    group = [
        ("Z1", "Annika", "Elmby"),
        ("Z2", "Annika", "Portham"),
        ("Z3", "Anika", "Oakford"),
        ("Z4", "Anika", None),
    ]
    rows = [
        (patient_id, name, "Stone", "female", date(1988, 5, 1), city, "ehr_a")
        for patient_id, name, city in group
    ]
    scored_df, _ = probabilistic_linkage(
        make_df(spark, PATIENTS.schema, make_registrations() + rows), 0
    )
    fuzzy_matches_df = scored_df.where(
        "given_name_agreement = 'close' AND patient_id_a LIKE 'Z%'"
    )
    expected = [("Z1", "Z3"), ("Z1", "Z4"), ("Z2", "Z3"), ("Z2", "Z4")]
    assert_same_rows(fuzzy_matches_df.select("patient_id_a", "patient_id_b"), expected)


def test_all_pairs_within_group_are_scored(spark):
    cities = {"Z1": "Elmby", "Z2": "Portham", "Z3": "Oakford", "Z4": "Westwick"}
    rows = [
        (pid, "Ann", "Stone", "female", date(1988, 5, 1), city, "ehr_a")
        for pid, city in cities.items()
    ]
    scored_df, _ = probabilistic_linkage(
        make_df(spark, PATIENTS.schema, make_registrations() + rows)
    )
    pairs_df = scored_df.where("patient_id_a LIKE 'Z%'").select(
        "patient_id_a", "patient_id_b"
    )
    assert_same_rows(pairs_df, list(combinations(cities, 2)))


def test_large_block_membership_links_match_pairwise_links_and_model(spark):
    genders = ["female", "male", None]
    start = date(1900, 1, 1)
    large_block = [
        (
            f"Z{n:02}",
            "Ann",
            "Stone",
            genders[n % 3],
            start + timedelta(days=5 * (n // 3 + n // 20)),
            "Elmby",
            "ehr_a",
        )
        for n in range(60)
    ]
    patients_df = make_df(spark, PATIENTS.schema, make_registrations() + large_block)
    links_df, model = probabilistic_linkage(patients_df, 0)
    pairs_df, pairwise_model = probabilistic_linkage(patients_df, 0, crowd_size=100)

    ids = [patient_id for patient_id, *_ in large_block]
    block_pairs_df = pairs_df.where("patient_id_a LIKE 'Z%'").select(
        "patient_id_a", "patient_id_b"
    )
    assert_same_rows(block_pairs_df, list(combinations(ids, 2)))
    assert_same_rows(
        links_df.where("group_a IS NOT NULL").select("patient_id_a"),
        list(zip(ids * len(genders))),
    )
    assert_same_rows(
        expand_links_to_pairs(links_df, patients_df),
        collect_rows(pairs_df.drop("group_a", "group_b")),
    )
    assert model == pairwise_model


def test_weights_are_fitted_on_exactly_the_scored_pairs(spark, monkeypatch):
    variants = [
        ("female", "Elmby"),
        ("female", "Elmby"),
        (None, "Elmby"),
        (None, "Elmby"),
        ("male", "Elmby"),
    ]
    variants += [
        ("female", "Elmbi"),
        ("female", "Portham"),
        (None, "Oakford"),
        ("male", None),
    ]
    rows = [
        (f"Z{n}", "Ann", "Stone", gender, date(1988, 5, 1), city)
        for n, (gender, city) in enumerate(variants)
    ]
    monkeypatch.setattr(linkage, "_fit", fit_spy := Mock(wraps=linkage._fit))
    scored_df, _ = probabilistic_linkage(
        make_df(spark, PATIENTS.schema, make_registrations() + rows), 0
    )
    patterns, counts = fit_spy.call_args.args[0]
    fit_rows = [
        (*(COMPARISON_LEVELS[i] for i in pattern), int(count))
        for pattern, count in zip(patterns, counts)
    ]
    assert_same_rows(
        scored_df.groupBy(
            *(f"{name}_agreement" for name in linkage.MAX_EDIT_DISTANCES)
        ).count(),
        fit_rows,
    )


def make_patients_with_placeholder_dob(spark, num_patients, family_name_expr):
    return spark.range(num_patients).selectExpr(
        "format_string('P%06d', id) AS patient_id",
        "'Unknown' AS given_name",
        f"{family_name_expr} AS family_name",
        "DATE '1900-01-01' AS birth_date",
        "string(NULL) AS city",
        "concat('ehr_', id % 2) AS source_system",
    )
