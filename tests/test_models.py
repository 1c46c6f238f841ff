"""Tests for the fitted models, evaluated on held-out data."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.compare import assert_same_rows, run_reference_sql, collect_rows
from tests.frames import make_df
from wardlake.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardlake.models import (
    forecast,
    length_of_stay,
    outliers,
    queries,
    readmission,
    segments,
)
from wardlake.plans.inputs import silver_rows

POINTS_SCHEMA = {"encounter_id": "int", **dict.fromkeys(outliers.VITALS, "double")}


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def test_readmission_risk_meets_holdout_auc_and_is_calibrated(spark, medium_dir):
    scored = to_pandas_df(queries.readmission_risk_model(spark, medium_dir))
    stays = (
        run_reference_sql(medium_dir, "readmissions_30_day")
        .to_pandas()
        .query("discharge_time < '2026-06-01'")
    )
    stays["split"] = np.where(stays.discharge_time < "2026-04-01", "train", "test")
    label_cols = ["encounter_id", "split", "readmitted"]
    assert_same_rows(scored[label_cols].values, stays[label_cols].values)

    train = scored.query("split == 'train'")
    test = scored.query("split == 'test'")
    margins = np.subtract.outer(
        test.risk[test.readmitted].values, test.risk[~test.readmitted].values
    )
    assert scored.risk.between(0, 1).all()
    assert (np.sign(margins).mean() + 1) / 2 >= 0.6
    assert abs(train.risk.mean() - train.readmitted.mean()) < 0.03


def test_readmission_features_do_not_leak_post_discharge_data(spark):
    stay = (
        "E1",
        "P1",
        "DR1",
        "inpatient",
        datetime(2026, 1, 1),
        datetime(2026, 1, 3),
        "ICU",
    )
    later_stay = ("E2", "P1", "DR1", "inpatient", datetime(2026, 1, 4), None, "ICU")
    reading = ("O1", "P1", "E1", "heart_rate", 90.0, "bpm", datetime(2026, 1, 2), False)
    later_reading = (
        "O2",
        "P1",
        "E1",
        "heart_rate",
        150.0,
        "bpm",
        datetime(2026, 1, 3, 1),
        True,
    )

    def build_features(stays, readings):
        tables = zip((PATIENTS, ENCOUNTERS, OBSERVATIONS), ([], stays, readings))
        features_df = readmission.discharge_features(
            *(make_df(spark, entity.schema, rows) for entity, rows in tables)
        )
        return features_df.toArrow().to_pylist()

    (at_discharge,) = build_features([stay], [reading])
    assert not at_discharge["readmitted"]
    assert build_features([stay, later_stay], [reading, later_reading]) == [
        {**at_discharge, "readmitted": True}
    ]


def test_length_of_stay_beats_median_baseline_and_scores_new_admissions(
    spark, medium_dir, tmp_path
):
    path = str(tmp_path / "model")
    types = (
        run_reference_sql(medium_dir, "clean_encounters")
        .select(["encounter_id", "encounter_type"])
        .to_pandas()
    )
    scored = to_pandas_df(
        queries.length_of_stay_model(spark, medium_dir, model_path=path)
    ).merge(types.fillna("none"))
    train = scored.query("split == 'train'")
    test = scored.query("split == 'test'")
    medians = train.groupby("encounter_type").actual_hours.median()
    baseline = test.encounter_type.map(medians).fillna(train.actual_hours.median())

    def mean_abs_log_error(predicted):
        return np.log(predicted / test.actual_hours).abs().mean()

    assert (scored.predicted_hours > 0).all()
    assert mean_abs_log_error(test.predicted_hours) <= 0.95 * mean_abs_log_error(
        baseline
    )

    unseen_df = make_df(
        spark,
        ENCOUNTERS.schema,
        [("E1", "P1", None, "house call", datetime(2026, 7, 1))],
    )
    features_df = length_of_stay.admission_features(
        make_df(spark, PATIENTS.schema, []), unseen_df
    )
    assert (
        0
        < length_of_stay.score(PipelineModel.load(path), features_df)
        .first()
        .predicted_hours
        < 1000
    )


def test_models_warn_and_predict_constant_without_training_data(spark, small_dir):
    with pytest.warns(UserWarning, match="no rows to learn from"):
        risks = to_pandas_df(
            queries.readmission_risk_model(
                spark, small_dir, train_before=datetime(1900, 1, 1)
            )
        ).risk
        hours = to_pandas_df(
            queries.length_of_stay_model(spark, small_dir, datetime(1900, 1, 1))
        ).predicted_hours
    assert risks.unique().tolist() == [0.5]
    assert hours.unique().tolist() == [pytest.approx(24, rel=1e-4)]


def test_readmission_risk_is_low_without_positive_labels(spark, tmp_path):
    admit_time = datetime(2026, 1, 1)
    stays = [
        (
            f"E{day}",
            f"P{day}",
            None,
            "inpatient",
            admit_time,
            admit_time.replace(day=day),
        )
        for day in range(1, 20)
    ]
    tables = zip((PATIENTS, ENCOUNTERS, OBSERVATIONS), ([], stays, []))
    features_df = readmission.discharge_features(
        *(make_df(spark, entity.schema, rows) for entity, rows in tables)
    )
    scored_df = readmission.backtest(
        features_df,
        str(tmp_path / "model"),
        datetime(2026, 1, 15),
        datetime(2026, 2, 1),
    )
    assert to_pandas_df(scored_df).risk.between(0, 0.01).all()


def test_segments_are_compact_and_deterministic(spark, medium_dir):
    result = to_pandas_df(queries.patient_segments(spark, medium_dir))
    summary = run_reference_sql(medium_dir, "patient_summary").select(
        ["patient_id", *segments.COUNT_COLUMNS]
    )
    assert_same_rows(result.drop(columns="segment").values, collect_rows(summary))

    points = np.log1p(result[list(segments.COUNT_COLUMNS)].values)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.3 * (points**2).sum()
    assert_same_rows(queries.patient_segments(spark, medium_dir), result.values)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, distinct):
    schema = {"patient_id": "int", **dict.fromkeys(segments.COUNT_COLUMNS, "bigint")}
    summary_df = make_df(
        spark, schema, [(i, min(i, distinct - 1), 7, 0) for i in range(200)]
    )
    segments_df = (
        segments.patient_segments(summary_df)
        .select("total_encounters", "segment")
        .distinct()
    )
    assert_same_rows(segments_df, [(i, i) for i in range(distinct)])


def test_forecast_beats_flat_baseline_without_data_leakage(spark, medium_dir):
    start = date(2026, 6, 1)
    encounters_df = silver_rows(spark, medium_dir, ENCOUNTERS)
    forecast_df = forecast.admissions_forecast(encounters_df, start)
    daily_forecast = to_pandas_df(forecast_df)
    stays = (
        run_reference_sql(medium_dir, "clean_encounters")
        .to_pandas()
        .dropna(subset=["hospital_unit", "admit_time"])
    )
    stays["day"] = stays.admit_time.dt.date
    assert len(daily_forecast) == 14 * stays[stays.day < start].hospital_unit.nunique()
    for row in daily_forecast.itertuples():
        admit_dates = stays.day[stays.hospital_unit == row.hospital_unit]
        assert row.actual_admissions == (admit_dates == row.forecast_day).sum()
        assert (
            row.baseline_admissions
            == admit_dates.between(date(2026, 5, 4), date(2026, 5, 31)).sum() / 28
        )

    def total_abs_error(predicted):
        return (predicted - daily_forecast.actual_admissions).abs().sum()

    assert (daily_forecast.forecast_admissions >= 0).all()
    assert total_abs_error(daily_forecast.forecast_admissions) <= 0.9 * total_abs_error(
        daily_forecast.baseline_admissions
    )
    history_only_forecast_df = forecast.admissions_forecast(
        encounters_df.where(f"admit_time < '{start}'"), start
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual_admissions"),
        forecast_df.drop("actual_admissions"),
    )


def test_outlier_scores_are_squared_mahalanobis_distances(spark, medium_dir):
    vitals = run_reference_sql(medium_dir, "encounter_vitals").to_pandas().dropna()
    centred = vitals[list(outliers.VITALS)].values - vitals[
        list(outliers.VITALS)
    ].values.mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(centred.T, bias=True)) * centred).sum(
        axis=1
    )
    expected = zip(
        vitals.encounter_id,
        scores.tolist(),
        (scores > outliers.OUTLIER_THRESHOLD).tolist(),
    )
    assert_same_rows(queries.vital_outlier_scores(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "points",
    [
        pytest.param([(i, i * i, i**3, 2**i) for i in range(4)], id="too few"),
        pytest.param([(i, i * i, i**3, 36.6) for i in range(20)], id="a constant"),
        pytest.param(
            [(i, i * i, i**3, 0.1 * i + 3) for i in range(20)], id="a linear dependence"
        ),
    ],
)
def test_outlier_scores_are_null_when_covariance_is_singular(spark, points):
    scored_df = outliers.vital_outlier_scores(
        make_df(spark, POINTS_SCHEMA, [(i, *point) for i, point in enumerate(points)])
    )
    assert_same_rows(scored_df, [(i, None, None) for i in range(len(points))])
