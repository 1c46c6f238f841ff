"""Shared feature engineering for the regression models, handling missing values and unseen categories."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, coalesce, col, lit, lower, when

from wardlake.functions.times import age_in_years, time_literal
from wardlake.operators.joins import salted_join
from wardlake.sources.scratch import checkpoint

AGE_FEATURES = ("age", "age_unknown")

# Ages above this come from placeholder birth dates.
_MAX_AGE = 110

# Hash buckets per categorical feature. Training time is cubic in the number of buckets.
_HASH_BUCKETS_PER_CATEGORY = 128


def with_age(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``AGE_FEATURES``: the age at admission, with missing or implausible values imputed as 0 and flagged."""
    birth_dates = checkpoint(patients.select("patient_id", "birth_date"))
    age = age_in_years("birth_date", "admit_time")
    return salted_join(
        encounters, birth_dates, ["patient_id"], "left", spread_by=["encounter_id"]
    ).select(
        *encounters.columns,
        when(age <= _MAX_AGE, age).otherwise(0).alias("age"),
        when(age <= _MAX_AGE, 0).otherwise(1).alias("age_unknown"),
    )


def normalize_category(column: str) -> Column:
    """Lowercase and trim a categorical column, since formatting varies by site. Nulls become empty strings."""
    return coalesce(lower(btrim(column, lit(" \t\N{NO-BREAK SPACE}"))), lit(""))


def with_split(stays: DataFrame, train_before: datetime) -> DataFrame:
    """Add ``split`` ('train' if discharged before ``train_before``, otherwise 'test') and checkpoint the result."""
    split = when(col("discharge_time") < time_literal(train_before), "train").otherwise(
        "test"
    )
    return checkpoint(stays.withColumn("split", split)).rows


def fit_and_save(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    path: str,
    neutral_label: float,
) -> PipelineModel:
    """Fit an estimator on the ``label`` column and save the pipeline to a new path for ``PipelineModel.load``.

    String features are hashed, which needs no extra pass over the data and handles categories unseen in training.
    If the training set is empty, as in a new lake, the model always predicts ``neutral_label``.
    """
    if train_df.isEmpty():
        warnings.warn(
            "there are no rows to learn from, so the model predicts a constant",
            stacklevel=2,
        )
        placeholder_df = train_df.sparkSession.range(1).select(
            lit(neutral_label).alias("label")
        )
        train_df = train_df.unionByName(
            placeholder_df, allowMissingColumns=True
        ).fillna(0)
    cat_cols = [
        name
        for name, data_type in train_df.dtypes
        if name in feature_cols and data_type == "string"
    ]
    numeric_cols = [name for name in feature_cols if name not in cat_cols]
    hasher = FeatureHasher(
        inputCols=cat_cols,
        outputCol="categories",
        numFeatures=_HASH_BUCKETS_PER_CATEGORY * len(cat_cols),
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "categories"], outputCol="features"
    )
    model = Pipeline(stages=[hasher, assembler, estimator]).fit(train_df)
    model.save(path)
    return model
