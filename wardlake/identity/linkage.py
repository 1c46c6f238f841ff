"""Probabilistic record linkage (Fellegi and Sunter, 1969), with weights learned by expectation-maximization.

Pairs of patient records are compared field by field. The u-probabilities (comparison level frequencies among
non-matches) are estimated from random pairs; the m-probabilities (among matches) are learned from unlabeled candidate
pairs. Spark aggregates both sets into counts of at most 4^5 comparison patterns, and the model is fit on those counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    equal_null,
    exists,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    lower,
    map_from_arrays,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlake.identity.duplicates import comparable
from wardlake.operators.joins import salted_join
from wardlake.operators.similarity import near_texts
from wardlake.session import run_concurrently
from wardlake.sources.scratch import Materialized, checkpoint

# Comparison fields, each with the maximum edit distance that counts as a close match.
MAX_EDIT_DISTANCES = {
    "given_name": 2,
    "family_name": 2,
    "birth_date": 1,
    "gender": 0,
    "city": 2,
}
COMPARISON_LEVELS = ["different", "close", "equal", "unknown"]
_DIFFERENT, _CLOSE, _EQUAL, _UNKNOWN = range(len(COMPARISON_LEVELS))

_IDENTIFYING_FIELDS = ("given_name", "family_name", "birth_date", "city")
_UNKNOWN_GENDER = "unknown"

# Random pairs sampled per record, and the approximate size of the hash bucket they are drawn from.
_STRANGERS, _BUCKET_SIZE = 8, 1000
_MAX_STEPS = 100_000
# Records sharing a spelling are joined per hash tile, which spreads skewed names across many tasks.
_NUM_TILES = 256

# Pair count for each comparison pattern.
_PatternCounts = dict[tuple[int, ...], int]


@dataclass(frozen=True)
class LinkageModel:
    """Match weights in bits per field and comparison level, and the prior log odds that two random records match."""

    weights: dict[str, list[float]]
    prior_weight: float


def probabilistic_linkage(
    patients: DataFrame, min_probability: float = 0.5, crowd_size: int = 32
) -> tuple[DataFrame, LinkageModel]:
    """Return likely duplicates with their comparison levels, match weight and probability, plus the fitted model.

    Each row is a pair unless ``group_a`` is set. When ``crowd_size`` or more distinct records agree on three
    identifying fields, pairs that differ on the fourth are encoded as group memberships, with one group per gender:
    ``patient_id_a`` belongs to ``group_a``, and the row's score applies to every member of ``group_b`` whose fourth
    field is neither equal nor close. Use ``expand_links_to_pairs`` to enumerate those pairs. ``crowd_size`` affects
    only this encoding, not the links found or the model.
    """
    records = checkpoint(_normalize_for_comparison(patients))
    profiles = checkpoint(
        records.rows.groupBy(_profile_struct()).agg(
            F.min("patient_id").alias("first_id")
        )
    )
    groups, members = _build_blocking_groups(_distinct_profiles(profiles))
    is_large_group = col("size") >= crowd_size
    candidates, random_pair_counts = run_concurrently(
        patients.sparkSession,
        [
            lambda: checkpoint(
                _compare_fields(
                    _generate_candidate_pairs(
                        records, profiles, members.where(~is_large_group)
                    )
                )
            ).rows,
            lambda: _count_patterns(_compare_fields(_sample_random_pairs(records))),
        ],
    )
    counts = _count_patterns_with_groups(candidates, groups)
    model = _fit(
        _as_arrays(counts),
        _as_arrays(random_pair_counts),
        records.count * (records.count - 1) / 2,
    )

    pairs = candidates.withColumns(
        {f"source_system_{side}": col(f"{side}.source_system") for side in "ab"}
    )
    links = pairs.drop("a", "b").unionByName(
        _build_group_memberships(members.where(is_large_group), records),
        allowMissingColumns=True,
    )
    match_weight = sum(
        get(lit(model.weights[name]), name) for name in MAX_EDIT_DISTANCES
    )
    scored = links.select(
        *(
            f"{name}_{side}"
            for name in ("patient_id", "source_system")
            for side in "ab"
        ),
        *(
            get(lit(COMPARISON_LEVELS), name).alias(f"{name}_agreement")
            for name in MAX_EDIT_DISTANCES
        ),
        match_weight.alias("match_weight"),
        (1 / (1 + F.pow(2.0, -(match_weight + model.prior_weight)))).alias(
            "match_probability"
        ),
        "group_a",
        "group_b",
    )
    return scored.where(col("match_probability") >= min_probability), model


def expand_links_to_pairs(links: DataFrame, patients: DataFrame) -> DataFrame:
    """Expand the ``probabilistic_linkage`` links for ``patients`` into explicit pairs. Quadratic in group size."""
    members = checkpoint(links.where("group_a IS NOT NULL")).rows
    columns = links.drop("group_a", "group_b").columns
    right_members = members.select(
        "patient_id_a", "source_system_a", "group_a", "group_b"
    )
    right_members = right_members.toDF(
        "patient_id_b", "source_system_b", "group_b", "group_a"
    )
    members = members.drop("patient_id_b", "source_system_b")
    pairs = salted_join(
        members, right_members, ["group_a", "group_b"], spread_by=["patient_id_a"]
    )
    pairs = checkpoint(pairs.where("patient_id_a < patient_id_b")).rows
    level_filters = [
        get(lit(COMPARISON_LEVELS), name) == col(f"{name}_agreement")
        for name in MAX_EDIT_DISTANCES
    ]
    expanded_pairs = reduce(
        DataFrame.where,
        level_filters,
        _compare_fields(_join_pair_records(pairs, _normalize_for_comparison(patients))),
    )
    return (
        links.where("group_a IS NULL")
        .select(columns)
        .union(expanded_pairs.select(columns))
    )


def _normalize_for_comparison(patients: DataFrame) -> DataFrame:
    gender = when(lower("gender").isin("m", "male"), "m").when(
        lower("gender").isin("f", "female"), "f"
    )
    return comparable(patients).withColumns(
        {"gender": gender, "birth_date": col("birth_date").cast("string")}
    )


def _profile_struct() -> Column:
    return struct(*MAX_EDIT_DISTANCES).alias("profile")


def _distinct_profiles(profiles: Materialized) -> DataFrame:
    return profiles.rows.selectExpr("first_id AS patient_id", "profile.*")


def _generate_candidate_pairs(
    records: Materialized, profiles: Materialized, members: DataFrame
) -> DataFrame:
    """Generate pairs ``a, b`` that agree on three identifying fields, or differ by a typo in one name.

    Exact duplicates on all comparison fields score identically, so the lowest ID represents them and the rest are
    paired only with it. When three fields agree, every pair that is equal or close on the fourth is found regardless
    of block size, and a record missing the fourth is paired with the whole block. Pairs that differ on the fourth
    are enumerated for the groups in ``members``.
    """
    distinct_profiles = _distinct_profiles(profiles)

    def find_exact_duplicates() -> DataFrame:
        record_profiles = records.rows.select("patient_id", _profile_struct())
        joined = salted_join(
            record_profiles, profiles.rows, ["profile"], spread_by=["patient_id"]
        )
        return joined.where("first_id != patient_id").select("first_id", "patient_id")

    pair_dfs = run_concurrently(
        records.rows.sparkSession,
        [
            find_exact_duplicates,
            lambda: _find_typo_pairs(distinct_profiles),
            lambda: _find_missing_field_pairs(distinct_profiles),
        ],
    )
    pair_dfs += [
        _self_join_on_keys(distinct_profiles, list(_IDENTIFYING_FIELDS)),
        _self_join_on_keys(members, ["group"]),
    ]
    pairs = checkpoint(
        reduce(DataFrame.union, pair_dfs)
        .distinct()
        .toDF("patient_id_a", "patient_id_b")
    ).rows
    return _join_pair_records(pairs, records.rows)


def _join_pair_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        side_records = records.select(
            col("patient_id").alias(f"patient_id_{side}"), struct("*").alias(side)
        )
        pairs = salted_join(
            pairs,
            side_records,
            [f"patient_id_{side}"],
            spread_by=["patient_id_a", "patient_id_b"],
        )
    return pairs


def _self_join_on_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return all ID pairs that agree on ``keys``. Each join key must be shared by only a few rows."""
    left, right = (rows.select(*keys, col("patient_id").alias(side)) for side in "ab")
    return left.join(right, keys).where("a < b").select("a", "b")


def _explode_blocking_keys(distinct_profiles: DataFrame) -> DataFrame:
    """Emit one row per blocking key of three non-null identifying fields.

    ``fixed`` holds the key values, ``loose`` names the excluded field, and ``lacks`` flags whether that field is null.
    """

    def build_blocking_key(excluded_field: str) -> Column:
        key_values = array(
            *(name for name in _IDENTIFYING_FIELDS if name != excluded_field)
        )
        return struct(
            lit(excluded_field).alias("loose"),
            key_values.alias("fixed"),
            isnull(excluded_field).alias("lacks"),
        )

    rows = distinct_profiles.select(
        "patient_id",
        "gender",
        inline(array(*map(build_blocking_key, _IDENTIFYING_FIELDS))),
    )
    return rows.where(~exists("fixed", isnull))


def _build_blocking_groups(distinct_profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group profiles that share three identifying fields and have a non-null fourth. Return group sizes and members."""
    rows = (
        _explode_blocking_keys(distinct_profiles)
        .where("NOT lacks")
        .fillna(_UNKNOWN_GENDER, ["gender"])
    )
    genders = ["f", "m", _UNKNOWN_GENDER]
    gender_counts = array(*(count_if(col("gender") == gender) for gender in genders))
    group_sizes = rows.groupBy("loose", "fixed").agg(
        concat_ws(":", "loose", F.min("patient_id")).alias("group"),
        F.count("*").alias("size"),
        map_from_arrays(lit(genders), gender_counts).alias("sizes"),
    )
    groups = checkpoint(group_sizes.where("size > 1"))
    return (
        groups.rows,
        checkpoint(
            salted_join(rows, groups, ["loose", "fixed"], spread_by=["patient_id"])
        ).rows,
    )


def _count_patterns_with_groups(
    candidates: DataFrame, groups: DataFrame
) -> _PatternCounts:
    """Count comparison patterns over the candidates and all within-group pairs, including those not enumerated.

    Pairs that differ on a group's fourth field are counted by subtracting the equal and close pairs from the total.
    Exact duplicates are left out of that subtraction because they are not group members.
    """

    def count_pairs(size: Column) -> Column:
        return shiftright(size * (size - 1), 1)

    female_count = col("sizes")["f"]
    male_count = col("sizes")["m"]
    counts_by_gender_level = {
        _EQUAL: count_pairs(female_count) + count_pairs(male_count),
        _DIFFERENT: female_count * male_count,
        _UNKNOWN: count_pairs(col("size")) - count_pairs(female_count + male_count),
    }
    is_exact_duplicate = equal_null(
        *(struct(*(f"{side}.{name}" for name in MAX_EDIT_DISTANCES)) for side in "ab")
    )
    counts = _count_patterns(candidates)
    enumerated_counts = _count_patterns(candidates.where(~is_exact_duplicate))
    for excluded_field, *totals in (
        groups.groupBy("loose")
        .agg(*map(F.sum, counts_by_gender_level.values()))
        .collect()
    ):
        for gender_level, total in zip(counts_by_gender_level, totals):
            different, close, equal = (
                tuple(
                    {excluded_field: level, "gender": gender_level}.get(name, _EQUAL)
                    for name in MAX_EDIT_DISTANCES
                )
                for level in (_DIFFERENT, _CLOSE, _EQUAL)
            )
            counts[different] = (
                total
                - enumerated_counts.get(close, 0)
                - enumerated_counts.get(equal, 0)
            )
    return counts


def _build_group_memberships(members: DataFrame, records: Materialized) -> DataFrame:
    """Build one row per member and per gender present in the rest of its group.

    Each row holds the comparison levels of the pairs that differ on the group's excluded field.
    """
    gender_a, gender_b = col("own"), col("other")
    gender_level = when(
        (gender_a == _UNKNOWN_GENDER) | (gender_b == _UNKNOWN_GENDER), _UNKNOWN
    ).when(gender_a == gender_b, _EQUAL)
    return (
        members.join(records.rows.select("patient_id", "source_system"), "patient_id")
        .withColumnRenamed("gender", "own")
        .select("*", explode("sizes").alias("other", "bearers"))
        .where(col("bearers") > (gender_a == gender_b).cast("int"))
        .select(
            *(col(name).alias(f"{name}_a") for name in ("patient_id", "source_system")),
            *(
                when(col("loose") == name, _DIFFERENT).otherwise(_EQUAL).alias(name)
                for name in _IDENTIFYING_FIELDS
            ),
            gender_level.otherwise(_DIFFERENT).alias("gender"),
            concat_ws(":", "group", gender_a).alias("group_a"),
            concat_ws(":", "group", gender_b).alias("group_b"),
        )
    )


def _find_typo_pairs(distinct_profiles: DataFrame) -> DataFrame:
    """Return all ID pairs with close spellings within a block. Match distinct spellings first, then join back to IDs."""
    block_members = checkpoint(
        _blocks(distinct_profiles).withColumn(
            "tile", pmod(F.hash("id"), lit(_NUM_TILES))
        )
    ).rows
    spellings = block_members.groupBy("block", "text").agg(
        sort_array(collect_set("tile")).alias("tiles")
    )
    pairs = near_texts(checkpoint(spellings).rows, col("block.edits"))
    for side in ("a", "b"):
        tiles = pairs.select(
            "*", f"{side}.text", explode(f"{side}.tiles").alias("tile")
        ).drop(side)
        ids = block_members.withColumnRenamed("id", side).hint("merge")
        pairs = tiles.join(ids, ["block", "text", "tile"]).drop("text", "tile")
    return pairs.select(least("a", "b"), greatest("a", "b"))


def _find_missing_field_pairs(distinct_profiles: DataFrame) -> DataFrame:
    """Return all ID pairs that agree on three identifying fields where either record is missing the fourth.

    Profiles missing that field can differ only by gender, so a block has at most three and the join scales linearly.
    """
    members = _explode_blocking_keys(distinct_profiles)
    incomplete_members = members.where("lacks").select(
        "loose", "fixed", col("patient_id").alias("other")
    )
    pairs = salted_join(
        members, incomplete_members, ["loose", "fixed"], spread_by=["patient_id"]
    ).where("patient_id != other")
    return pairs.select(least("patient_id", "other"), greatest("patient_id", "other"))


def _blocks(records: DataFrame) -> DataFrame:
    """Build fuzzy matching rows: the record ``id``, the exact-match ``block`` key, and the ``text`` to compare."""
    blocking_rules = [
        (fuzzy_field, set(_IDENTIFYING_FIELDS) - {fuzzy_field})
        for fuzzy_field in ("birth_date", "city")
    ]
    blocking_rules += [
        (fuzzy_field, set(_IDENTIFYING_FIELDS) - {fuzzy_field, "city"})
        for fuzzy_field in ("given_name", "family_name")
    ]

    def build_block_entry(fuzzy_field: str, exact_fields: set[str]) -> Column:
        max_edits = lit(MAX_EDIT_DISTANCES[fuzzy_field]).alias("edits")
        key_values = array(*sorted(exact_fields)).alias("fixed")
        return struct(
            struct(lit(fuzzy_field).alias("loose"), max_edits, key_values).alias(
                "block"
            ),
            col(fuzzy_field).alias("text"),
        )

    entries = inline(array(*(build_block_entry(*rule) for rule in blocking_rules)))
    block_members = records.select(col("patient_id").alias("id"), entries)
    return block_members.where(isnotnull("text") & ~exists("block.fixed", isnull))


def _sample_random_pairs(records: Materialized) -> DataFrame:
    """Sample pseudorandom pairs by pairing each record with the next few in its hash bucket."""
    bucket = pmod(xxhash64("patient_id"), lit(records.count // _BUCKET_SIZE + 1))
    sample_window = (
        Window.partitionBy(bucket)
        .orderBy(F.hash("patient_id"), "patient_id")
        .rowsBetween(1, _STRANGERS)
    )
    return (
        records.rows.select("patient_id", struct("*").alias("a"))
        .withColumn("others", collect_list("a").over(sample_window))
        .select("a", explode("others").alias("b"))
    )


def _compare_fields(pairs: DataFrame) -> DataFrame:
    """Add each field's comparison level as an index into ``COMPARISON_LEVELS``."""

    def get_comparison_level(a: Column, b: Column, max_edits: int) -> Column:
        return (
            when(a.isNull() | b.isNull(), _UNKNOWN)
            .when(a == b, _EQUAL)
            .when(levenshtein(a, b, threshold=max_edits) > 0, _CLOSE)
            .otherwise(_DIFFERENT)
        )

    return pairs.withColumns(
        {
            name: get_comparison_level(col(f"a.{name}"), col(f"b.{name}"), max_edits)
            for name, max_edits in MAX_EDIT_DISTANCES.items()
        }
    )


def _count_patterns(compared_pairs: DataFrame) -> _PatternCounts:
    return {
        row[:-1]: row[-1]
        for row in compared_pairs.groupBy(*MAX_EDIT_DISTANCES).count().collect()
    }


def _as_arrays(counts: _PatternCounts) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted((*pattern, count) for pattern, count in counts.items() if count)
    table = np.array(rows, dtype=np.int64).reshape(-1, len(MAX_EDIT_DISTANCES) + 1)
    return table[:, :-1], table[:, -1]


def _estimate_level_probabilities(
    patterns: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate smoothed comparison level probabilities per field, ignoring pairs where the field is unknown."""
    totals = (
        np.array(
            [
                np.bincount(field_levels, counts, len(COMPARISON_LEVELS))[:_UNKNOWN]
                for field_levels in patterns.T
            ]
        )
        + 0.5
    )
    return totals / totals.sum(axis=1, keepdims=True)


def _fit(
    candidates: tuple[np.ndarray, np.ndarray],
    strangers: tuple[np.ndarray, np.ndarray],
    all_pairs: float,
) -> LinkageModel:
    """Fit the model by expectation-maximization, with u-probabilities from the random pairs in ``strangers``.

    Non-candidate pairs are treated as non-matches, so the prior is computed over all pairs.
    """
    patterns, counts = candidates
    u_probabilities = _estimate_level_probabilities(*strangers)
    expected_matches = counts / 2
    for _ in range(_MAX_STEPS):
        weights = np.pad(
            np.log2(
                _estimate_level_probabilities(patterns, expected_matches)
                / u_probabilities
            ),
            ((0, 0), (0, 1)),
        )
        prior = np.log2(
            (expected_matches.sum() + 0.5) / (all_pairs - expected_matches.sum() + 0.5)
        )
        match_weights = weights[np.arange(len(MAX_EDIT_DISTANCES)), patterns].sum(
            axis=1
        )
        previous_matches = expected_matches
        expected_matches = counts / (1 + np.exp2(-(match_weights + prior)))
        if np.allclose(previous_matches, expected_matches, rtol=1e-9):
            return LinkageModel(
                dict(zip(MAX_EDIT_DISTANCES, weights.tolist())), float(prior)
            )
    raise RuntimeError("the linkage weights did not converge")
