"""Test the generic operators against brute-force results on skewed data, where one key has a third of the rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_df
from wardlake.operators import ordered
from wardlake.operators.joins import (
    lookup,
    salted_join,
    null_safe_semi_join,
    find_duplicates_by_key,
    null_safe_anti_join,
)
from wardlake.operators.quantiles import (
    cumulative_distribution,
    nearest_rank,
    percentile,
)
from wardlake.operators.ranking import top_n_per_key
from wardlake.operators.sweep import (
    asof_join_forward,
    asof_join_backward,
    sliding_window_sums,
)
from wardlake.session import MIN_SPLIT_ROWS
from wardlake.sources.scratch import checkpoint

EVENTS_SCHEMA = "key string, instant bigint, id bigint, payload bigint"


def make_skewed_events(seed, num_rows=300):
    rng = random.Random(seed)
    keys = ["hot"] * 4 + [None] * 2 + list("abcdef")
    return [
        (rng.choice(keys), rng.randrange(40), i, rng.choice([None, rng.randrange(99)]))
        for i in range(num_rows)
    ]


@pytest.fixture
def shuffling_spark(spark):
    """Return a session that runs each shuffle partition as a separate task, as it would at scale."""
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS, "100")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_hot_key_df(spark):
    return spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "0 AS instant", "id"
    )


def largest_task_share(df):
    row_counts = Counter(
        partition_id
        for *_, partition_id in collect_rows(df.selectExpr("*", "spark_partition_id()"))
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_ordered_scan_matches_native_window_functions(request, session):
    events_df = make_df(
        request.getfixturevalue(session), EVENTS_SCHEMA, make_skewed_events(1)
    )
    sorted_events = ordered.sort_within_keys(events_df, ["key"], ["instant", "id"])
    assert sorted_events.sliced == (session == "splitting_spark")
    scanned = sorted_events.scan(
        position=ordered.row_number(),
        running_sum=ordered.running_sum("payload"),
        total=ordered.total("payload"),
        max_before=ordered.preceding_max("payload"),
        previous=ordered.lag("payload"),
        following=ordered.lead("payload"),
        last_known=ordered.last_non_null("payload"),
        next_known=ordered.next_non_null("payload"),
    )
    window = "PARTITION BY key ORDER BY instant, id"
    expected_df = events_df.selectExpr(
        "*",
        f"row_number() OVER ({window})",
        f"coalesce(sum(payload) OVER ({window}), 0)",
        "sum(payload) OVER (PARTITION BY key)",
        f"max(payload) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"lag(payload) OVER ({window})",
        f"lead(payload) OVER ({window})",
        f"last(payload, true) OVER ({window})",
        f"first(payload, true) OVER ({window} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert_same_rows(scanned.rows, expected_df)


def test_ordered_scan_excludes_filtered_out_rows(splitting_spark):
    events_df = make_df(splitting_spark, EVENTS_SCHEMA, make_skewed_events(2))
    filtered = ordered.sort_within_keys(events_df, ["key"], ["instant", "id"]).where(
        "payload > 70"
    )
    expected_df = events_df.where("payload > 70").selectExpr(
        "*", "lag(id) OVER (PARTITION BY key ORDER BY instant, id)"
    )
    assert_same_rows(filtered.scan(last=ordered.lag("id")).rows, expected_df)


def test_ordered_scan_distributes_hot_key_with_tied_timestamps(shuffling_spark):
    numbered = ordered.sort_within_keys(
        make_hot_key_df(shuffling_spark), ["key"], ["instant", "id"]
    ).scan(n=ordered.row_number())
    assert largest_task_share(numbered.rows) < 0.1


def test_salted_join_distributes_hot_key_across_tasks(shuffling_spark):
    df = make_hot_key_df(shuffling_spark)
    counts_df = df.groupBy("key").count()
    assert largest_task_share(df.join(counts_df, "key")) > 0.33
    assert (
        largest_task_share(salted_join(df, counts_df, ["key"], spread_by=["id"])) < 0.1
    )


def test_exact_duplicates_of_hot_key_stay_distributed_across_tasks(shuffling_spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN NULL ELSE id DIV 2 END AS key"
    df = shuffling_spark.range(0, 60_000, 1, 16).selectExpr(key_expr)
    row_counts = Counter(collect_rows(df))
    duplicates_df = find_duplicates_by_key(df, "key")
    assert Counter(collect_rows(duplicates_df)) == {
        row: n for row, n in row_counts.items() if n > 1 and row != (None,)
    }
    assert largest_task_share(duplicates_df) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(splitting_spark, how):
    left_df = make_df(splitting_spark, EVENTS_SCHEMA, make_skewed_events(3))
    right_df = make_df(
        splitting_spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)],
    )
    expected = collect_rows(left_df.join(right_df, "key", how))
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how, spread_by=["id"]), expected
    )
    assert_same_rows(
        salted_join(left_df, checkpoint(right_df), ["key"], how, spread_by=["id"]),
        expected,
    )


def test_lookup_does_not_broadcast_few_rows_with_large_strings(splitting_spark):
    def get_physical_plan(num_repeats):
        notes_df = splitting_spark.range(50).selectExpr(
            "id", f"struct(repeat(string(id), {num_repeats})) AS note"
        )
        return (
            lookup(splitting_spark.range(9), checkpoint(notes_df), ["id"])
            ._jdf.queryExecution()
            .sparkPlan()
            .toString()
        )

    assert "Broadcast" in get_physical_plan(
        10
    ) and "Broadcast" not in get_physical_plan(500_000)


def test_null_safe_joins_treat_nulls_as_equal(spark):
    left_df = make_df(spark, "a int, b int", [(1, None), (1, 2), (None, None)])
    right_df = make_df(spark, "a int, b int", [(1, None), (1, None)])
    assert_same_rows(null_safe_semi_join(left_df, right_df, ["a", "b"]), [(1, None)])
    assert_same_rows(
        null_safe_anti_join(left_df, right_df, ["a", "b"]), [(1, 2), (None, None)]
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(make_hot_key_df(spark), ["key"], [desc("id")], 2)
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        top_df.where("key = 0").select("id", "place"), [(59_997, 1), (59_994, 2)]
    )


def test_asof_joins_match_brute_force_search(splitting_spark):
    probes = make_skewed_events(4, 100)
    events = [event for event in make_skewed_events(5) if event[3] is not None]
    join_inputs = make_df(splitting_spark, EVENTS_SCHEMA, probes).drop(
        "payload"
    ), make_df(splitting_spark, EVENTS_SCHEMA, events)
    sorted_events = sorted(events, key=lambda event: event[1:3])
    expected_backward, expected_forward = [], []
    for key, probe_ts, probe_id, _ in probes:
        earlier = [
            payload
            for event_key, ts, _, payload in sorted_events
            if event_key == key and ts <= probe_ts
        ]
        later = [
            payload
            for event_key, ts, _, payload in sorted_events
            if event_key == key and ts > probe_ts
        ]
        expected_backward.append(
            (key, probe_ts, probe_id, earlier[-1] if earlier else None)
        )
        expected_forward.append((key, probe_ts, probe_id, later[0] if later else None))
    assert_same_rows(asof_join_backward(*join_inputs, ["key"]), expected_backward)
    assert_same_rows(asof_join_forward(*join_inputs, ["key"]), expected_forward)


def test_sliding_window_sums_match_range_frame(splitting_spark):
    events_df = make_df(splitting_spark, EVENTS_SCHEMA, make_skewed_events(6))
    window = "OVER (PARTITION BY key ORDER BY instant RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING)"
    sums_df = sliding_window_sums(
        events_df,
        ["key"],
        col("instant"),
        col("instant") + 5,
        n=lit(1),
        total=col("payload"),
    )
    expected_df = events_df.selectExpr(
        "id", f"count(*) {window}", f"coalesce(sum(payload) {window}, 0)"
    )
    assert_same_rows(sums_df.select("id", "n", "total"), expected_df)


def test_quantiles_are_exact(splitting_spark):
    events = make_skewed_events(7)
    hot_key_df = make_df(splitting_spark, EVENTS_SCHEMA, events).where("key = 'hot'")
    distribution_df = cumulative_distribution(
        hot_key_df, ["key"], col("instant").cast("double")
    )
    values = [ts for key, ts, *_ in events if key == "hot"]
    percents = [1, 50, 90, 99, 100]
    assert_same_rows(
        distribution_df.select(*map(percentile, percents)),
        [np.percentile(values, percents).tolist()],
    )
    expected_nearest_rank = (
        np.percentile(values, percents, method="inverted_cdf").astype(float).tolist()
    )
    assert_same_rows(
        distribution_df.select(*map(nearest_rank, percents)), [expected_nearest_rank]
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
