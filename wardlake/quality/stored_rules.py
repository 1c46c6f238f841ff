"""Expectation suites stored in a table, so that rules can be added without code changes."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import bool_and

from wardlake.entities import Entity
from wardlake.plans.silver import parse
from wardlake.quality.expectations import (
    Between,
    Expectation,
    InSet,
    NotNull,
    RowCount,
    Unique,
    evaluate,
)
from wardlake.sources.scratch import checkpoint


def run_stored_rules(
    rules_df: DataFrame, raw_dfs: Mapping[Entity, DataFrame], rules_per_pass: int = 200
) -> DataFrame:
    """Evaluate every rule against the parsed bronze rows. A rule that cannot be applied fails with null counts.

    Rules compile to query plan expressions, so they are fetched and evaluated in batches of ``rules_per_pass``.
    """
    empty_df = rules_df.where("false").selectExpr(
        "rule_id", "0L AS checked", "0L AS unexpected", "false AS success"
    )
    results_df = empty_df
    rule_iter = rules_df.toLocalIterator()
    while batch := list(islice(rule_iter, rules_per_pass)):
        batch_results_df = empty_df
        for entity, raw_df in raw_dfs.items():
            parsed_df = parse(raw_df, entity)
            column_types = dict(parsed_df.dtypes)
            compiled = {
                rule.rule_id: _compile_rule(rule, column_types)
                for rule in batch
                if rule.entity == entity.name
            }
            if applicable := {
                rule_id: expectation
                for rule_id, expectation in compiled.items()
                if expectation
            }:
                batch_results_df = batch_results_df.union(
                    evaluate(parsed_df, applicable).select(
                        "number", "checked", "unexpected", "success"
                    )
                )
        results_df = results_df.union(checkpoint(batch_results_df).rows)

    return (
        rules_df.select("rule_id", "suite_name")
        .join(results_df, "rule_id", "left")
        .fillna(False, ["success"])
        .withColumn(
            "suite_success", bool_and("success").over(Window.partitionBy("suite_name"))
        )
    )


def _compile_rule(rule: Row, column_types: Mapping[str, str]) -> Expectation | None:
    """Compile a rule to an expectation, or None if inapplicable. Only exact schema column names reach the query."""
    column = rule.field_name
    mostly = 1.0 if rule.mostly is None else rule.mostly
    match rule.rule_kind, column_types.get(column):
        case "row_count", _:
            return RowCount(rule.min_value, rule.max_value)
        case "not_null", str():
            return NotNull(column, mostly=mostly)
        case "unique", str():
            return Unique(column, mostly=mostly)
        case "between", "double":
            return Between(column, rule.min_value, rule.max_value, mostly=mostly)
        case "in_set", "string":
            return InSet(
                column,
                [value for value in rule.allowed_values or [] if value is not None],
                mostly=mostly,
            )
    return None
