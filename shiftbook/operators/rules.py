"""Declarative business rules, each made of a condition and column assignments."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.choices import case_when

_WINNING_RULE_COLUMN = "winning_rule"


@dataclass(frozen=True)
class Rule:
    """Assigns the literals or expressions in `sets` to their columns where `when` is true.

    A null condition does not match. All expressions are evaluated against the rule's input row.
    """

    name: str
    when: Column
    sets: Mapping[str, Any]


def apply_first_match(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply only the first matching rule to each row.

    The conditions are evaluated once, and each column then selects its value by the matched rule's
    index. That keeps the generated code small enough for the JVM to compile.
    """
    matched_index = case_when(
        (rule.when, index) for index, rule in enumerate(rules)
    ).otherwise(-1)
    target_columns = dict.fromkeys(name for rule in rules for name in rule.sets)
    assignments = {name: _resolve_column_value(name, rules) for name in target_columns}
    return (
        rows.withColumn(_WINNING_RULE_COLUMN, matched_index)
        .withColumns(assignments)
        .drop(_WINNING_RULE_COLUMN)
    )


def apply_rules(rows: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Apply all matching rules in order, each to the output of the previous one."""
    for rule in rules:
        rows = apply_first_match(rows, [rule])
    return rows


def filter_after_rules(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns assigned by rules, while blocking predicate pushdown.

    Pushing down a plain filter would inline the rules at every column reference, growing the
    predicate exponentially. A generator that yields zero or one rows is not pushed down.
    """
    return rows.withColumn("kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "kept"
    )


def _resolve_column_value(column_name: str, rules: Sequence[Rule]) -> Column:
    # Rules that assign the same literal share a CASE branch.
    branch_values = {}
    rule_indices = defaultdict(list)
    for index, rule in enumerate(rules):
        if column_name in rule.sets:
            value = rule.sets[column_name]
            branch = (index,) if isinstance(value, Column) else value
            branch_values[branch] = value
            rule_indices[branch].append(index)
    matched_index = F.col(_WINNING_RULE_COLUMN)
    cases = (
        (matched_index.isin(rule_indices[branch]), value)
        for branch, value in branch_values.items()
    )
    return case_when(cases).otherwise(F.col(column_name))
