"""CASE expressions built from lists and mappings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN from one or more (condition, value) pairs, evaluated in order."""
    first, *rest = cases
    expr = F.when(*first)
    for case in rest:
        expr = expr.when(*case)
    return expr


def recode(code: Column, mapping: Mapping) -> Column:
    """Look up a code in a small mapping, returning null for unmapped codes."""
    return case_when((code == key, value) for key, value in mapping.items())
