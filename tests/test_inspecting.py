"""Tests for store verification and export. The corrupt data and truncated line are synthetic."""

import json

import pytest

from shiftbook.plans.inspecting import export_employee_records, verify_store
from tests.comparing import assert_rows
from tests.made_up import (
    day,
    make_punch_in,
    lookups,
    format_punch_line,
)

TRUNCATED_LINE = format_punch_line(make_punch_in(1400))[:15]


def test_empty_store_passes_verification_and_exports_no_records(spark, store):
    assert_rows(verify_store(store, lookups=lookups(spark)), [])
    assert_rows(export_employee_records(store, [1]), [])
