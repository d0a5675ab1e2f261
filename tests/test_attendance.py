"""Test the attendance rules against hand-computed results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from shiftbook.errors import DuplicateKeyError
from shiftbook.operators.attendance import build_daily
from shiftbook.operators.clocking import set_clocks
from shiftbook.operators.lookups import Lookups
from shiftbook.operators.periods import filter_by_dates
from shiftbook.operators.punches import aggregate_daily_clocks
from shiftbook.operators.rules import Rule, apply_first_match, apply_rules
from shiftbook.plans.daily import build_daily_attendance
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.inputs import read_input
from shiftbook.sources.metadata import collect_distinct_dates
from tests.comparing import assert_rows, to_row_multiset
from tests.made_up import (
    CODE_TABLES,
    DAY,
    day,
    make_delegation_row,
    make_punch_in,
    make_input_df,
    make_punch_out,
    lookups,
    make_roster_row,
    write_tables,
)

PRESENT = (700, "O", "Obecny")
UNEXPLAINED = (0, None, None)
OTHER, SWAPPED = "INNA ZMIANA", "ZAMIANA ZMIAN"
MOVE = {}
SWAP = {"kind": "zamiana zmian ", "swap_shift": 2}
UNION = {"plant": "158", "cost_centre": "300001"}
AFTERNOON_SHIFT = {"work_code": "102"}

# Each case: roster overrides, clock-in, delegation, expected (code, status, reason, shift, note).
CASES = {
    "on time": ({}, 558, None, (*PRESENT, 1, None)),
    "nothing known": ({}, None, None, (*UNEXPLAINED, 1, None)),
    "on leave": ({"absence_code": 510}, None, None, (510, "N", "Urlop", 1, None)),
    "came while on leave": ({"absence_code": 510}, 600, None, (*PRESENT, 1, None)),
    "unlisted absence": ({"absence_code": 999}, None, None, (999, None, None, 1, None)),
    "undecided absence": (
        {"absence_code": 540},
        None,
        None,
        (540, None, "Do ustalenia", 1, None),
    ),
    "impossible clock": ({}, 2460, None, (*UNEXPLAINED, 1, None)),
    "day off": ({"work_code": "900"}, None, None, (703, "W", "Z_WOLNE", 1, None)),
    "day off with a shift": (
        {"work_code": "901"},
        None,
        None,
        (703, "W", "Z_WOLNE", 2, None),
    ),
    "day off, null shift": (
        {"work_code": "902"},
        None,
        None,
        (703, "W", "Z_WOLNE", None, None),
    ),
    "morning on a day off": ({"work_code": "901"}, 900, None, (*PRESENT, 1, None)),
    "union duty": (
        UNION | {"absence_code": 510},
        None,
        None,
        (701, "O", "Zwiazki", 1, None),
    ),
    "union officer at work": (UNION, 600, None, (*PRESENT, 1, None)),
    "union, own-area plant": (
        UNION | {"plant": "175"},
        None,
        None,
        (701, "O", "Zwiazki", 1, None),
    ),
    "presumed": ({"cost_centre": "990001"}, None, None, (702, "O", "Obecny", 1, None)),
    "presumed but on leave": (
        {"cost_centre": "990001", "absence_code": 510},
        None,
        None,
        (510, "N", "Urlop", 1, None),
    ),
    "badgeless": (
        {"work_code": "888", "absence_code": 510},
        None,
        None,
        (*PRESENT, None, None),
    ),
    "office staff": (
        {"plant": "158", "worker_type": "3"},
        None,
        None,
        (*PRESENT, 1, None),
    ),
    "unknown type": (
        {"plant": "158", "worker_type": None},
        None,
        None,
        (*UNEXPLAINED, 1, None),
    ),
    "came for mornings": (AFTERNOON_SHIFT, 610, None, (*PRESENT, 1, OTHER)),
    "on loan": (AFTERNOON_SHIFT, 610, MOVE, (*PRESENT, 2, None)),
    "on loan, early": (AFTERNOON_SHIFT, 550, MOVE, (*PRESENT, 1, OTHER)),
    "indirect worker on loan": (
        AFTERNOON_SHIFT | {"worker_type": "1"},
        610,
        MOVE,
        (*PRESENT, 1, OTHER),
    ),
    "moved within the unit": (
        AFTERNOON_SHIFT,
        610,
        {"unit": "A"},
        (*PRESENT, 1, OTHER),
    ),
    "other duty in the unit": (
        AFTERNOON_SHIFT,
        610,
        {"unit": "A", "kind": "INNE"},
        (*PRESENT, 2, None),
    ),
    "swapped": ({}, 610, SWAP, (*PRESENT, 2, SWAPPED)),
    "swapped, early": ({}, 550, SWAP, (*PRESENT, 1, OTHER)),
    "swap ended yesterday": (
        {},
        610,
        SWAP | {"valid_to": day(-1)},
        (*PRESENT, 1, None),
    ),
    "came for afternoons": ({}, 1355, None, (*PRESENT, 2, OTHER)),
    "came for nights": ({}, 2145, None, (*PRESENT, 3, OTHER)),
    "afternoon worker at 22": (AFTERNOON_SHIFT, 2200, None, (*PRESENT, 2, None)),
    "night worker at 22": ({"work_code": "103"}, 2200, None, (*PRESENT, 3, OTHER)),
    "just after midnight": (AFTERNOON_SHIFT, 5, None, (*PRESENT, 2, None)),
    "unlisted cost centre": (
        {"cost_centre": "555555"},
        None,
        None,
        (*UNEXPLAINED, 1, None),
    ),
}
EXPECTED = {name: case[-1] for name, case in CASES.items()}


def build_cases(spark, site: Site) -> dict:
    indexed_cases = list(enumerate(CASES.values()))
    roster = [
        make_roster_row(employee_id, **case[0]) for employee_id, case in indexed_cases
    ]
    punches = [
        make_punch_in(case[1], employee_id)
        for employee_id, case in indexed_cases
        if case[1] is not None
    ]
    delegations = [
        make_delegation_row(employee_id, **case[2])
        for employee_id, case in indexed_cases
        if case[2] is not None
    ]
    input_dfs = make_input_df(spark, "roster", roster), make_input_df(
        spark, "punches", punches
    )
    rows = (
        build_daily(*input_dfs, lookups(spark, delegations), site)
        .orderBy("employee_id")
        .collect()
    )
    return dict(zip(CASES, rows, strict=True))


def extract_outcomes(rows_by_case: dict) -> dict:
    return {
        name: (row.absence_code, row.status, row.reason, row.shift, row.shift_note)
        for name, row in rows_by_case.items()
    }


@pytest.fixture(scope="module")
def built(spark) -> dict:
    return build_cases(spark, DEFAULT_SITE)


@pytest.mark.parametrize("case", CASES)
def test_attendance_outcome_matches_expected(built, case):
    assert extract_outcomes(built)[case] == EXPECTED[case]


def test_overrides_change_area_name_but_preserve_area_code(built):
    areas = {name: (row.area, row.area_code) for name, row in built.items()}
    assert areas["on time"] == ("ASSEMBLY", "K01")
    assert areas["union duty"] == ("ZWIAZKI", "K03")
    assert areas["union officer at work"] == ("PAINT", "K03")
    assert areas["union, own-area plant"] == ("BUD.TL.", "K03")
    assert areas["unlisted cost centre"] == (None, None)


def test_corrected_shift_rules_change_four_cases(spark):
    assert extract_outcomes(
        build_cases(spark, Site(corrected_shift_rules=True))
    ) == EXPECTED | {
        "on loan, early": (*PRESENT, 2, None),
        "swapped, early": (*PRESENT, 2, SWAPPED),
        "afternoon worker at 22": (*PRESENT, 3, OTHER),
        "night worker at 22": (*PRESENT, 3, None),
    }


def test_site_config_overrides_plants_and_codes(spark):
    site = Site(union_plants=(), plant_areas={}, day_off_work_codes=("101",))
    rows = build_cases(spark, site)
    assert rows["union duty"].reason == "Urlop"
    assert rows["union, own-area plant"].area == "PAINT"
    assert (rows["nothing known"].status, rows["day off"].status) == ("W", None)


@pytest.mark.parametrize("plants", ["158", [158]])
def test_site_config_codes_must_be_lists_of_strings(plants):
    with pytest.raises(ValueError, match="union_plants"):
        Site(union_plants=plants)


NEW_YEARS_EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)


@pytest.mark.parametrize(
    ("punches", "strict", "expected"),
    [
        (
            [make_punch_in(610, file_seq=1), make_punch_in(550, file_seq=2)],
            False,
            ("06:10", None),
        ),
        (
            [
                make_punch_in(610),
                make_punch_in(550),
                make_punch_out(1400),
                make_punch_out(1420),
            ],
            False,
            ("05:50", "14:20"),
        ),
        (
            [
                make_punch_in(600),
                make_punch_out(1400),
                make_punch_out(1500, file_seq=3),
            ],
            False,
            ("06:00", "14:00"),
        ),
        ([make_punch_in(2460, file_seq=1), make_punch_in(600)], False, ("06:00", None)),
        ([make_punch_out(1400)], False, (None, None)),
        (
            [make_punch_in(2155), make_punch_out(602, work_date=NEW_YEAR)],
            False,
            ("21:55", "06:02"),
        ),
        (
            [make_punch_in(2155), make_punch_out(1000, work_date=NEW_YEAR)],
            False,
            ("21:55", None),
        ),
        (
            [
                make_punch_in(2155),
                make_punch_out(1400, 1, NEW_YEAR),
                make_punch_out(602, 1, NEW_YEAR, file_seq=3),
            ],
            False,
            ("21:55", None),
        ),
        (
            [
                make_punch_out(602),
                make_punch_in(2155),
                make_punch_out(610, work_date=NEW_YEAR),
            ],
            False,
            ("21:55", "06:02"),
        ),
        (
            [
                make_punch_out(602),
                make_punch_in(2155),
                make_punch_out(610, work_date=NEW_YEAR),
            ],
            True,
            ("21:55", "06:10"),
        ),
    ],
)
def test_derives_daily_clock_times_from_punches(spark, punches, strict, expected):
    year_end_punches = [
        row | {"work_date": max(row["work_date"], NEW_YEARS_EVE)} for row in punches
    ]
    clocks_df = filter_by_dates(
        aggregate_daily_clocks(
            make_input_df(spark, "punches", year_end_punches), overnight=True
        ),
        [NEW_YEARS_EVE],
    )
    site = replace(DEFAULT_SITE, require_out_after_in=strict)
    assert_rows(set_clocks(clocks_df, site).select("clock_in", "clock_out"), [expected])


def test_apply_rules_cascades_but_apply_first_match_does_not(spark):
    df = make_input_df(
        spark, "shift_codes", [{"shift": 1}, {"shift": 2}, {"shift": None}]
    )
    rules = [
        Rule("next", F.col("shift") == shift, {"shift": shift + 1}) for shift in (1, 2)
    ]
    assert_rows(apply_rules(df, rules).select("shift"), [(3,), (3,), (None,)])
    assert_rows(apply_first_match(df, rules).select("shift"), [(2,), (3,), (None,)])


def test_build_is_independent_of_date_batching_and_partitioning(spark, awkward_dir):
    roster_df, punches_df = (
        read_input(spark, awkward_dir, name) for name in ("roster", "punches")
    )
    lookup_tables = Lookups.read(spark, awkward_dir)
    dates = collect_distinct_dates(roster_df)
    odd_df, even_df = (
        build_daily(filter_by_dates(roster_df, dates[n::2]), punches_df, lookup_tables)
        for n in (0, 1)
    )
    full_df = build_daily(
        roster_df.repartition(7), punches_df.repartition(5), lookup_tables
    )
    assert to_row_multiset(odd_df) + to_row_multiset(even_df) == to_row_multiset(
        full_df
    )


def test_rerun_overwrites_only_input_dates(spark, store, tmp_path):
    first_dir = write_tables(
        tmp_path / "first",
        roster=[make_roster_row(1), make_roster_row(2), make_roster_row(1, day(1))],
    )
    second_dir = write_tables(
        tmp_path / "second", roster=[make_roster_row(3), make_roster_row(3)]
    )
    build_daily_attendance(spark, first_dir, store=store)
    attendance_df = build_daily_attendance(spark, second_dir, store=store)
    assert_rows(
        attendance_df.select("employee_id", "work_date"), [(3, DAY), (1, day(1))]
    )


@pytest.mark.parametrize("name", CODE_TABLES)
def test_rejects_duplicate_lookup_keys(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, **{name: CODE_TABLES[name] + CODE_TABLES[name][-1:]}
    )
    with pytest.raises(DuplicateKeyError, match=name):
        build_daily_attendance(spark, data_dir)
