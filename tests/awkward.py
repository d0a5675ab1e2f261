"""A small, randomly generated dataset that is dense in edge cases. All data is synthetic.

Values are sampled from short lists of edge cases, so nulls, ties, duplicates and boundary values
frequently occur together. The dates span a year boundary and include gaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.made_up import format_punch_line, format_roster_line

EMPLOYEES = [*range(1, 12), 5_000_089_594]
STORED_DAYS = [
    date(2023, 11, 10) + timedelta(n) for n in range(45) if n not in (9, 30, 31)
]
ROSTER_DAYS = [
    date(2023, 12, 26) + timedelta(n) for n in (0, 1, 2, 4, 5, 6, 7, 8, 34, 35)
]
ARCHIVE_DAYS = STORED_DAYS[-25:] + ROSTER_DAYS
RESET_DAY = date(2000, 1, 1)
LANDING_DAYS = [date(2024, 1, 31) + timedelta(n) for n in (0, -1, 1, -32, 2, 0, 3)]

CLOCKS = [
    0,
    3,
    5,
    459,
    500,
    559,
    600,
    605,
    610,
    616,
    659,
    700,
    959,
    1000,
    1259,
    1300,
    1400,
    1401,
]
CLOCKS += [1459, 2100, 2159, 2200, 2201, 2355, 2358, 2359, 2360, 2400, 675]
CLOCK_TEXTS = [
    "06:00",
    "600",
    " 0600",
    "14:00",
    "22:00",
    "2200 ",
    "5",
    "00:30",
    "23:59",
    "17:59",
]
MALFORMED_CLOCKS = [None, "", "     ", "03:0 ", "24:60", "6:05", "75", "-5"]
MALFORMED_CLOCKS += ["06:00\n", "\t605", "٦٠٥"]
NAMES = [
    "ŻÓŁĆ ŁUKASZ",
    "Żółć  łukasz ",
    "ZOLC LUKASZ",
    "D'ARC ANNA EWA",
    "ŚĄŹ ŚĄŹ",
    "é",
    "",
    None,
]
DELEGATION_KINDS = [
    "ZAMIANA ZMIAN",
    "zamiana Zmian ",
    " ZAMIANA ZMIAN",
    "DO KZO",
    "do kzt ",
    "INNE",
    "",
    None,
]
COST_CENTRES = ["100001", "200001", "300001", "990001", "39", "", None]
CORRUPTION_BYTES = b"09 +-.\0\t\r\x81\x85\xb2\xff"
UNITS = ["A", "B", "C", "a", "Ż", "", None]
FILE_NAMES = [
    "a b",
    "p+q",
    "50%",
    "a%20b",
    "x[1]",
    "{x,y}",
    "q?",
    "h#1",
    "żółć",
    "_under",
    ".dot",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    roster = list(_generate_roster_versions(rng))
    ledger = [
        _generate_ledger_row(rng, file_seq) for file_seq in [*range(3, 161), 5, 7, 7]
    ]
    files, lines = _generate_landing_data(rng)
    return {
        "roster": _with_duplicates(rng, roster),
        "punches": _with_duplicates(
            rng, _generate_punches(rng, STORED_DAYS[-12:] + ROSTER_DAYS, 900)
        ),
        "punch_archive": _with_duplicates(
            rng, _generate_punches(rng, ARCHIVE_DAYS, 400)
        ),
        "delegations": _with_duplicates(
            rng,
            [_generate_delegation(rng) for _ in range(260)] + _make_delegation_chain(),
        ),
        "stored_attendance": _with_duplicates(
            rng, list(_generate_stored_attendance(rng))
        ),
        "file_ledger": ledger,
        "landing_files": files,
        "landing_lines": lines,
        "line_corrections": _generate_corrections(rng, lines),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_daily_roster(rng: Random, day: date) -> Iterator[dict]:
    for employee_id in EMPLOYEES:
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            row_rng = Random(employee_id) if rng.random() < 0.5 else rng
            yield {
                "employee_id": employee_id,
                "full_name": row_rng.choice(NAMES),
                "cost_centre": row_rng.choice(COST_CENTRES),
                "worker_type": row_rng.choice(["1", "2", "2", "3", "", None]),
                "absence_code": row_rng.choice(
                    [0, 0, 0, 0, 510, 520, 530, 540, 701, 999]
                ),
                "work_date": day,
                "work_code": row_rng.choice(
                    [
                        "101",
                        "102",
                        "103",
                        "140",
                        "900",
                        "901",
                        "902",
                        "905",
                        "888",
                        "",
                        None,
                    ]
                ),
                "plant": row_rng.choice(["100", "158", "175", "", None]),
            }


def _generate_roster_versions(rng: Random) -> Iterator[dict]:
    for index, day in enumerate(ROSTER_DAYS):
        first_seq = 10 + index // 2 * 24 + index % 2 * rng.choice([0, 12])
        for file_seq in {
            first_seq,
            *rng.sample(range(first_seq, 160), rng.choice([0, 0, 1, 2])),
        }:
            yield from (
                row | {"file_seq": file_seq} for row in _generate_daily_roster(rng, day)
            )
    yield from (
        row | {"file_seq": 150}
        for row in _generate_daily_roster(rng, date(2023, 12, 29))
    )


def _generate_punches(rng: Random, dates: list[date], count: int) -> list[dict]:
    return [
        {
            "employee_id": rng.choice([*EMPLOYEES, 99_999, 99_999]),
            "work_date": rng.choice([*dates, RESET_DAY])
            + timedelta(rng.choice([0, 0, 1])),
            "clock": rng.choice(CLOCKS),
            "direction": rng.choice([0, 0, 0, 1, 1, 1, 2]),
            "file_seq": rng.choice([rng.randint(1, 160), 10 + 12 * rng.randrange(12)]),
        }
        for _ in range(count)
    ]


def _generate_delegation(rng: Random) -> dict:
    start_date = rng.choice(STORED_DAYS[15:] + ROSTER_DAYS * 3)
    end_dates = [start_date + timedelta(days) for days in (-1, 0, 0, 0, 1, 1, 2, 4)] * 4
    return {
        "employee_id": rng.choice([*EMPLOYEES, None]),
        "valid_from": start_date if rng.random() < 0.95 else None,
        "valid_to": rng.choice([*end_dates, date(9999, 12, 31), None]),
        "kind": rng.choice(DELEGATION_KINDS),
        "swap_shift": rng.choice([1, 2, 3, 10, None]),
        "quantity": rng.choice([1, 8, None]),
        "unit": rng.choice(UNITS),
        "previous_unit": rng.choice(UNITS),
    }


def _make_delegation_chain() -> list[dict]:
    dates = [date(2023, 10, 1) + timedelta(n) for n in range(21)]
    units = [f"U{n * 7 % 23}" for n in range(22)]
    transfers = zip(dates + [None], units[:-1] + ["alone"], units[1:] + ["alone"])
    return [
        {"employee_id": 1, "kind": "DO KZT", "valid_from": day, "valid_to": day}
        | {"previous_unit": source_unit, "unit": target_unit}
        for day, source_unit, target_unit in transfers
    ]


def _generate_stored_attendance(rng: Random) -> Iterator[dict]:
    for day in STORED_DAYS:
        for row in _generate_daily_roster(rng, day):
            yield row | {
                "absence_code": rng.choice([row["absence_code"], 700, 701, 703]),
                "clock_in": rng.choice(CLOCK_TEXTS * 2 + MALFORMED_CLOCKS),
                "clock_out": rng.choice(CLOCK_TEXTS * 2 + MALFORMED_CLOCKS),
                "month": rng.choice([day.month] * 8 + [1, None]),
                "year": rng.choice([day.year] * 8 + [None]),
                "shift": rng.choice([1, 2, 3, 4, None]),
                "area": rng.choice(["ASSEMBLY", "PAINT", "paint", None]),
                "area_code": rng.choice(["K01", None]),
                "status": rng.choice(["O", "O", "N", "N", "W", "x", None]),
                "reason": rng.choice(["Obecny", "Urlop", "", None]),
                "worker_class": rng.choice(["BEZP.PROD.", None]),
            }
        employee_groups = [
            (21, 22),
            (22, 23, 24),
            (24, 25),
            (31, 32, 33, 34),
            (41, 42, 43, 44, 45),
        ]
        for minute, group in enumerate(rng.sample(employee_groups, 2)):
            for employee_id in group:
                clocks = {
                    "clock_in": rng.choice(["06:05", "605"]),
                    "clock_out": f"14:0{minute}",
                }
                base_row = {
                    "employee_id": employee_id,
                    "work_date": day,
                    "cost_centre": "100001",
                }
                yield base_row | clocks | {"absence_code": 700, "status": "O"}


def _generate_ledger_row(rng: Random, file_seq: int) -> dict:
    hours = file_seq * 6 + rng.randrange(24)
    modified_at = datetime(2023, 12, 20, tzinfo=UTC) + timedelta(hours=hours)
    return {
        "path": (
            f"old_{file_seq}{rng.choice(['', 'b'])}.txt"
            if file_seq != 3
            else "known.txt"
        ),
        "modified_at": modified_at,
        "line_count": rng.choice([0, 9]),
        "loaded_count": rng.choice([-1, 0, 3, 9]),
        "loaded_at": modified_at + timedelta(minutes=5),
        "file_seq": file_seq,
    }


def _generate_landing_data(rng: Random) -> tuple[list[dict], list[dict]]:
    contents = []
    for day in LANDING_DAYS:
        contents.append(
            [format_roster_line(row) for row in _generate_daily_roster(rng, day)]
        )
        contents.append(
            [format_punch_line(row) for row in _generate_punches(rng, LANDING_DAYS, 60)]
        )
    names = [f"{name}.txt" for name in [*FILE_NAMES, "A", "a", "06:00"]]
    file_specs = [
        *zip(names, contents, strict=True),
        ("empty.txt", []),
        ("known.txt", contents[1]),
    ]
    file_specs += [("other.TXT", contents[1]), ("header.txt", [b"A B C", *contents[1]])]
    file_specs += [("blank first.txt", [b"", *contents[0]]), ("_last.txt", contents[3])]
    start = datetime(2024, 2, 1, tzinfo=UTC)
    files = [
        {
            "path": name,
            "modified_at": start + timedelta(hours=index // 2, milliseconds=750),
        }
        for index, (name, _) in enumerate(file_specs)
    ]
    raw_lines = [
        (name, _maybe_corrupt_line(rng, line))
        for name, content in file_specs
        for line in content
    ]
    lines = [
        {"line_id": n, "path": name, "raw": line}
        for n, (name, line) in enumerate(raw_lines)
    ]
    rng.shuffle(lines)
    return files, lines


def _generate_corrections(rng: Random, lines: list[dict]) -> list[dict]:
    """Generate corrections for valid and invalid lines: null or a random line, usually from the same file."""
    corrections = []
    for correction_id, line in enumerate(rng.choices(lines, k=2 * len(lines))):
        same_file_lines = rng.choices(
            [other["raw"] for other in lines if other["path"] == line["path"]], k=4
        )
        corrected = rng.choice([*same_file_lines, None, rng.choice(lines)["raw"]])
        corrections.append(
            line | {"correction_id": correction_id, "corrected": corrected}
        )
    return corrections


def _maybe_corrupt_line(rng: Random, line: bytes) -> bytes:
    """With 25% probability, corrupt the line by truncating it or overwriting one byte."""
    if not line or rng.random() < 0.75:
        return line
    if rng.random() < 0.3:
        return line[: rng.choice([0, 3, 4, 24, 25, 67, 68, 72])]
    offset = rng.randrange(len(line))
    return line[:offset] + bytes([rng.choice(CORRUPTION_BYTES)]) + line[offset + 1 :]
