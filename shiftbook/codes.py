"""Code values used in the tables. Labels are in Polish, as required by payroll."""

# Punch direction. Terminals also send other values, which are stored but never used.
ENTRY = 0
EXIT = 1

# Attendance status. Null means the day is unexplained.
PRESENT = "O"
ABSENT = "N"
DAY_OFF = "W"

# Absence codes: no absence, plus the four codes assigned by the attendance rules.
NO_ABSENCE = 0
PRESENT_CODE = 700
UNION_DUTY_CODE = 701
PRESUMED_CODE = 702
DAY_OFF_CODE = 703
ASSIGNED_CODES = (PRESENT_CODE, UNION_DUTY_CODE, PRESUMED_CODE, DAY_OFF_CODE)

# Reason labels assigned by the attendance rules.
PRESENT_REASON = "Obecny"
UNION_DUTY_REASON = "Zwiazki"
DAY_OFF_REASON = "Z_WOLNE"

# Worker types on the roster and their class labels. Any other type is office staff.
INDIRECT_WORKER = "1"
DIRECT_WORKER = "2"
PRODUCTION_WORKERS = (INDIRECT_WORKER, DIRECT_WORKER)
INDIRECT_CLASS = "POSR.PROD."
DIRECT_CLASS = "BEZP.PROD."
OFFICE_CLASS = "PRAC.UMYS."

# Shift numbers, their start hours, and the mapping from entry hour to shift.
MORNING_SHIFT = 1
SHIFTS = (1, 2, 3)
SHIFT_START_HOUR = {1: 6, 2: 14, 3: 22}
SHIFT_BY_ENTRY_HOUR = {5: 1, 6: 1, 13: 2, 14: 2, 21: 3, 22: 3}

# Shift notes: an agreed swap, and a clock-in for a shift other than the planned one.
SWAP_NOTE = "ZAMIANA ZMIAN"
OTHER_SHIFT_NOTE = "INNA ZMIANA"

# Delegation types: a shift swap, and the three types of transfer between work units.
SWAP_KIND = "ZAMIANA ZMIAN"
UNIT_MOVE_KINDS = ("POMIEDZY KZT", "DO KZO", "DO KZT")

# Landing file types.
ROSTER_FILE = "roster"
PUNCH_FILE = "punch"
