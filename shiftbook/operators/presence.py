"""Rules that classify attendance as present, absent, day off or unexplained, with a reason.

The rules are prioritized by strength of evidence, and the first match applies. They expect rows
from `add_attendance_columns` with the day's `clock_in` populated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook import codes
from shiftbook.operators.lookups import join_listed
from shiftbook.operators.rules import Rule, apply_first_match
from shiftbook.settings import DEFAULT_SITE, Site


def decide_presence(
    rows: DataFrame, absence_codes: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Set `absence_code`, `status` and `reason`. Rows that match no rule keep a null status."""
    rules = [*build_presence_rules(site), note_undecided_absence()]
    return apply_first_match(join_listed(rows, absence_codes, "absence_code"), rules)


def build_presence_rules(site: Site) -> list[Rule]:
    """Return the status rules in priority order, for rows already joined to the absence codes."""
    return [
        punch_overrides_absence(),
        presume_by_work_code(site),
        mark_union_duty(),
        mark_day_off(),
        lookup_absence(F.col("listed_status").isNotNull()),
        presume_by_cost_centre(site),
        presume_office_staff(site),
    ]


def punch_overrides_absence() -> Rule:
    """Mark employees who clocked in as present, regardless of the roster."""
    return Rule("punch_overrides_absence", F.trim("clock_in") != "", _present())


def presume_by_work_code(site: Site) -> Rule:
    """Mark employees with a badgeless work code as present, overriding any absence."""
    is_badgeless = F.col("work_code").isin(list(site.badgeless_work_codes))
    return Rule("presume_by_work_code", is_badgeless, _present())


def mark_union_duty() -> Rule:
    """Assign union duty to union officers with no clock-in, overriding any absence or day off."""
    assignments = _status_assignments(
        codes.UNION_DUTY_CODE, codes.PRESENT, codes.UNION_DUTY_REASON
    )
    return Rule("mark_union_duty", is_on_union_duty(), assignments)


def mark_day_off() -> Rule:
    assignments = _status_assignments(
        codes.DAY_OFF_CODE, codes.DAY_OFF, codes.DAY_OFF_REASON
    )
    return Rule("mark_day_off", is_on_day_off(), assignments)


def lookup_absence(condition: Column) -> Rule:
    """Set status and reason from the absence lookup where the code matches and `condition` holds."""
    assignments = {"status": F.col("listed_status"), "reason": F.col("listed_reason")}
    return Rule("lookup_absence", _has_listed_absence() & condition, assignments)


def presume_by_cost_centre(site: Site) -> Rule:
    is_presumed_present = F.col("cost_centre").startswith(
        site.presumed_cost_centre_prefix
    )
    return Rule(
        "presume_by_cost_centre", is_presumed_present, _present(codes.PRESUMED_CODE)
    )


def presume_office_staff(site: Site) -> Rule:
    in_plant = F.col("plant").isin(list(site.presumed_office_plants))
    return Rule("presume_office_staff", in_plant & is_office_staff(), _present())


def note_undecided_absence() -> Rule:
    """Set only the reason for a code whose lookup row has no status; the day stays unexplained."""
    return Rule(
        "note_undecided_absence",
        _has_listed_absence(),
        {"reason": F.col("listed_reason")},
    )


def reset_unexplained() -> Rule:
    """Clear the status and reason of stored rows that have no absence code."""
    has_no_absence = F.col("absence_code") == codes.NO_ABSENCE
    return Rule("reset_unexplained", has_no_absence, {"status": None, "reason": None})


def is_on_union_duty() -> Column:
    return F.col("union_officer") & F.col("clock_in").isNull()


def is_on_day_off() -> Column:
    return F.col("due_off") & F.col("clock_in").isNull()


def is_office_staff() -> Column:
    return ~F.col("worker_type").isin(*codes.PRODUCTION_WORKERS)


def _has_listed_absence() -> Column:
    return F.col("absence_code_listed") & (F.col("absence_code") != codes.NO_ABSENCE)


def _present(code: int = codes.PRESENT_CODE) -> dict[str, int | str]:
    return _status_assignments(code, codes.PRESENT, codes.PRESENT_REASON)


def _status_assignments(code: int, status: str, reason: str) -> dict[str, int | str]:
    return {"absence_code": code, "status": status, "reason": reason}
