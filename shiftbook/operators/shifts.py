"""Assign planned shifts and infer worked shifts from the clock-in hour."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook import codes
from shiftbook.functions.clocks import clock_hour
from shiftbook.operators.lookups import join_listed
from shiftbook.operators.presence import is_on_day_off, is_on_union_duty
from shiftbook.operators.rules import Rule, apply_first_match, apply_rules
from shiftbook.settings import DEFAULT_SITE, Site


class ShiftInference(NamedTuple):
    """Reassigns employees on a `planned` shift who clock in during `hour` to that hour's shift.

    If `only_if_free` is set, employees with a shift swap or a delegation are skipped.
    """

    hour: int
    planned: tuple[int, ...]
    only_if_free: bool


# The rules historically used for attendance reporting. They have two quirks: a clock-in in the
# hour before a shift overrides swaps and delegations, and hour 22 flags the night shift itself
# while leaving the afternoon shift unchanged.
ESTABLISHED_INFERENCES = (
    ShiftInference(5, (2, 3), only_if_free=False),
    ShiftInference(6, (2, 3), only_if_free=True),
    ShiftInference(13, (1, 3), only_if_free=False),
    ShiftInference(14, (1, 3), only_if_free=True),
    ShiftInference(21, (1, 2), only_if_free=False),
    ShiftInference(22, (1, 3), only_if_free=True),
)

CORRECTED_INFERENCES = tuple(
    ShiftInference(
        hour,
        tuple(other for other in codes.SHIFTS if other != shift),
        only_if_free=True,
    )
    for hour, shift in codes.SHIFT_BY_ENTRY_HOUR.items()
)


def plan_shift(rows: DataFrame, shift_codes: DataFrame) -> DataFrame:
    """Set the planned `shift`, `shift_note` and `swap_quantity`.

    `rows` must include clock times, delegations and the roster's original `absence_code`.
    """
    rules = [apply_shift_swap(), lookup_planned_shift(), default_to_morning()]
    return apply_first_match(join_listed(rows, shift_codes, "work_code"), rules)


def infer_shift(rows: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Replace the planned `shift` with the one inferred from `entry_hour` and update `shift_note`."""
    inferences = (
        CORRECTED_INFERENCES if site.corrected_shift_rules else ESTABLISHED_INFERENCES
    )
    is_delegated = F.array_contains("delegated_in", F.col("file_seq")).eqNullSafe(True)
    is_reassignable = F.col("shift_note").isNull() & ~is_delegated
    return (
        rows.withColumns(
            {"entry_hour": clock_hour(F.col("clock_in")), "free": is_reassignable}
        )
        .transform(apply_rules, [day_off_morning_shift(site)])
        .transform(
            apply_first_match,
            [came_for_other_shift(inference) for inference in inferences],
        )
    )


def apply_shift_swap() -> Rule:
    updates = {
        "shift": F.col("swap.swap_shift"),
        "swap_quantity": F.col("swap.quantity"),
        "shift_note": codes.SWAP_NOTE,
    }
    return Rule("apply_shift_swap", F.col("swap").isNotNull(), updates)


def lookup_planned_shift() -> Rule:
    return Rule(
        "lookup_planned_shift",
        F.col("work_code_listed"),
        {"shift": F.col("listed_shift")},
    )


def default_to_morning() -> Rule:
    """Default days off and union duty to the morning shift when no other shift applies."""
    needs_default_shift = is_on_day_off() | is_on_union_duty()
    return Rule(
        "default_to_morning", needs_default_shift, {"shift": codes.MORNING_SHIFT}
    )


def day_off_morning_shift(site: Site) -> Rule:
    """Assign early extra work to the morning shift, overriding any swap but keeping its note."""
    is_extra_work = F.col("work_code").startswith(site.extra_day_work_code_prefix)
    starts_early = F.col("entry_hour") < site.extra_day_morning_until
    return Rule(
        "day_off_morning_shift",
        is_extra_work & starts_early,
        {"shift": codes.MORNING_SHIFT},
    )


def came_for_other_shift(inference: ShiftInference) -> Rule:
    condition = (F.col("entry_hour") == inference.hour) & F.col("shift").isin(
        *inference.planned
    )
    if inference.only_if_free:
        condition &= F.col("free")
    worked_shift = codes.SHIFT_BY_ENTRY_HOUR[inference.hour]
    return Rule(
        "came_for_other_shift",
        condition,
        {"shift": worked_shift, "shift_note": codes.OTHER_SHIFT_NOTE},
    )
