"""Site-specific configuration: plants, codes and rule options."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields


@dataclass(frozen=True)
class Site:
    """Configuration for the attendance rules.

    Attributes:
        day_off_work_codes: work codes that indicate a day off.
        badgeless_work_codes: work codes that need no badge and always count as present.
        union_plants: plants whose union cost centres count as present without a punch.
        union_cost_centre_prefix: prefix that identifies union cost centres.
        union_area: the area under which union duty is reported.
        presumed_cost_centre_prefix: prefix of cost centres presumed present unless known absent.
        presumed_office_plants: plants whose office staff are presumed present unless known absent.
        plant_areas: area overrides by plant, applied regardless of cost centre.
        extra_day_work_code_prefix: work code prefix for days on which all work counts as extra.
        extra_day_morning_until: extra work starting before this hour counts as the morning shift.
        overnight_exit_before: an exit before this time (HHMM) can end the previous day's work.
        corrected_shift_rules: infer shifts using the symmetric rule table, which never overrides
            a swap or a loan. See `shiftbook.operators.shifts`.
        require_out_after_in: ignore a same-day exit that is not later than the entry.
    """

    day_off_work_codes: Sequence[str] = ("900", "901", "902")
    badgeless_work_codes: Sequence[str] = ("888",)
    union_plants: Sequence[str] = ("158", "175")
    union_cost_centre_prefix: str = "3"
    union_area: str = "ZWIAZKI"
    presumed_cost_centre_prefix: str = "99"
    presumed_office_plants: Sequence[str] = ("158", "175")
    plant_areas: Mapping[str, str] = field(default_factory=lambda: {"175": "BUD.TL."})
    extra_day_work_code_prefix: str = "90"
    extra_day_morning_until: int = 13
    overnight_exit_before: int = 1000
    corrected_shift_rules: bool = False
    require_out_after_in: bool = False

    def __post_init__(self) -> None:
        # A bare string would be iterated by character, and a number would lose its leading zeros.
        for setting in fields(self):
            value = getattr(self, setting.name)
            if isinstance(setting.default, tuple) and not _is_string_list(value):
                raise ValueError(
                    f"{setting.name} must be a list of strings, not {value!r}"
                )

    @classmethod
    def from_toml(cls, path: str) -> Site:
        """Load settings from a TOML file keyed by attribute name. Omitted keys use the defaults."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))


def _is_string_list(value: object) -> bool:
    return isinstance(value, list | tuple) and all(
        isinstance(item, str) for item in value
    )


DEFAULT_SITE = Site()
