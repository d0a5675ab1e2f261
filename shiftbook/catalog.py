"""Registry of the batch and streaming jobs available from the CLI, keyed by name."""

from __future__ import annotations

from shiftbook.models import absence_risk, anomalies, exits, headcount, patterns, waves
from shiftbook.plans import (
    closing,
    daily,
    housekeeping,
    loading,
    maintenance,
    revising,
    takeover,
    updating,
)
from shiftbook.reports import (
    absence,
    file_audits,
    lending,
    misuse,
    punch_audits,
    roster_audits,
    sketches,
    staffing,
    working_time,
)
from shiftbook.streaming import punches, rosters

_BATCH_JOBS = (
    loading.list_new_files,
    loading.quarantine_bad_lines,
    loading.update_file_ledger,
    daily.build_daily_attendance,
    daily.daily_clock_times,
    daily.daily_presence_status,
    daily.daily_area_and_class,
    daily.daily_planned_shift,
    daily.delegated_workers,
    daily.daily_worked_shift,
    daily.corrected_shift_rule_impact,
    daily.night_aware_clock_times,
    daily.presence_rule_usage,
    updating.admit_first_punches,
    updating.apply_punch_batches,
    closing.close_day,
    closing.close_month,
    closing.reconcile_period_counts,
    closing.open_period_status,
    maintenance.repair_open_month,
    maintenance.archive_punches,
    maintenance.replace_roster_days,
    maintenance.delete_stored_day,
    maintenance.migrate_stored_attendance,
    maintenance.relabel_stored_attendance,
    takeover.continue_migrated_store,
    loading.publish_attendance_changes,
    revising.reload_corrected_lines,
    revising.reopen_closed_month,
    revising.roll_back_loaded_files,
    housekeeping.compact_closed_months,
    housekeeping.erase_departed_employees,
    staffing.daily_area_headcount,
    staffing.plant_peak_occupancy,
    staffing.employee_assignment_history,
    staffing.headcount_movements,
    absence.unexplained_absence_worklist,
    absence.monthly_absence_rollup,
    absence.absence_reason_shares,
    absence.absence_spells,
    absence.top_absence_scores,
    absence.absence_spikes,
    working_time.monthly_timesheet,
    working_time.monthly_attendance_card,
    working_time.punctuality_by_cost_centre,
    working_time.pair_entries_with_exits,
    working_time.short_rest_periods,
    working_time.weekly_hours_breaches,
    working_time.weekly_rest_breaches,
    lending.swap_compliance,
    lending.loaned_days_between_units,
    lending.conflicting_delegations,
    lending.transfer_chains,
    lending.unit_labour_pools,
    roster_audits.roster_revisions,
    roster_audits.unknown_code_audit,
    roster_audits.employee_name_variants,
    punch_audits.corrections_after_close,
    punch_audits.punch_exceptions,
    punch_audits.unrostered_badges,
    punch_audits.corrections_to_closed_months,
    file_audits.punch_file_audit,
    file_audits.punch_delivery_lag,
    file_audits.ledger_load_audit,
    misuse.buddy_punching_pairs,
    misuse.presumed_presence_sample,
    misuse.buddy_punching_rings,
    sketches.approx_active_badges,
    sketches.approx_stay_percentiles,
    sketches.approx_overused_badges,
    absence_risk.predict_absence,
    headcount.forecast_present_headcount,
    exits.estimate_missing_exits,
    waves.learn_entry_waves,
    patterns.cluster_work_patterns,
    anomalies.score_unusual_punch_days,
)

# Each batch job takes a SparkSession and a directory of input tables, and returns a DataFrame.
BATCH_JOBS = {job.__name__: job for job in _BATCH_JOBS}

STREAM_JOBS = {
    "clock_times": punches.ClockTimes,
    "on_site_board": punches.OnSiteBoard,
    "gate_traffic": punches.GateTraffic,
    "repeat_swipes": punches.RepeatSwipes,
    "missing_exits": punches.MissingExits,
    "employee_master": rosters.EmployeeMaster,
    "shift_turnout": rosters.ShiftTurnout,
}
