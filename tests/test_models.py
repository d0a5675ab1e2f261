"""Tests that models beat their naive baselines on held-out days and have no target leakage."""

from datetime import timedelta
from itertools import combinations, product
from random import Random

import numpy as np
import pandas as pd
import pytest

from shiftbook.models.absence_risk import predict_absence
from shiftbook.models.anomalies import score_unusual_punch_days
from shiftbook.models.exits import estimate_missing_exits
from shiftbook.models.headcount import forecast_present_headcount
from shiftbook.models.patterns import SHARE_COLUMNS, cluster_work_patterns
from shiftbook.models.waves import learn_entry_waves
from shiftbook.operators.terms_sql import (
    CURRENT_ROSTER,
    TIMED_ROWS,
    USABLE_PUNCHES,
    clock_minutes_sql,
)
from tests.awkward import STORED_DAYS
from tests.comparing import assert_matches_sql, assert_rows, to_row_multiset, run_sql
from tests.made_up import (
    day,
    make_punch_in,
    make_punch_out,
    make_roster_row,
    make_attendance_row,
    write_tables,
)

TEST_SPLIT_PREDICATE = "work_date > (SELECT max(work_date) FROM stored_attendance) - 14"
ABSENCES = """(
    SELECT employee_id, work_date, count(*) FILTER (status = 'N') > 0 AS absent
    FROM stored_attendance GROUP BY ALL)"""
LONGEST_STAYS = f"""(
    SELECT employee_id, work_date, max((went - came + 1440) % 1440) AS actual_minutes
    FROM {TIMED_ROWS} WHERE came IS NOT NULL GROUP BY ALL)"""
FIRST_TEST_DAY = STORED_DAYS[-1] - timedelta(13)

parametrize_datasets = pytest.mark.parametrize(
    "data", ["sample_dir", "awkward_dir", "empty_dir"]
)


def scalar(sql: str, data_dir: str):
    return run_sql(sql, data_dir)[0][0].as_py()


def write_modified_attendance(tables: dict, tmp_path, start_date, **overrides) -> str:
    rows = tables["stored_attendance"]
    rows = [row | overrides if row["work_date"] >= start_date else row for row in rows]
    return write_tables(tmp_path, stored_attendance=rows)


@parametrize_datasets
def test_every_test_day_has_absence_probability(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predictions = predict_absence(spark, data_dir).where("probability BETWEEN 0 AND 1")
    assert_matches_sql(
        predictions.drop("probability"),
        f"FROM {ABSENCES} WHERE {TEST_SPLIT_PREDICATE}",
        data_dir,
    )


def test_absence_model_beats_base_rate_baseline(spark, sample_dir):
    predictions = predict_absence(spark, sample_dir).toPandas()
    base_rate = scalar(
        f"SELECT avg(absent::INTEGER) FROM {ABSENCES} WHERE NOT {TEST_SPLIT_PREDICATE}",
        sample_dir,
    )
    model_error = (predictions.probability - predictions.absent) ** 2
    baseline_error = (base_rate - predictions.absent) ** 2
    assert model_error.mean() <= 0.6 * baseline_error.mean()


def test_absence_probability_ignores_same_day_and_future_labels(
    spark, tmp_path, awkward, awkward_dir
):
    cutoff_date = STORED_DAYS[-5]
    modified_dir = write_modified_attendance(
        awkward, tmp_path, cutoff_date, status="N", absence_code=510
    )
    before, after = (
        predict_absence(spark, data_dir)
        .where(f"work_date <= '{cutoff_date}'")
        .drop("absent")
        for data_dir in (awkward_dir, modified_dir)
    )
    assert to_row_multiset(before) == to_row_multiset(after)


@parametrize_datasets
def test_every_known_area_has_fourteen_forecasts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        SELECT *, (SELECT count(DISTINCT employee_id) FROM stored_attendance s
                   WHERE status = 'O' AND s.area = g.area AND s.work_date = g.work_date) AS present
        FROM (SELECT area, (SELECT max(work_date) FROM stored_attendance)
                         - CAST(unnest(range(14)) AS INTEGER) AS work_date
              FROM (SELECT DISTINCT area FROM stored_attendance WHERE NOT {TEST_SPLIT_PREDICATE})) g
        WHERE area IS NOT NULL"""
    forecasts = forecast_present_headcount(spark, data_dir).where("forecast >= 0")
    assert_matches_sql(forecasts.drop("forecast"), sql, data_dir)


def test_headcount_forecast_beats_area_mean_baseline(spark, sample_dir):
    sql = f"""
        WITH earlier AS (FROM stored_attendance WHERE NOT {TEST_SPLIT_PREDICATE})
        SELECT area, count(DISTINCT (employee_id, work_date)) FILTER (status = 'O')
            / (SELECT count(DISTINCT work_date) FROM earlier) AS naive
        FROM earlier GROUP BY area"""
    forecasts = forecast_present_headcount(spark, sample_dir).toPandas()
    forecasts = forecasts.merge(run_sql(sql, sample_dir).to_pandas())
    assert (
        abs(forecasts.forecast - forecasts.present).sum()
        <= 0.6 * abs(forecasts.naive - forecasts.present).sum()
    )


def test_older_history_affects_forecast(spark, tmp_path):
    def get_last_forecast(early_headcount: int) -> float:
        weekly_headcounts = [*[early_headcount] * 10, 1, 2, 3, 4, 5, 1, 1]
        rows = [
            make_attendance_row(emp_id, day(7 * week), status="O", area="PAINT")
            for week, headcount in enumerate(weekly_headcounts)
            for emp_id in range(headcount)
        ]
        data_dir = write_tables(tmp_path / str(early_headcount), stored_attendance=rows)
        return max(forecast_present_headcount(spark, data_dir).collect()).forecast

    assert get_last_forecast(1) < get_last_forecast(9)


def test_forecasts_ignore_test_period_actuals(spark, tmp_path, awkward, awkward_dir):
    modified_dir = write_modified_attendance(
        awkward, tmp_path, FIRST_TEST_DAY, status="O", area="PAINT"
    )
    before, after = (
        forecast_present_headcount(spark, data_dir)
        for data_dir in (awkward_dir, modified_dir)
    )
    assert to_row_multiset(before.drop("present")) == to_row_multiset(
        after.drop("present")
    )


@parametrize_datasets
def test_every_missing_exit_or_test_day_has_duration_estimate(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = estimate_missing_exits(spark, data_dir).where(
        "estimated_minutes BETWEEN 0 AND 1440"
    )
    sql = f"FROM {LONGEST_STAYS} WHERE {TEST_SPLIT_PREDICATE} OR actual_minutes IS NULL"
    assert_matches_sql(estimates.drop("estimated_minutes"), sql, data_dir)


def test_duration_estimates_beat_median_baseline(spark, sample_dir):
    estimates = estimate_missing_exits(spark, sample_dir).dropna().toPandas()
    sql = f"SELECT median(actual_minutes) FROM {LONGEST_STAYS} WHERE NOT {TEST_SPLIT_PREDICATE}"
    baseline_error = abs(scalar(sql, sample_dir) - estimates.actual_minutes)
    assert (
        abs(estimates.estimated_minutes - estimates.actual_minutes).mean()
        <= 0.75 * baseline_error.mean()
    )


def test_duration_estimates_ignore_test_period_exits(
    spark, tmp_path, awkward, awkward_dir
):
    modified_dir = write_modified_attendance(
        awkward, tmp_path, FIRST_TEST_DAY, clock_out="03:33"
    )
    before, after = (
        estimate_missing_exits(spark, data_dir)
        for data_dir in (awkward_dir, modified_dir)
    )
    assert to_row_multiset(before.drop("actual_minutes")) == to_row_multiset(
        after.drop("actual_minutes")
    )


def test_models_handle_cold_start(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_attendance=[make_attendance_row(clock_in="06:00", area="PAINT")],
    )
    assert_rows(predict_absence(spark, data_dir).select("probability"), [(0.5,)])
    assert_rows(
        estimate_missing_exits(spark, data_dir).select("estimated_minutes"), [(480,)]
    )
    assert forecast_present_headcount(spark, data_dir).isEmpty()


def test_entry_waves_match_brute_force_optimum(spark, awkward_dir):
    sql = f"""
        SELECT plant, employee_id, work_date, min({clock_minutes_sql("clock")}) AS minute
        FROM {CURRENT_ROSTER} JOIN {USABLE_PUNCHES} USING (employee_id, work_date)
        WHERE direction = 0 AND plant IS NOT NULL GROUP BY ALL"""
    waves = learn_entry_waves(spark, awkward_dir).toPandas().sort_values("wave")
    arrivals = run_sql(sql, awkward_dir).to_pandas()
    assert set(waves.plant) == set(arrivals.plant)
    for plant, plant_waves in waves.groupby("plant"):
        minutes = np.sort(arrivals.minute[arrivals.plant == plant].to_numpy())
        splits = (
            np.split(minutes, cuts) for cuts in combinations(range(1, len(minutes)), 2)
        )
        min_sse = min(
            sum(cluster.var() * len(cluster) for cluster in clusters)
            for clusters in splits
        )
        squared_distances = (
            minutes[:, None] - plant_waves.centre_minute.to_numpy()
        ) ** 2
        assert squared_distances.min(axis=1).sum() == pytest.approx(min_sse)
        assert list(np.bincount(squared_distances.argmin(axis=1))) == list(
            plant_waves.arrivals
        )
        assert (
            list(plant_waves.wave) == [1, 2, 3]
            and plant_waves.centre_minute.is_monotonic_increasing
        )


def test_plant_with_few_distinct_arrival_times_has_one_wave_per_time(spark, tmp_path):
    plants = ["100", "100", "100", "200", None]
    roster = [
        make_roster_row(badge, plant=plant)
        for badge, plant in enumerate(plants, start=1)
    ]
    punches = [
        make_punch_in(clock, badge)
        for badge, clock in enumerate([600, 600, 1400, 5, 5], start=1)
    ]
    waves = learn_entry_waves(
        spark, write_tables(tmp_path, roster=roster, punches=punches)
    )
    assert_rows(waves, [("100", 1, 360, 2), ("100", 2, 840, 1), ("200", 1, 5, 1)])


@parametrize_datasets
def test_work_pattern_clusters_explain_most_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        SELECT employee_id, avg((came BETWEEN 240 AND 719)::INTEGER) AS morning_share,
            avg((came BETWEEN 720 AND 1199)::INTEGER) AS afternoon_share,
            avg((came NOT BETWEEN 240 AND 1199)::INTEGER) AS night_share,
            avg((isodow(work_date) > 5)::INTEGER) AS weekend_share
        FROM (SELECT employee_id, work_date, min(came) AS came FROM {TIMED_ROWS} GROUP BY ALL)
        WHERE came IS NOT NULL GROUP BY ALL HAVING count(*) >= 10"""
    clustered_df = cluster_work_patterns(spark, data_dir).where(
        "cluster BETWEEN 1 AND 5"
    )
    assert_matches_sql(clustered_df.drop("cluster"), sql, data_dir)
    clustered_pdf = clustered_df.toPandas()

    def sum_of_squares(group: pd.DataFrame) -> float:
        return (
            ((group[list(SHARE_COLUMNS)] - group[list(SHARE_COLUMNS)].mean()) ** 2)
            .sum()
            .sum()
        )

    assert (
        sum(sum_of_squares(group) for _, group in clustered_pdf.groupby("cluster"))
        <= sum_of_squares(clustered_pdf) / 4
    )


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    rng, roster, punches = Random(0), [], []
    for offset, badge in product(range(40), range(1, 41)):
        start_hour = (6, 14, 22)[(badge + offset // 7) % 3] if badge > 20 else 6
        absence_code = 510 if (badge, offset) == (3, 5) else 0
        roster.append(make_roster_row(badge, day(offset), absence_code=absence_code))
        punches.append(
            make_punch_in(
                start_hour * 100 + rng.choice([-55, -45, 2]), badge, day(offset)
            )
        )
        punches.append(
            make_punch_out((start_hour + 8) % 24 * 100 + 5, badge, day(offset))
        )
    for offset in range(40):
        punches += [make_punch_in(900, 99_999, day(offset))] * rng.randint(190, 210)
    new_hire_punches = [make_punch_in(600, 77), make_punch_out(1400, 77)]
    punches += [
        make_punch_in(230, 1, day(20)),
        make_punch_in(9999, 2, day(30)),
        *[make_punch_out(1405, 4, day(9))] * 60,
    ]
    data_dir = write_tables(
        tmp_path,
        roster=[*roster, make_roster_row(77)],
        punches=punches + new_hire_punches,
    )
    assert_rows(
        score_unusual_punch_days(spark, data_dir).select(
            "employee_id", "work_date", "main_reason"
        ),
        [
            (1, day(20), "entry_time"),
            (2, day(30), "unusable_punches"),
            (3, day(5), "roster"),
            (4, day(9), "punch_count"),
        ],
    )


@parametrize_datasets
def test_unusual_days_are_ranked_by_score(spark, request, data):
    anomalies = score_unusual_punch_days(
        spark, request.getfixturevalue(data)
    ).toPandas()
    assert not anomalies.duplicated(["employee_id", "work_date"]).any()
    assert list(anomalies["rank"]) == list(
        anomalies.score.rank(method="min", ascending=False)
    )
