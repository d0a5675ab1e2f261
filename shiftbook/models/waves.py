"""Clustering of observed arrival times, used to validate the fixed hours in the shift rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.codes import ENTRY
from shiftbook.functions.clocks import clock_to_minutes
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.operators.punches import filter_by_direction
from shiftbook.operators.roster import get_current_roster
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.sources.inputs import read_input


def learn_entry_waves(spark: SparkSession, data_dir: str, waves: int = 3) -> DataFrame:
    """Cluster the first daily entries of each plant's rostered staff into arrival waves.

    Returns one row per plant and wave, numbered chronologically, with its centroid in minutes after
    midnight and the number of arrivals assigned to it.
    """
    rostered = (
        get_current_roster(read_input(spark, data_dir, "roster"))
        .where(F.col("plant").isNotNull())
        .select("plant", *EMPLOYEE_DAY_KEY)
        .distinct()
    )
    first_entries = (
        filter_by_direction(read_input(spark, data_dir, "punches"), ENTRY)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(clock_to_minutes(F.min("clock")).alias("minute"))
    )
    histogram = rostered.join(hint_sort_merge(first_entries), EMPLOYEE_DAY_KEY).groupBy(
        "plant", "minute"
    )
    return fit_arrival_clusters(histogram.agg(F.count("*").alias("arrivals")), waves)


def fit_arrival_clusters(histogram: DataFrame, waves: int) -> DataFrame:
    """Find the centroids that minimise squared error for each plant's `arrivals` by `minute`.

    A plant's histogram has at most 1,440 rows. Optimal 1-D k-means clusters are contiguous ranges,
    so dynamic programming finds the global optimum without random initialisation.
    """

    # A nested function is serialised by value, so executors don't need this package installed.
    def fit_plant(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("minute")
        minutes = pdf["minute"].to_numpy(float)
        weights = pdf["arrivals"].to_numpy()
        cum_count = np.append(0, weights.cumsum())
        cum_sum = np.append(0, (weights * minutes).cumsum())
        # The squared error is a constant minus the total of sum**2 / size over all clusters.
        sizes = cum_count - cum_count[:, None]
        sums = cum_sum - cum_sum[:, None]
        gain = np.where(sizes > 0, sums**2 / np.maximum(sizes, 1), -np.inf)
        best_gain, backpointers = gain[0], []
        for _ in range(min(waves, len(minutes)) - 1):
            candidate_gains = best_gain[:, None] + gain
            best_gain = candidate_gains.max(axis=0)
            backpointers.append(candidate_gains.argmax(axis=0))
        boundaries = [len(minutes)]
        for start_by_end in reversed(backpointers):
            boundaries.append(start_by_end[boundaries[-1]])
        boundaries = [0, *reversed(boundaries)]
        arrivals = np.diff(cum_count[boundaries])
        return pd.DataFrame(
            {
                "plant": pdf["plant"].iloc[0],
                "wave": np.arange(1, len(boundaries)),
                "centre_minute": np.diff(cum_sum[boundaries]) / arrivals,
                "arrivals": arrivals,
            }
        )

    output_schema = "plant string, wave int, centre_minute double, arrivals bigint"
    return histogram.groupBy("plant").applyInPandas(fit_plant, output_schema)
