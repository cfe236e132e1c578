"""Tests that models beat the training-mean baseline on held-out hours without data leakage."""

import json
import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from tests.helpers import time_at, create_df, collect_rows, run_reference_sql
from weatherframe.catalog import VARIABLES
from weatherframe.forecasting.zones import assign_climate_zones
from weatherframe.plans.inputs import settled_readings
from weatherframe.sources.tables import read_table

CUTOFF = datetime(2026, 5, 3)
EDGE_CASE_CUTOFF = date(2026, 3, 12)


@pytest.fixture(scope="module")
def readings(sample_dir):
    return pd.DataFrame(run_reference_sql(sample_dir, "settled_readings"))


def rmse(predicted, observed):
    return math.sqrt(((predicted - observed) ** 2).mean())


def to_pandas(df):
    return pd.DataFrame(collect_rows(df))


@pytest.mark.parametrize("levels", [[1.0], [2.0] * 9, [1.0, 2.0, 1.0, 3.0, 3.0, 3.0]])
def test_fewer_distinct_points_than_zones(spark, levels):
    rows = [
        {"point_id": n} | dict.fromkeys(VARIABLES, level)
        for n, level in enumerate(levels)
    ]
    assignments = assign_climate_zones(
        create_df(spark, "hourly_readings", rows)
    ).collect()
    assert len(assignments) == len(levels)
    pairs = {(row.precipitation, row.zone) for row in assignments}
    assert len(pairs) == len(set(levels)) == len({zone for _, zone in pairs})
