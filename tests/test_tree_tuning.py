"""Tests for per-site tree ensembles in Spark: tuning, persistence and resuming a model comparison."""

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import make_site_hours
from tests.support import make_df, to_pandas, utc
from tillcast.models import comparison
from tillcast.operators.features import COMPACT_FEATURES, build_training_features
from tillcast.plans import fitting
from tillcast.runtime import checkpoint
from tillcast.sources.inputs import read_table

KEY_COLUMNS = ["site_id", "times"]


@dataclass
class TuningResult:
    output: str
    scored: pd.DataFrame

    def errors(self, split_name: str) -> pd.Series:
        split_pdf = self.scored[self.scored.split_name == split_name]
        return (
            np.square(split_pdf.prediction - split_pdf.sales)
            .groupby(split_pdf.candidate)
            .mean()
        )


def make_site_history(spark, *sizes: int):
    rows = [
        row
        for site_id, size in enumerate(sizes)
        for row in make_site_hours(site_id, utc("2025-10-01 12:00"), size)
    ]
    return make_df(spark, "site_history", rows)


def test_tuning_and_forecast_are_empty_without_history(spark, empty_dir):
    assert fitting.tree_tuning_job(spark, empty_dir).isEmpty()
    assert fitting.tuned_tree_forecast(spark, empty_dir).isEmpty()
