"""Tests for random holdout splits and the models evaluated on them."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force as plain
from tests.support import assert_same, to_pandas, utc
from tillcast.plans import fitting
from tillcast.runtime import checkpoint, run_concurrently

KEY_COLUMNS = ["site_id", "times"]
FULL_SIZE_QUERIES = [
    fitting.forest_holdout,
    fitting.boosted_trees_holdout,
    fitting.slow_boosting_holdout,
    fitting.histogram_boosting_holdout,
]


@pytest.fixture(scope="module")
def splits(spark, sample_dir) -> pd.DataFrame:
    return to_pandas(fitting.holdout_split(spark, sample_dir)).sort_values(KEY_COLUMNS)


@pytest.fixture(scope="module")
def baseline(spark, sample_dir) -> pd.DataFrame:
    return to_pandas(fitting.mean_baseline_holdout(spark, sample_dir))


@pytest.fixture(scope="module")
def ensembles(spark, sample_dir) -> dict:
    queries = [*FULL_SIZE_QUERIES, fitting.boosting_loss_curve]
    fit_tasks = [
        lambda query=query: to_pandas(query(spark, sample_dir)) for query in queries
    ]
    return dict(zip(queries, run_concurrently(spark, *fit_tasks)))


def holdout_mse(predictions: pd.DataFrame) -> float:
    test = predictions[predictions.is_test]
    return plain.mse(test.sales, test.prediction)


def test_each_repeat_holds_out_a_quarter_of_rows_per_site(splits, sample_dir):
    row_counts = plain.feature_rows(sample_dir).groupby("site_id").size()
    assert not splits.duplicated([*KEY_COLUMNS, "repeat_no"]).any()
    for repeat_no in range(1, 11):
        flags = splits[splits.repeat_no == repeat_no].groupby("site_id").is_test
        assert flags.size().equals(row_counts)
        assert (flags.sum() == np.ceil(row_counts / 4)).all()


def test_holdout_sampling_is_uniform_over_time_and_independent_across_repeats(splits):
    flags = splits.pivot(
        index=KEY_COLUMNS, columns="repeat_no", values="is_test"
    ).astype(float)
    assert np.abs(flags.corr() - np.eye(10)).max().max() < 0.03
    for _, site_flags in flags.groupby("site_id"):
        if len(site_flags) >= 800:
            assert (
                (site_flags[: len(site_flags) // 2].sum() / site_flags.sum())
                .between(0.35, 0.65)
                .all()
            )


def test_baseline_predicts_training_mean_of_first_repeat(baseline, splits):
    assert_same(
        baseline[[*KEY_COLUMNS, "is_test"]],
        splits[splits.repeat_no == 1][[*KEY_COLUMNS, "is_test"]],
    )
    train_means = baseline[~baseline.is_test].groupby("site_id").sales.mean()
    np.testing.assert_allclose(baseline.prediction, baseline.site_id.map(train_means))


@pytest.mark.parametrize("query", FULL_SIZE_QUERIES)
def test_ensemble_outperforms_baseline_on_holdout(query, ensembles, baseline):
    predictions = ensembles[query]
    assert_same(
        predictions.drop(columns="prediction"), baseline.drop(columns="prediction")
    )
    assert np.isfinite(predictions.prediction).all()
    assert holdout_mse(predictions) <= 0.4 * holdout_mse(baseline)


def test_loss_curve_starts_at_mean_baseline_and_decreases(ensembles, sample_dir):
    curve = ensembles[fitting.boosting_loss_curve].sort_values(
        "round_no", ignore_index=True
    )
    _, *split_frames = zip(*plain.latest_holdout_splits(plain.feature_rows(sample_dir)))
    train, test = map(pd.concat, split_frames)
    assert curve.round_no.tolist() == list(range(101))
    assert set(zip(curve.n_train, curve.n_test)) == {(len(train), len(test))}
    assert curve.train_mse[0] == pytest.approx(
        plain.mse(train.sales, train.sales.mean())
    )
    assert curve.test_mse[0] == pytest.approx(plain.mse(test.sales, train.sales.mean()))
    assert curve.train_mse.is_monotonic_decreasing
    # With a learning rate of 0.3, each tree leaves at least 0.7 of any residual it fits (0.49 of the MSE).
    assert (curve.train_mse / curve.train_mse.shift()).min() >= 0.49
    assert curve.index[curve.is_best].tolist() == [curve.test_mse.idxmin()]
    assert curve.test_mse.min() <= 0.5 * curve.test_mse[0]


def test_best_model_forecast_is_empty_without_history(spark, empty_dir):
    assert fitting.best_model_forecast_job(spark, empty_dir).isEmpty()
