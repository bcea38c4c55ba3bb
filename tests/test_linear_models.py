"""Compare linear models fitted from summaries in Spark with NumPy fits on the full dataset."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force as plain
from tests.support import make_arrow_table, assert_same, run_sql, to_pandas, utc
from tillcast.models import linear
from tillcast.models.selection import FEATURE_GROUPS
from tillcast.operators.features import FEATURES, build_training_features
from tillcast.plans import (
    covariates_sql,
    fitting,
    forecasts,
    forecasts_sql,
    history_sql,
)
from tillcast.sources.inputs import Inputs

TOLERANCES = {"rtol": 1e-6, "atol": 1e-7}
AS_OF = pd.Timestamp("2025-10-24 10:20")


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(data_dir) -> pd.DataFrame:
    return plain.feature_rows(data_dir)


def expected_coefficients(rows: pd.DataFrame, model_name: str) -> pd.DataFrame:
    expected = []
    for site_id, site_df in rows.groupby("site_id"):
        intercept, coefficients = plain.fit_model(site_df, model_name)
        model_fields = (intercept, len(site_df), plain.get_site_start_time(site_df))
        expected += [
            (site_id, *feature_coeff, *model_fields)
            for feature_coeff in zip(FEATURES, coefficients)
        ]
    columns = ["site_id", "feature", "coeff", "intercept", "n_rows", "origin"]
    return pd.DataFrame(expected, columns=columns)


def assert_rows_close(actual, expected: list[tuple]) -> None:
    assert expected
    assert_same(actual, pd.DataFrame(expected, columns=actual.columns), **TOLERANCES)


def test_saved_models_have_minimum_norm_least_squares_coefficients(
    spark, data_dir, rows
):
    saved_models_df = fitting.train_and_save_job(spark, data_dir)
    assert_same(saved_models_df, expected_coefficients(rows, "linear"), **TOLERANCES)


def test_ridge_matches_closed_form_solution(spark, data_dir, rows):
    expected = expected_coefficients(rows, "ridge").drop(columns=["n_rows", "origin"])
    assert_same(fitting.ridge_coefficients(spark, data_dir), expected, **TOLERANCES)


def test_fitted_values(spark, data_dir, rows):
    fitted = np.concatenate(
        [
            plain.predict(site_df, site_df, "linear")
            for _, site_df in rows.groupby("site_id")
        ]
    )
    expected = rows[["site_id", "times", "sales"]].assign(
        prediction=fitted, residual=rows.sales - fitted
    )
    assert_same(fitting.linear_fitted_values(spark, data_dir), expected, **TOLERANCES)


def test_pooled_fit(spark, data_dir, rows):
    scored_df = rows.assign(fitted=plain.predict(rows, rows, "linear"))
    expected = [
        (
            site_id,
            len(site_df),
            site_df.sales.mean(),
            site_df.fitted.mean(),
            plain.mse(site_df.sales, site_df.fitted),
        )
        for site_id, site_df in scored_df.groupby("site_id")
    ]
    assert_rows_close(fitting.pooled_linear_fit(spark, data_dir), expected)


def test_best_model(spark, data_dir, rows):
    expected = []
    for site_id, train_df, test_df in plain.latest_holdout_splits(rows):
        mse_by_model = {
            model_name: plain.mse(
                test_df.sales, plain.predict(train_df, test_df, model_name)
            )
            for model_name in ("mean", "ridge", "linear")
        }
        min_mse = min(mse_by_model.values())
        tied_models = [
            name
            for name, mse in mse_by_model.items()
            if mse <= max(min_mse * 1.001, min_mse + 1e-9)
        ]
        expected.append((site_id, len(test_df), *mse_by_model.values(), tied_models[0]))
    assert_rows_close(fitting.best_model_per_site(spark, data_dir), expected)


def ridge_mse(train_df: pd.DataFrame, test_df: pd.DataFrame, groups) -> float:
    columns = [name for group in groups for name in FEATURE_GROUPS[group]]
    return plain.mse(test_df.sales, plain.predict(train_df, test_df, "ridge", columns))


def test_each_feature_belongs_to_exactly_one_group():
    assert sorted(
        name for group in FEATURE_GROUPS.values() for name in group
    ) == sorted(FEATURES)
    assert [len(group) for group in FEATURE_GROUPS.values()] == [43, 22, 1, 3, 2, 1, 1]


def test_feature_group_ablation(spark, data_dir, rows):
    expected = [
        (
            site_id,
            group,
            ridge_mse(train_df, test_df, FEATURE_GROUPS),
            ridge_mse(train_df, test_df, set(FEATURE_GROUPS) - {group}),
        )
        for site_id, train_df, test_df in plain.latest_holdout_splits(rows)
        for group in FEATURE_GROUPS
    ]
    assert_rows_close(fitting.feature_group_value(spark, data_dir), expected)


def test_feature_group_selection(spark, data_dir, rows):
    expected = []
    for site_id, train_df, test_df in plain.latest_holdout_splits(rows):
        selected, current_mse = [], plain.mse(test_df.sales, train_df.sales.mean())
        expected.append((site_id, 0, None, current_mse))
        for step in range(1, 8):
            mse_by_group = {
                g: ridge_mse(train_df, test_df, [*selected, g])
                for g in FEATURE_GROUPS
                if g not in selected
            }
            best_group = next(
                g
                for g in mse_by_group
                if mse_by_group[g] <= min(mse_by_group.values()) * (1 + 1e-9)
            )
            if not (
                mse_by_group[best_group] < current_mse * 0.999
                and mse_by_group[best_group] < current_mse - 1e-9
            ):
                break
            selected, current_mse = [*selected, best_group], mse_by_group[best_group]
            expected.append((site_id, step, best_group, current_mse))
    assert_rows_close(fitting.feature_group_selection(spark, data_dir), expected)


def test_rolling_origin_backtest(spark, data_dir, rows):
    expected = []
    for site_id, site_df in rows.groupby("site_id"):
        for cutoff in pd.date_range("2025-10-20", "2025-11-10", freq="7D"):
            train_df = site_df[site_df.times < cutoff]
            test_df = site_df[
                (site_df.times >= cutoff)
                & (site_df.times < cutoff + pd.Timedelta(days=7))
            ]
            if len(train_df) and len(test_df):
                errors = plain.predict(train_df, test_df, "linear") - test_df.sales
                daily_mae = errors.groupby(test_df.times.dt.date).sum().abs().mean()
                expected.append(
                    (
                        site_id,
                        cutoff,
                        len(train_df),
                        len(test_df),
                        (errors**2).mean(),
                        daily_mae,
                    )
                )
    assert_rows_close(fitting.rolling_origin_backtest(spark, data_dir), expected)


@pytest.fixture(scope="module")
def metrics_per_repeat(spark, data_dir, rows) -> pd.DataFrame:
    splits_df = rows.merge(
        to_pandas(fitting.holdout_split(spark, data_dir)), on=["site_id", "times"]
    )
    expected = []
    for (site_id, repeat_no), site_df in splits_df.groupby(["site_id", "repeat_no"]):
        train_df = site_df[~site_df.is_test]
        for model_name in ("linear", "ridge", "mean") if len(site_df) >= 2 else ():
            scored_df = site_df.assign(
                prediction=plain.predict(train_df, site_df, model_name)
            )
            key = {"site_id": site_id, "model_name": model_name, "repeat_no": repeat_no}
            split_sizes = {
                "n_train": len(train_df),
                "n_test": len(site_df) - len(train_df),
            }
            expected.append(key | split_sizes | plain.holdout_metrics(scored_df))
    return pd.DataFrame(expected)


def test_holdout_metrics_match_reference_on_same_split(
    spark, data_dir, metrics_per_repeat
):
    expected = metrics_per_repeat.query("model_name == 'linear'").drop(
        columns="model_name"
    )
    assert_same(fitting.linear_holdout_metrics(spark, data_dir), expected, **TOLERANCES)


def test_end_to_end_forecast_uses_models_fitted_on_exports(spark, data_dir):
    training_df = plain.feature_rows(data_dir, history_sql.TRAINING_TABLE_JOB)
    models = []
    for site_id, site_df in training_df[training_df.times <= AS_OF].groupby("site_id"):
        intercept, coefficients = plain.fit_model(site_df, "linear")
        origin = utc(str(plain.get_site_start_time(site_df)))
        models.append(
            (site_id, origin, origin, intercept, list(zip(FEATURES, coefficients)))
        )
    history_df = run_sql(data_dir, covariates_sql.ALIGNED_HOURS)
    expected = run_sql(
        data_dir,
        forecasts_sql.DAILY_FORECAST_JOB,
        saved_models=make_arrow_table("saved_models", models),
        site_history=history_df.assign(times=history_df.times.dt.tz_localize("UTC")),
    )
    assert len(expected)
    assert_same(
        forecasts.exports_to_forecast_job(spark, data_dir), expected, **TOLERANCES
    )


def test_fits_are_independent_of_partitioning_and_row_order(spark, odd_dir):
    features_df = build_training_features(Inputs(spark, odd_dir)["site_history"])
    shuffled_df = features_df.repartition(7, "times").sortWithinPartitions(
        F.hash("times")
    )
    expected_df, actual_df = (
        linear.coefficient_table(linear.fit_models(df))
        for df in (features_df, shuffled_df)
    )
    assert_same(actual_df, expected_df, **TOLERANCES)
