"""NumPy reference implementations of the models, using features computed in SQL."""

import numpy as np
import pandas as pd

from tests.support import run_sql
from tillcast.operators.features import FEATURES
from tillcast.plans import history_sql


def feature_rows(
    data_dir: str, sql: str = history_sql.HISTORY_FEATURES
) -> pd.DataFrame:
    """Return feature rows with indicator columns, ordered by site and time."""
    query = f"SELECT *, {history_sql.INDICATORS} FROM ({sql}) ORDER BY site_id, times"
    return run_sql(data_dir, query)


def fit_model(
    df: pd.DataFrame, model_type: str, columns: list[str] = FEATURES
) -> tuple[float, np.ndarray]:
    """Fit a ``linear``, ``ridge`` or ``mean`` model and return its intercept and coefficients."""
    x = df[columns].to_numpy(float)
    y = df["sales"].to_numpy(float)
    x_centred = x - x.mean(axis=0)
    y_centred = y - y.mean()
    if model_type == "linear":
        coefficients = np.linalg.lstsq(x_centred, y_centred, rcond=1e-10)[0]
    elif model_type == "ridge":
        coefficients = np.linalg.solve(
            x_centred.T @ x_centred + np.eye(len(columns)), x_centred.T @ y_centred
        )
    else:
        coefficients = np.zeros(len(columns))
    return y.mean() - x.mean(axis=0) @ coefficients, coefficients


def predict(
    train_df: pd.DataFrame,
    df: pd.DataFrame,
    model_type: str,
    columns: list[str] = FEATURES,
) -> np.ndarray:
    """Fit on ``train_df`` and return predictions for ``df``."""
    intercept, coefficients = fit_model(train_df, model_type, columns)
    return intercept + df[columns].to_numpy(float) @ coefficients


def mse(actual, predicted) -> float:
    return float(np.mean(np.square(np.asarray(actual) - np.asarray(predicted))))


def r2(actual: pd.Series, predicted: pd.Series) -> float:
    if actual.nunique() == 1:
        return float(mse(actual, predicted) < 1e-12)
    return 1 - mse(actual, predicted) / np.var(actual.to_numpy(float))


def holdout_metrics(scored_df: pd.DataFrame) -> dict[str, float]:
    """Compute daily and hourly train MSE, test MSE and test R2 from ``sales``, ``prediction`` and ``is_test``."""
    daily_df = scored_df.groupby(["is_test", scored_df.times.dt.date])[
        ["sales", "prediction"]
    ].sum()
    metrics = {}
    for grain, df in (("daily", daily_df.reset_index()), ("hourly", scored_df)):
        train_df = df[~df.is_test]
        test_df = df[df.is_test]
        metrics[f"{grain}_train_mse"] = mse(train_df.sales, train_df.prediction)
        metrics[f"{grain}_test_mse"] = mse(test_df.sales, test_df.prediction)
        metrics[f"{grain}_r2"] = r2(test_df.sales, test_df.prediction)
    return metrics


def latest_holdout_splits(df: pd.DataFrame):
    """Yield ``(site_id, train, test)`` for each site with at least two rows, holding out the latest 25%."""
    for site_id, site_df in df.groupby("site_id"):
        if len(site_df) >= 2:
            n_test = -(-len(site_df) // 4)
            yield site_id, site_df[:-n_test], site_df[-n_test:]


def get_site_start_time(site_df: pd.DataFrame) -> pd.Timestamp:
    return site_df.times.iloc[0] - pd.Timedelta(hours=site_df.hours_open.iloc[0])
