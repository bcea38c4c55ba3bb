"""Linear model selection and feature group selection.

Both fits and errors are computed from summary statistics, so each function scans the feature rows only once,
regardless of how many models it evaluates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.flags import CONSTRUCTION_FLAGS, OPENING_FLAGS, PROMOTION_FLAGS
from tillcast.models.algebra import fit_ridge, squared_error
from tillcast.models.linear import LINEAR_MODELS, solve_models
from tillcast.models.summaries import COLUMN_OF, Sample, pool, solve, summarise
from tillcast.operators.features import INDICATOR_COLUMNS, WINDOW_COLUMNS
from tillcast.operators.weather import WEATHER_COLUMNS
from tillcast.runtime import checkpoint

# Ties in error are broken in favour of the model or group listed first.
CANDIDATE_MODELS = ("mean", "ridge", "linear")
FEATURE_GROUPS = {
    "calendar": INDICATOR_COLUMNS,
    "weather": [*WEATHER_COLUMNS, *WINDOW_COLUMNS],
    "trend": ["trend"],
    "promotions": PROMOTION_FLAGS,
    "opening": OPENING_FLAGS,
    "construction": CONSTRUCTION_FLAGS,
    "elapsed": ["hours_open"],
}

# A model or group must reduce the error by more than this fraction to be selected.
MIN_RELATIVE_IMPROVEMENT = 1e-3
ROUNDING_TOLERANCE = 1e-9

_TRAIN, _TEST = 1, 2


def _summarise_train_test(split_df: DataFrame) -> DataFrame:
    return summarise(split_df, [~F.col("is_test"), F.col("is_test")])


def _mse(sample: Sample, weights: np.ndarray) -> float:
    return squared_error(sample.factor, weights) / sample.n_rows


def _ridge_test_mse(samples: dict[int, Sample], groups: Iterable[str]) -> float:
    columns = [COLUMN_OF[name] for group in groups for name in FEATURE_GROUPS[group]]
    return _mse(samples[_TEST], fit_ridge(samples[_TRAIN].factor, only=columns))


def _first_within_tolerance(
    errors: dict[str, float], rel_tol: float, abs_tol: float = 0.0
) -> str:
    min_error = min(errors.values())
    return next(
        name
        for name, error in errors.items()
        if error - min_error <= max(rel_tol * min_error, abs_tol)
    )


def select_best_model(split_df: DataFrame) -> DataFrame:
    """Return each site's test MSE for the three linear models, and the simplest model within tolerance of the best."""

    def select_model(samples: dict[int, Sample]) -> Iterator[tuple]:
        train, test = samples[_TRAIN], samples[_TEST]
        errors = {
            name: _mse(test, LINEAR_MODELS[name](train.factor))
            for name in CANDIDATE_MODELS
        }
        yield test.n_rows, *errors.values(), _first_within_tolerance(
            errors, MIN_RELATIVE_IMPROVEMENT, ROUNDING_TOLERANCE
        )

    mse_fields = ", ".join(f"{name}_mse double" for name in CANDIDATE_MODELS)
    return solve(
        _summarise_train_test(split_df),
        select_model,
        f"n_test bigint, {mse_fields}, best_model string",
    )


def ablate_feature_groups(split_df: DataFrame) -> DataFrame:
    """Compute each site's ridge test MSE with all features and with each feature group removed in turn."""

    def ablate(samples: dict[int, Sample]) -> Iterator[tuple]:
        full_mse = _ridge_test_mse(samples, FEATURE_GROUPS)
        for group in FEATURE_GROUPS:
            yield group, full_mse, _ridge_test_mse(
                samples, FEATURE_GROUPS.keys() - {group}
            )

    schema = "feature_group string, full_mse double, without_mse double"
    return solve(_summarise_train_test(split_df), ablate, schema)


def select_feature_groups(split_df: DataFrame) -> DataFrame:
    """Run greedy forward selection over feature groups for each site, until the test MSE stops improving."""

    def run_forward_selection(samples: dict[int, Sample]) -> Iterator[tuple]:
        selected: list[str] = []
        current_mse = _ridge_test_mse(samples, selected)
        yield 0, None, current_mse
        while candidates := [
            group for group in FEATURE_GROUPS if group not in selected
        ]:
            errors = {
                group: _ridge_test_mse(samples, [*selected, group])
                for group in candidates
            }
            best_group = _first_within_tolerance(errors, ROUNDING_TOLERANCE)
            if current_mse - errors[best_group] <= max(
                MIN_RELATIVE_IMPROVEMENT * current_mse, ROUNDING_TOLERANCE
            ):
                return
            selected.append(best_group)
            current_mse = errors[best_group]
            yield len(selected), best_group, current_mse

    schema = "round_no int, feature_group string, test_mse double"
    return solve(_summarise_train_test(split_df), run_forward_selection, schema)


def fit_pooled_model(features: DataFrame) -> DataFrame:
    """Fit one least-squares model across all sites and evaluate it per site."""
    site_summaries = checkpoint(summarise(features))
    model = solve_models(pool(site_summaries), ["linear"], key="pool").first()
    weights = np.array([model.intercept, *model.weights]) if model else None

    def evaluate(samples: dict[int, Sample]) -> Iterator[tuple]:
        (sample,) = samples.values()
        means = sample.factor[0] / sample.factor[0, 0]
        yield sample.n_rows, means[-1], means[:-1] @ weights, _mse(sample, weights)

    schema = "n_rows bigint, mean_sales double, mean_prediction double, mse double"
    return solve(site_summaries, evaluate, schema)
