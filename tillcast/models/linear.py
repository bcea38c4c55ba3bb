"""Per-site linear models and their storage format.

A fitted model is a row with an ``intercept`` and a ``weights`` array in ``FEATURES``
order. A saved model stores its coefficients by name, so it does not depend on that order.
"""

from collections.abc import Collection, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.models import summaries
from tillcast.models.algebra import fit_least_squares, fit_mean, fit_ridge
from tillcast.models.summaries import Sample
from tillcast.operators.features import (
    COMPACT_FEATURES,
    FEATURES,
    INDICATORS,
    with_time_features,
)
from tillcast.operators.segments import join_by_site
from tillcast.runtime import repartition_by_hash

MODEL_COLUMNS = ["site_id", "origin", "intercept", "weights"]
LINEAR_MODELS = {"linear": fit_least_squares, "ridge": fit_ridge, "mean": fit_mean}

_FEATURE_NAMES = f"array({', '.join(map(repr, FEATURES))})"


def solve_models(
    summary_df: DataFrame, model_names: Sequence[str], key: str = "site_id"
) -> DataFrame:
    """Fit one model per key, sample and entry in ``model_names``."""
    solvers = {model_name: LINEAR_MODELS[model_name] for model_name in model_names}

    def fit_all(samples: dict[int, Sample]) -> Iterator[tuple]:
        for sample_no, sample in samples.items():
            for model_name, fit in solvers.items():
                intercept, *weights = fit(sample.factor).tolist()
                yield sample_no, model_name, sample.n_rows, sample.origin, intercept, weights

    schema = """sample_no int, model_name string, n_rows bigint, origin timestamp,
                intercept double, weights array<double>"""
    return summaries.solve(summary_df, fit_all, schema, key)


def fit_models(features: DataFrame, model_name: str = "linear") -> DataFrame:
    """Fit one model per site on all its feature rows."""
    return solve_models(summaries.summarise(features), [model_name]).drop(
        "sample_no", "model_name"
    )


def weighted_sum(feature_names: Collection[str]) -> Column:
    """Return the features' contribution to a row's prediction. Pass all of a calendar field's indicators or none."""
    terms = []
    for name in COMPACT_FEATURES:
        if name in INDICATORS:
            first_indicator, first_level = next(iter(INDICATORS[name].items()))
            if first_indicator in feature_names:
                terms.append(
                    f"get(weights, {name} + {FEATURES.index(first_indicator) - first_level})"
                )
        elif name in feature_names:
            terms.append(f"get(weights, {FEATURES.index(name)}) * {name}")
    return F.expr(" + ".join(terms))


def prediction() -> Column:
    """Return the prediction from a row's model and compact features, without rounding or clipping."""
    return F.col("intercept") + weighted_sum(FEATURES)


def with_prediction(joined_df: DataFrame) -> DataFrame:
    """Add a ``prediction`` to windowed hourly rows that are already joined to their models.

    Elapsed time is measured from the model's own origin, as it was in training.
    """
    return (
        with_time_features(joined_df)
        .withColumn("prediction", prediction())
        .drop("intercept", "weights")
    )


def score(hourly_df: DataFrame, models: DataFrame) -> DataFrame:
    """Add a ``prediction`` to the windowed hourly rows of every site that has a fitted model."""
    return with_prediction(
        join_by_site(hourly_df.drop("origin"), models.select(*MODEL_COLUMNS))
    )


def _named_weights() -> Column:
    return F.expr(
        f"zip_with({_FEATURE_NAMES}, weights, (f, w) -> struct(f AS feature, w AS coeff))"
    )


def coefficient_table(models: DataFrame) -> DataFrame:
    """Explode the weights into one row per fitted model and feature, keeping the model's other columns."""
    other_columns = [
        name for name in models.columns if name not in ("site_id", "weights")
    ]
    return models.select("site_id", F.inline(_named_weights()), *other_columns)


def to_saved_models(models: DataFrame, saved_at: datetime) -> DataFrame:
    """Convert fitted models to the ``saved_models`` table schema, with ``n_rows`` appended."""
    return models.select(
        "site_id",
        clock.timestamp_literal(saved_at).alias("saved_at"),
        "origin",
        "intercept",
        _named_weights().alias("coeffs"),
        "n_rows",
    )


def _totals_by_name(saved_models: DataFrame) -> DataFrame:
    """Sum each model's coefficients by name, for every known feature and any unknown name the model lists.

    ``total`` is null if there is no non-null coefficient, and ``feature_no`` is null for unknown names.
    """
    placeholders = f"transform({_FEATURE_NAMES}, name -> struct(name AS feature, double(NULL) AS coeff))"
    feature_no = F.expr(f"int(nullif(array_position({_FEATURE_NAMES}, feature), 0))")
    return (
        repartition_by_hash(saved_models, "site_id")
        .selectExpr(
            "site_id", "origin", "intercept", f"inline(concat(coeffs, {placeholders}))"
        )
        .groupBy("site_id", "origin", "intercept", "feature")
        .agg(F.sum("coeff").alias("total"), feature_no.alias("feature_no"))
    )


def from_saved_models(saved_models: DataFrame) -> DataFrame:
    """Convert saved models back to the fitted model schema.

    Duplicate coefficients are summed, missing and null ones default to 0, and unknown names are ignored.
    """
    weights = "sort_array(collect_list(struct(feature_no, coalesce(total, 0D) AS weight))).weight"
    known_coeffs = _totals_by_name(saved_models).filter("feature_no IS NOT NULL")
    return known_coeffs.groupBy("site_id", "origin", "intercept").agg(
        F.expr(weights).alias("weights")
    )


def audit_saved_models(saved_models: DataFrame) -> DataFrame:
    """Return one row per saved model and feature name, with status ``ok``, ``missing`` or ``unknown``."""
    status = (
        F.when(F.col("feature_no").isNull(), "unknown")
        .when(F.col("total").isNull(), "missing")
        .otherwise("ok")
    )
    return (
        _totals_by_name(saved_models)
        .filter("feature_no IS NOT NULL OR (feature IS NOT NULL AND total IS NOT NULL)")
        .select(
            "site_id",
            "feature",
            "feature_no",
            F.coalesce("total", F.lit(0.0)).alias("coeff"),
            status.alias("entry_status"),
            "intercept",
        )
    )
