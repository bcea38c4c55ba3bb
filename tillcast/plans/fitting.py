"""Queries that fit and evaluate models on hourly site history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs import best_model, training, tuning
from tillcast.models import (
    backtest,
    comparison,
    holdout,
    linear,
    pooled,
    selection,
    site_trees,
)
from tillcast.models.boosting import BoostingFromMean
from tillcast.models.ensembles import ENSEMBLES
from tillcast.operators.features import build_training_features
from tillcast.plans.dates import FORECAST_AS_OF, RETRAINING_MONDAYS
from tillcast.runtime import checkpoint, new_workspace_path
from tillcast.sources.inputs import Inputs


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["site_history"]


def _predict_ensemble_holdout(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    split_df = holdout.first_holdout(_read_history(spark, data_dir))
    return site_trees.predict_holdout(
        split_df, {model_name: ENSEMBLES[model_name]}
    ).drop("model_name")


def train_and_save_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a least-squares model per site, and return the reloaded coefficients."""
    return training.train_and_save(Inputs(spark, data_dir), new_workspace_path(spark))


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seven regressors by hourly and daily error per site, averaged over ten random holdouts."""
    return training.compare_models(Inputs(spark, data_dir), new_workspace_path(spark))


def tree_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every hour with three random forests and two boosted models, selecting one of each by validation."""
    return tuning.tune_trees(Inputs(spark, data_dir), new_workspace_path(spark))


def tuned_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's daily sales with the random forest and boosted model tuned on its history."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_workspace_path(spark)
    tuning.tune_trees(inputs, output_dir, as_of=FORECAST_AS_OF)
    return tuning.forecast_with_tuned(inputs, output_dir, FORECAST_AS_OF)


def best_model_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's hourly sales with least squares or boosted trees, whichever has lower test error."""
    return best_model.best_model_forecast(
        Inputs(spark, data_dir), new_workspace_path(spark), FORECAST_AS_OF
    )


def linear_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fitted values and residuals for each site's least-squares model."""
    features_df = build_training_features(_read_history(spark, data_dir))
    return linear.score(features_df, linear.fit_models(features_df)).selectExpr(
        "site_id", "times", "sales", "prediction", "sales - prediction AS residual"
    )


def pooled_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one pooled least-squares model across all sites and evaluate it per site."""
    return selection.fit_pooled_model(
        build_training_features(_read_history(spark, data_dir))
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of each site's ridge regression on unscaled features."""
    models_df = linear.fit_models(
        build_training_features(_read_history(spark, data_dir)), "ridge"
    )
    return linear.coefficient_table(models_df.select("site_id", "weights", "intercept"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten reproducible random train/test splits of each site's hourly history."""
    splits_df = holdout.random_holdouts(_read_history(spark, data_dir))
    flags_df = splits_df.select(
        "site_id", "times", F.posexplode("held_out").alias("position", "is_test")
    )
    return flags_df.selectExpr(
        "site_id", "times", "position + 1 AS repeat_no", "is_test"
    )


def linear_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return least-squares error metrics per site for each of the ten random holdouts."""
    splits_df = checkpoint(
        holdout.trainable(holdout.random_holdouts(_read_history(spark, data_dir)))
    )
    return comparison.linear_metrics(
        splits_df, holdout.DEFAULT_REPEATS, ["linear"]
    ).drop("model_name")


def mean_baseline_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's training mean as the baseline prediction for every hour."""
    baseline_df = pooled.with_training_mean(
        holdout.first_holdout(_read_history(spark, data_dir))
    )
    return baseline_df.selectExpr(
        "site_id", "times", "sales", "is_test", "training_mean AS prediction"
    )


def forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from a random forest."""
    return _predict_ensemble_holdout(spark, data_dir, "forest")


def boosted_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from boosted trees with a high learning rate."""
    return _predict_ensemble_holdout(spark, data_dir, "boosted_trees")


def slow_boosting_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from many boosted trees with a low learning rate."""
    return _predict_ensemble_holdout(spark, data_dir, "slow_boosting")


def histogram_boosting_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from boosted trees on finely binned features."""
    return _predict_ensemble_holdout(spark, data_dir, "histogram_boosting")


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-iteration loss of a pooled boosted model, holding out each site's latest hours."""
    split_df = holdout.latest_holdout(_read_history(spark, data_dir))
    params = ENSEMBLES["boosted_trees"]
    return pooled.loss_curve(
        split_df, BoostingFromMean(params.trees, params.depth, params.learning_rate)
    )


def best_model_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mean baseline, ridge or least squares for each site by error on its latest hours."""
    return selection.select_best_model(
        holdout.latest_holdout(_read_history(spark, data_dir))
    )


def feature_group_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature group importance for each site's model by ablation."""
    return selection.ablate_feature_groups(
        holdout.latest_holdout(_read_history(spark, data_dir))
    )


def feature_group_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order in which forward selection adds feature groups to each site's model."""
    return selection.select_feature_groups(
        holdout.latest_holdout(_read_history(spark, data_dir))
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining, returning the errors for the week after each cutoff."""
    features_df = build_training_features(_read_history(spark, data_dir))
    return backtest.rolling_origin_backtest(features_df, RETRAINING_MONDAYS)
