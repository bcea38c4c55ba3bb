"""Compare regressors on a shared set of repeated random holdout splits."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models import holdout, linear, pooled, site_trees, summaries
from tillcast.models.ensembles import ENSEMBLES, Ensemble
from tillcast.models.metrics import HOLDOUT_METRICS, holdout_metrics
from tillcast.operators.features import FEATURE_ROW_COLUMNS
from tillcast.operators.joins import join_site_lookup
from tillcast.operators.segments import join_by_site
from tillcast.runtime import checkpoint, run_concurrently, new_workspace_path
from tillcast.sources.store import StoredTable

MODEL_NAMES = (*linear.LINEAR_MODELS, *ENSEMBLES)

_REPEAT_METRIC_COLUMNS = ["site_id", "model_name", *HOLDOUT_METRICS]
_CACHED_FITS_SCHEMA = (
    "site_id bigint, fingerprint bigint, model_name string, "
    + ", ".join(f"{metric} double" for metric in HOLDOUT_METRICS)
)


def linear_metrics(
    split_df: DataFrame, n_repeats: int, model_names: Sequence[str]
) -> DataFrame:
    """Compute holdout metrics per site, linear model and repeat, with one pass to fit and one to score."""
    train_filters = [
        ~holdout.is_held_out(repeat_no) for repeat_no in range(1, n_repeats + 1)
    ]
    models = linear.solve_models(
        summaries.summarise(split_df, train_filters), model_names
    ).selectExpr(
        "site_id", "model_name", "sample_no AS repeat_no", "intercept", "weights"
    )
    scored = join_by_site(split_df, models).withColumns(
        {
            "prediction": linear.prediction(),
            "is_test": holdout.is_held_out(F.col("repeat_no")),
        }
    )
    return holdout_metrics(scored, ["site_id", "model_name", "repeat_no"])


def _fingerprints(split_df: DataFrame, n_repeats: int, settings: str) -> DataFrame:
    """Hash all training inputs (rows, split and settings) for each site and repeat."""
    hashed = split_df.select(
        "site_id", "held_out", F.xxhash64(*FEATURE_ROW_COLUMNS).alias("content")
    )
    content_hashes = (
        F.bit_xor(F.xxhash64("content", holdout.is_held_out(i + 1)))
        for i in range(n_repeats)
    )
    fingerprints = F.array(
        *(F.xxhash64(content_hash, F.lit(settings)) for content_hash in content_hashes)
    )
    return hashed.groupBy("site_id").agg(fingerprints.alias("fingerprints"))


def ensemble_metrics(
    split_df: DataFrame,
    n_repeats: int,
    ensembles: Mapping[str, Ensemble],
    seed: int,
    cache_dir: str,
) -> DataFrame:
    """Compute holdout metrics per site, ensemble and repeat, fitting all sites and ensembles in one pass per repeat.

    Each repeat's results are cached in ``cache_dir`` as soon as it completes. Later calls fit only the sites and
    repeats that are missing from the cache, or whose rows, split or settings have changed.
    """
    spark = split_df.sparkSession
    fingerprints = checkpoint(
        _fingerprints(split_df, n_repeats, repr((sorted(ensembles.items()), seed)))
    )

    def evaluate(repeat_no: int) -> DataFrame:
        cache = StoredTable(
            spark,
            f"{cache_dir}/repeat_{repeat_no}",
            _CACHED_FITS_SCHEMA,
            key=["site_id"],
        )
        cache_keys = fingerprints.select(
            "site_id", F.get("fingerprints", repeat_no - 1).alias("fingerprint")
        )
        repeat_df = split_df.withColumn("is_test", holdout.is_held_out(repeat_no))
        if cache.last_commit():
            cache_misses = checkpoint(
                cache_keys.join(cache.read(), cache_keys.columns, "left_anti")
            )
            repeat_df = join_site_lookup(repeat_df, cache_misses, "left_semi")
        metrics = holdout_metrics(
            site_trees.predict_holdout(repeat_df, ensembles, seed),
            ["site_id", "model_name"],
        )
        cache.append(metrics.join(cache_keys, "site_id"))
        cache.fold()
        return (
            cache.read()
            .join(cache_keys, cache_keys.columns, "left_semi")
            .withColumn("repeat_no", F.lit(repeat_no))
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(evaluate, i + 1) for i in range(n_repeats))),
    )


def pooled_metrics(
    split_df: DataFrame, n_repeats: int, estimators: Mapping[str, Estimator]
) -> DataFrame:
    """Compute holdout metrics per site, MLlib regressor and repeat. Fits run concurrently on one copy of the data."""

    def evaluate(name: str, repeat_no: int, examples: DataFrame) -> DataFrame:
        metrics = holdout_metrics(
            pooled.fit_and_predict(examples, estimators[name]), ["site_id"]
        )
        return checkpoint(metrics).withColumns(
            {"model_name": F.lit(name), "repeat_no": F.lit(repeat_no)}
        )

    views = pooled.to_examples(
        split_df, [holdout.is_held_out(i + 1) for i in range(n_repeats)]
    )
    fit_tasks = (
        partial(evaluate, name, *view)
        for name in estimators
        for view in enumerate(views, 1)
    )
    return reduce(DataFrame.union, run_concurrently(split_df.sparkSession, *fit_tasks))


def compare_models(
    split_df: DataFrame,
    n_repeats: int,
    linear_model_names: Sequence[str],
    regressors: Mapping[str, Ensemble | Estimator],
    seed: int = holdout.DEFAULT_SEED,
    cache_dir: str | None = None,
) -> DataFrame:
    """Average each holdout metric over the repeats in ``split_df``, per site and model.

    ``linear_model_names`` selects the linear models. ``regressors`` may contain ensembles, which are fitted per site
    with results cached in ``cache_dir`` for restarts, and MLlib regressors, which are fitted across all sites.
    """
    if not linear_model_names and not regressors:
        raise ValueError("There is no model to compare")
    trainable_df = checkpoint(holdout.trainable(split_df))
    ensembles = {
        name: regressor
        for name, regressor in regressors.items()
        if isinstance(regressor, Ensemble)
    }
    estimators = {
        name: regressor
        for name, regressor in regressors.items()
        if name not in ensembles
    }
    cache_dir = cache_dir or new_workspace_path(trainable_df.sparkSession)
    families = [
        (
            linear_model_names,
            lambda: checkpoint(
                linear_metrics(trainable_df, n_repeats, linear_model_names)
            ),
        ),
        (
            ensembles,
            lambda: ensemble_metrics(
                trainable_df, n_repeats, ensembles, seed, cache_dir
            ),
        ),
        (estimators, lambda: pooled_metrics(trainable_df, n_repeats, estimators)),
    ]
    results = run_concurrently(
        trainable_df.sparkSession,
        *(evaluate for models, evaluate in families if models),
    )
    repeat_metrics = reduce(
        DataFrame.union,
        (metrics.select(*_REPEAT_METRIC_COLUMNS) for metrics in results),
    )
    return repeat_metrics.groupBy("site_id", "model_name").agg(
        F.count("*").cast("int").alias("n_repeats"),
        *(F.avg(metric).alias(metric) for metric in HOLDOUT_METRICS),
    )
