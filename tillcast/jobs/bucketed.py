"""Jobs that bucket hourly data by site, so the training table can be rebuilt without a shuffle.

Demand and covariates are stored separately, so each can be rebuilt independently.
"""

from pyspark.sql import DataFrame

from tillcast.jobs import ingest
from tillcast.operators import alignment, features
from tillcast.operators.sales import DEFAULT_RULES, SalesRules
from tillcast.operators.trends import TREND_PERIOD, Period
from tillcast.runtime import get_shuffle_partition_count
from tillcast.sources.buckets import read_bucketed, write_bucketed
from tillcast.sources.inputs import Inputs
from tillcast.sources.store import overwrite_table


def bucket_demand(
    inputs: Inputs,
    output: str,
    buckets: int | None = None,
    rules: SalesRules = DEFAULT_RULES,
) -> DataFrame:
    """Write gap-filled hourly demand bucketed by site. Defaults to one bucket per shuffle partition."""
    demand = ingest.demand_with_quarantine(
        *inputs.checked("export_rows", "sites"), output, rules
    )
    return write_bucketed(
        demand,
        f"{output}/bucketed_demand",
        buckets or get_shuffle_partition_count(inputs.spark),
    )


def bucket_covariates(
    inputs: Inputs,
    output: str,
    buckets: int | None = None,
    trend_period: Period = TREND_PERIOD,
) -> DataFrame:
    """Write a bucketed table of every site hour that has all nine covariates, with or without sales."""
    sources = alignment.CovariateSources(
        *inputs.checked(*alignment.COVARIATE_TABLES), trend_period
    )
    covariates = alignment.site_covariates(sources)
    return write_bucketed(
        covariates,
        f"{output}/bucketed_covariates",
        buckets or get_shuffle_partition_count(inputs.spark),
    )


def bucketed_features(inputs: Inputs, output: str) -> DataFrame:
    """Build compact feature rows from the two bucketed tables. Each task aligns and windows its own bucket."""
    tables = [
        read_bucketed(inputs.spark, f"{output}/bucketed_{name}")
        for name in ("demand", "covariates")
    ]
    return features.build_training_features(
        alignment.common_hours(tables), is_clustered=True
    )


def training_table(inputs: Inputs, output: str) -> DataFrame:
    """Write the training table from the bucketed demand and covariates in the same output folder."""
    return overwrite_table(
        features.to_training_table(bucketed_features(inputs, output)),
        f"{output}/training_table",
    ).read()
