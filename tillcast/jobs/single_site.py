"""Build a single site's training table from a folder of raw files instead of input tables.

The folder contains the export workbooks and five CSV files, each with a ``times`` column:

    weather.csv         temp_vals, precip_vals          UTC
    trends.csv          trend                           dates
    promotions.csv      si_promo, pr_promo, ha_promo    UTC
    opening_hours.csv   k_open, g_open                  local time
    construction.csv    const                           local time
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs import ingest, training
from tillcast.operators.alignment import CovariateSources, aligned_hours
from tillcast.operators.locations import location_matches
from tillcast.operators.sales import DEFAULT_RULES, SalesRules, fill_export_nulls
from tillcast.operators.weather import STATION_PARAMETERS
from tillcast.sources.inputs import Inputs, read_table
from tillcast.sources.schemas import INPUT_SCHEMAS


def read_covariate_files(
    spark: SparkSession, folder: str, site_id: int
) -> CovariateSources:
    """Load the CSV files as one site's covariate tables, with a placeholder station, keyword and fetch time."""

    def read_csv(name: str, schema: str) -> DataFrame:
        return read_table(spark, f"{folder}/{name}.csv", schema)

    placeholder_keys = {
        "station_id": F.lit(0),
        "keyword": F.lit(""),
        "fetched_at": F.timestamp_seconds(F.lit(0)),
    }
    parameters = [
        F.col(column).alias(name) for column, name in STATION_PARAMETERS.items()
    ]
    weather = read_csv(
        "weather", "times timestamp NOT NULL, temp_vals double, precip_vals double"
    )
    trends = read_csv("trends", "times date NOT NULL, trend double")
    return CovariateSources(
        sites=spark.createDataFrame(
            [(site_id, "", 0, None, "")], INPUT_SCHEMAS["sites"]
        ),
        readings=weather.unpivot(
            "times", parameters, "param_name", "reading"
        ).withColumns(placeholder_keys),
        interest=trends.toDF("period_start", "interest").withColumns(placeholder_keys),
        promotions=read_csv("promotions", INPUT_SCHEMAS["promo_calendar"]),
        opening=read_csv("opening_hours", INPUT_SCHEMAS["opening_calendar"]),
        construction=read_csv("construction", INPUT_SCHEMAS["construction_calendar"]),
        trend_period=(date.min, date.max),
    )


def training_table(
    inputs: Inputs,
    output: str,
    location: str = "",
    site_id: int = 1,
    rules: SalesRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one site's training table from a folder of workbooks and CSV files.

    Only sales whose location matches the regular expression ``location`` are attributed to the site.
    """
    sources = read_covariate_files(inputs.spark, inputs.folder, site_id)
    export_rows = fill_export_nulls(
        ingest.read_workbooks(inputs, output, inputs.folder, rules), rules
    )
    site_rows = export_rows.filter(location_matches(location))
    demand = ingest.demand_with_quarantine(site_rows, sources.sites, output, rules)
    return training.write_training_table(aligned_hours(demand, sources), output)
