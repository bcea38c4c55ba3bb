"""Queries over the sales exports."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import ingest
from tillcast.operators import demand, locations, profiles, sales
from tillcast.runtime import new_workspace_path
from tillcast.sources import workbooks
from tillcast.sources.inputs import Inputs

# These match, in order: one site's tills, all locations, and web shops plus second and third tills.
LOCATION_PATTERNS = ("ja", "", "^web|-0[23]")


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's units sold for every hour from its first sale to its last."""
    return ingest.hourly_demand(Inputs(spark, data_dir), new_workspace_path(spark))


def workbook_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly units sold per site from the raw Excel exports."""
    return ingest.workbook_demand(Inputs(spark, data_dir), new_workspace_path(spark))


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all readable export workbooks as one typed DataFrame."""
    return ingest.read_workbooks(Inputs(spark, data_dir), new_workspace_path(spark))


def workbook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List export workbooks that yield no rows, with the reason, so they can be requested again."""
    workbooks_df = Inputs(spark, data_dir)["export_workbooks"].filter(sales.is_export())
    return workbooks.rejected_workbooks(workbooks.unpack_workbooks(workbooks_df))


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List export files with their row counts and time ranges, numbered in order of first sale."""
    return sales.build_export_manifest(Inputs(spark, data_dir)["export_rows"])


def merged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, counting the occurrences and source files of each."""
    return sales.merge_exports(Inputs(spark, data_dir)["export_rows"])


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose timestamp cannot be resolved, with the rejection reason."""
    return ingest.validate_exports(Inputs(spark, data_dir), new_workspace_path(spark))


def location_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales at the locations that match each pattern."""
    sales_df = sales.deduplicate_sales(Inputs(spark, data_dir)["export_rows"])
    return locations.sales_per_pattern(sales_df, LOCATION_PATTERNS)


def site_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map till locations to sites, including locations that match no site or multiple sites."""
    inputs = Inputs(spark, data_dir)
    return locations.location_map(
        sales.deduplicate_sales(inputs["export_rows"]), inputs["sites"]
    )


def sale_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export row's local time string into a wall-clock time and a UTC timestamp."""
    parsed_df = sales.with_sale_times(Inputs(spark, data_dir)["export_rows"])
    return parsed_df.select(
        "file_name", "receipt_no", "date_text", "wall_time", "times", "time_status"
    )


def sale_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit, splitting large sales into up to ten units three minutes apart."""
    units_df = sales.split_into_units(
        sales.get_accepted_sales(Inputs(spark, data_dir)["export_rows"])
    )
    return units_df.select(
        "receipt_no", "apd", "price", "sale_time", "unit_no", "times"
    )


def demand_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts of export rows, deduplicated sales and units for each site."""
    inputs = Inputs(spark, data_dir)
    return demand.reconcile_demand(inputs["export_rows"], inputs["sites"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per location, to check the thresholds that split sales into units."""
    return profiles.price_quantiles(
        sales.deduplicate_sales(Inputs(spark, data_dir)["export_rows"])
    )


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct sales per location, as a quick check for overlapping files."""
    exports_df = sales.fill_export_nulls(Inputs(spark, data_dir)["export_rows"])
    return profiles.estimate_distinct_sales(exports_df)
