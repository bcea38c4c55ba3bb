"""Deduplicate sales from overlapping export files and convert their timestamps to UTC."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.functions.text import parse_till_time
from tillcast.operators.ordering import number_rows
from tillcast.runtime import checkpoint, aggregate_by_locality

EXPORT_COLUMNS = ["receipt_no", "date_text", "apd", "price", "remark"]

# Sentinels that let rows with missing values compare equal.
MISSING_NUMBER = -1
MISSING_TEXT = "-1"


@dataclass(frozen=True)
class SalesRules:
    """Settings for export file selection, the till time zone and splitting sales into units.

    A large sale represents a group of customers served in sequence. It yields one unit at the sale
    time, plus one for every price step it exceeds, spaced ``unit_minutes`` apart.

    With ``all_columns``, any extra workbook columns are included in the deduplication key.
    """

    name_part: str = "Details"
    zone: str = clock.LOCAL_ZONE
    price_steps: tuple[float, ...] = (15, 25, 35, 45, 55, 65, 75, 85, 95)
    unit_minutes: int = 3
    all_columns: bool = False

    def __post_init__(self) -> None:
        if self.unit_minutes < 1 or len(self.price_steps) * self.unit_minutes > 60:
            raise ValueError(
                "The units of a sale must be minutes apart and end within an hour"
            )

    def unit_count(self) -> Column:
        """Return the number of units for a row's ``price``. Free and refunded sales count as one."""
        step_exprs = [f"IF(price > {float(step)}D, 1, 0)" for step in self.price_steps]
        return F.expr(" + ".join(["1", *step_exprs]))


DEFAULT_RULES = SalesRules()


def is_export(rules: SalesRules = DEFAULT_RULES) -> Column:
    """Check whether ``file_name`` identifies a sales export (case-sensitive)."""
    return F.col("file_name").contains(rules.name_part)


def fill_export_nulls(df: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Filter to sales export rows and replace nulls and NaN with sentinel values."""
    exports = df.filter(is_export(rules))
    numbers_filled = exports.na.fill(MISSING_NUMBER, ["receipt_no", "price"])
    return numbers_filled.na.fill(MISSING_TEXT, ["date_text", "apd", "remark"])


def _extract_date_part(date_text: Column | str) -> Column:
    return F.substring_index(date_text, ",", 1)


def location_day_hash(
    apd: Column | str = "apd",
    date_text: Column | str = "date_text",
    receipt: Column | None = None,
) -> Column:
    """Hash a sale's location and date string. Bucket by ``receipt`` to split skewed days and undated sales."""
    receipt_bucket = F.shiftright(
        (F.col("receipt_no") if receipt is None else receipt).try_cast("bigint"), 14
    )
    return F.xxhash64(apd, _extract_date_part(date_text), receipt_bucket)


def deduplicate_sales(
    df: DataFrame, rules: SalesRules = DEFAULT_RULES, by_day: bool = False
) -> DataFrame:
    """Deduplicate sales on all export columns, within and across files.

    With ``by_day``, range-partition the sales so each day spans as few partitions as possible.
    """
    extra_cols = [name for name in df.columns if name == "other_cells"]
    locality_key = (
        F.struct(_extract_date_part("date_text"), location_day_hash())
        if by_day
        else location_day_hash()
    )
    return aggregate_by_locality(
        fill_export_nulls(df, rules),
        [*EXPORT_COLUMNS, *extra_cols],
        locality_key,
        in_ranges=by_day,
    )


def merge_exports(df: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Return distinct sales with their occurrence and source file counts."""
    aggregations = F.count("*").alias("n_copies"), F.count_distinct("file_name").alias(
        "n_files"
    )
    return aggregate_by_locality(
        fill_export_nulls(df, rules), EXPORT_COLUMNS, location_day_hash(), *aggregations
    )


def with_sale_times(df: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Parse ``date_text`` and add ``wall_time``, the UTC timestamp ``times`` and ``time_status``.

    The status is ``ok``, ``skipped`` (shifted to the end of the spring DST gap), ``repeated``
    (ambiguous in the autumn DST overlap) or ``invalid``. For the last two, ``times`` is null.
    """
    wall_time = F.col("wall")
    status = (
        F.when(wall_time.isNull(), "invalid")
        .when(clock.is_nonexistent_time(wall_time, rules.zone), "skipped")
        .when(clock.is_ambiguous_time(wall_time, rules.zone), "repeated")
        .otherwise("ok")
    )
    # Wrap in explode to parse only once; a plain projection would be inlined into each downstream filter.
    parsed = df.withColumn(
        "wall", F.explode(F.array(parse_till_time(F.col("date_text"))))
    )
    return parsed.withColumns(
        {
            "wall_time": clock.wall_to_ntz(wall_time),
            "times": clock.wall_to_utc(wall_time, rules.zone),
            "time_status": status,
        }
    ).drop("wall")


def reject_reason() -> Column:
    """Return the reason a row from ``with_sale_times`` has no UTC timestamp."""
    return (
        F.when(F.col("date_text").isin(MISSING_TEXT, ""), "missing_date")
        .when(F.col("time_status") == "repeated", "repeated_hour")
        .otherwise("bad_date")
        .alias("reason")
    )


def get_accepted_sales(df: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct sales that have a valid UTC timestamp in ``times``."""
    parsed = with_sale_times(deduplicate_sales(df, rules), rules)
    return parsed.filter(F.col("times").isNotNull()).select(*EXPORT_COLUMNS, "times")


def get_rejected_sales(df: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Return sales with no UTC timestamp, with the reason and source file. Only these rows are shuffled."""
    rejected = with_sale_times(fill_export_nulls(df, rules), rules).filter(
        F.col("times").isNull()
    )
    return rejected.groupBy(*EXPORT_COLUMNS, reject_reason()).agg(
        F.count("*").alias("n_copies"), F.min("file_name").alias("first_file")
    )


def split_into_units(sales: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Explode accepted sales into one row per unit, with ``unit_no``, its ``times`` and the ``sale_time``."""
    units = sales.withColumnRenamed("times", "sale_time").withColumn(
        "unit_no", F.explode(F.sequence(F.lit(0), rules.unit_count() - 1))
    )
    offset_minutes = F.col("unit_no") * rules.unit_minutes
    return units.withColumn("times", clock.add_minutes("sale_time", offset_minutes))


def build_export_manifest(
    df: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Return each file's row counts and time span. Sales exports are numbered by first sale."""
    file_stats = (
        with_sale_times(df, rules)
        .groupBy("file_name")
        .agg(
            is_export(rules).alias("is_selected"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("wall_time").isNull()).alias("n_invalid"),
            F.min("wall_time").alias("first_sale"),
            F.max("wall_time").alias("last_sale"),
            F.max("received_at").alias("received_at"),
        )
    )
    # Range partitions stay balanced for any date distribution; the checkpoint freezes the sampled boundaries.
    sort_key = F.struct(F.col("first_sale").isNull(), "first_sale", "file_name")
    partitioned = checkpoint(
        file_stats.withColumn("place", sort_key)
        .repartitionByRange("place")
        .withColumn("range_no", F.spark_partition_id())
    )
    numbered = number_rows(
        partitioned, ["is_selected"], "place", bucket=F.col("range_no")
    )
    read_order = F.when(F.col("is_selected"), F.col("row_no"))
    return numbered.select(*file_stats.columns, read_order.alias("read_order"))
