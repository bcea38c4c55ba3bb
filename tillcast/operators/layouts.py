"""Handle schema drift in sales exports, where till updates add, drop and retype columns.

Added columns are not hard-coded. Every non-metadata column in a delivery is part of the deduplication key.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
)

from tillcast.functions.values import nan_to_null
from tillcast.operators.sales import (
    DEFAULT_RULES,
    EXPORT_COLUMNS,
    MISSING_NUMBER,
    MISSING_TEXT,
    SalesRules,
    is_export,
    location_day_hash,
)
from tillcast.runtime import aggregate_by_locality

# Ingestion metadata, excluded from the deduplication key.
METADATA_COLUMNS = ("file_name", "received_at", "n_copies")


def _quoted_column(name: str) -> Column:
    """Return a column reference, escaping any dots or backticks in the name."""
    return F.col(f"`{name.replace('`', '``')}`")


def _normalise_delivery(delivery: DataFrame, rules: SalesRules) -> DataFrame:
    """Trim and lower-case the column names, filter to sales export rows and default ``n_copies`` to 1."""
    names = [name.strip().lower() for name in delivery.columns]
    if duplicate_names := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(
            f"A delivery has several columns named {', '.join(duplicate_names)}"
        )
    rows = delivery.toDF(*names)
    if "file_name" in names:
        rows = rows.filter(is_export(rules))
    return rows if "n_copies" in names else rows.withColumn("n_copies", F.lit(1))


def common_type(name: str, observed_types: set[DataType]) -> DataType:
    """Return a common type to which all of a column's observed types can be widened."""
    observed_types = observed_types - {NullType()}
    if len(observed_types) <= 1:
        return next(iter(observed_types), StringType())
    widening_rules = (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
        ((NumericType, BooleanType, DateType, StringType), StringType()),
    )
    for source_types, target_type in widening_rules:
        if all(isinstance(dtype, source_types) for dtype in observed_types):
            return target_type
    raise ValueError(
        f"No type holds all values of {name}: {', '.join(sorted(t.simpleString() for t in observed_types))}"
    )


def _cast_and_fill(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value to ``target_type``, replacing null and NaN with that type's sentinel, if it has one."""
    if isinstance(source_type, (FloatType, DoubleType)):
        value = nan_to_null(value)
    if isinstance(target_type, NumericType):
        return F.coalesce(
            value.cast(target_type), F.lit(MISSING_NUMBER).try_cast(target_type)
        )
    if isinstance(target_type, StringType):
        # Strip the trailing ".0" so that the number 7.0 matches the string "7".
        text = (
            F.regexp_replace(value.cast(target_type), r"\.0+$", "")
            if isinstance(source_type, FractionalType)
            else value
        )
        return F.coalesce(text.cast(target_type), F.lit(MISSING_TEXT))
    return value.cast(target_type)


def union_deliveries(
    deliveries: Sequence[DataFrame], rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Union deliveries under a merged schema: standard export columns, others sorted by name, then ``n_copies``.

    Nulls, NaN and missing columns are filled with -1 for numeric and string types, and stay null otherwise.
    """
    if not deliveries:
        raise ValueError("There is no delivery to merge")
    normalised = [_normalise_delivery(delivery, rules) for delivery in deliveries]
    column_types = defaultdict(set)
    schemas = [
        {field.name: field.dataType for field in rows.schema.toNullable()}
        for rows in normalised
    ]
    for schema in schemas:
        for name in schema.keys() - METADATA_COLUMNS:
            column_types[name].add(schema[name])
    names = [
        *(name for name in EXPORT_COLUMNS if name in column_types),
        *sorted(column_types.keys() - EXPORT_COLUMNS),
    ]
    merged_schema = {name: common_type(name, column_types[name]) for name in names}

    def align_schema(rows: DataFrame, schema: dict[str, DataType]) -> DataFrame:
        values = {
            name: _quoted_column(name) if name in schema else F.lit(None)
            for name in names
        }
        filled = (
            _cast_and_fill(value, schema.get(name), merged_schema[name]).alias(name)
            for name, value in values.items()
        )
        return rows.select(*filled, "n_copies")

    return reduce(DataFrame.union, map(align_schema, normalised, schemas))


def merge_deliveries(
    deliveries: Sequence[DataFrame], rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Union deliveries and deduplicate sales on all non-metadata columns, summing ``n_copies``.

    The result is independent of delivery and column order. It is itself a valid delivery, so later ones can be
    merged incrementally. The single shuffle is on ``location_day_hash``, or on all key columns if the columns
    needed for that hash are unavailable.
    """
    rows = union_deliveries(deliveries, rules)
    keys = list(map(_quoted_column, rows.columns[:-1]))
    has_hash_columns = {
        ("receipt_no", "bigint"),
        ("date_text", "string"),
        ("apd", "string"),
    } <= set(rows.dtypes)
    n_copies = F.sum("n_copies").alias("n_copies")
    return (
        aggregate_by_locality(rows, keys, location_day_hash(), n_copies)
        if has_hash_columns
        else rows.groupBy(*keys).agg(n_copies)
    )
