"""The 73 model features. Training and forecasting derive them with the same expressions.

Feature rows use a *compact* form: ``utc_weekday``, ``utc_month`` and ``utc_hour`` are one-hot encoded
into the 43 calendar indicators only when a table is written or a model is fitted.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.functions.flags import FLAGS
from tillcast.operators.joins import join_site_lookup
from tillcast.operators.ordering import last_rows
from tillcast.operators.segments import get_segment_key, split_hot_sites
from tillcast.runtime import checkpoint, repartition_by_hash

COVARIATES = ["temp_vals", "precip_vals", "trend", *FLAGS]
HOUR_KEY = ["site_id", "times"]
HOUR_COLUMNS = [*HOUR_KEY, "sales", *COVARIATES]

# Lookback of the lags and rolling means, in rows. Rows before the longest window is full are warm-up rows.
WINDOW_SIZES = (1, 4, 8, 24, 168)
WARM_UP_ROWS = max(WINDOW_SIZES)
# Maps a block size to the window sizes whose means are built from means of that block size.
_WINDOW_SIZES_BY_BLOCK_SIZE = {1: (1, 4), 4: (8, 24), 24: (168,)}
_WINDOW_SOURCE_COLUMNS = {"temp": "temp_vals", "rain": "precip_vals"}
WINDOW_COLUMNS = [
    f"{name}_{kind}{size}"
    for size in WINDOW_SIZES
    for kind in ("roll", "lag")
    for name in _WINDOW_SOURCE_COLUMNS
]

# Every level has an indicator, observed or not, so a model can score a month that was absent from training.
INDICATORS = {
    "utc_weekday": {f"wd_{day}": day for day in range(1, 8)},
    "utc_month": {f"m_{month}": month for month in range(1, 13)},
    "utc_hour": {f"h_{hour}": hour for hour in range(24)},
}
INDICATOR_COLUMNS = [name for levels in INDICATORS.values() for name in levels]

FEATURES = [*COVARIATES, "hours_open", *INDICATOR_COLUMNS, *WINDOW_COLUMNS]
COMPACT_FEATURES = [*COVARIATES, "hours_open", *INDICATORS, *WINDOW_COLUMNS]
FEATURE_ROW_COLUMNS = [*HOUR_KEY, "sales", *COMPACT_FEATURES]

TRAINING_TABLE_SCHEMA = (
    "site_id bigint NOT NULL, times timestamp NOT NULL, sales bigint, "
    + (
        ", ".join(
            f"{f} {'int' if f in FLAGS + INDICATOR_COLUMNS else 'double'}"
            for f in FEATURES
        )
    )
)


def deduplicate_hours(history: DataFrame) -> DataFrame:
    """Return one row per site and hour. Duplicates within each task are dropped before the shuffle."""
    return history.dropDuplicates(HOUR_KEY)


def get_latest_hours(
    history: DataFrame, sites: DataFrame, until: Column, n_hours: int
) -> DataFrame:
    """Return the latest ``n_hours`` distinct hours at or before ``until``, complete for each site in ``sites``.

    For most sites these fall within the last ``n_hours`` hours plus one week. Older history is
    shuffled only for the few remaining sites, so the cost barely grows with the length of the history.
    """
    since = clock.add_hours(until, -(n_hours + 7 * 24))
    recent = history.filter((F.col("times") > since) & (F.col("times") <= until))
    complete_sites = (
        deduplicate_hours(recent)
        .groupBy("site_id")
        .count()
        .filter(F.col("count") >= n_hours)
    )
    sparse_sites = checkpoint(
        sites.select("site_id").join(complete_sites, "site_id", "left_anti")
    )
    older = history.filter(F.col("times") <= since)
    candidates = recent.unionByName(join_site_lookup(older, sparse_sites, "left_semi"))
    return last_rows(deduplicate_hours(candidates), "site_id", n_hours)


def with_weather_windows(
    hourly_df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Add the 20 lag and rolling mean columns to deduplicated hourly rows, partitioned by ``partition_keys``.

    Windows are row-based, so they span gaps in time. A mean is null if any of its values is missing.

    Spark recomputes a sliding frame for every row, so each mean is instead built from a few lagged
    shorter means, which is several times faster. Unlike a running total, this does not carry a value's
    rounding error into windows that exclude it. All window sizes share one sort.
    """

    def lag(column: str, offset: int) -> str:
        window_spec = f"PARTITION BY {', '.join(partition_keys)} ORDER BY times"
        return f"lag({column}, {offset}) OVER ({window_spec})" if offset else column

    for block_size, sizes in _WINDOW_SIZES_BY_BLOCK_SIZE.items():
        window_exprs = []
        for (name, column), size in product(_WINDOW_SOURCE_COLUMNS.items(), sizes):
            blocks = [
                (
                    lag(column, start + 1)
                    if block_size == 1
                    else lag(f"{name}_roll{block_size}", start)
                )
                for start in range(0, size, block_size)
            ]
            window_exprs.append(
                f"({' + '.join(blocks)}) / {len(blocks)} AS {name}_roll{size}"
            )
            window_exprs.append(f"{lag(column, size)} AS {name}_lag{size}")
        hourly_df = hourly_df.selectExpr("*", *window_exprs)
    return hourly_df


def with_time_features(hourly_df: DataFrame) -> DataFrame:
    """Add the UTC calendar fields and ``hours_open``, the hours elapsed since the row's ``origin``."""
    return hourly_df.withColumns(
        {
            "hours_open": clock.hours_between("origin", "times"),
            "utc_weekday": clock.weekday_of("times"),
            "utc_month": clock.month_of("times"),
            "utc_hour": clock.hour_of("times"),
        }
    )


def is_warmed_up() -> Column:
    """Return whether a row has enough preceding rows to fill every window."""
    return F.col(f"temp_lag{WARM_UP_ROWS}").isNotNull()


def build_windowed_hours(history: DataFrame, is_clustered: bool = False) -> DataFrame:
    """Deduplicate hourly rows, then add the weather window features and each site's first hour as ``origin``.

    Deduplication and all windows share one shuffle and one sort. If the history ``is_clustered``
    by site, as in a bucketed table, it is not shuffled unless it contains a hot (skewed) site.
    """
    hourly_df = split_hot_sites(history, WARM_UP_ROWS)
    partition_keys = get_segment_key(hourly_df)
    window_spec = Window.partitionBy(*partition_keys).orderBy("times")
    first_hour = F.min("times").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ordered = (
        hourly_df if is_clustered else repartition_by_hash(hourly_df, *partition_keys)
    ).withColumns(
        {
            "previous": F.lag("times").over(window_spec),
            "origin": F.coalesce("site_start", first_hour),
        }
    )
    windowed = with_weather_windows(
        ordered.filter("NOT times <=> previous"), partition_keys
    )
    return windowed.filter("NOT is_overlap").selectExpr(
        *history.columns, *WINDOW_COLUMNS, "origin", *partition_keys[1:]
    )


def build_training_features(
    history: DataFrame, is_clustered: bool = False
) -> DataFrame:
    """Build compact feature rows, including ``origin``, for the hours after each site's warm-up period."""
    hourly_df = with_time_features(
        build_windowed_hours(history, is_clustered).filter(is_warmed_up())
    )
    return hourly_df.selectExpr(
        *FEATURE_ROW_COLUMNS, "origin", *get_segment_key(hourly_df)[1:]
    )


def indicator_expressions() -> list[str]:
    """Return SQL expressions that one-hot encode a compact row's calendar fields into the 43 indicators."""
    return [
        f"IF({column} = {level}, 1, 0) AS {name}"
        for column, levels in INDICATORS.items()
        for name, level in levels.items()
    ]


def to_training_table(features: DataFrame) -> DataFrame:
    """Expand compact rows to the key, ``sales`` and the 73 features in model order."""
    expanded = features.selectExpr("*", *indicator_expressions())
    return expanded.selectExpr("site_id", "times", "sales", *FEATURES)


def from_training_table(table: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert a stored training table to compact rows, keeping ``extra_columns``. Its indicators need not be read."""
    elapsed_micros = F.round(F.col("hours_open") * clock.HOUR_MICROS).cast("bigint")
    with_origin = table.withColumn(
        "origin", F.timestamp_micros(F.unix_micros("times") - elapsed_micros)
    )
    return with_time_features(with_origin).selectExpr(
        *FEATURE_ROW_COLUMNS, "origin", *extra_columns
    )


def calendar_indicators(history: DataFrame) -> DataFrame:
    """Return each distinct site and hour with its ISO week, ``hours_open`` and the 43 indicators."""
    origins = checkpoint(history.groupBy("site_id").agg(F.min("times").alias("origin")))
    hourly_df = with_time_features(
        join_site_lookup(deduplicate_hours(history), origins)
    )
    return hourly_df.withColumn("iso_week", clock.iso_week_of("times")).selectExpr(
        "site_id", "times", "iso_week", "hours_open", *indicator_expressions()
    )
