"""DuckDB SQL for the feature queries."""

from tillcast.plans.covariates_sql import ALIGNED_HOURS, SITE_HOURS

# Maps each one-hot indicator column to the date part and level it encodes.
INDICATOR_LEVELS = {
    **{f"wd_{day}": ("isodow", day) for day in range(1, 8)},
    **{f"m_{month}": ("month", month) for month in range(1, 13)},
    **{f"h_{hour}": ("hour", hour) for hour in range(24)},
}
INDICATORS = ", ".join(
    f"({part}(times) = {level})::INTEGER AS {name}"
    for name, (part, level) in INDICATOR_LEVELS.items()
)


def _build_window_sql(window_type: str, column: str, size: int) -> str:
    if window_type == "lag":
        return f"lag({column}, {size}) OVER series"
    frame = f"(series ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"
    return f"if(count(*) OVER {frame} = {size}, avg({column}) OVER {frame}, NULL)"


WINDOWS = {
    f"{prefix}_{window_type}{size}": _build_window_sql(window_type, column, size)
    for size in (1, 4, 8, 24, 168)
    for window_type in ("roll", "lag")
    for prefix, column in (("temp", "temp_vals"), ("rain", "precip_vals"))
}
_HOURS_OPEN = "epoch(times - min(times) OVER series) / 3600 AS hours_open"


def _build_window_columns_sql(name_filter: str = "") -> str:
    return ", ".join(
        f"{sql} AS {name}" for name, sql in WINDOWS.items() if name_filter in name
    )


def build_features_sql(hourly_sql: str, partition_key: str = "site_id") -> str:
    """Build SQL that adds derived features to hourly rows and drops each partition's 168 warm-up rows."""
    return f"""
    SELECT *, {_HOURS_OPEN}, isodow(times)::INTEGER AS utc_weekday,
           month(times)::INTEGER AS utc_month, hour(times)::INTEGER AS utc_hour, {_build_window_columns_sql()}
    FROM ({hourly_sql})
    WINDOW series AS (PARTITION BY {partition_key} ORDER BY times)
    QUALIFY row_number() OVER series > 168"""


_OVER_SITE_HOURS = (
    f"FROM ({SITE_HOURS}) WINDOW series AS (PARTITION BY site_id ORDER BY times)"
)

HISTORY_FEATURES = build_features_sql(SITE_HOURS)

TRAINING_TABLE_JOB = build_features_sql(ALIGNED_HOURS)

BUCKETED_TRAINING_FEATURES = TRAINING_TABLE_JOB

CALENDAR_INDICATORS = f"""
SELECT site_id, times, week(times)::INTEGER AS iso_week, {_HOURS_OPEN}, {INDICATORS}
{_OVER_SITE_HOURS}"""

WEATHER_LAGS = (
    f"SELECT site_id, times, {_build_window_columns_sql('lag')} {_OVER_SITE_HOURS}"
)

WEATHER_TRAILING_MEANS = (
    f"SELECT site_id, times, {_build_window_columns_sql('roll')} {_OVER_SITE_HOURS}"
)

HISTORY_CSV_RELOAD = f"""
SELECT site_id, times, sales, temp_vals, precip_vals, trend FROM ({HISTORY_FEATURES})"""

DAILY_SALES_TOTALS = f"""
SELECT site_id, zone_name, sale_date, sum(sales)::BIGINT AS sales, count(*)::INTEGER AS n_hours,
       ((epoch((sale_date + 1)::TIMESTAMP AT TIME ZONE zone_name)
         - epoch(sale_date::TIMESTAMP AT TIME ZONE zone_name)) / 3600)::INTEGER AS day_hours
FROM (SELECT *, (times AT TIME ZONE 'UTC' AT TIME ZONE zone_name)::DATE AS sale_date
      FROM (SELECT *, unnest(['UTC', 'Europe/Helsinki']) AS zone_name FROM ({SITE_HOURS})))
GROUP BY site_id, zone_name, sale_date"""
