"""DuckDB SQL for the expected results of the upserts and streaming queries, computed in a single batch."""

from tillcast.plans import covariates_sql, forecasts_sql, history_sql, sales_sql

_MID_OCTOBER = "TIMESTAMPTZ '2025-10-15 00:00:00+00'"
_FIRST_OF_NOVEMBER = "TIMESTAMPTZ '2025-11-01 00:00:00+00'"

_INITIAL_EXPORTS = f"FROM export_rows WHERE received_at < {_MID_OCTOBER}"
_INITIAL_READINGS = f"FROM station_readings WHERE fetched_at < {_MID_OCTOBER}"
_INCREMENTAL_READINGS = f"FROM station_readings WHERE fetched_at >= {_MID_OCTOBER}"
_INITIAL_FETCHES = f"FROM search_interest WHERE fetched_at < {_FIRST_OF_NOVEMBER}"

DEMAND_UPSERT = f"""
SELECT site_id, times, new.sales, old.sales AS previous_sales,
       CASE WHEN old.sales IS NULL THEN 'inserted'
            WHEN old.sales <> new.sales THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM ({sales_sql.HOURLY_DEMAND}) new
LEFT JOIN ({sales_sql.build_hourly_demand_sql(_INITIAL_EXPORTS)}) old USING (site_id, times)"""

WEATHER_UPSERT = f"""
SELECT new.*, CASE WHEN old.times IS NULL THEN 'inserted'
                   WHEN later.times IS NOT NULL THEN 'refreshed' ELSE 'unchanged' END AS change_kind
FROM ({covariates_sql.HOURLY_WEATHER}) new
LEFT JOIN ({covariates_sql.build_hourly_weather_sql(_INITIAL_READINGS)}) old USING (station_id, times)
LEFT JOIN (SELECT DISTINCT station_id, date_trunc('hour', times) AS times
           FROM ({covariates_sql.build_observations_sql(_INCREMENTAL_READINGS)})) later USING (station_id, times)"""

TREND_REPLACE = f"""
SELECT keyword, times, new.trend, old.trend AS previous_trend,
       keyword IN (SELECT keyword FROM search_interest WHERE fetched_at >= {_FIRST_OF_NOVEMBER})
           AS is_refreshed
FROM ({covariates_sql.SEARCH_TREND_JOB}) new
LEFT JOIN ({covariates_sql.build_trend_series_sql(_INITIAL_FETCHES)}) old USING (keyword, times)"""

FEATURE_APPEND = f"""
SELECT *, times >= TIMESTAMP '2025-11-01' AS is_appended FROM ({history_sql.HISTORY_FEATURES})"""

STREAM_NEW_SALES = sales_sql.ACCEPTED_SALES

STREAM_HOURLY_DEMAND = f"FROM ({sales_sql.HOURLY_DEMAND}) WHERE sales > 0"

STREAM_HOURLY_WEATHER = covariates_sql.HOURLY_MEANS

STREAM_POINT_FORECAST = f"""
SELECT * EXCLUDE (call_id, as_of)
FROM ({covariates_sql.build_point_forecast_sql(covariates_sql.DAILY_CALLS, usable="true")})"""

STREAM_WEATHER_WINDOWS = f"""
SELECT site_id, times, {", ".join(history_sql.WINDOWS)} FROM ({history_sql.HISTORY_FEATURES})"""

STREAM_REQUEST_FORECASTS = forecasts_sql.REQUEST_ANSWERS

STREAM_DAILY_ERROR = forecasts_sql.DAILY_ERRORS
