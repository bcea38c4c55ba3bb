"""DuckDB SQL for the weather, trend, calendar and alignment queries."""

from tillcast.plans.sales_sql import (
    HOURLY_DEMAND,
    build_local_time_sql,
    build_utc_conversion_sql,
)

AS_OF = "TIMESTAMP '2025-10-24 10:20:00'"

# A call is a forecast request for one site at one as-of time. The daily run has one call per site.
DAILY_CALLS = f"SELECT site_id AS call_id, site_id, {AS_OF} AS as_of FROM sites"

SITE_HOURS = (
    "SELECT DISTINCT * REPLACE (times AT TIME ZONE 'UTC' AS times) FROM site_history"
)

_LOCAL_TIME = build_local_time_sql("times")
_IN_2025 = "period_start BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"

CONSTRUCTION_CONDITION = f"""(isodow({_LOCAL_TIME}) <= 4 AND hour({_LOCAL_TIME}) BETWEEN 9 AND 17
                          AND month({_LOCAL_TIME}) BETWEEN 8 AND 11)::INTEGER"""
ASSUMED_FLAGS = {
    "const": "0",
    "si_promo": "(week(times) BETWEEN 41 AND 51)::INTEGER",
    "pr_promo": "(week(times) BETWEEN 40 AND 51)::INTEGER",
    "ha_promo": "(week(times) = 44)::INTEGER",
    "k_open": f"(hour({_LOCAL_TIME}) BETWEEN 7 AND 22)::INTEGER",
    "g_open": f"(hour({_LOCAL_TIME}) BETWEEN 10 AND 21)::INTEGER",
}


def build_observations_sql(readings_sql: str) -> str:
    """Build SQL for the latest temperature and precipitation per station and timestamp."""
    return f"""
    SELECT station_id, times AT TIME ZONE 'UTC' AS times,
           max(reading) FILTER (param_name = 'Air temperature' AND NOT isnan(reading)) AS temp_vals,
           max(reading) FILTER (param_name <> 'Air temperature' AND NOT isnan(reading))
               AS precip_vals
    FROM (FROM ({readings_sql}) WHERE param_name IN ('Air temperature', 'Precipitation intensity')
          QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY station_id, times, param_name))
    GROUP BY ALL"""


def _build_hourly_means_sql(readings_sql: str) -> str:
    return f"""
    SELECT station_id, date_trunc('hour', times) AS times,
           avg(temp_vals) AS temp_vals, avg(precip_vals) AS precip_vals
    FROM ({build_observations_sql(readings_sql)}) GROUP BY ALL"""


def build_hourly_weather_sql(readings_sql: str) -> str:
    """Build SQL for hourly mean weather per station, including missing hours with null values."""
    return f"""
    WITH means AS ({_build_hourly_means_sql(readings_sql)})
    FROM (SELECT station_id, unnest(generate_series(min(times), max(times), INTERVAL 1 HOUR)) AS times
          FROM means GROUP BY station_id)
    LEFT JOIN means USING (station_id, times)"""


HOURLY_MEANS = _build_hourly_means_sql("FROM station_readings")

HOURLY_WEATHER = build_hourly_weather_sql("FROM station_readings")

STATION_WEATHER_JOB = f"""
FROM ({build_observations_sql("FROM station_readings")})
WHERE times BETWEEN TIMESTAMP '2025-11-16 12:00:00' - INTERVAL 300 DAY
                AND TIMESTAMP '2025-11-16 12:00:00'"""

STATION_TIME_SPANS = f"""
SELECT station_id, min(times) AS first_time, max(times) AS last_time
FROM ({build_observations_sql("FROM station_readings")}) GROUP BY station_id"""

WEATHER_GAPS = f"""
SELECT station_id, min(times) AS gap_start, max(times) AS gap_end, count(*) AS n_hours,
       (SELECT count(*) FROM sites WHERE sites.station_id = gaps.station_id) AS n_sites
FROM (SELECT *, times - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY times)) AS run
      FROM ({HOURLY_WEATHER}) WHERE temp_vals IS NULL OR precip_vals IS NULL) gaps
GROUP BY station_id, run"""

GRID = """
SELECT * REPLACE (run_time AT TIME ZONE 'UTC' AS run_time, times AT TIME ZONE 'UTC' AS times,
                  if(isnan(grid_value), NULL, grid_value) AS grid_value)
FROM forecast_grid"""
MEASURES = """
max(grid_value) FILTER (level_m = 2 AND param_name = '2 metre temperature') - 273.15 AS temp_vals,
max(grid_value) FILTER (level_m = 10
    AND param_name = 'surface precipitation amount, rain, convective') AS precip_vals"""
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+) *"
BOXES = f"""
SELECT site_id, box, (box[2] + box[4]) / 2 AS centre_lat, (box[1] + box[3]) / 2 AS centre_lon
FROM (SELECT site_id, CASE WHEN regexp_full_match(bbox, '{",".join([_NUMBER_PATTERN] * 4)}')
                           THEN try_cast(string_split(bbox, ',') AS DOUBLE[]) END AS box
      FROM sites)"""
IN_BOX = "lon BETWEEN box[1] AND box[3] AND lat BETWEEN box[2] AND box[4]"
SQUARED_DISTANCE = (
    "(lat - centre_lat) * (lat - centre_lat) + (lon - centre_lon) * (lon - centre_lon)"
)
_IN_WEATHER_HORIZON = (
    "run_time <= as_of AND times BETWEEN as_of AND as_of + INTERVAL 120 HOUR"
)


def build_point_forecast_sql(calls_sql: str, usable: str = _IN_WEATHER_HORIZON) -> str:
    """Build SQL for each call's weather forecast from grid rows matching the ``usable`` predicate."""
    return f"""
    SELECT call_id, site_id, as_of, times, run_time, {MEASURES}
    FROM (FROM ({calls_sql}) JOIN ({BOXES}) USING (site_id) JOIN ({GRID}) ON {IN_BOX}
          WHERE {usable}
          QUALIFY rank() OVER (PARTITION BY call_id
                               ORDER BY run_time DESC, {SQUARED_DISTANCE}, grid_row, grid_col) = 1)
    GROUP BY ALL"""


POINT_FORECAST_JOB = (
    f"SELECT * EXCLUDE (call_id, as_of) FROM ({build_point_forecast_sql(DAILY_CALLS)})"
)

LATEST_RUN_GRID = f"""
SELECT grid_row, grid_col, times, run_time, min(lat) AS lat, min(lon) AS lon, {MEASURES}
FROM (FROM (SELECT *, {AS_OF} AS as_of FROM ({GRID})) WHERE {_IN_WEATHER_HORIZON}
      QUALIFY run_time = max(run_time) OVER ())
GROUP BY ALL"""

NEAREST_GRID_CELL = f"""
SELECT site_id,
       CASE WHEN box IS NULL THEN 'bad_box' WHEN lat IS NULL THEN 'no_cell' ELSE 'ok' END
           AS box_status,
       centre_lat, centre_lon, grid_row, grid_col, {SQUARED_DISTANCE} AS dist2
FROM ({BOXES})
LEFT JOIN (SELECT DISTINCT grid_row, grid_col, lat, lon FROM forecast_grid) ON {IN_BOX}
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY dist2, grid_row, grid_col) = 1"""

WEATHER_FORECAST_ERROR = f"""
SELECT site_id, (date_diff('minute', {AS_OF}, times) // 1440)::INTEGER AS lead_day,
       count(*)::INTEGER AS n_hours,
       avg(f.temp_vals - o.temp_vals) AS temp_bias, avg(abs(f.temp_vals - o.temp_vals)) AS temp_mae,
       avg(f.precip_vals - o.precip_vals) AS precip_bias,
       avg(abs(f.precip_vals - o.precip_vals)) AS precip_mae
FROM ({POINT_FORECAST_JOB}) f JOIN sites USING (site_id)
JOIN ({HOURLY_WEATHER}) o USING (station_id, times)
WHERE f.temp_vals + f.precip_vals + o.temp_vals + o.precip_vals IS NOT NULL
GROUP BY ALL"""


def build_trend_series_sql(interest_sql: str) -> str:
    """Build SQL for the trend samples from each keyword's latest fetch."""
    return f"""
    SELECT DISTINCT keyword, period_start::TIMESTAMP AS times,
           if(isnan(interest), NULL, interest) AS trend
    FROM ({interest_sql})
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY keyword) AND {_IN_2025}"""


SEARCH_TREND_JOB = build_trend_series_sql("FROM search_interest")

HOURLY_TREND = f"""
WITH samples AS ({SEARCH_TREND_JOB})
SELECT h.keyword, h.times, s.trend
FROM (SELECT keyword, unnest(generate_series(min(times), max(times), INTERVAL 1 HOUR)) AS times
      FROM samples GROUP BY keyword) h
ASOF JOIN samples s ON h.keyword = s.keyword AND h.times >= s.times"""


def build_latest_trend_sql(calls_sql: str) -> str:
    """Build SQL for the latest trend value as of each call, falling back to site history."""
    return f"""
    WITH asked AS (FROM ({calls_sql}) JOIN sites USING (site_id)), fresh AS (
        SELECT call_id, arg_max(interest, period_start) AS fresh_trend
        FROM (FROM asked JOIN search_interest USING (keyword)
              WHERE fetched_at AT TIME ZONE 'UTC' <= as_of
              QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY call_id))
        WHERE {_IN_2025} AND NOT isnan(interest) GROUP BY call_id
    ), stored AS (
        SELECT call_id, arg_max(trend, times) AS stored_trend
        FROM asked JOIN ({SITE_HOURS}) USING (site_id) WHERE times <= as_of GROUP BY call_id
    )
    SELECT call_id, coalesce(fresh_trend, stored_trend) AS trend,
           CASE WHEN fresh_trend IS NOT NULL THEN 'fresh'
                WHEN stored_trend IS NOT NULL THEN 'history' ELSE 'none' END AS trend_source
    FROM asked LEFT JOIN fresh USING (call_id) LEFT JOIN stored USING (call_id)"""


LATEST_TREND = f"SELECT call_id AS site_id, trend, trend_source FROM ({build_latest_trend_sql(DAILY_CALLS)})"

PROMO_CALENDAR_UTC = r"""
SELECT instant AS times, max(si_promo)::INTEGER AS si_promo, max(pr_promo)::INTEGER AS pr_promo,
       max(ha_promo)::INTEGER AS ha_promo
FROM (SELECT *, try_cast(if(length(times) = 19, times || 'Z', times) AS TIMESTAMPTZ)
                    AT TIME ZONE 'UTC' AS instant
      FROM promo_calendar
      WHERE regexp_full_match(times,
          '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?'))
WHERE COLUMNS(*) IS NOT NULL
GROUP BY instant"""


def _build_local_calendar_sql(table: str, *flags: str) -> str:
    non_null_rows_sql = f"SELECT * RENAME (times AS wall_time) FROM {table} WHERE COLUMNS(*) IS NOT NULL"
    return f"""
    SELECT times, {", ".join(f"{flag}::INTEGER AS {flag}" for flag in flags)}
    FROM ({build_utc_conversion_sql(non_null_rows_sql)}) WHERE times IS NOT NULL
    QUALIFY wall_time = max(wall_time) OVER (PARTITION BY times)"""


LOCAL_CALENDARS_UTC = f"""
FROM ({_build_local_calendar_sql("opening_calendar", "k_open", "g_open")})
FULL JOIN ({_build_local_calendar_sql("construction_calendar", "const")}) USING (times)"""

RULE_FLAGS = f"""
SELECT site_id, times,
       if(utc_valid, {ASSUMED_FLAGS["si_promo"]}, NULL) AS si_promo,
       if(utc_valid, {ASSUMED_FLAGS["pr_promo"]}, NULL) AS pr_promo,
       if(utc_valid, {ASSUMED_FLAGS["ha_promo"]}, NULL) AS ha_promo,
       if(local_valid, {ASSUMED_FLAGS["k_open"]}, NULL) AS k_open,
       if(local_valid, {ASSUMED_FLAGS["g_open"]}, NULL) AS g_open,
       if(local_valid AND {_LOCAL_TIME} <= TIMESTAMP '2025-11-15', {CONSTRUCTION_CONDITION}, NULL) AS const
FROM (SELECT *, times BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31' AS utc_valid,
             {_LOCAL_TIME} BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31'
             AND {_LOCAL_TIME} NOT IN ({build_local_time_sql("times - INTERVAL 1 HOUR")},
                                  {build_local_time_sql("times + INTERVAL 1 HOUR")}) AS local_valid
      FROM (SELECT site_id, unnest(generate_series(min(times), max(times), INTERVAL 1 HOUR)) AS times
            FROM ({SITE_HOURS}) GROUP BY site_id))"""

RULE_FLAG_MISMATCHES = " UNION ALL ".join(f"""
    SELECT site_id, '{flag}' AS flag_name, count(*) AS n_hours,
           count(*) FILTER ({flag} = 1 AND {rule_sql} = 0) AS n_stored_only,
           count(*) FILTER ({flag} = 0 AND {rule_sql} = 1) AS n_assumed_only
    FROM ({SITE_HOURS}) GROUP BY site_id""" for flag, rule_sql in ASSUMED_FLAGS.items())

_DEMAND_WITH_COVARIATES = f"""
SELECT site_id, times, sales, temp_vals, precip_vals, trend,
       const, si_promo, pr_promo, ha_promo, k_open, g_open
FROM ({HOURLY_DEMAND}) JOIN sites USING (site_id)
LEFT JOIN ({HOURLY_WEATHER}) USING (station_id, times)
LEFT JOIN ({HOURLY_TREND}) USING (keyword, times)
LEFT JOIN ({PROMO_CALENDAR_UTC}) USING (times)
LEFT JOIN ({LOCAL_CALENDARS_UTC}) USING (times)"""

ALIGNED_HOURS = f"FROM ({_DEMAND_WITH_COVARIATES}) WHERE COLUMNS(*) IS NOT NULL"

ALIGNMENT_LOSSES = f"""
SELECT site_id, count(*) AS n_hours, count(everything) AS n_aligned,
       count(*) - count(temp_vals + precip_vals) AS no_weather, count(*) - count(trend) AS no_trend,
       count(*) - count(si_promo) AS no_promo, count(*) - count(k_open) AS no_opening,
       count(*) - count(const) AS no_construction,
       sum(if(everything IS NULL, sales, 0))::BIGINT AS units_lost
FROM (SELECT *, temp_vals + precip_vals + trend + si_promo + k_open + const AS everything
      FROM ({_DEMAND_WITH_COVARIATES}))
GROUP BY site_id"""
