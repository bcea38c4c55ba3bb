"""DuckDB SQL for the forecast and backtest queries."""

from tillcast.plans.covariates_sql import (
    AS_OF,
    ASSUMED_FLAGS,
    CONSTRUCTION_CONDITION,
    DAILY_CALLS,
    SITE_HOURS,
    build_latest_trend_sql,
    build_point_forecast_sql,
)
from tillcast.plans.history_sql import (
    HISTORY_FEATURES,
    INDICATOR_LEVELS,
    INDICATORS,
    WINDOWS,
    build_features_sql,
)
from tillcast.plans.sales_sql import build_local_time_sql

# SQL expression for each feature, in model order. Rows must be joined to their saved model.
_FEATURE_VALUES = {
    **{name: name for name in ("temp_vals", "precip_vals", "trend", *ASSUMED_FLAGS)},
    "hours_open": "epoch(times - (origin AT TIME ZONE 'UTC')) / 3600",
    **{
        name: f"({part}(times) = {level})::INTEGER"
        for name, (part, level) in INDICATOR_LEVELS.items()
    },
    **{name: name for name in WINDOWS},
}

_NEAREST_HOUR = """date_trunc('hour', as_of) + to_hours((
    as_of - date_trunc('hour', as_of) > INTERVAL 30 MINUTE
    OR (as_of - date_trunc('hour', as_of) = INTERVAL 30 MINUTE AND hour(as_of) % 2 = 1))::INTEGER)"""

_IN_HORIZON = f"""
times > as_of AND times <= {_NEAREST_HOUR} + INTERVAL 96 HOUR AND times = date_trunc('hour', times)"""

_REQUEST_CALLS = """
SELECT DISTINCT request_id AS call_id, site_id, requested_at AT TIME ZONE 'UTC' AS as_of
FROM forecast_requests"""


def _build_future_features_sql(calls_sql: str) -> str:
    flags_sql = ", ".join(f"{expr} AS {name}" for name, expr in ASSUMED_FLAGS.items())
    hourly_sql = f"""
    SELECT *, {flags_sql} FROM (
        SELECT call_id, as_of, site_id, times, temp_vals, precip_vals
        FROM ({calls_sql}) JOIN ({SITE_HOURS}) USING (site_id) WHERE times <= as_of
        UNION ALL
        SELECT call_id, as_of, site_id, times, temp_vals, precip_vals
        FROM ({build_point_forecast_sql(calls_sql)})
        WHERE {_IN_HORIZON} AND temp_vals + precip_vals IS NOT NULL
    ) JOIN (SELECT call_id, trend FROM ({build_latest_trend_sql(calls_sql)})) USING (call_id)"""
    return f"SELECT * EXCLUDE (as_of) FROM ({build_features_sql(hourly_sql, 'call_id')}) WHERE times > as_of"


def _scored(features_sql: str) -> str:
    weights_sql = ", ".join(
        f"coalesce(list_sum([e.coeff FOR e IN coeffs IF e.feature = '{name}']), 0) AS w_{name}"
        for name in _FEATURE_VALUES
    )
    terms_sql = ", ".join(
        f"w_{name} * ({expr})" for name, expr in _FEATURE_VALUES.items()
    )
    return f"""
    SELECT r.*, intercept + list_sum([{terms_sql}]) AS prediction
    FROM ({features_sql}) r
    JOIN (SELECT site_id, origin, intercept, {weights_sql} FROM saved_models) USING (site_id)"""


def _build_daily_forecast_sql(scored_sql: str, extra_aggregates_sql: str = "") -> str:
    return f"""
    SELECT call_id, site_id, forecast_date,
           sum(prediction) AS forecast, count(*)::INTEGER AS n_hours {extra_aggregates_sql}
    FROM (SELECT *, {build_local_time_sql("times")}::DATE AS forecast_date FROM ({scored_sql}))
    GROUP BY call_id, site_id, forecast_date
    QUALIFY forecast_date < max(forecast_date) OVER (PARTITION BY call_id)"""


def _build_reports_sql(daily_sql: str, group_key: str) -> str:
    return f"""
    SELECT {group_key}, count(*)::INTEGER AS n_days,
           string_agg(forecast_date || ': ' || regexp_replace(printf('%.2f', forecast), '0$', ''),
                      chr(10) ORDER BY forecast_date) AS report
    FROM ({daily_sql}) GROUP BY {group_key}"""


_CALL_FUTURE_FEATURES = _build_future_features_sql(DAILY_CALLS)

FUTURE_FEATURES = f"SELECT * EXCLUDE (call_id) FROM ({_CALL_FUTURE_FEATURES})"


def _build_feature_unpivot_sql(features_sql: str) -> str:
    return f"""
    UNPIVOT (SELECT site_id, {", ".join(f"{name}::DOUBLE AS {name}" for name in _FEATURE_VALUES)}
             FROM (SELECT *, {INDICATORS} FROM ({features_sql})))
    ON COLUMNS(* EXCLUDE site_id) INTO NAME feature VALUE x"""


FORECAST_INPUT_DRIFT = f"""
SELECT site_id, feature, past_min, past_max, past_mean, avg(x) AS future_mean,
       if(past_max - past_min > 1e-6, (avg(x) - past_mean) / deviation, NULL) AS mean_shift,
       count(*)::INTEGER AS n_future,
       (count(*) FILTER (x < past_min - 1e-6 OR x > past_max + 1e-6))::INTEGER AS n_outside
FROM (SELECT site_id, feature, min(x) AS past_min, max(x) AS past_max, avg(x) AS past_mean,
             stddev_pop(x) AS deviation
      FROM ({_build_feature_unpivot_sql(f"FROM ({HISTORY_FEATURES}) WHERE times <= {AS_OF}")}) GROUP BY ALL)
JOIN ({_build_feature_unpivot_sql(FUTURE_FEATURES)}) USING (site_id, feature)
GROUP BY site_id, feature, past_min, past_max, past_mean, deviation"""

HOURLY_FORECAST = (
    f"SELECT site_id, times, prediction FROM ({_scored(_CALL_FUTURE_FEATURES)})"
)

DAILY_FORECAST_JOB = f"SELECT * EXCLUDE (call_id) FROM ({_build_daily_forecast_sql(_scored(_CALL_FUTURE_FEATURES))})"

FORECAST_REPORT = _build_reports_sql(DAILY_FORECAST_JOB, "site_id")

_SCENARIO_HOURS = f"""
SELECT * REPLACE (
    {{'site_id': site_id, 'scenario': scenario}} AS call_id,
    if(scenario = 'construction', {CONSTRUCTION_CONDITION}, const) AS const,
    if(scenario = 'no_promotions', 0, si_promo) AS si_promo,
    if(scenario = 'no_promotions', 0, pr_promo) AS pr_promo,
    if(scenario = 'no_promotions', 0, ha_promo) AS ha_promo)
FROM (SELECT *, unnest(['base', 'construction', 'no_promotions']) AS scenario FROM ({_CALL_FUTURE_FEATURES}))"""

SCENARIO_FORECASTS = f"""
SELECT site_id, forecast_date, scenario, forecast,
       forecast - max(forecast) FILTER (scenario = 'base')
           OVER (PARTITION BY site_id, forecast_date) AS difference
FROM ({_build_daily_forecast_sql(_scored(_SCENARIO_HOURS), ", min(scenario) AS scenario")})"""

_FORECAST_AND_SALES = f"""
FROM ({_scored(_CALL_FUTURE_FEATURES)})
LEFT JOIN (SELECT site_id, times, sales FROM ({SITE_HOURS})) USING (site_id, times)"""
_MATCHED_AGGREGATES = """, count(sales)::INTEGER AS n_matched,
sum(prediction) FILTER (sales IS NOT NULL) AS predicted, sum(sales)::BIGINT AS actual"""

FORECAST_ACCURACY = f"""
SELECT site_id, forecast_date, (forecast_date - DATE '2025-10-24')::INTEGER AS lead_days,
       n_hours, n_matched, predicted, actual, abs(predicted - actual) AS abs_error
FROM ({_build_daily_forecast_sql(_FORECAST_AND_SALES, _MATCHED_AGGREGATES)})"""

FORECAST_COVERAGE = f"""
WITH past AS (
    SELECT site_id, count(*) AS n_past FROM ({SITE_HOURS}) WHERE times <= {AS_OF} GROUP BY site_id
), weather AS (
    SELECT site_id, count(temp_vals + precip_vals) AS n_weather FROM ({build_point_forecast_sql(DAILY_CALLS)})
    WHERE {_IN_HORIZON} GROUP BY site_id
), predicted AS (
    SELECT site_id, count(*) AS n_predicted FROM ({HOURLY_FORECAST}) GROUP BY site_id
)
SELECT site_id,
       CASE WHEN site_id NOT IN (SELECT site_id FROM saved_models) THEN 'no_model'
            WHEN weather_hours = 0 THEN 'no_weather' WHEN history_shortfall > 0 THEN 'short_history'
            WHEN weather_hours < 96 THEN 'partial_weather' ELSE 'ok' END AS coverage,
       history_shortfall, weather_hours, forecast_hours
FROM (SELECT site_id, greatest(168 - coalesce(n_past, 0), 0)::INTEGER AS history_shortfall,
             coalesce(n_weather, 0)::INTEGER AS weather_hours,
             coalesce(n_predicted, 0)::INTEGER AS forecast_hours
      FROM sites LEFT JOIN past USING (site_id) LEFT JOIN weather USING (site_id)
      LEFT JOIN predicted USING (site_id))"""

# Regex matching the feature names in each feature group.
_GROUP_PATTERNS = {
    "calendar": r"(wd|m|h)_\d+",
    "weather": r"(temp|rain|precip)_.+",
    "trend": "trend",
    "promotions": ".+_promo",
    "opening": "[kg]_open",
    "construction": "const",
    "elapsed": "hours_open",
}
_GROUP_TOTALS = "".join(
    f", sum(list_sum([t.term FOR t IN terms IF t.name SIMILAR TO '{pattern}'])) AS {group}"
    for group, pattern in _GROUP_PATTERNS.items()
)
_FEATURE_BY_NAME = " ".join(
    f"WHEN '{name}' THEN {expr}" for name, expr in _FEATURE_VALUES.items()
)
_HOURS_WITH_TERMS = f"""
SELECT *, [{{'name': e.feature, 'term': e.coeff * CASE e.feature {_FEATURE_BY_NAME} END}} FOR e IN coeffs]
    AS terms
FROM ({_scored(_CALL_FUTURE_FEATURES)}) JOIN saved_models USING (site_id)"""

FORECAST_CONTRIBUTIONS = f"""
SELECT site_id, forecast_date, forecast, feature_group, coalesce(total, 0) AS contribution
FROM ({_build_daily_forecast_sql(_HOURS_WITH_TERMS, ", sum(intercept) AS intercept" + _GROUP_TOTALS)})
UNPIVOT INCLUDE NULLS (total FOR feature_group IN (intercept, {", ".join(_GROUP_PATTERNS)}))"""

REQUEST_WINDOWS = f"""
SELECT call_id AS request_id, {_NEAREST_HOUR} AS horizon_start,
       horizon_start + INTERVAL 96 HOUR AS horizon_end,
       strftime(as_of, '%Y-%m-%dT%H:%M:%SZ') AS weather_from,
       strftime(as_of + INTERVAL 120 HOUR, '%Y-%m-%dT%H:%M:%SZ') AS weather_to
FROM ({_REQUEST_CALLS})"""

REQUEST_FORECASTS = f"""
SELECT call_id AS request_id, forecast_date, site_id, forecast, n_hours
FROM ({_build_daily_forecast_sql(_scored(_build_future_features_sql(_REQUEST_CALLS)))})"""

REQUEST_ANSWERS = f"""
SELECT DISTINCT request_id, site_id, coalesce(n_days, 0) AS n_days, report
FROM forecast_requests LEFT JOIN ({_build_reports_sql(REQUEST_FORECASTS, "request_id")}) USING (request_id)"""

SAVED_MODEL_SCORES = (
    f"SELECT site_id, times, sales, prediction FROM ({_scored(HISTORY_FEATURES)})"
)

SAVED_MODEL_COEFFICIENTS = f"""
WITH entries AS (
    SELECT site_id, entry.feature AS feature, sum(entry.coeff) AS total
    FROM (SELECT site_id, unnest(coeffs) AS entry FROM saved_models)
    WHERE entry.feature IS NOT NULL AND entry.coeff IS NOT NULL GROUP BY ALL
), known AS (
    SELECT site_id, unnest({list(_FEATURE_VALUES)}) AS feature,
           unnest(range(1, 74))::INTEGER AS feature_no
    FROM saved_models
)
SELECT site_id, feature, feature_no, coalesce(total, 0) AS coeff,
       CASE WHEN feature_no IS NULL THEN 'unknown' WHEN total IS NULL THEN 'missing' ELSE 'ok' END
           AS entry_status,
       intercept
FROM entries FULL JOIN known USING (site_id, feature) JOIN saved_models USING (site_id)"""

DAILY_ERRORS = f"""
SELECT site_id, times::DATE AS sale_date, count(*)::INTEGER AS n_hours,
       sum(sales)::BIGINT AS actual, sum(prediction) AS predicted,
       abs(sum(prediction) - sum(sales)) AS abs_error
FROM ({SAVED_MODEL_SCORES}) GROUP BY site_id, sale_date"""

SAVED_MODEL_METRICS = f"""
SELECT site_id, grain, count(*) AS n_points, avg((predicted - actual) ** 2) AS mse,
       avg(abs(predicted - actual)) AS mae,
       if(min(actual) = max(actual), (mse < 1e-12)::DOUBLE, 1 - mse / var_pop(actual)) AS r2
FROM (SELECT site_id, 'daily' AS grain, actual, predicted FROM ({DAILY_ERRORS})
      UNION ALL SELECT site_id, 'hourly', sales, prediction FROM ({SAVED_MODEL_SCORES}))
GROUP BY site_id, grain"""

SAVED_MODEL_SKILL = f"""
SELECT s.site_id, count(*) AS n_hours, avg((prediction - s.sales) ** 2) AS model_mse,
       avg((earlier.sales - s.sales) ** 2) AS last_week_mse, 1 - model_mse / nullif(last_week_mse, 0) AS skill
FROM ({SAVED_MODEL_SCORES}) s
JOIN ({SITE_HOURS}) earlier ON earlier.site_id = s.site_id AND earlier.times = s.times - INTERVAL 7 DAY
GROUP BY s.site_id"""

RECENT_BACKTEST_JOB = f"""
SELECT site_id, times::DATE AS sale_date, sum(sales)::BIGINT AS actual,
       sum(prediction) AS predicted, count(*)::INTEGER AS n_hours
FROM (FROM ({SAVED_MODEL_SCORES})
      QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY times DESC) BETWEEN 2 AND 600)
GROUP BY site_id, sale_date
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY sale_date) > 2
    AND sale_date < max(sale_date) OVER (PARTITION BY site_id)"""

BACKTEST_MAE = f"""
SELECT site_id, count(sale_date)::INTEGER AS n_days, min(sale_date) AS first_date,
       max(sale_date) AS last_date, avg(abs(predicted - actual)) AS mae
FROM saved_models LEFT JOIN ({RECENT_BACKTEST_JOB}) USING (site_id) GROUP BY site_id"""
