"""DuckDB SQL versions of the sales queries. Instants are timezone-naive timestamps interpreted as UTC."""

_SALE_COLUMNS = "receipt_no, date_text, apd, price, remark"


def build_local_time_sql(utc_expr: str) -> str:
    """Build SQL that converts a UTC timestamp to Helsinki wall-clock time."""
    return f"(({utc_expr}) AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki')"


def build_utc_conversion_sql(source_sql: str) -> str:
    """Build SQL that adds ``time_status`` and the UTC timestamp ``times`` to rows with a ``wall_time``."""
    return f"""
    SELECT * EXCLUDE (guess),
           CASE time_status WHEN 'ok' THEN guess WHEN 'skipped' THEN date_trunc('hour', guess) END
               AS times
    FROM (
        SELECT *, CASE WHEN wall_time IS NULL THEN 'invalid'
                       WHEN {build_local_time_sql("guess")} <> wall_time THEN 'skipped'
                       WHEN wall_time IN ({build_local_time_sql("guess - INTERVAL 1 HOUR")},
                                          {build_local_time_sql("guess + INTERVAL 1 HOUR")}) THEN 'repeated'
                       ELSE 'ok' END AS time_status
        FROM (SELECT *, wall_time AT TIME ZONE 'Europe/Helsinki' AT TIME ZONE 'UTC' AS guess
              FROM ({source_sql})))"""


def _build_sale_times_sql(source_sql: str) -> str:
    timestamp_regex = r"\d\d?/\d\d?/\d{4}, (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
    return build_utc_conversion_sql(f"""
        SELECT *, CASE WHEN regexp_full_match(date_text, '{timestamp_regex}')
                       THEN try_strptime(upper(date_text), '%m/%d/%Y, %I:%M:%S %p') END AS wall_time
        FROM ({source_sql})""")


def build_filled_exports_sql(exports_sql: str) -> str:
    """Build SQL that selects sales export rows and fills missing values with sentinels."""
    return f"""
    SELECT file_name, coalesce(receipt_no, -1) AS receipt_no, coalesce(date_text, '-1') AS date_text,
           coalesce(apd, '-1') AS apd, if(price IS NULL OR isnan(price), -1, price) AS price,
           coalesce(remark, '-1') AS remark
    FROM ({exports_sql}) WHERE contains(file_name, 'Details')"""


def _build_sales_sql(exports_sql: str) -> str:
    return _build_sale_times_sql(f"""
        SELECT {_SALE_COLUMNS}, count(*) AS n_copies, count(DISTINCT file_name) AS n_files,
               min(file_name) AS first_file
        FROM ({build_filled_exports_sql(exports_sql)}) GROUP BY ALL""")


def _build_units_sql(exports_sql: str) -> str:
    return f"""
    SELECT receipt_no, apd, price, s.times AS sale_time, j::INTEGER AS unit_no,
           s.times + to_minutes(3 * j) AS times
    FROM ({_build_sales_sql(exports_sql)}) s JOIN range(10) steps(j) ON j = 0 OR price > 10 * j + 5
    WHERE s.times IS NOT NULL"""


def build_hourly_demand_sql(
    exports_sql: str, sites_join: str = "sites ON contains(apd, upper(apd_code))"
) -> str:
    """Build SQL that aggregates export rows into gap-filled hourly units, matching sites via ``sites_join``."""
    return f"""
    WITH sold AS (
        SELECT site_id, date_trunc('hour', times) AS times, count(*) AS sales
        FROM ({_build_units_sql(exports_sql)}) JOIN {sites_join} GROUP BY ALL
    ), all_hours AS (
        SELECT site_id, unnest(generate_series(min(times), max(times), INTERVAL 1 HOUR)) AS times
        FROM sold GROUP BY site_id
    )
    SELECT site_id, times, coalesce(sales, 0) AS sales
    FROM all_hours LEFT JOIN sold USING (site_id, times)"""


_SALES = _build_sales_sql("FROM export_rows")

HOURLY_DEMAND = build_hourly_demand_sql("FROM export_rows")

MERGED_EXPORTS = f"SELECT {_SALE_COLUMNS}, n_copies, n_files FROM ({_SALES})"

ACCEPTED_SALES = (
    f"SELECT {_SALE_COLUMNS}, times FROM ({_SALES}) WHERE times IS NOT NULL"
)

SALE_UNITS = _build_units_sql("FROM export_rows")

SALE_TIMES_UTC = f"""
SELECT file_name, receipt_no, date_text, wall_time, times, time_status
FROM ({_build_sale_times_sql("FROM export_rows")})"""

EXPORT_REJECTS = f"""
SELECT {_SALE_COLUMNS},
       CASE WHEN date_text IN ('-1', '') THEN 'missing_date'
            WHEN time_status = 'repeated' THEN 'repeated_hour' ELSE 'bad_date' END AS reason,
       n_copies, first_file
FROM ({_SALES}) WHERE times IS NULL"""

EXPORT_MANIFEST = f"""
SELECT *, if(is_selected, row_number() OVER by_first_sale, NULL) AS read_order
FROM (
    SELECT file_name, contains(file_name, 'Details') AS is_selected, count(*) AS n_rows,
           count(*) - count(wall_time) AS n_invalid, min(wall_time) AS first_sale,
           max(wall_time) AS last_sale, max(received_at) AT TIME ZONE 'UTC' AS received_at
    FROM ({_build_sale_times_sql("FROM export_rows")}) GROUP BY file_name)
WINDOW by_first_sale AS (PARTITION BY is_selected ORDER BY first_sale NULLS LAST, file_name)"""

LOCATION_FILTER = f"""
SELECT apd_pattern, apd, count(*) AS n_sales
FROM ({MERGED_EXPORTS})
JOIN (VALUES ('ja'), (''), ('^web|-0[23]')) patterns(apd_pattern)
    ON regexp_matches(apd, upper(apd_pattern))
GROUP BY ALL"""

SITE_LOCATIONS = f"""
SELECT apd, site_id, count(site_id) OVER (PARTITION BY apd) AS n_sites, n_sales
FROM (SELECT apd, count(*) AS n_sales FROM ({MERGED_EXPORTS}) GROUP BY apd)
LEFT JOIN sites ON contains(apd, upper(apd_code))"""

DEMAND_RECONCILIATION = f"""
SELECT site_id, coalesce(sum(n_copies), 0)::BIGINT AS n_rows, count(apd) AS n_sales,
       count(apd) - count(times) AS n_untimed, count(times) FILTER (price > 15) AS n_split,
       coalesce(sum(units) FILTER (times IS NOT NULL), 0)::BIGINT AS n_units
FROM sites
LEFT JOIN (SELECT *, len([j FOR j IN range(10) IF j = 0 OR price > 10 * j + 5]) AS units
           FROM ({_SALES})) ON contains(apd, upper(apd_code))
GROUP BY site_id"""
