"""Declared schemas of the input tables.

``timestamp`` is a UTC instant and ``timestamp_ntz`` is a local wall-clock time.
"""

INPUT_SCHEMAS = {
    "sites": """
        site_id bigint NOT NULL, apd_code string, station_id bigint, bbox string, keyword string
    """,
    "export_rows": """
        file_name string NOT NULL, received_at timestamp NOT NULL,
        receipt_no bigint, date_text string, apd string, price double, remark string
    """,
    "export_workbooks": """
        file_name string NOT NULL, received_at timestamp NOT NULL, file_bytes binary NOT NULL
    """,
    "archive_workbooks": """
        file_name string NOT NULL, received_at timestamp NOT NULL, file_bytes binary NOT NULL
    """,
    "station_readings": """
        station_id bigint NOT NULL, times timestamp NOT NULL, param_name string NOT NULL,
        reading double, fetched_at timestamp NOT NULL
    """,
    "forecast_grid": """
        run_time timestamp NOT NULL, times timestamp NOT NULL, level_m int NOT NULL,
        param_name string NOT NULL, grid_row int NOT NULL, grid_col int NOT NULL,
        lat double NOT NULL, lon double NOT NULL, grid_value double
    """,
    "search_interest": """
        keyword string NOT NULL, period_start date NOT NULL, interest double,
        is_partial boolean NOT NULL, fetched_at timestamp NOT NULL
    """,
    "promo_calendar": "times string, si_promo boolean, pr_promo boolean, ha_promo boolean",
    "opening_calendar": "times timestamp_ntz NOT NULL, k_open boolean, g_open boolean",
    "construction_calendar": "times timestamp_ntz NOT NULL, const boolean",
    "site_history": """
        site_id bigint NOT NULL, times timestamp NOT NULL, sales bigint NOT NULL,
        temp_vals double NOT NULL, precip_vals double NOT NULL, trend double NOT NULL,
        const int NOT NULL, si_promo int NOT NULL, pr_promo int NOT NULL, ha_promo int NOT NULL,
        k_open int NOT NULL, g_open int NOT NULL
    """,
    "saved_models": """
        site_id bigint NOT NULL, saved_at timestamp NOT NULL, origin timestamp NOT NULL,
        intercept double NOT NULL, coeffs array<struct<feature: string, coeff: double>> NOT NULL
    """,
    "forecast_requests": """
        request_id bigint NOT NULL, site_id bigint, requested_at timestamp NOT NULL
    """,
}

# Key columns of the input tables that other jobs may upsert into.
UPSERT_KEYS = {"saved_models": ("site_id",), "site_history": ("site_id", "times")}
