"""Query tests on a synthetic dataset small enough to compute the expected rows by hand.

Site 1 sells ``1 + 0.5 * temperature + 0.1 * trend`` per hour, 3 more during a promotion, 4 more while
open and 2 less during construction. On Friday, October 24, the morning run forecasts 20 degrees and
the trend is 50; from noon on, a shorter run forecasts 5 degrees and the trend is 80.
"""

from datetime import date, datetime

import pytest

from tests.odd_tables import RAIN, TEMPERATURE, hours
from tests.support import collect_sorted_rows, utc, write_tables
from tillcast.plans import covariates, forecasts, sales

FRIDAY, SATURDAY, SUNDAY, MONDAY = (date(2025, 10, day) for day in (24, 25, 26, 27))
MORNING = utc("2025-10-24 06:00")
NOON = utc("2025-10-24 12:00")
EARLY, LATE = utc("2025-10-14"), utc("2025-10-16")


def at(time_of_day: str) -> datetime:
    return utc(f"2025-10-10 {time_of_day}")


def collect_rounded_rows(df) -> list[tuple]:
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in collect_sorted_rows(df)
    ]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    centre_cell = (0, 0, 60.5, 24.5)
    edge_cell = (0, 1, 60.5, 24.9)
    runs = [
        (MORNING, 120, centre_cell, 293.15),
        (MORNING, 120, edge_cell, 273.15),
        (NOON, 40, edge_cell, 278.15),
    ]
    coefficients = [
        ("temp_vals", 0.5),
        ("trend", 0.1),
        ("pr_promo", 3.0),
        ("k_open", 4.0),
        ("const", -2.0),
    ]
    tables = {
        "sites": [
            (1, "a", 10, "24,60,25,61", "pie"),
            (2, "b", 20, "24.6,60,25,61", "new"),
            (3, None, None, "", None),
        ],
        "site_history": [
            (site_id, times, 3, 10.0, 0.0, 7.0, 0, 0, 0, 0, 0, 0)
            for site_id, count in ((1, 178), (2, 168))
            for times in hours(utc("2025-10-17 11:00"), count)
        ],
        "forecast_grid": [
            (run_time, times, *parameter, *cell, value)
            for run_time, steps, cell, kelvin in runs
            for times in hours(run_time, steps)
            for parameter, value in ((TEMPERATURE, kelvin), (RAIN, 1.0))
        ],
        "search_interest": [
            ("pie", date(2025, 10, 19), 50.0, True, utc("2025-10-20")),
            ("pie", date(2025, 10, 19), 80.0, True, NOON),
            ("soup", date(2025, 10, 12), 90.0, False, utc("2025-10-20")),
            ("soup", date(2025, 10, 19), 40.0, True, utc("2025-10-20")),
            ("soup", date(2025, 10, 19), 20.0, False, utc("2025-11-02")),
            ("soup", date(2025, 10, 26), 100.0, False, utc("2025-11-02")),
        ],
        "saved_models": [(1, MORNING, MORNING, 1.0, [*coefficients, ("wind", 9.0)])],
        "forecast_requests": [
            (7, 1, utc("2025-10-24 10:20")),
            (8, 1, utc("2025-10-24 12:30")),
            (9, 2, NOON),
        ],
        "export_rows": [
            ("first_Details", EARLY, 1, "10/10/2025, 1:05:00 PM", "A-1", 10.0, None),
            ("first_Details", EARLY, 2, "10/10/2025, 2:58:00 PM", "A-1", 20.0, None),
            ("later_Details", LATE, 2, "10/10/2025, 2:58:00 PM", "A-1", 20.0, None),
            ("later_Details", LATE, 3, "10/10/2025, 2:10:00 PM", "A-1", 15.0, None),
            ("later_Details", LATE, 4, "10/10/2025, 5:00:00 PM", "A-1", None, None),
            ("later_Details", LATE, 5, "Total", "A-1", 10.0, None),
        ],
        "station_readings": [
            (10, at("10:00"), "Precipitation intensity", 0.0, EARLY),
            (10, at("10:00"), "Air temperature", 4.0, EARLY),
            (10, at("10:30"), "Air temperature", 6.0, EARLY),
            (10, at("11:00"), "Air temperature", 9.0, EARLY),
            (10, at("10:30"), "Air temperature", 8.0, LATE),
            (10, at("13:00"), "Air temperature", 1.0, LATE),
        ],
    }
    input_dir = write_tables(tmp_path_factory.mktemp("world"), tables)

    def run_query(query, *columns: str, where: str = "true") -> list[tuple]:
        return collect_rounded_rows(
            query(spark, input_dir).filter(where).select(*columns or "*")
        )

    return run_query


def test_requests_use_weather_run_and_trend_as_of_request_time(rows_of):
    assert rows_of(forecasts.request_forecasts) == [
        (7, FRIDAY, 1, 10 * 19 + 9 * 4, 10),
        (7, SATURDAY, 1, 24 * 19 + 16 * 4, 24),
        (7, SUNDAY, 1, 25 * 19 + 16 * 4, 25),
        (7, MONDAY, 1, 24 * 19 + 16 * 4, 24),
        (8, FRIDAY, 1, 8 * 14.5 + 7 * 4, 8),
        (8, SATURDAY, 1, 24 * 14.5 + 16 * 4, 24),
    ]


def test_future_lag_and_rolling_features_include_history(rows_of):
    columns = (
        "site_id",
        "utc_hour",
        "hours_open",
        "trend",
        "temp_vals",
        "temp_lag1",
        "temp_roll4",
        "rain_roll8",
    )
    assert rows_of(
        forecasts.future_features, *columns, where="hours_open IN (168, 169, 263, 264)"
    ) == [
        (1, 10, 263, 50, 20, 20, 20, 1),
        (1, 11, 168, 50, 20, 10, 10, 0),
        (1, 12, 169, 50, 20, 20, 12.5, 0.125),
        (2, 10, 263, 7, 0, 0, 0, 1),
        (2, 11, 168, 7, 0, 10, 10, 0),
        (2, 12, 169, 7, 0, 0, 7.5, 0.125),
    ]


def test_scenarios_affect_only_hours_with_changed_flags(rows_of):
    assert rows_of(forecasts.scenario_forecasts, where="difference <> 0") == [
        (1, FRIDAY, "no_promotions", 196, -30),
        (1, SATURDAY, "no_promotions", 448, -72),
        (1, SUNDAY, "no_promotions", 464, -75),
        (1, MONDAY, "construction", 502, -18),
        (1, MONDAY, "no_promotions", 448, -72),
    ]


def test_forecast_accuracy_compares_against_subsequent_actuals(rows_of):
    assert rows_of(forecasts.forecast_accuracy, where="lead_days < 2") == [
        (1, FRIDAY, 0, 10, 10, 226, 30, 196),
        (1, SATURDAY, 1, 24, 0, None, None, None),
    ]


def test_reports_trend_grid_cell_and_coefficients_per_site(rows_of):
    assert rows_of(covariates.latest_trend) == [
        (1, 50, "fresh"),
        (2, 7, "history"),
        (3, None, "none"),
    ]
    assert rows_of(covariates.nearest_grid_cell) == [
        (1, "ok", 60.5, 24.5, 0, 0, 0),
        (2, "ok", 60.5, 24.8, 0, 1, 0.01),
        (3, "bad_box", None, None, None, None, None),
    ]
    feature_filter = "feature IN ('precip_vals', 'trend', 'wind')"
    assert rows_of(forecasts.saved_model_coefficients, where=feature_filter) == [
        (1, "precip_vals", 2, 0, "missing", 1),
        (1, "trend", 3, 0.1, "ok", 1),
        (1, "wind", None, 9, "unknown", 1),
    ]


def test_export_row_counts_reconcile(rows_of):
    assert rows_of(
        sales.export_manifest,
        "file_name",
        "n_rows",
        "n_invalid",
        "first_sale",
        "read_order",
    ) == [
        ("first_Details", 2, 0, datetime(2025, 10, 10, 13, 5), 1),
        ("later_Details", 4, 1, datetime(2025, 10, 10, 14, 10), 2),
    ]
    assert rows_of(sales.demand_reconciliation) == [
        (1, 6, 5, 1, 1, 5),
        (2, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ]
    assert rows_of(covariates.alignment_losses) == [(1, 5, 0, 4, 5, 5, 5, 5, 5)]


def test_grid_contains_remaining_steps_of_latest_available_run(rows_of):
    actual = rows_of(covariates.latest_run_grid)
    assert actual == [
        (0, grid_col, times, MORNING, 60.5, lon, celsius, 1)
        for grid_col, lon, celsius in ((0, 24.5, 20), (1, 24.9, 0))
        for times in hours(utc("2025-10-24 11:00"), 115)
    ]


def test_incomplete_and_missing_weather_hours_form_one_gap(rows_of):
    assert rows_of(covariates.weather_gaps) == [(10, at("11:00"), at("13:00"), 3, 1)]


def test_unset_flags_mismatch_wherever_rules_apply(rows_of):
    assert rows_of(covariates.rule_flag_mismatches, where="site_id = 2") == [
        (2, "const", 168, 0, 0),
        (2, "g_open", 168, 0, 7 * 12),
        (2, "ha_promo", 168, 0, 0),
        (2, "k_open", 168, 0, 7 * 16),
        (2, "pr_promo", 168, 0, 168),
        (2, "si_promo", 168, 0, 168),
    ]


def test_only_sites_with_a_model_are_covered_and_scored(rows_of):
    assert rows_of(forecasts.forecast_coverage) == [
        (1, "ok", 0, 96, 96),
        (2, "no_model", 0, 96, 0),
        (3, "no_model", 168, 0, 0),
    ]
    # The model predicts 6.7 for each of ten hours; actual sales are 3, the same as a week earlier.
    assert rows_of(forecasts.saved_model_skill) == [(1, 10, 13.69, 0, None)]


def test_patterns_are_upper_cased_but_locations_are_not(spark, tmp_path):
    transactions = [
        (1, "JA-01"),
        (1, "JA-01"),
        (2, "JA-01"),
        (3, "ja-03"),
        (4, "WEB"),
        (5, "A-WEB"),
        (6, None),
    ]
    rows = [
        ("Details", EARLY, receipt_no, "no date", apd, 10.0, None)
        for receipt_no, apd in transactions
    ]
    summary_row = ("Summary", EARLY, 7, "no date", "JA-09", 10.0, None)
    input_dir = write_tables(tmp_path, {"export_rows": [*rows, summary_row]})
    assert collect_sorted_rows(sales.location_filter(spark, input_dir)) == [
        ("", "-1", 1),
        ("", "A-WEB", 1),
        ("", "JA-01", 2),
        ("", "WEB", 1),
        ("", "ja-03", 1),
        ("^web|-0[23]", "WEB", 1),
        ("^web|-0[23]", "ja-03", 1),
        ("ja", "JA-01", 2),
    ]


def test_weather_errors_are_grouped_by_lead_day(spark, tmp_path):
    observed = {
        "24 11": (18.0, 0.0),
        "24 12": (0.0, None),
        "25 10": (24.0, 3.0),
        "25 11": (19.0, 1.0),
    }
    tables = {
        "sites": [
            (1, "a", 10, "24,60,25,61", None),
            (2, "b", None, "24,60,25,61", None),
        ],
        "forecast_grid": [
            (MORNING, times, *parameter, 0, 0, 60.5, 24.5, value)
            for times in hours(MORNING, 48)
            for parameter, value in ((TEMPERATURE, 293.15), (RAIN, 1.0))
        ],
        "station_readings": [
            (10, utc(f"2025-10-{day_hour}:00"), name, reading, utc("2025-10-26"))
            for day_hour, readings in observed.items()
            for name, reading in zip(
                ("Air temperature", "Precipitation intensity"), readings
            )
        ],
    }
    assert collect_rounded_rows(
        covariates.weather_forecast_error(spark, write_tables(tmp_path, tables))
    ) == [
        (1, 0, 2, -1, 3, -0.5, 1.5),
        (1, 1, 1, 1, 1, 0, 0),
    ]
