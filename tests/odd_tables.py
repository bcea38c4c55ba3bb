"""A small, complete set of input tables covering edge cases. All data is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import utc

HOUR = timedelta(hours=1)
NAN = math.nan
AS_OF = utc("2025-10-24 10:20")

TEMPERATURE = (2, "2 metre temperature")
RAIN = (10, "surface precipitation amount, rain, convective")


def hours(start: datetime, count: int) -> list[datetime]:
    return [start + step * HOUR for step in range(count)]


def make_site_hours(
    site_id: int, start: datetime, count: int, gap_share: float = 0.0
) -> list[tuple]:
    """Generate ``count`` hourly history rows whose sales depend on opening hours and temperature."""
    rng = random.Random(site_id)
    rows, timestamp = [], start
    while len(rows) < count:
        if rng.random() >= gap_share:
            temperature = round(
                8 + 5 * math.sin(timestamp.hour / 4) + rng.gauss(0, 2), 1
            )
            rain = round(rng.expovariate(1), 2) if rng.random() < 0.2 else 0.0
            is_open = int(8 <= timestamp.hour <= 19)
            sales = max(0, round(is_open * (20 + temperature) + rng.gauss(0, 2)))
            week = timestamp.isocalendar().week
            flags = (
                int(rng.random() < 0.1),
                int(week >= 41),
                int(week >= 40),
                int(week == 44),
            )
            trend = float(40 + week * 7 % 30)
            rows.append(
                (
                    site_id,
                    timestamp,
                    sales,
                    temperature,
                    rain,
                    trend,
                    *flags,
                    is_open,
                    is_open,
                )
            )
        timestamp += HOUR
    return rows


def _sites() -> list[tuple]:
    return [
        (1, "ja", 10, "24,60,24.5,60.5", "pie"),
        (2, "Köök", 10, " 24.2 , +60.2 ,24.6,60.3 ", 'two\nlines, "quoted" '),
        (3, "", 20, "-180,-90,180,90", "pie"),
        (4, "a.c", None, "24.5,60.25,24.5,60.25", "Pie"),
        (5, "-1", 30, "24.5,60.5,24,60", ""),
        (6, None, 99, "24,60,24.5", None),
        (7, "JA", 20, "24,60,24.5,60.5\n", "stale"),
        (8, None, 10, "24.9,60.,25.1,61", "late"),
        (9, None, 10, "2.4e1,60,24.5,60.5", "pie"),
        (-5, None, 10, "24,60,24.5,60.5", "stale"),
    ]


def _export_rows() -> list[tuple]:
    rng = random.Random(1)
    early = utc("2025-10-14 23:59:59.999999")
    late = utc("2025-10-15")
    rows = []
    for receipt in range(400):
        local_time = datetime(2025, 10, 8) + timedelta(
            seconds=rng.randrange(22 * 86_400)
        )
        time_text = f"{local_time.month}/{local_time.day}/{local_time.year}, {local_time:%I:%M:%S %p}"
        apd = rng.choice(
            ["JA-01", "RAJA", "KÖÖK 2", "ja-03", "JAJA", "A.C", "ABC", " ", None]
        )
        price = rng.choice(
            [None, NAN, -1.0, -0.0, 15.0, 15.01, 55.5, 95.0, 95.01, math.inf]
        )
        sale = (receipt, time_text, apd, price, rng.choice([None, "", "a\nb 🍕"]))
        rows.append(
            ("a_Details", early, *sale)
            if local_time.day < 20
            else ("b_Details", late, *sale)
        )
        if receipt % 7 == 0:
            rows += [("Ö_Details", late, *sale)] * 2
    edge_case_times = [
        "3/30/2025, 3:30:00 AM",
        "3/30/2025, 2:59:59 am",
        "10/26/2025, 3:00:00 AM",
        "10/26/2025, 2:59:00 AM",
        "10/26/2025, 4:00:00 AM",
        "10/09/2025, 12:00:00 AM",
        "10/9/2025, 12:00:00 pM",
        "2/29/2025, 1:00:00 PM",
        "10/9/2025, 0:10:00 AM",
        "10/9/2025, 13:10:00 PM",
        "10/9/2025, 1:10:60 PM",
        "010/9/2025, 1:10:00 PM",
        "10/9/25, 1:10:00 PM",
        " 10/9/2025, 1:10:00 PM",
        "10/9/2025, 1:10:00 PM\n",
        "１0/9/2025, 1:10:00 PM",
        "-1",
        "",
        None,
    ]
    rows += [
        ("c_Details", late, None, time_text, "JA-01", 99.0, None)
        for time_text in edge_case_times
    ]
    rows += [("c_Details", early, -1, None, "JA-01", 99.0, "-1")]
    rows += [("only_bad_Details", early, 1, "Total", None, None, None)]
    rows += [("x_details", early, 1, "1/1/2025, 1:00:00 PM", "JA-01", 5.0, None)]
    return rows


def _station_readings() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for station in (10, 20):
        for start in hours(utc("2025-10-05"), 620):
            if rng.random() < 0.03:
                continue
            for minute in (0, 59.99):
                observed_at = start + timedelta(minutes=minute)
                for name in ("Air temperature", "Precipitation intensity"):
                    value = rng.choice([None, NAN, *(round(rng.random() * 9, 1),) * 12])
                    rows.append((station, observed_at, name, value, observed_at + HOUR))
    corrected = [
        (*row[:3], rng.choice([None, 1.5]), utc("2025-11-20")) for row in rows[::50]
    ]
    return [
        *rows,
        *rows[::9],
        *corrected,
        (10, utc("2025-10-01 03:10"), "Air temperature", 4.0, utc("2025-11-02")),
        (30, utc("2025-01-20 12:00"), "Air temperature", 1.0, utc("2025-01-21")),
        (30, utc("2025-01-20 11:59:59"), "Air temperature", None, utc("2025-01-21")),
        (40, utc("2025-10-10"), "air temperature", 1.0, utc("2025-10-11")),
    ]


def _forecast_grid() -> list[tuple]:
    rng = random.Random(3)
    cells = [
        (0, 0, 60.25, 24.0),
        (0, 1, 60.25, 24.5),
        (1, 0, 60.5, 24.0),
        (0, 2, 60.25, 25.0),
    ]
    runs = [
        (utc("2025-10-22 06:00"), 130, cells),
        (utc("2025-10-24 06:00"), 126, cells[:3]),
        (utc("2025-10-24 09:00"), 1, cells),
        (utc("2025-10-25 06:00"), 30, cells[1:2]),
    ]
    rows = []
    for run_time, steps, run_cells in runs:
        for valid_time in [
            *hours(run_time, steps),
            run_time + 0.5 * HOUR,
            run_time + 300 * HOUR,
        ]:
            for cell in run_cells:
                kelvin = rng.choice([None, NAN, *(275 + rng.random() * 9,) * 30])
                rows.append((run_time, valid_time, *TEMPERATURE, *cell, kelvin))
                rows.append(
                    (run_time, valid_time, *RAIN, *cell, round(rng.random(), 2))
                )
                rows.append((run_time, valid_time, 0, RAIN[1], *cell, 99.0))
    half_past = utc("2025-10-25 10:30")
    rows += [
        (runs[1][0], half_past, *variable, *cells[0], 280.0)
        for variable in (TEMPERATURE, RAIN)
    ]
    return rows + rows[::11]


def _search_interest() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    fetches = {
        "pie": ["2025-09-30", "2025-10-24 10:20", "2025-11-18"],
        'two\nlines, "quoted" ': ["2025-10-23", "2025-10-31"],
        "": ["2025-10-30"],
        "late": ["2025-10-24 10:20:00.000001"],
        "stale": ["2025-09-30"],
    }
    for keyword, fetch_times in fetches.items():
        for fetched_at in map(utc, fetch_times):
            for week in range(14):
                week_start = date(2025, 8, 31) + timedelta(weeks=week)
                if week_start <= fetched_at.date() and week != 2:
                    value = {1: None, 3: NAN}.get(week, float(rng.randrange(101)))
                    rows.append((keyword, week_start, value, False, fetched_at))
    rows.append(("stale", date(2024, 12, 29), 50.0, False, utc("2025-10-20")))
    rows.append(("", date(2026, 1, 4), 50.0, True, utc("2026-01-05")))
    return rows + rows[::5]


def _calendars() -> dict[str, list[tuple]]:
    wall_times = hours(datetime(2025, 3, 30), 6) + hours(datetime(2025, 10, 1), 750)
    wall_times.remove(datetime(2025, 10, 12, 9))
    promotions = [
        (str(ts), ts.day > 9, True, None if ts.day == 2 else False) for ts in wall_times
    ]
    promotions += [
        ("2025-10-20T14:00:00+02:00", False, False, True),
        ("2025-10-20 06:30:00-05:30", False, False, False),
        ("2025-10-12T09:00:01Z", True, True, True),
        ("2025-02-30 00:00:00", True, True, True),
        ("2025-10-21 24:00:00", True, True, True),
        ("2025-10-21", True, True, True),
        ("2025-10-21 10:00:00 ", True, True, True),
    ]
    return {
        "promo_calendar": promotions,
        "opening_calendar": [
            (ts, ts.hour > 3, None if ts.day == 3 else ts.hour > 9) for ts in wall_times
        ],
        "construction_calendar": [
            (ts, None if ts == wall_times[4] else ts.hour == 3)
            for ts in wall_times[:-30]
        ],
    }


def _site_history() -> list[tuple]:
    rows = [
        *make_site_hours(1, utc("2025-09-28"), 1000, gap_share=0.1),
        *make_site_hours(2, utc("2025-10-19"), 420),
        *make_site_hours(3, utc("2025-10-01"), 169),
        *make_site_hours(4, utc("2025-10-01"), 170),
        *make_site_hours(8, utc("2025-10-10"), 230, gap_share=0.5),
        *make_site_hours(-5, utc("2024-12-28"), 200),
        *make_site_hours(77, utc("2025-10-28"), 260),
        *make_site_hours(78, utc("2025-12-30"), 40),
    ]
    return rows + rows[::13]


def _saved_models() -> list[tuple]:
    coefficients = [
        ("h_12", 4.0),
        ("hours_open", 0.01),
        ("temp_roll168", -0.5),
        ("h_12", 1.5),
        ("H_13", 9.0),
        ("trend", 0.25),
        (None, 3.0),
        ("wd_7", None),
        None,
        *(
            (name, 1.25)
            for name in ("rain_lag24", "const", "ha_promo", "k_open", "m_10", "wd_1")
        ),
    ]
    one_week_ago = AS_OF - 168 * HOUR
    return [
        (1, one_week_ago, utc("2025-09-01 00:30"), -20.0, coefficients),
        (
            2,
            one_week_ago - timedelta(microseconds=1),
            utc("2025-12-01"),
            1e9,
            coefficients[::-1],
        ),
        (3, one_week_ago, utc("2025-10-01"), 0.5, []),
        (8, utc("2026-01-01"), utc("2025-10-10"), 2.0, coefficients),
        (-5, utc("2025-01-01"), utc("2024-12-28"), 2.0, coefficients),
        (55, utc("2025-01-01"), utc("2025-01-01"), 1.0, coefficients[:1]),
    ]


def _forecast_requests() -> list[tuple]:
    request_times = [
        "1970-01-01 00:30",
        "2025-10-22 05:59:59.999999",
        "2025-10-22 06:00",
        "2025-10-24 09:00",
        "2025-10-24 09:30:00.000001",
        "2025-10-24 10:20",
        "2025-10-24 10:20:00.000001",
        "2025-10-24 10:30",
        "2025-10-24 10:30:00.000001",
        "2025-10-24 11:30",
        "2025-10-25 07:00",
        "2025-10-26 11:00:01",
        "2025-10-31 00:00",
        "2025-11-02 04:10",
        "2200-01-01",
    ]
    requests = [
        (site, utc(ts))
        for site in (1, 2, 3, 6, 8, -5, 55, None)
        for ts in request_times
    ]
    rows = [
        (request_id, *request)
        for request_id, request in enumerate(requests + requests[5:7])
    ]
    return rows + rows[::4]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table except the workbooks, keyed by table name."""
    return {
        "sites": _sites(),
        "export_rows": _export_rows(),
        "station_readings": _station_readings(),
        "forecast_grid": _forecast_grid(),
        "search_interest": _search_interest(),
        **_calendars(),
        "site_history": _site_history(),
        "saved_models": _saved_models(),
        "forecast_requests": _forecast_requests(),
    }
