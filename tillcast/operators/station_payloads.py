"""Validate and flatten raw station payloads: an array of timestamps and a parallel array per parameter.

Values are matched to timestamps only by position. If the array lengths differ, the misaligned values
cannot be identified, so the whole payload is rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.weather import STATION_PARAMETERS

PAYLOAD_SCHEMA = """
    station_id bigint, fetched_at timestamp, times array<timestamp>, readings map<string, array<double>>
"""
_REQUIRED_PARAMETERS = list(STATION_PARAMETERS.values())


def _parameter_values(parameter: str) -> Column:
    return F.try_element_at("readings", F.lit(parameter))


def _first_validation_error() -> Column:
    """Return the ``reason`` and ``detail`` of a payload's first validation error, or null if it is valid."""
    n_times = F.array_size("times")
    checks = [
        (
            F.isnull("station_id") | F.isnull("fetched_at"),
            "unidentified",
            F.lit("no station or no fetch time"),
        ),
        (
            F.isnull("times") | F.exists("times", F.isnull),
            "incomplete",
            F.lit("times are missing"),
        ),
        *(
            (
                F.isnull(_parameter_values(name)),
                "incomplete",
                F.lit(f"{name} is missing"),
            )
            for name in _REQUIRED_PARAMETERS
        ),
    ]
    for name in _REQUIRED_PARAMETERS:
        n_values = F.array_size(_parameter_values(name))
        checks.append(
            (
                n_values != n_times,
                "ragged",
                F.format_string(
                    f"{name} has %d values for %d times", n_values, n_times
                ),
            )
        )
    errors = (
        F.when(
            is_invalid, F.struct(F.lit(reason).alias("reason"), detail.alias("detail"))
        )
        for is_invalid, reason, detail in checks
    )
    return F.coalesce(*errors)


def get_rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return payloads rejected as ``unidentified``, ``incomplete`` or ``ragged``. Unused parameters are ignored."""
    validated = payloads.select(
        "station_id", "fetched_at", _first_validation_error().alias("fault")
    )
    return validated.filter("fault IS NOT NULL").select(
        "station_id", "fetched_at", "fault.*"
    )


def extract_payload_readings(payloads: DataFrame) -> DataFrame:
    """Flatten valid payloads into temperature and precipitation ``station_readings`` rows without a shuffle.

    Null elements are dropped, so the value from an earlier fetch still applies. NaN is kept and invalidates it.
    """
    array_cols = [
        _parameter_values(name).alias(column)
        for column, name in STATION_PARAMETERS.items()
    ]
    accepted = payloads.filter(F.isnull(_first_validation_error())).select(
        "station_id", "fetched_at", "times", *array_cols
    )
    observations = accepted.select(
        "station_id", "fetched_at", F.inline(F.arrays_zip("times", *STATION_PARAMETERS))
    )
    parameter_cols = [
        F.col(column).alias(name) for column, name in STATION_PARAMETERS.items()
    ]
    readings = observations.unpivot(
        ["station_id", "times", "fetched_at"], parameter_cols, "param_name", "reading"
    )
    return readings.filter("reading IS NOT NULL").select(
        "station_id", "times", "param_name", "reading", "fetched_at"
    )
