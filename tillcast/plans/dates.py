"""As-of timestamps and cutoffs for the predefined queries."""

from datetime import datetime, timezone

FORECAST_AS_OF = datetime(2025, 10, 24, 10, 20, tzinfo=timezone.utc)
WEATHER_HISTORY_END = datetime(2025, 11, 16, 12, tzinfo=timezone.utc)

# Cutoffs that split the input of an upsert replay into an initial and an incremental batch.
MID_OCTOBER = datetime(2025, 10, 15, tzinfo=timezone.utc)
FIRST_OF_NOVEMBER = datetime(2025, 11, 1, tzinfo=timezone.utc)

RETRAINING_MONDAYS = (
    datetime(2025, 10, 20, tzinfo=timezone.utc),
    datetime(2025, 10, 27, tzinfo=timezone.utc),
    datetime(2025, 11, 3, tzinfo=timezone.utc),
    datetime(2025, 11, 10, tzinfo=timezone.utc),
)
