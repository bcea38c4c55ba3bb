"""Streaming feed definitions.

Files can arrive weeks late and must still be processed, so no watermark could safely evict operator
state. To avoid unbounded executor state, state is persisted in the stores' tables on shared storage,
where each micro-batch reads only the time range that it affects.

Spark's offset log records the files in each micro-batch, and an interrupted batch is replayed on
restart. Every merge is idempotent, so each row takes effect exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillcast.incremental.demand import DemandStore, SalesLedger
from tillcast.incremental.features import DailyErrorStore, WeatherWindowStore
from tillcast.incremental.lookups import unseen
from tillcast.incremental.tails import LATE_HISTORY_HOURS, HistoryTails
from tillcast.incremental.weather import PointForecastStore, WeatherStore
from tillcast.models import forecast, linear
from tillcast.operators.horizon import FORECAST_TABLES, ForecastSources
from tillcast.operators.sales import DEFAULT_RULES, SalesRules
from tillcast.operators.trends import TREND_PERIOD, Period
from tillcast.runtime import checkpoint
from tillcast.sources.inputs import Inputs, validate_batch
from tillcast.sources.store import StoredTable


@dataclass(frozen=True)
class Feed:
    """A stream of ``rows``, a ``merge`` callback for each micro-batch, and a ``read`` callback for the result.

    The ``output`` directory must be exclusive to this feed.
    """

    rows: DataFrame
    output: str
    merge: Callable[[DataFrame], None]
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"5 minutes"``.

        Without an interval, the query processes all available files and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.rows.writeStream.foreachBatch(
                lambda batch_df, _batch_id: self.merge(validate_batch(batch_df))
            )
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run, and return the stored result."""
        self.start().awaitTermination()
        return self.read()


def build_new_sales_feed(
    inputs: Inputs, output: str, rules: SalesRules = DEFAULT_RULES
) -> Feed:
    """Build a feed that appends deduplicated sales and quarantines those without a valid timestamp."""
    ledger = SalesLedger(inputs.spark, output, rules)
    return Feed(
        inputs.stream("export_rows"), output, ledger.merge, ledger.accepted.read
    )


def hourly_demand(
    inputs: Inputs, output: str, rules: SalesRules = DEFAULT_RULES
) -> Feed:
    """Build a feed that maintains units sold per site and hour, omitting hours without sales."""
    store = DemandStore(inputs["sites"], output, rules, zero_hours=False)
    return Feed(inputs.stream("export_rows"), output, store.merge, store.hourly.read)


def hourly_weather(inputs: Inputs, output: str) -> Feed:
    """Build a feed that maintains mean weather per station and hour, omitting hours without readings."""
    store = WeatherStore(inputs.spark, output, empty_hours=False)
    return Feed(
        inputs.stream("station_readings"), output, store.merge, store.hourly.read
    )


def point_forecast(inputs: Inputs, output: str) -> Feed:
    """Build a feed that maintains each site's weather forecast from the latest run."""
    store = PointForecastStore(inputs["sites"], output)
    return Feed(inputs.stream("forecast_grid"), output, store.merge, store.read)


def build_weather_windows_feed(inputs: Inputs, output: str) -> Feed:
    """Build a feed that maintains each site's weather lags and trailing means."""
    store = WeatherWindowStore(inputs.spark, output)
    return Feed(inputs.stream("site_history"), output, store.merge, store.table.read)


def build_daily_error_feed(inputs: Inputs, output: str) -> Feed:
    """Build a feed that maintains the saved models' prediction errors per site and day."""
    store = DailyErrorStore(linear.from_saved_models(inputs["saved_models"]), output)
    return Feed(inputs.stream("site_history"), output, store.merge, store.table.read)


def _refresh_history_tails(
    inputs: Inputs, output: str, late_hours: int
) -> HistoryTails:
    """Return ``HistoryTails`` for the current history, including late data of any age added since the last call.

    A second file stream discovers new files, and only those are read. A stored table may also contain updates
    or deletes, so separate tails are kept for each of its commits.
    """
    if (commit_no := inputs.last_commit("site_history")) is not None:
        return HistoryTails(
            inputs.spark, f"{output}/history_commit_{commit_no}", late_hours
        )
    tails = HistoryTails(inputs.spark, output, late_hours)

    def merge_new_files(new_files_df: DataFrame, _batch_id: int) -> None:
        tails.merge(inputs.rows_of("site_history", new_files_df))

    writer = (
        inputs.arrivals("site_history")
        .writeStream.foreachBatch(merge_new_files)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{output}/history_progress").awaitTermination()
    return tails


def build_request_forecast_feed(
    inputs: Inputs,
    output: str,
    trend_period: Period = TREND_PERIOD,
    late_hours: int = LATE_HISTORY_HOURS,
) -> Feed:
    """Build a feed that appends one plain-text forecast per request.

    Each micro-batch reads only the last ``late_hours`` of history plus any new history files, and reloads the
    other tables. Any older history that it needs is persisted in ``HistoryTails``.
    """
    schema = "request_id bigint, site_id bigint, n_days int, report string"
    answers_table = StoredTable(inputs.spark, f"{output}/answers", schema)

    def process_requests(batch_df: DataFrame) -> None:
        requests_df = checkpoint(
            unseen(answers_table, batch_df, ["request_id"], near="request_id")
        )
        tails = _refresh_history_tails(inputs, output, late_hours)
        history_df, *other_dfs = (inputs[name] for name in FORECAST_TABLES)
        tails.advance(history_df, requests_df)
        sources = ForecastSources(
            tails.history_for(history_df, requests_df), *other_dfs, trend_period
        )
        models = linear.from_saved_models(inputs["saved_models"])
        answers_table.append(forecast.answer_requests(requests_df, sources, models))
        answers_table.fold()

    return Feed(
        inputs.stream("forecast_requests"), output, process_requests, answers_table.read
    )
