"""The minimal history state needed to serve a stream of forecast requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.operators import features
from tillcast.operators.horizon import HISTORY_COLUMNS
from tillcast.operators.joins import join_site_lookup
from tillcast.operators.ordering import last_rows
from tillcast.sources.store import StoredTable

LATE_HISTORY_HOURS = 14 * 24
# Minimum number of hours that request time must advance between state rewrites.
_MIN_ADVANCE_HOURS = 24


def _epoch_hour_to_timestamp(hour: int) -> Column:
    return clock.from_epoch_hour(F.lit(hour).cast("bigint"))


class HistoryTails:
    """Stores each site's last 168 hours up to a *cutoff* that lags request time by ``late_hours``.

    A request at or after the cutoff needs only this state and the history after the cutoff, regardless of the
    site's age or gaps. An earlier request still gets an exact result, by reading that site's older history.

    History up to the cutoff is not rescanned, so hours backfilled at or before it must be passed to
    ``merge``. They are staged in a separate table until the cutoff next advances.

    The cutoff, in epoch hours, is also the state's commit number, so both are updated atomically.
    """

    def __init__(
        self, spark: SparkSession, path: str, late_hours: int = LATE_HISTORY_HOURS
    ) -> None:
        self.late_hours = late_hours
        schema = "site_id bigint, times timestamp, temp_vals double, precip_vals double, trend double"
        self.table = StoredTable(spark, f"{path}/history_tails", schema)
        self.backfilled = StoredTable(spark, f"{path}/backfilled_hours", schema)

    def merge(self, new_hours: DataFrame) -> None:
        """Stage each site's last 168 new hours at or before the cutoff. A retry only adds duplicates."""
        if not (cutoff := self.table.last_commit()):
            return
        late_rows = new_hours.select(*HISTORY_COLUMNS).filter(
            F.col("times") <= _epoch_hour_to_timestamp(cutoff)
        )
        if not late_rows.isEmpty():
            self.backfilled.append(
                last_rows(
                    features.deduplicate_hours(late_rows),
                    "site_id",
                    features.WARM_UP_ROWS,
                )
            )
            self.backfilled.fold()

    def read(self) -> DataFrame:
        """Return the retained hours up to the cutoff. The result may contain duplicates."""
        return self.table.read().union(self.backfilled.read())

    def advance(self, history: DataFrame, requests: DataFrame) -> None:
        """Advance the cutoff for a batch of requests. Only the first call scans old history.

        The cutoff also lags the latest stored hour, so a client with clock skew cannot advance it too far.
        """
        (max_request_hour,) = requests.agg(
            F.max(clock.epoch_hour("requested_at"))
        ).first()
        next_advance_hour = (
            self.table.last_commit() + _MIN_ADVANCE_HOURS + self.late_hours
        )
        if max_request_hour is None or max_request_hour < next_advance_hour:
            return
        active_history = self._live(history)
        latest_hour = min(
            max_request_hour,
            active_history.agg(F.max(clock.epoch_hour("times"))).first()[0] or 0,
        )
        if latest_hour >= next_advance_hour:
            cutoff = latest_hour - self.late_hours
            sites = active_history.select("site_id").distinct()
            self.table.replace(
                features.get_latest_hours(
                    active_history,
                    sites,
                    _epoch_hour_to_timestamp(cutoff),
                    features.WARM_UP_ROWS,
                ),
                cutoff,
            )
            if self.backfilled.last_commit():
                self.backfilled.replace(active_history.limit(0))

    def history_for(self, history: DataFrame, requests: DataFrame) -> DataFrame:
        """Return all lookback hours that the stored ``requests`` may need. The result may contain duplicates."""
        cutoff = _epoch_hour_to_timestamp(self.table.last_commit())
        late_request_sites = requests.filter(F.col("requested_at") < cutoff).select(
            "site_id"
        )
        if late_request_sites.isEmpty():
            return self._live(history)
        old_history = history.select(*HISTORY_COLUMNS).filter(F.col("times") <= cutoff)
        return self._live(history).union(
            join_site_lookup(old_history, late_request_sites.distinct(), "left_semi")
        )

    def _live(self, history: DataFrame) -> DataFrame:
        hours = history.select(*HISTORY_COLUMNS)
        if cutoff := self.table.last_commit():
            return self.read().union(
                hours.filter(F.col("times") > _epoch_hour_to_timestamp(cutoff))
            )
        return hours
