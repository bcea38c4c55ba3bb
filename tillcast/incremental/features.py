"""Tables derived from feature rows, updated incrementally as site hours arrive."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.incremental.intervals import WEEK, in_reach_of
from tillcast.incremental.lookups import by_days, unseen
from tillcast.models import linear
from tillcast.operators import features
from tillcast.operators.features import HOUR_KEY
from tillcast.operators.joins import join_site_lookup
from tillcast.operators.ordering import last_rows
from tillcast.operators.spine import get_time_spans
from tillcast.runtime import checkpoint, run_concurrently, aggregate_by_locality
from tillcast.sources.schemas import INPUT_SCHEMAS
from tillcast.sources.store import StoredTable

# Enough rows to recompute the window features for a full day.
TAIL_ROWS = features.WARM_UP_ROWS + 24
# Time range that contains at least TAIL_ROWS rows, unless a site has long gaps.
NEARBY_HOURS = TAIL_ROWS + 7 * 24


def _earliest_row_per_site(hours: DataFrame) -> DataFrame:
    """Return the earliest row per site. Spark applies the window group limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("site_id").orderBy("times"))
    return (
        hours.na.drop(subset=HOUR_KEY)
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )


def _deduplicate_hours(hours: DataFrame) -> DataFrame:
    """Deduplicate on ``HOUR_KEY``, co-locating rows of the same site and week."""
    aggregations = (
        F.first(name).alias(name)
        for name in features.HOUR_COLUMNS
        if name not in HOUR_KEY
    )
    return aggregate_by_locality(
        hours, HOUR_KEY, F.xxhash64("site_id", F.expr(WEEK)), *aggregations
    )


class FeatureStore(ABC):
    """Recomputes the feature rows affected by new hours: each new row and the 168 that follow it.

    ``tails`` holds each site's first hour and its last ``TAIL_ROWS`` rows, which is sufficient for in-order
    data. For a late-arriving hour, the surrounding weeks are read from the ledger. A site's full ledger is read
    only if those weeks have too few rows, or if ``counts_from_origin`` is set and the site's first hour changed.
    """

    counts_from_origin = False

    def __init__(self, spark: SparkSession, path: str, table: StoredTable) -> None:
        self.table = table
        self.ledger = StoredTable(
            spark,
            f"{path}/hours",
            INPUT_SCHEMAS["site_history"],
            part=by_days("times", 7),
        )
        self.tails = StoredTable(
            spark, f"{path}/tails", self.ledger.schema, key=["site_id"]
        )

    @abstractmethod
    def rows_to_store(self, feature_rows: DataFrame) -> DataFrame:
        """Transform feature rows into rows of the target table."""

    def keys_of(self, hours: DataFrame) -> DataFrame:
        """Return the target table keys that the given site hours contribute to."""
        return hours

    def merge(self, hours: DataFrame) -> None:
        """Merge new hours. Late-arriving hours are inserted and the rows that follow them are recomputed."""
        self.ledger.append(unseen(self.ledger, _deduplicate_hours(hours), HOUR_KEY))
        ledger_commit = self.ledger.last_commit()
        table_commit = self.table.last_commit()
        # After an interrupted run, either table may lag behind the other.
        common_commit = min(table_commit, self.tails.last_commit())
        new_hours = self.ledger.written(after=common_commit)
        context = self._with_context(new_hours) if common_commit else new_hours

        def write_rows() -> None:
            rows = self.rows_to_store(features.build_training_features(context))
            if table_commit:
                changed_hours = self._changed_hours(
                    context, self.ledger.written(after=table_commit)
                )
                rows = rows.join(
                    self.keys_of(changed_hours), self.table.key, "left_semi"
                )
            self.table.append(rows, ledger_commit)

        def write_tails() -> None:
            boundary_rows = _earliest_row_per_site(context).unionByName(
                last_rows(context, "site_id", TAIL_ROWS)
            )
            self.tails.append(features.deduplicate_hours(boundary_rows), ledger_commit)

        run_concurrently(self.table.spark, write_rows, write_tails)
        for table in (self.table, self.tails, self.ledger):
            table.fold()

    def _changed_hours(self, context: DataFrame, new_hours: DataFrame) -> DataFrame:
        if self.counts_from_origin:
            new_origin_sites = checkpoint(
                _earliest_row_per_site(context)
                .join(new_hours, HOUR_KEY, "left_semi")
                .select("site_id")
            )
            new_hours = new_hours.unionByName(
                join_site_lookup(context, new_origin_sites, "left_semi")
            )
        return in_reach_of(context, new_hours)

    def _with_context(self, new_hours: DataFrame) -> DataFrame:
        """Union the new hours with their sites' tails and the stored hours around any late arrivals."""
        tails = checkpoint(
            self.tails.read().join(get_time_spans(new_hours, "site_id"), "site_id")
        )
        spans = tails.groupBy("site_id", "first_time", "last_time").agg(
            F.min("times").alias("origin"), F.max("times").alias("newest")
        )
        late_spans = checkpoint(spans.filter("newest >= first_time"))
        context = tails.select(*new_hours.columns).union(new_hours)
        if not late_spans.isEmpty():
            context = features.deduplicate_hours(
                context.unionByName(self._around(late_spans))
            )
        return checkpoint(context)

    def _around(self, late_spans: DataFrame) -> DataFrame:
        """Read each site's stored hours, covering ``TAIL_ROWS`` rows before and after its new hours."""
        since = clock.add_hours("first_time", -NEARBY_HOURS)
        until = clock.add_hours("last_time", NEARBY_HOURS)
        days = F.sequence(
            clock.epoch_hour(since), clock.epoch_hour(until) + 24, F.lit(24)
        )
        period = late_spans.select(
            F.explode(F.transform(days, clock.from_epoch_hour)).alias("times")
        )
        nearby_hours = join_site_lookup(self.ledger.read(period), late_spans).filter(
            F.col("times").between(since, until)
        )
        has_start = (F.expr("count_if(times < first_time)") >= TAIL_ROWS) | (
            F.col("origin") >= since
        )
        has_end = (F.expr("count_if(times > last_time)") >= TAIL_ROWS) | (
            F.col("newest") <= until
        )
        has_full_context = (
            has_start
            & has_end
            & (F.expr("origin < first_time") | F.lit(not self.counts_from_origin))
        )
        incomplete_sites = checkpoint(
            nearby_hours.groupBy(*late_spans.columns)
            .agg(has_full_context.alias("is_enough"))
            .filter("NOT is_enough")
        )
        nearby_hours = nearby_hours.select(*self.ledger.schema.names)
        if incomplete_sites.isEmpty():
            return nearby_hours
        return nearby_hours.union(
            join_site_lookup(self.ledger.read(), incomplete_sites, "left_semi")
        )


class TrainingTableStore(FeatureStore):
    """Maintains the training table. In-order hours leave all existing rows unchanged."""

    counts_from_origin = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = features.TRAINING_TABLE_SCHEMA
        super().__init__(
            spark, path, StoredTable(spark, f"{path}/training_table", schema, HOUR_KEY)
        )

    def rows_to_store(self, feature_rows: DataFrame) -> DataFrame:
        return features.to_training_table(feature_rows)


class WeatherWindowStore(FeatureStore):
    """Maintains weather lags and trailing means for every hour after the warm-up period."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        window_fields = ", ".join(f"{name} double" for name in features.WINDOW_COLUMNS)
        schema = f"site_id bigint, times timestamp, {window_fields}"
        super().__init__(
            spark, path, StoredTable(spark, f"{path}/windows", schema, HOUR_KEY)
        )

    def rows_to_store(self, feature_rows: DataFrame) -> DataFrame:
        return feature_rows


class DailyErrorStore(FeatureStore):
    """Maintains actual and predicted sales per site and UTC date, scored with the fitted ``models``."""

    def __init__(self, models: DataFrame, path: str) -> None:
        spark = models.sparkSession
        schema = """site_id bigint, sale_date date, n_hours int,
                    actual bigint, predicted double, abs_error double"""
        table = StoredTable(
            spark, f"{path}/daily_errors", schema, ["site_id", "sale_date"]
        )
        super().__init__(spark, path, table)
        self.models = models

    def keys_of(self, hours: DataFrame) -> DataFrame:
        return hours.select("site_id", clock.date_of("times").alias("sale_date"))

    def rows_to_store(self, feature_rows: DataFrame) -> DataFrame:
        return (
            linear.score(feature_rows, self.models)
            .groupBy("site_id", clock.date_of("times").alias("sale_date"))
            .agg(
                F.count("*").cast("int").alias("n_hours"),
                F.sum("sales").alias("actual"),
                F.sum("prediction").alias("predicted"),
            )
            .withColumn("abs_error", F.expr("abs(predicted - actual)"))
        )
