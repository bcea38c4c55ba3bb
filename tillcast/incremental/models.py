"""Storage for serving models, with retraining of stale ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import clock
from tillcast.models import linear
from tillcast.operators.features import build_training_features
from tillcast.operators.joins import join_site_lookup
from tillcast.sources.schemas import INPUT_SCHEMAS, UPSERT_KEYS
from tillcast.sources.store import StoredTable

MAX_MODEL_AGE_HOURS = 168


class ModelStore:
    """Stores one model per site. Each model is a single row, so it is never partially written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark,
            f"{path}/models",
            INPUT_SCHEMAS["saved_models"],
            UPSERT_KEYS["saved_models"],
        )

    def start_from(self, saved_models: DataFrame) -> None:
        """Initialise an empty store from ``saved_models``. This is a no-op if the store is already populated."""
        self.table.replace(saved_models, number=1)

    def retrain(
        self,
        history: DataFrame,
        as_of: datetime,
        max_age_hours: int = MAX_MODEL_AGE_HOURS,
    ) -> None:
        """Retrain sites whose model is missing or stale, using their history up to ``as_of``."""
        now = clock.timestamp_literal(as_of)
        fresh_models = self.table.read().filter(
            F.col("saved_at") >= clock.add_hours(now, -max_age_hours)
        )
        training_hours = join_site_lookup(
            history.filter(F.col("times") <= now),
            fresh_models.select("site_id"),
            "left_anti",
        )
        self.table.append(
            linear.to_saved_models(
                linear.fit_models(build_training_features(training_hours)), as_of
            )
        )
        self.table.fold()
