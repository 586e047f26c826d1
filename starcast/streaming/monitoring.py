"""Daily metrics for feed data quality and a saved model's prediction error.

Metrics are grouped by the UTC date on which a listing was crawled. Late updates always count toward
their crawl date, and updates without a timestamp are grouped under a null date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.catalog.cleaning import filter_rated_listings, with_numeric_counts
from starcast.catalog.rules import quality_checks
from starcast.functions.time import utc_date
from starcast.models.additive import AdditiveModel
from starcast.schema import FACTORS, TARGET
from starcast.sources.table import Output
from starcast.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    upsert_totals,
    cached,
    start,
    deduplicate_updates,
)


class DailyAudit:
    """Maintains daily counts of data quality violations in ``daily_audit``."""

    def __init__(self, output: Output) -> None:
        self.output = output
        self.days = output.journal("daily_audit")

    def start(
        self, updates_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start auditing a stream of updates."""

        def update_counts(batch_df: DataFrame, batch_label: str) -> None:
            upsert_totals(
                self.days, batch_df.drop("update_id"), ["seen_day"], batch_label
            )

        quality_flags_df = updates_df.select(
            "update_id",
            utc_date(F.col("seen_at")).alias("seen_day"),
            F.lit(1).alias("n"),
            *(
                is_violation.cast("int").alias(name)
                for name, is_violation in quality_checks().items()
            ),
        )
        return start(
            deduplicate_updates(quality_flags_df),
            self.output,
            "daily_audit",
            update_counts,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the update count ``n`` and each check's violation count per ``seen_day``."""
        return self.days.read()


class DailyError:
    """Maintains a model's daily error metrics in ``daily_errors``."""

    def __init__(self, output: Output, model: AdditiveModel) -> None:
        self.output = output
        self.model = model
        self.days = output.journal("daily_errors")

    def start(
        self, updates_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start evaluating the model on a stream of updates."""
        seen_day = utc_date(F.col("seen_at")).alias("seen_day")
        listings_df = with_numeric_counts(filter_rated_listings(updates_df)).select(
            "update_id", seen_day, TARGET, *FACTORS
        )
        return start(
            deduplicate_updates(listings_df),
            self.output,
            "daily_error",
            self._measure,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the rated and scored update counts, mean error and RMSE per ``seen_day``."""
        return self.days.read().drop("error", "squared_error")

    def _measure(self, batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            errors_df = self.model.predict(batch_df).selectExpr(
                "seen_day",
                "1 AS n",
                "int(pred IS NOT NULL) AS n_scored",
                f"{TARGET} - pred AS error",
                "error * error AS squared_error",
            )
            upsert_totals(
                self.days,
                errors_df,
                ["seen_day"],
                batch_label,
                mean_error=F.try_divide("error", "n_scored"),
                rmse_scored=F.sqrt(F.try_divide("squared_error", "n_scored")),
            )
