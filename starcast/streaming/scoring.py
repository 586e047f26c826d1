"""Streaming jobs that score the feed with a saved model and fit category effects from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starcast.catalog.cleaning import (
    drop_corrupt_listings,
    filter_rated_listings,
    with_numeric_counts,
)
from starcast.models.additive import DEFAULT_PENALTY, AdditiveModel, fit
from starcast.schema import FACTORS, FEED_SCHEMA, SCORED_SCHEMA, TARGET
from starcast.sources.table import Output
from starcast.streaming.runner import (
    AVAILABLE_NOW,
    AppendedTable,
    Trigger,
    upsert_totals,
    start,
    deduplicate_updates,
)
from starcast.streaming.state import (
    CHAINED_AGGREGATION_SETTINGS,
    build_latest_row_changelog,
)

_SCORED_UPDATE_SCHEMA = StructType(
    [
        FEED_SCHEMA["update_id"],
        *(SCORED_SCHEMA[name] for name in ("app", *FACTORS, "pred")),
    ]
)
_AGGREGATION_COLUMNS = ("category", TARGET)


class FeedScoring:
    """Appends a prediction for every valid update, rated or not, to ``scored_listings``."""

    def __init__(self, output: Output, model: AdditiveModel) -> None:
        self.model = model
        self.scored = AppendedTable(output, "scored_listings", _SCORED_UPDATE_SCHEMA)

    def start(
        self, updates_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start scoring a stream of updates."""
        listings_df = with_numeric_counts(drop_corrupt_listings(updates_df)).select(
            "update_id", "app", *FACTORS
        )
        # Deduplicate last: a large model reads its input twice, which would double upstream state.
        return self.scored.follow(
            deduplicate_updates(self.model.predict(listings_df)), trigger
        )

    def read(self) -> DataFrame:
        """Return one row per update; ``pred`` is null if the update has an unseen factor level."""
        return self.scored.read()


class LiveCategoryEffects:
    """Publishes ``category_effects``, counting each app once at its latest rating.

    The state store holds each app's latest listing, which is retracted when a newer one arrives, so
    batch cost depends on batch size rather than the number of apps. The changes are summed into app
    counts per category and rating, avoiding the floating-point drift of running rating sums.
    """

    def __init__(self, output: Output, penalty: float = DEFAULT_PENALTY) -> None:
        self.output = output
        self.penalty = penalty
        self.counts = output.journal("rating_counts")
        self.effects = output.journal("category_effects")

    def start(
        self, updates_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start maintaining category effects from a stream of updates."""
        changelog_df = build_latest_row_changelog(
            filter_rated_listings(updates_df),
            "app",
            ["seen_at", "update_id"],
            _AGGREGATION_COLUMNS,
        )
        return start(
            changelog_df,
            self.output,
            "category_effects",
            self._publish,
            trigger,
            CHAINED_AGGREGATION_SETTINGS,
        )

    def read(self) -> DataFrame:
        """Return ``(category, n, mu, effect)`` as of the last batch."""
        return self.effects.read()

    def _publish(self, changelog_df: DataFrame, batch_label: str) -> None:
        counts_df = upsert_totals(
            self.counts, changelog_df, _AGGREGATION_COLUMNS, batch_label
        )
        model = fit(
            counts_df.withColumnRenamed(TARGET, "mean"), {"category": self.penalty}
        )
        effects_df = model.effects().selectExpr(
            "level_text AS category", "n", "mu", "effect"
        )
        self.effects.replace(effects_df, batch_label)
