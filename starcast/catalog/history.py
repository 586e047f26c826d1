"""Version history of each app, with a validity interval per version (SCD Type 2).

The history is stored as links between an app's consecutive listings. A new version starts wherever
the two listings differ. A late-arriving listing is inserted by splitting one link into two, so a
batch writes at most two rows per update, regardless of history length.

To support equi-join lookups, each link is keyed by the narrowest nested period that contains both
of its endpoints: all time, about a day, several seconds and so on, down to ``update_id`` ranges
within one timestamp. An update only looks up the periods that contain it. A period holds at most
one link per subdivision, so even a heavily skewed app is distributed across many keys.

The links also support point-in-time queries, since exactly one link per app spans any given time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.catalog.cleaning import filter_rated_listings, with_numeric_counts
from starcast.functions.numbers import to_sortable_string
from starcast.operators.as_of import as_of_join
from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import number_rows
from starcast.schema import FACTORS, TARGET
from starcast.sources.keyed_table import MOST_PUSHED_KEYS, KeyedTable
from starcast.sources.scratch import spool
from starcast.sources.table import Output

TRACKED_COLUMNS = (TARGET, *FACTORS)

# A period is a prefix of a listing's time key. The last entry is the length of the full key.
_PERIOD_PREFIX_LENGTHS = (0, 8, 11, 14, 18, 22, 26, 30, 34)
_MAX_TIME_KEY = "z"
# Consecutive listings per chunk. Bounds the window partition size, even for a skewed app.
_CHUNK_ROWS = 4096


class ListingHistory:
    """Listing history that is seeded from a clean catalog and accepts out-of-order update batches.

    The catalog row sorts first, followed by updates by ``seen_at`` (nulls first) and ``update_id``.
    All rated updates are retained, since a late arrival can turn an unchanged row into a change.
    """

    def __init__(self, output: Output, catalog: DataFrame) -> None:
        self.links = KeyedTable(
            output, "history_links", "period", [F.desc("revision")], ["slot"]
        )
        if not self.links.journal.exists():
            initial_listing = _listing_struct(F.lit(None), F.lit(None))
            no_successor = F.when(F.lit(False), initial_listing).alias("later")
            self._store(
                catalog.select("app", initial_listing.alias("earlier"), no_successor)
            )

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of updates in a single write, skipping those already in the history."""
        listing = _listing_struct(F.col("update_id"), F.col("seen_at")).alias("listing")
        incoming = with_numeric_counts(filter_rated_listings(updates)).select(
            "app", listing
        )
        links = self._links_around(incoming, _time_key("listing"))
        existing = links.selectExpr(
            "app", "explode(array_compact(array(earlier, later))) AS listing"
        )

        combined = incoming.withColumn("is_new", F.lit(True)).union(
            existing.select("*", F.lit(False))
        )
        ranked = _with_sort_position(
            combined.groupBy("app", "listing").agg(F.every("is_new").alias("is_new"))
        )
        if not ranked.where("is_new").isEmpty():
            # Both neighbours of every new listing are included, so the links built here are correct.
            self._store(_build_new_links(ranked))

    def read(self) -> DataFrame:
        """Return one row per version: each app's first listing and every subsequent change."""
        links = _with_app(self.links.read())
        from_catalog = F.expr("earlier IS NOT NULL AND earlier.update_id IS NULL")
        never_updated = from_catalog & F.isnull("later")
        changed = F.isnull("earlier") | ~_tracked_struct("earlier").eqNullSafe(
            _tracked_struct("later")
        )
        start_listings = F.array(
            F.when(from_catalog, F.col("earlier")), F.when(changed, F.col("later"))
        )
        version_starts = links.where(~never_updated).select(
            "app", F.explode(F.array_compact(start_listings)).alias("listing")
        )

        ranked = _with_sort_position(spool(version_starts))
        spans = _apply_chunked_window(
            ranked, later=F.lead("listing"), in_run=F.row_number()
        )
        spans = join_lookups(
            spans.withColumnRenamed("listing", "earlier"),
            _get_boundary_app_offsets(ranked),
        )
        version_no = F.expr("coalesce(place - first + 1, in_run)")
        catalog_only_versions = _links_to_versions(links.where(never_updated), F.lit(1))
        return catalog_only_versions.union(_links_to_versions(spans, version_no))

    def catalog_before(self, cutoff: datetime) -> DataFrame:
        """Return each app's latest listing before ``cutoff``, in a single scan with no shuffle."""
        cutoff_key = _time_key_lower_bound(F.lit(cutoff))
        has_started = F.isnotnull("earlier") & (_time_key("earlier") <= cutoff_key)
        not_expired = F.isnull("later") | (cutoff_key < _time_key("later"))
        return (
            _with_app(self.links.read())
            .where(has_started & not_expired)
            .select("app", "earlier.*")
        )

    def with_known(self, df: DataFrame, time_col: str = "seen_at") -> DataFrame:
        """Add ``known``: the latest listing of each row's ``app`` before its timestamp, or null.

        Listings seen at or after that timestamp are excluded to avoid leakage in model training.
        Rows with a null timestamp get the catalog listing. Small inputs read only a few links.
        """
        cutoff_key = _time_key_lower_bound(F.col(time_col))
        listings = self._links_around(df, cutoff_key).selectExpr(
            "app", "earlier AS known"
        )
        return as_of_join(df, cutoff_key, listings, _time_key("known"), "app", "known")

    def _links_around(self, df: DataFrame, time_key: Column) -> DataFrame:
        """Return candidate links, including the one that spans each row's time key for its app.

        Only apps with several listings in a day have links outside the all-time period. If those
        links are fewer than the keys needed to look them up, all of them are read instead.
        """
        all_time, *subperiods = (
            _period_key(time_key, length) for length in _PERIOD_PREFIX_LENGTHS[:-1]
        )
        num_keys = len(subperiods) * df.count()
        update_links = self.links.journal.read().where("revision > 1")
        if num_keys > MOST_PUSHED_KEYS and num_keys >= update_links.count():
            starts_with_digit = F.col("period") >= "0"
            links = self.links.read_keys(
                df.select(all_time.alias("period")), starts_with_digit
            )
        else:
            periods = F.explode(F.array(all_time, *subperiods))
            links = self.links.read_keys(df.select(periods.alias("period")))
        return _with_app(links)

    def _store(self, links: DataFrame) -> None:
        """Upsert links by ``period`` and ``slot``, the subdivision that contains the link's end.

        When a link is split, one of the two new links has the same period and slot and replaces it.
        """
        start = _time_key("earlier")
        end = F.when(F.isnull("later"), _MAX_TIME_KEY).otherwise(_time_key("later"))
        with_bounds = links.withColumns({"start": start, "end": end})
        candidate_keys = [
            F.when(
                F.substring("start", 1, length) == F.substring("end", 1, length),
                F.struct(
                    _period_key(F.col("end"), length).alias("period"),
                    F.substring("end", length + 1, next_length - length).alias("slot"),
                ),
            )
            for length, next_length in zip(
                _PERIOD_PREFIX_LENGTHS, _PERIOD_PREFIX_LENGTHS[1:]
            )
        ]
        keyed_links = with_bounds.withColumn(
            "filed", F.coalesce(*reversed(candidate_keys))
        )
        revision = F.lit(self.links.journal.last_number() + 1).alias("revision")
        self.links.put(keyed_links.select("filed.*", "earlier", "later", revision))


def _listing_struct(update_id: Column, seen_at: Column) -> Column:
    ordering_cols = update_id.cast("bigint").alias("update_id"), seen_at.cast(
        "timestamp"
    ).alias("seen_at")
    return F.struct(*TRACKED_COLUMNS, *ordering_cols)


def _tracked_struct(listing: str) -> Column:
    return F.struct(*(f"{listing}.{name}" for name in TRACKED_COLUMNS))


def _time_key(listing: str) -> Column:
    """Build a chronologically sortable string key. A null listing gets the catalog row's key."""
    seen_at_micros = F.unix_micros(f"{listing}.seen_at")
    return F.concat(
        to_sortable_string(seen_at_micros),
        to_sortable_string(F.col(f"{listing}.update_id")),
    )


def _time_key_lower_bound(timestamp: Column) -> Column:
    """Return the time key that sorts before all updates seen at ``timestamp``."""
    return F.concat(
        to_sortable_string(F.unix_micros(timestamp)), to_sortable_string(F.lit(None))
    )


def _period_key(time_key: Column, prefix_length: int) -> Column:
    return F.concat_ws("/", F.substring(time_key, 1, prefix_length), "app")


def _with_app(links: DataFrame) -> DataFrame:
    """Add ``app``, parsed from each link's period key."""
    slash_pos = F.instr("period", "/")
    app_name = F.substr(F.col("period").cast("binary"), slash_pos + 1).cast("string")
    return links.withColumn("app", F.when(slash_pos > 0, app_name))


def _with_sort_position(listings: DataFrame) -> DataFrame:
    """Add the global row number ``place`` using a distributed sort.

    A window would send all listings of an app to a single task.
    """
    return number_rows(
        listings, ["app", "listing.seen_at", "listing.update_id"], "place"
    )


def _apply_chunked_window(ranked: DataFrame, **window_funcs: Column) -> DataFrame:
    """Apply window functions per app and chunk, with one row of overlap on each side."""
    prev_row_chunk, chunk, next_row_chunk = (
        F.expr(f"(place + {step}) div {_CHUNK_ROWS}") for step in (-1, 0, 1)
    )
    with_overlap = ranked.withColumn(
        "run", F.explode(F.sequence(prev_row_chunk, next_row_chunk))
    )
    window = Window.partitionBy("run", "app").orderBy("place")
    window_cols = {name: func.over(window) for name, func in window_funcs.items()}
    return (
        with_overlap.repartition("run")
        .withColumns(window_cols)
        .where(F.col("run") == chunk)
    )


def _build_new_links(ranked: DataFrame) -> DataFrame:
    """Build the links to and from each ``is_new`` listing, using null for a missing neighbour."""
    with_neighbours = _apply_chunked_window(
        ranked,
        earlier=F.lag("listing"),
        follows_new=F.lag("is_new"),
        next=F.lead("place"),
    )
    incoming_marker = F.when(F.expr("is_new OR follows_new"), False)
    tail_marker = F.when(F.expr("is_new AND next IS NULL"), True)
    candidates = with_neighbours.withColumn(
        "closes", F.explode(F.array(incoming_marker, tail_marker))
    )
    return candidates.where("closes IS NOT NULL").selectExpr(
        "app",
        "if(closes, listing, earlier) AS earlier",
        "if(closes, NULL, listing) AS later",
    )


def _get_boundary_app_offsets(ranked: DataFrame) -> Lookup:
    """Return a lookup of the ``first`` position of each app found at the start of a chunk.

    Every other app lies within a single chunk.
    """
    chunk_starts = ranked.where(F.col("place") % _CHUNK_ROWS == 0).selectExpr(
        "app", "true AS cut"
    )
    matched = join_lookups(
        ranked.select("app", "place"), Lookup.of(chunk_starts.distinct(), ["app"])
    ).where("cut")
    return Lookup.of(matched.groupBy("app").agg(F.min("place").alias("first")), ["app"])


def _links_to_versions(links: DataFrame, version_no: Column) -> DataFrame:
    return links.select(
        "app",
        version_no.cast("bigint").alias("version_no"),
        *(f"earlier.{name}" for name in (*TRACKED_COLUMNS, "update_id")),
        F.col("earlier.seen_at").alias("valid_from"),
        F.col("later.seen_at").alias("valid_to"),
        F.isnull("later").alias("is_current"),
    )
