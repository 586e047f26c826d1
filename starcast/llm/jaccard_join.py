"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

If two sets share ``t`` shingles, their prefixes of ``size - t + m`` shingles under any global
ordering share at least ``m``. Each document chooses ``m`` by estimated cost, and a pair is verified
only if its prefix overlap is at least the smaller of the two values (Wang, Li and Feng, "Can We
Beat the Prefix Filtering?", SIGMOD 2012).

Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
size produces one shingle, and a text with no words matches nothing. Shingles are compared as 64-bit
hashes. Rows with a null ``doc_id`` match nothing, and duplicate rows each get their own output row.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.components import find_connected_components, map_to_roots
from starcast.llm.families import (
    HOT_KEY_PAIR_THRESHOLD,
    find_families,
    find_intra_family_links,
    count_cross_group_pairs,
)
from starcast.llm.shingles import build_ranked_shingle_sets
from starcast.llm.steps import store, materialize_and_count
from starcast.llm.workers import BATCH_BYTES
from starcast.operators.joins import Lookup
from starcast.operators.ordering import keep_first

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75

# Target maximum number of probe-side documents per salted copy of a posting list.
_TEAM_READERS = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Materialised shingle sets for all documents, plus the deduplicated sets eligible to match."""

    documents: DataFrame
    distinct_sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = JACCARD_THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        block_bytes: int = BATCH_BYTES,
    ) -> "JaccardJoin":
        """Prepare a join that matches documents with a similarity of at least ``threshold``."""
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold lies above 0 and up to 1, and a shingle has a word"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        documents = store(
            build_ranked_shingle_sets(docs, shingle_words, exact_threshold, block_bytes)
        )
        distinct_sets = store(
            keep_first(documents.where(_is_linkable()), ["digest"], ["doc_id"])
        )
        return cls(documents, distinct_sets, exact_threshold)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the smallest id in the document's connected component.

        Pairs within a near-duplicate cluster are never enumerated. The first pass compares the
        documents of each prefix shingle only with the most central one, which is enough to connect
        such a cluster. The second pass checks all remaining cross-group candidates, using
        :mod:`~starcast.llm.families` for hot keys and a join on postings for the rest.
        """
        roots = find_connected_components(
            self._verify(_with_leaders(_build_postings(self._prefixes())))
        )
        postings = _build_postings(
            store(map_to_roots(self._prefixes(), "component", roots))
        )
        multi_group_postings = _get_multi_group_postings(
            postings.withColumn("group", F.col("component"))
        )
        entries, n_hot_postings = materialize_and_count(
            multi_group_postings, f"n_pairs > {HOT_KEY_PAIR_THRESHOLD}"
        )
        links = []
        if n_hot_postings:
            with_family = entries.join(find_families(entries), "component", "left")
            links.append(
                store(self._within_families(with_family.where("family IS NOT NULL")))
            )
            group = F.coalesce("family", "component").alias("group")
            entries = store(
                _get_multi_group_postings(with_family.select(*postings.columns, group))
            )
        cross_group_links = self._verify(self._across_groups(entries)).select(
            "component_a", "component_b"
        )
        roots = find_connected_components(
            reduce(DataFrame.union, links, cross_group_links.toDF("a", "b")), roots
        )

        initial_components = self.distinct_sets.select(
            "digest", F.col("doc_id").alias("component_id")
        )
        return self._per_document(
            map_to_roots(initial_components, "component_id", roots), "component_id"
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id`` for each document.

        ``set_id`` is the smallest id among documents with an identical shingle set.
        """
        set_ids = self.distinct_sets.select("digest", F.col("doc_id").alias("set_id"))
        return self._per_document(set_ids, "set_id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``set_a`` < ``set_b`` and ``jaccard``.

        Near-duplicate clusters produce quadratically many pairs; prefer :meth:`components` there.
        """
        postings = _build_postings(self._prefixes()).withColumn(
            "group", F.col("doc_id")
        )
        links = self._verify(
            self._across_groups(store(_get_multi_group_postings(postings)))
        )
        ordered_ids = F.least("a", "b").alias("set_a"), F.greatest("a", "b").alias(
            "set_b"
        )
        return store(links.select(*ordered_ids, "jaccard"))

    def _sets(self) -> DataFrame:
        """Return the distinct sets with their extended prefix length as ``n_prefix``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"({numerator} * n_shingles + {denominator - 1}) div {denominator}"
        )
        prefix_length = (F.size("shared") - min_overlap + F.col("matches")).cast("int")
        return self.distinct_sets.withColumn("n_prefix", prefix_length).drop(
            "digest", "parities"
        )

    def _prefixes(self) -> DataFrame:
        """Return the prefix of each set, initialising each set as its own component."""
        columns = {
            "prefix": F.slice("shared", 1, F.col("n_prefix")),
            "n_shared": F.size("shared"),
            "component": F.col("doc_id"),
        }
        return self._sets().withColumns(columns).drop("shared", "n_prefix")

    def _within_families(self, postings: DataFrame) -> DataFrame:
        suffix_length = F.col("rest") + 1
        set_size = F.col("n_shingles")
        prefix_postings = postings.where(
            self._reaches(suffix_length, set_size + suffix_length)
        )
        flagged_postings = prefix_postings.withColumn(
            "early", self._reaches(suffix_length, 2 * set_size)
        )
        return find_intra_family_links(flagged_postings, self._sets(), self.threshold)

    def _across_groups(self, postings: DataFrame) -> DataFrame:
        """Self-join postings on shingle, keeping pairs from different groups.

        A shingle's largest group probes a separate posting list containing only the other groups.
        Hot keys are salted, with the list replicated per salt, so that no key overloads a task.
        The smaller set of each pair is on the index side, where a shorter prefix is sufficient.
        """
        n_salts = F.expr(
            f"(if(inside, n_inside, n_outside) - 1) div {_TEAM_READERS} + 1"
        )
        in_index_prefix = self._reaches(
            F.col("rest") + F.col("matches"), 2 * F.col("n_shingles")
        )
        join_keys = ["shingle", "inside", "team"]
        probe_side = postings.withColumn("team", F.pmod(F.xxhash64("doc_id"), n_salts))
        index_side = (
            postings.where(in_index_prefix)
            .withColumn(
                "inside",
                F.expr("explode(if(inside, array(false), array(false, true)))"),
            )
            .withColumn("team", F.explode(F.sequence(F.lit(0), n_salts - 1)))
            .select(*join_keys, _join_side_struct("b", "group"))
        )
        a_is_larger = "(a.n_shingles, a.doc_id) > (b.n_shingles, b.doc_id)"
        joined = probe_side.select(*join_keys, _join_side_struct("a", "group")).join(
            index_side, join_keys
        )
        return joined.where(f"a.group != b.group AND {a_is_larger}")

    def _verify(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the pairs ``a``, ``b`` whose exact Jaccard similarity meets the threshold."""
        candidates = self._beside(
            store(self._candidates(posting_pairs)), "n_shingles", "shared"
        )
        overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
        total_size = F.col("n_shingles_a") + F.col("n_shingles_b")
        links = candidates.where(self._reaches(overlap, total_size))
        return links.withColumn("jaccard", overlap / (total_size - overlap))

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the pairs that have enough prefix matches and pass the parity filter.

        Each differing parity bit implies a shingle that is present on only one side.
        """
        min_matches = F.least("a.matches", "b.matches").alias("needed")
        total_size = (F.col("a.n_shingles") + F.col("b.n_shingles")).alias("sizes")
        total_shared = (F.col("a.n_shared").cast("long") + F.col("b.n_shared")).alias(
            "in_both"
        )
        positional_bound = F.least(
            F.least("a.rest", "b.rest") + min_matches, "a.n_shingles", "b.n_shingles"
        )
        id_columns = [F.col(f"{side}.doc_id").alias(side) for side in "ab"]
        component_columns = [
            F.col(f"{side}.component").alias(f"component_{side}") for side in "ab"
        ]
        prefix_matches = posting_pairs.where(
            self._reaches(positional_bound, total_size)
        )
        match_counts = prefix_matches.groupBy(
            *id_columns, *component_columns, min_matches, total_size, total_shared
        ).count()
        with_parities = self._beside(match_counts.where("count >= needed"), "parities")
        parity_bound = F.floor(
            (F.col("in_both") - _hamming_distance("parities_a", "parities_b")) / 2
        )
        candidates = with_parities.where(self._reaches(parity_bound, F.col("sizes")))
        return candidates.select("a", "b", "component_a", "component_b")

    def _beside(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Join the given set columns onto both sides of each pair, suffixed ``_a`` and ``_b``."""
        for side in "ab":
            sets = self.distinct_sets.select("doc_id", *columns)
            pairs = pairs.join(
                sets.toDF(side, *(f"{column}_{side}" for column in columns)), side
            )
        return pairs

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check in integer arithmetic whether ``overlap`` meets the Jaccard threshold.

        ``total_size`` is the sum of the two set sizes.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        return (numerator + denominator) * overlap >= numerator * total_size

    def _per_document(self, ids_by_digest: DataFrame, id_column: str) -> DataFrame:
        docs = self.documents.select("doc_id", "n_shingles", "digest")
        singletons = docs.where(~_is_linkable()).withColumn(id_column, F.col("doc_id"))
        linked = docs.where(_is_linkable()).join(ids_by_digest, "digest")
        return store(linked.unionByName(singletons).drop("digest"))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each component.

    Rows with a null id are also kept, and no retained row is modified. Rows that share an id count
    as one document and are kept or dropped together, even if their texts differ.
    """
    components = JaccardJoin.of(docs, threshold, shingle_words).components()
    duplicates = Lookup.of(
        components.where("doc_id != component_id").select("doc_id"), ["doc_id"]
    )
    duplicate_ids = (
        F.broadcast(duplicates.table)
        if duplicates.fits_broadcast()
        else duplicates.table
    )
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes to one row per shingle. ``rest`` counts the shingles after it in the set."""
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    n_remaining = (F.col("n_shared") - F.col("place") - 1).cast("long")
    return exploded.withColumn("rest", n_remaining).drop("prefix", "place")


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Pair each posting with its shingle's leader, the posting of the most central document."""
    leader = F.max(F.struct("commonness", _join_side_struct("b"))).b.alias("b")
    shingle_stats = postings.groupBy("shingle").agg(
        leader, F.count("*").alias("n_postings")
    )
    leaders = store(shingle_stats.where("n_postings > 1"))
    posting_pairs = postings.select("shingle", _join_side_struct("a")).join(
        leaders, "shingle"
    )
    return posting_pairs.where("a.doc_id != b.doc_id")


def _get_multi_group_postings(postings: DataFrame) -> DataFrame:
    """Return postings of shingles found in multiple groups. ``inside`` flags the largest group."""
    largest = F.max(F.struct("count", "group"))
    group_counts = postings.groupBy("shingle", "group").count()
    shingle_stats = group_counts.groupBy("shingle").agg(
        largest["group"].alias("largest"),
        largest["count"].alias("n_inside"),
        (F.sum("count") - largest["count"]).alias("n_outside"),
        count_cross_group_pairs("count").alias("n_pairs"),
    )
    with_stats = postings.join(store(shingle_stats.where("n_outside > 0")), "shingle")
    return with_stats.withColumn("inside", F.col("group") == F.col("largest")).drop(
        "largest"
    )


def _hamming_distance(left: str, right: str) -> Column:
    """Return the Hamming distance of two parity arrays, XOR-folded to the shorter one's length."""
    min_size, max_size = (
        f"{func}(size({left}), size({right}))" for func in ("least", "greatest")
    )
    xor_expr = f"coalesce(get({left}, at), 0) ^ coalesce(get({right}, at), 0)"
    fold_expr = f"aggregate(sequence(word, {max_size} - 1, {min_size}), 0L, (bits, at) -> bits ^ {xor_expr})"
    return F.expr(
        f"aggregate(sequence(0, {min_size} - 1), 0L, (n, word) -> n + bit_count({fold_expr}))"
    )


def _join_side_struct(alias: str, *extra_fields: str) -> Column:
    fields = "doc_id", "component", "n_shingles", "n_shared", "matches", "rest"
    return F.struct(*fields, *extra_fields).alias(alias)


def _is_linkable() -> Column:
    return F.col("digest").isNotNull() & F.col("doc_id").isNotNull()
