"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, SIGIR 2008).

A signature is a stop word (its anchor) plus a chain of the content words that follow it. Anchors
are frequent in prose and rare in menus, tables and advertising, so a page's signatures come from
its body text. Signature sets are partitioned by length, and only sets in the same or adjacent
partitions are compared, since no other pairs can reach the similarity threshold.

This module uses only built-in expressions and DataFrame operations.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.blocks import doc_id
from starcast.llm.components import find_connected_components, map_to_roots
from starcast.llm.crowded_lists import find_dense_families, generate_candidate_pairs
from starcast.llm.steps import store
from starcast.llm.workers import repartition_if_small
from starcast.operators.ordering import keep_first

# Articles, conjunctions, prepositions and forms of "to be" in English, French, German and Spanish.
COMMON_WORDS = frozenset("""
    a an the this that it and or as of to in on at by for from with is are was were be
    le la les un une des du de au aux et ou que qui à en dans par pour sur avec est sont
    der die das den dem des ein eine und oder in im zu von mit auf für sich nicht ist sind
    el la los las un una del al y o que de en a por para con se su es son
    """.split())
# The threshold that best separated near-duplicate pages from other pages in the paper.
DEFAULT_SIMILARITY_THRESHOLD = 0.44

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class SpotSigs:
    """Extracts and compares spot signatures.

    A chain takes ``chain_length`` content words after an anchor, with a stride of ``spot_distance``.
    Words are lowercased runs of letters, marks and digits. A content word is any word that is not
    an anchor.
    """

    anchors: frozenset[str] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1
    threshold: float = DEFAULT_SIMILARITY_THRESHOLD

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.chain_length, self.spot_distance) < 1
        ):
            raise ValueError(
                "the threshold lies above 0 and up to 1, and a chain moves forward"
            )

    def signatures(self, text: Column) -> Column:
        """Return the 64-bit hashes of the full text's distinct signatures, in ascending order.

        The start of the text also acts as an anchor, and chains may be truncated at its end, so any
        text with a word has a signature. If a text has no anchor words, such as a list or a text in
        another language, a chain starts at every word. Null and wordless texts have no signatures.
        """

        def hash_signatures(words: Column) -> Column:
            # An anchor's position minus its rank among anchors is the index of the next content word.
            anchor_positions = F.filter(
                _indices(words), lambda pos: self._is_anchor(F.get(words, pos))
            )
            spots = F.transform(
                anchor_positions,
                lambda pos, rank: _spot_struct(F.get(words, pos), pos - rank),
            )
            return _let(
                F.filter(words, lambda word: ~self._is_anchor(word)),
                make_chain_hasher(words, spots),
            )

        def make_chain_hasher(
            words: Column, spots: Column
        ) -> Callable[[Column], Column]:
            def hash_chains(content_words: Column) -> Column:
                starts = F.when(F.size(content_words) == F.size(words), _indices(words))
                unanchored_spots = F.transform(
                    starts.otherwise(F.array(F.lit(0))), _unanchored_spot
                )
                return F.transform(
                    F.concat(unanchored_spots, spots),
                    lambda spot: self._chain(spot, content_words),
                )

            return hash_chains

        lowercase_text = F.lower(F.coalesce(text.cast("string"), F.lit("")))
        hashes = _let(
            F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0),
            hash_signatures,
        )
        return F.sort_array(F.array_distinct(hashes))

    def partition(self, length: Column) -> Column:
        """Return the partition ID for signature sets of the given length.

        Each partition's lower bound exceeds the previous bound divided by the threshold, so sets in
        non-adjacent partitions differ too much in length to reach the threshold.
        """
        lower_bounds = [1]
        while lower_bounds[-1] < _MAX_SET_SIZE:
            lower_bounds.append(
                int(lower_bounds[-1] / min(self._ratio, Fraction(9, 10))) + 1
            )
        bounds_array = F.expr(
            f"array({', '.join(f'{bound}L' for bound in lower_bounds)})"
        )
        return F.size(F.filter(bounds_array, lambda bound: bound <= length))

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the length-pruned Jaccard similarity of two signature sets, from 0 to 1.

        The result is exact for sets in the same or adjacent partitions, which covers all pairs that
        reach the threshold. Other pairs score 0 without being compared. Two empty sets score 1.
        """
        is_pruned = (
            F.abs(self.partition(F.size(left)) - self.partition(F.size(right))) > 1
        )
        total_size = F.size(left).cast("long") + F.size(right)
        jaccard = _let(
            F.size(F.array_intersect(left, right)), lambda n: n / (total_size - n)
        )
        return F.when(total_size == 0, 1.0).when(is_pruned, 0.0).otherwise(jaccard)

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``fingerprint`` (empty if no words) for every row, including duplicates."""
        fingerprint = to_fingerprint(self.signatures(F.col("text")))
        return repartition_if_small(docs).select(
            doc_id(), fingerprint.alias("fingerprint")
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near duplicates, returning ``doc_id``, ``n_signatures`` and ``class_id`` per row.

        ``class_id`` is the minimum ID in the document's connected component. Documents match if
        their similarity reaches the threshold, with no false negatives. Documents with no
        signatures or a null ID match nothing. Identical sets are deduplicated before matching.

        An inverted index lists each set under its rarest signatures, per partition. Each posting
        list is first compared with a single representative, which connects large near-duplicate
        clusters without enumerating their pairs. After that, only pairs from different classes are
        compared. Pages that share a template are compared in bounded tiles that emit only matches.
        """
        signatures_df = repartition_if_small(docs).select(
            doc_id(), self.signatures(F.col("text")).alias("spots")
        )
        return self._classes(signatures_df)

    def classes_of_fingerprints(self, fingerprints_df: DataFrame) -> DataFrame:
        """Compute :meth:`classes` from :meth:`fingerprints` output, treating null fingerprints as empty.

        No text is read, so crawls can be fingerprinted once each and matched together later, at any
        threshold. All fingerprints must use the same anchors and chain settings.
        """
        signatures = from_fingerprint(F.coalesce("fingerprint", F.lit("")))
        return self._classes(
            fingerprints_df.select(doc_id(), signatures.alias("spots"))
        )

    def _classes(self, signatures_df: DataFrame) -> DataFrame:
        derived_columns = {
            "n_signatures": F.size("spots"),
            "set": F.sha2(F.to_json("spots"), 256),
        }
        docs_df = store(signatures_df.withColumns(derived_columns))
        is_matchable = F.expr("n_signatures > 0 AND doc_id IS NOT NULL")
        # Put the ID first in the node struct so that a class's minimum node holds its minimum ID.
        deduplicated_df = keep_first(docs_df.where(is_matchable), ["set"], ["doc_id"])
        sets_df = store(deduplicated_df.withColumn("node", F.struct("doc_id", "set")))

        index_df = store(self._index(sets_df))
        representatives_df = index_df.groupBy("list").agg(F.min("node").alias("b"))
        candidates_df = index_df.join(representatives_df, "list").selectExpr(
            "node AS a", "b"
        )
        roots_df = find_connected_components(self._links(candidates_df, sets_df))
        cross_edges_df = self._links_across(
            store(_with_equivalence_class(index_df, roots_df)),
            _with_equivalence_class(sets_df, roots_df),
        )
        roots_df = find_connected_components(
            map_to_roots(map_to_roots(cross_edges_df, "a", roots_df), "b", roots_df),
            roots_df,
        )

        classes_df = map_to_roots(sets_df.select("set", "node"), "node", roots_df)
        clustered_df = docs_df.where(is_matchable).join(classes_df, "set")
        unmatchable_df = docs_df.where(~is_matchable).selectExpr(
            "doc_id", "n_signatures", "doc_id AS class_id"
        )
        return store(
            unmatchable_df.union(
                clustered_df.select("doc_id", "n_signatures", "node.doc_id")
            )
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _is_anchor(self, word: Column) -> Column:
        return word.isin(*sorted(self.anchors))

    def _chain(self, spot: Column, content_words: Column) -> Column:
        offsets = range(self.spot_distance - 1, self.spot_distance * self.chain_length)
        chain_words = (
            F.get(content_words, spot["next"] + offset)
            for offset in offsets[:: self.spot_distance]
        )
        return F.xxhash64(spot["anchor"], *chain_words)

    def _reaches(self, intersection_size: Column, union_size: Column) -> Column:
        return (
            self._ratio.denominator * intersection_size.cast("long")
            >= self._ratio.numerator * union_size
        )

    def _index(self, sets_df: DataFrame) -> DataFrame:
        """Build an inverted index of each set's rarest signatures, for its partition and the next.

        ``rest`` counts a signature and those after it. Prefix filtering stops once too few remain
        to reach the threshold, since any match must share an earlier signature. Signatures unique
        to one set are excluded.
        """
        length = F.col("n_signatures").cast("long")
        sized_df = sets_df.withColumns(
            {"length": length, "own": self.partition(length)}
        )
        exploded_df = sized_df.select(
            "node", "length", "own", F.explode("spots").alias("spot")
        )
        counts_df = store(exploded_df.groupBy("spot").count().where("count > 1"))
        frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "spot")
        ranked_df = exploded_df.join(counts_df, "spot").withColumn(
            "rest", F.rank().over(frequency_window)
        )
        return (
            ranked_df.where(self._reaches(F.col("rest"), F.col("length")))
            .withColumn("partition", F.expr("explode(array(own, own + 1))"))
            .select(
                F.xxhash64("partition", "spot").alias("list"), "node", "length", "rest"
            )
        )

    def _links_across(self, index_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Find cross-class edges: directly within dense families, otherwise via shared posting lists."""
        families_df = find_dense_families(index_df, sets_df)
        family_members_df = sets_df.join(families_df, "class").selectExpr(
            "family AS list", "class AS group", "struct(node, spots) AS entry"
        )
        family_matches_df = generate_candidate_pairs(family_members_df).where(
            self._alike("a.spots", "b.spots")
        )

        postings_df = index_df.join(families_df, "class", "left").selectExpr(
            "list",
            "struct(family IS NULL AS alone, coalesce(family, class) AS name) AS group",
            "struct(node, length, rest) AS entry",
        )
        max_overlap = F.least("a.rest", "b.rest")
        can_match = self._reaches(
            max_overlap, F.expr("a.length + b.length") - max_overlap
        )
        node_exprs = "a.node AS a", "b.node AS b"
        candidates_df = (
            generate_candidate_pairs(postings_df)
            .where(can_match)
            .selectExpr(*node_exprs)
        )
        return family_matches_df.selectExpr(*node_exprs).union(
            self._links(candidates_df, sets_df)
        )

    def _links(self, pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        pairs_df = pairs_df.where("a != b").select(*endpoints).distinct()
        for side in "ab":
            pairs_df = pairs_df.join(
                sets_df.select("node", "spots").toDF(side, f"spots_{side}"), side
            )
        return pairs_df.where(self._alike("spots_a", "spots_b")).select("a", "b")

    def _alike(self, left_col: str, right_col: str) -> Column:
        return self.likeness(F.col(left_col), F.col(right_col)) >= float(self._ratio)


def most_common_words(docs: DataFrame, count: int) -> frozenset[str]:
    """Return the most frequent words as anchors for any language, breaking ties lexicographically."""
    words = F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(_WORD_PATTERN), 0
    )
    word_counts_df = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return frozenset(
        row.word for row in word_counts_df.orderBy(F.desc("count"), "word").take(count)
    )


def to_fingerprint(signatures: Column) -> Column:
    """Encode a signature set as one string, with 16 hexadecimal digits per signature."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")), ""
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Decode a string produced by :func:`to_fingerprint` into its signatures."""
    hex_chunks = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_chunks, lambda chunk: F.conv(chunk, 16, -10).cast("long"))


def _with_equivalence_class(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return map_to_roots(df.withColumn("class", F.col("node")), "class", roots_df)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def _indices(array: Column) -> Column:
    return F.slice(F.sequence(F.lit(0), F.size(array)), 1, F.size(array))


def _spot_struct(anchor: Column, next_content_word: Column) -> Column:
    return F.struct(anchor.alias("anchor"), next_content_word.alias("next"))


def _unanchored_spot(next_content_word: Column) -> Column:
    return _spot_struct(F.lit(""), next_content_word)
