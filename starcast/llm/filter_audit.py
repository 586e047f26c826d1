"""Measure the overlap of five quality filters and what each removes in every filter order.

A document fails

``A``  if it has too few words,
``B``  if its ratio of distinct words is too low,
``C``  if its ratio of uppercase letters (A-Z) to characters is too high,
``D``  if it contains a banned symbol,
``E``  if it duplicates the text of a document with a smaller id anywhere in the table.

A and B are computed from a :class:`~starcast.llm.term_matrix.TermMatrix`. The corpus is then
aggregated to one count per part and set of failed filters, from which all 120 orders are derived.
"""

import re
from dataclasses import dataclass
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.blocks import doc_id
from starcast.llm.steps import store
from starcast.llm.term_matrix import TermMatrix
from starcast.llm.workers import BATCH_BYTES
from starcast.operators.joins import Lookup, join_lookups

FILTERS = "ABCDE"


@dataclass(frozen=True)
class FilterThresholds:
    """Quality filter thresholds. A document exactly at a threshold passes."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capitals_percent: int = 2
    banned_symbols: str = "#$%&*|"


def evaluate_filters(
    docs: DataFrame,
    part: str = "source",
    limits: FilterThresholds = FilterThresholds(),
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``part``, ``n_words``, ``n_distinct`` and ``failed`` per input row.

    ``failed`` holds the letters of the failed filters, which are evaluated on the full text. A null
    text or part is treated as empty, and an empty text fails A. Rows tied for a text's smallest id
    all pass E, and a row with a null id neither fails E nor causes another row to fail it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]"))
    length = F.char_length(text)
    has_excess_uppercase = 100 * n_uppercase.cast(
        "long"
    ) > limits.max_capitals_percent * length.cast("long")
    symbol_regex = (
        f"[{re.escape(limits.banned_symbols)}]" if limits.banned_symbols else "(?!)"
    )
    passthrough_cols = [
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        has_excess_uppercase.alias("too_loud"),
        text.rlike(symbol_regex).alias("has_symbol"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ]
    doc_stats = store(TermMatrix.of(docs, passthrough_cols, block_bytes).row_totals())

    id_ranges = doc_stats.groupBy("digest").agg(
        F.expr("min(doc_id) first_id"), F.expr("max(doc_id) last_id")
    )
    duplicates = Lookup.of(
        id_ranges.where("first_id < last_id").drop("last_id"), ["digest"]
    )
    conditions = [
        F.col("n_words") < limits.min_words,
        100 * F.col("n_distinct") < limits.min_distinct_percent * F.col("n_words"),
        F.col("too_loud"),
        F.col("has_symbol"),
        F.col("doc_id") > F.col("first_id"),
    ]
    failed = F.concat_ws("", *map(F.when, conditions, FILTERS)).alias("failed")
    return join_lookups(doc_stats, duplicates).select(
        "doc_id", "part", "n_words", "n_distinct", failed
    )


def audit_filter_orders(filter_results: DataFrame, labels: DataFrame) -> DataFrame:
    """Summarize :func:`evaluate_filters` output by ``part``, ``filter_order`` and 1-based ``step``.

    Each row has the following document counts for its part, with zero where none match:

    ``kept``          remaining after this step
    ``removed``       removed by this step
    ``redundant``     failing this step's filter but already removed
    ``unique_fails``  failing only this step's filter
    ``good_lost``     removed by this step despite a ``quality`` label of 1
    ``toxic_lost``    removed by this step with a ``toxic`` label of 1
    ``shapley``       removed by this filter, summed over all orders (120 times its Shapley value)

    A label applies if any row of ``labels`` sets it for the ``doc_id``. Labels with a null id or no
    matching document are ignored. Empty input has no parts and so produces no rows.
    """
    label_aggs = F.some(F.expr("quality = 1")).alias("good"), F.some(
        F.expr("toxic = 1")
    ).alias("toxic")
    doc_labels = (
        labels.groupBy(doc_id())
        .agg(*label_aggs)
        .where("doc_id IS NOT NULL AND (good OR toxic)")
    )
    failure_patterns = (
        join_lookups(
            filter_results.select("doc_id", "part", "failed"),
            Lookup.of(doc_labels, ["doc_id"]),
        )
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(name).alias(name) for name in ("good", "toxic")),
        )
    )

    # A part has at most 32 failure patterns. Repartition before exploding each into 600 steps,
    # so the exploded rows need no shuffle.
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    steps = (
        failure_patterns.repartition("part")
        .withColumn("filter_order", F.explode(orders))
        .withColumn(
            "failures",
            F.transform(F.split("filter_order", ""), F.col("failed").contains),
        )
        .select("*", F.posexplode("failures").alias("earlier_steps", "fails"))
        .withColumn("step", F.col("earlier_steps") + 1)
    )
    fails = F.col("fails")
    removal_step = F.array_position("failures", True)
    is_removal_step = removal_step == F.col("step")
    n_failed = F.length("failed")
    # Each filter that a document fails is its first failure in an equal share of the orders.
    shapley_contribution = F.col("n") * (factorial(len(FILTERS)) / n_failed).cast(
        "long"
    )
    return steps.groupBy("part", "filter_order", "step").agg(
        _sum_if(~removal_step.between(1, F.col("step"))).alias("kept"),
        _sum_if(is_removal_step).alias("removed"),
        _sum_if(fails & ~is_removal_step).alias("redundant"),
        _sum_if(fails & (n_failed == 1)).alias("unique_fails"),
        _sum_if(is_removal_step, F.col("good")).alias("good_lost"),
        _sum_if(is_removal_step, F.col("toxic")).alias("toxic_lost"),
        _sum_if(fails, shapley_contribution).alias("shapley"),
    )


def _sum_if(condition: Column, value: Column | None = None) -> Column:
    return F.sum(F.when(condition, F.col("n") if value is None else value).otherwise(0))
