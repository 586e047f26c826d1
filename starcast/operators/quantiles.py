"""Exact quantiles for columns of any cardinality.

Spark's built-in ``percentile`` gathers every distinct value in one task. This module builds a
frequency table first. A small one, such as for star ratings, is collected to the driver; a large
one is ranked in parallel and only the rows at the target ranks are collected.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import is_finite
from starcast.operators.ordering import running_total

SMALL_FREQUENCY_TABLE_ROWS = 1000


@dataclass(frozen=True)
class Quantile:
    """An interpolated quantile, the largest value at or below it, and that value's cumulative count."""

    value: Fraction
    floor: float
    rows_up_to: int


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[Quantile]:
    """Return linearly interpolated quantiles of the finite values, or ``[]`` if there are none.

    Probability 0 gives the minimum and probability 1 the maximum.
    """
    counts = (
        df.where(is_finite(F.col(column))).groupBy(F.col(column).alias("value")).count()
    )
    head_rows = counts.orderBy("value").take(SMALL_FREQUENCY_TABLE_ROWS + 1)
    if not head_rows:
        return []
    if len(head_rows) <= SMALL_FREQUENCY_TABLE_ROWS:
        values, frequencies = zip(*head_rows)
        cumulative_counts = list(accumulate(frequencies))
    else:
        values, cumulative_counts = zip(*_find_bracketing_values(counts, probabilities))

    quantiles = []
    for probability in probabilities:
        rank = probability * (cumulative_counts[-1] - 1)
        low_idx = bisect_right(cumulative_counts, math.floor(rank))
        high_idx = bisect_right(cumulative_counts, math.ceil(rank))
        low = Fraction(values[low_idx])
        high = Fraction(values[high_idx])
        quantiles.append(
            Quantile(
                low + (high - low) * (rank % 1),
                values[low_idx],
                cumulative_counts[low_idx],
            )
        )
    return quantiles


def _find_bracketing_values(
    counts: DataFrame, probabilities: Sequence[Fraction]
) -> list[tuple[float, int]]:
    """Return ``(value, cumulative count)`` for the maximum and the values bracketing each quantile."""
    ranked_df = running_total(counts, ["value"], "count", "rows_up_to")
    last_rank = ranked_df.agg(F.sum("count")).first()[0] - 1
    target_ranks = {
        round_fn(probability * last_rank)
        for probability in (*probabilities, 1)
        for round_fn in (math.floor, math.ceil)
    }
    end = F.col("rows_up_to")
    start = end - F.col("count")
    covers_target_rank = reduce(
        or_, ((start <= rank) & (end > rank) for rank in target_ranks)
    )
    return sorted(
        ranked_df.where(covers_target_rank).select("value", "rows_up_to").collect()
    )
