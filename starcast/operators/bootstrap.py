"""Single-pass Poisson bootstrap confidence intervals for means.

Rows are hashed into a fixed number of buckets (bags). Each replicate weights the bag sums by Poisson
counts to approximate sampling with replacement (Chamandy et al., "Estimating Uncertainty for
Massive Data Streams", 2012). The weights are derived from a hash, so results are reproducible.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.counting import hash_bucket

NUM_BAGS = 2048
NUM_REPLICATES = 4000

_BAGS_PER_TASK = 256
_MAX_POISSON_COUNT = 12


def bootstrap_means(
    df: DataFrame,
    values: Sequence[Column],
    id_column: str,
    seed: int,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``(position, n, mean, low, high)`` for each of ``values``, with zero-based positions."""
    bag = hash_bucket([F.lit(seed), id_column], NUM_BAGS).alias("bag")
    bags_df = df.groupBy(bag).agg(
        F.count("*").alias("n"), F.array(*map(F.sum, values)).alias("totals")
    )
    # Replicate 0 gives every bag a weight of 1, which yields the sample means.
    weight = F.when(F.col("replicate") == 0, 1).otherwise(
        _poisson(F.xxhash64(F.lit(seed), "bag", "replicate"))
    )
    weighted_df = (
        bags_df.repartition(NUM_BAGS // _BAGS_PER_TASK, "bag")
        .withColumn("replicate", F.expr(f"explode(sequence(0, {NUM_REPLICATES}))"))
        .withColumn("times", weight)
    )
    indices = range(len(values))
    means = [
        F.expr(f"try_divide(sum(times * totals[{i}]), sum(times * n))") for i in indices
    ]
    replicates_df = weighted_df.groupBy("replicate").agg(
        F.expr("sum(times * n) AS size"), F.array(*means).alias("means")
    )

    tail_prob = (1 - confidence) / 2
    intervals = [
        F.struct(
            F.expr(f"max(means[{i}]) FILTER (WHERE replicate = 0) AS mean"),
            F.expr(
                f"percentile(means[{i}], {tail_prob}D) FILTER (WHERE replicate > 0) AS low"
            ),
            F.expr(
                f"percentile(means[{i}], {1 - tail_prob}D) FILTER (WHERE replicate > 0) AS high"
            ),
        )
        for i in indices
    ]
    summary_df = replicates_df.agg(
        F.expr("coalesce(max(size) FILTER (WHERE replicate = 0), 0) AS n"),
        F.array(*intervals).alias("intervals"),
    )
    exploded_df = summary_df.select(
        "n", F.posexplode("intervals").alias("position", "ends")
    )
    return exploded_df.select("position", "n", "ends.*")


def _poisson(random_bits: Column) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) count by inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    thresholds = [int((probability - 0.5) * 2**64) for probability in cdf]
    counts = [
        F.when(random_bits < threshold, count)
        for count, threshold in enumerate(thresholds)
    ]
    return F.coalesce(*counts, F.lit(_MAX_POISSON_COUNT))
