"""Histograms with equal-width bins derived from the range of the data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import is_finite
from starcast.session import small_table

# Prevents floating-point error from creating an extra bin or moving a value across a bin edge.
ROUNDING_TOLERANCE = 1e-9


def histogram(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """Return ``(bin_no, bin_center, n)`` for every bin in the data's range, including empty bins.

    Bins are ``range / (bins - 1)`` wide, centred on multiples of that width and closed on the
    right. Constant input produces a single bin, and non-finite values are excluded. ``df`` is
    scanned twice.
    """
    if bins < 2:
        raise ValueError(f"a histogram needs at least two bins, not {bins}")
    spark = df.sparkSession
    values_df = df.select(value.cast("double").alias("x")).where(is_finite(F.col("x")))
    x_min, x_max, total_rows = values_df.agg(
        F.min("x"), F.max("x"), F.count("*")
    ).first()
    if total_rows == 0 or x_max - x_min < ROUNDING_TOLERANCE:
        single_bin = [(1, x_min, total_rows)] if total_rows else []
        return small_table(spark, single_bin, "bin_no int, bin_center double, n bigint")

    width = (x_max - x_min) / (bins - 1)
    offset = 0.5 + ROUNDING_TOLERANCE
    first_bin = math.ceil(x_min / width - offset)
    last_bin = math.ceil(x_max / width - offset)
    binned_df = values_df.select(
        F.ceil(F.col("x") / width - offset).alias("id"), F.lit(1).alias("n")
    )
    all_bins_df = spark.range(first_bin, last_bin + 1, numPartitions=1).withColumn(
        "n", F.lit(0)
    )
    counts_df = (
        binned_df.unionByName(all_bins_df).groupBy("id").agg(F.sum("n").alias("n"))
    )
    return counts_df.select(
        (F.col("id") - first_bin + 1).cast("int").alias("bin_no"),
        (F.col("id") * width).alias("bin_center"),
        "n",
    )
