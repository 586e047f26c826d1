"""Reproducible stratified sampling with an exact sample size per stratum.

Each row gets a sample key, the MD5 of the seed and its ID, and the lowest keys in each stratum are
selected. Ranking a stratum would send a quarter of the table through one task. Instead, each
stratum's key threshold is found from counts of key prefixes, after which sampling is a simple
filter: no row is sorted or shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import is_finite
from starcast.operators.quantiles import exact_quantiles

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Sample keys are lowercase hex strings, so they all sort between these two sentinels.
_BELOW_ALL, _ABOVE_ALL = "", "g"
_SAMPLE_KEY_DIGITS = 48
_DIGITS_PER_PASS = 3
_MAX_PREFIXES = 65_536


@dataclass(frozen=True)
class Strata:
    """Right-closed bins of a numeric column, with their row counts."""

    column: str
    bounds: Sequence[float]
    sizes: Mapping[int, int]

    def number(self) -> Column:
        """Return a row's stratum: 1 plus the number of bounds below its value, or 0 if not finite."""
        value = F.col(self.column)
        stratum = sum(((value > bound).cast("int") for bound in self.bounds), F.lit(1))
        return F.when(is_finite(value), stratum).otherwise(0)

    def size(self) -> Column:
        """Return the number of rows in a row's stratum."""
        sizes = [
            F.lit(self.sizes.get(stratum_id, 0)).cast("bigint")
            for stratum_id in self.numbers()
        ]
        return F.array(*sizes)[self.number()]

    def numbers(self) -> range:
        """Return all stratum numbers, including those of empty strata."""
        return range(len(self.bounds) + 2)


def quartile_strata(df: DataFrame, column: str) -> Strata:
    """Bin a column at its distinct exact quartiles above the minimum.

    Rows without a finite value are not counted, and so are never sampled.
    """
    quantiles = exact_quantiles(df, column, [Fraction(0), *QUARTILES, Fraction(1)])
    if not quantiles:
        return Strata(column, [], {})
    minimum, *quartiles, maximum = quantiles
    cut_points = list(
        dict.fromkeys(
            quartile for quartile in quartiles if quartile.value > minimum.value
        )
    )
    cumulative_counts = [
        0,
        *(quartile.rows_up_to for quartile in cut_points),
        maximum.rows_up_to,
    ]
    sizes = {
        stratum_id: cumulative_counts[stratum_id] - cumulative_counts[stratum_id - 1]
        for stratum_id in range(1, len(cumulative_counts))
    }
    return Strata(column, [quartile.floor for quartile in cut_points], sizes)


def approximate_quartile_strata(df: DataFrame, column: str) -> Strata:
    """Bin a column at approximate quartiles, which is cheaper for high-cardinality columns.

    The stratum sizes are exact, and rows without a finite value form stratum 0.
    """
    finite_df = df.where(is_finite(F.col(column)))
    quantiles = finite_df.approxQuantile(
        column, [0.0, *map(float, QUARTILES)], 1 / QUANTILE_ACCURACY
    )
    bounds = sorted(set(quantiles))[1:]
    sizes = df.groupBy(Strata(column, bounds, {}).number()).count().collect()
    return Strata(column, bounds, dict(sizes))


def stratified_sample_conditions(
    df: DataFrame, strata: Strata, id_column: str, fraction: float, seeds: Sequence[int]
) -> list[Column]:
    """Return one predicate per seed that selects exactly ``ceil(fraction * n)`` rows per stratum.

    ``id_column`` must hold unique integers. All seeds share the same passes over ``df``:
    nearly always one for millions of rows, and three for a trillion.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the share to draw must be above 0 and at most 1, not {fraction}"
        )
    num_strata = len(strata.numbers())
    # One search per seed and stratum. Use exact arithmetic so that 7% of 100 rows is 7, not 8.
    searches = [
        _Search.start(size, math.ceil(Fraction(str(fraction)) * size))
        for _ in seeds
        for size in (strata.sizes.get(stratum_id, 0) for stratum_id in strata.numbers())
    ]
    stratum = strata.number()
    sample_keys = [_sample_key(id_column, seed) for seed in seeds]
    sample_keys_df = df.select(
        stratum.alias("stratum"),
        F.posexplode(F.array(*sample_keys)).alias("seed_no", "ticket"),
    ).select(
        (F.col("seed_no") * num_strata + F.col("stratum")).alias("lottery"), "ticket"
    )
    while not all(search.is_over for search in searches):
        counts = _count_prefixes(sample_keys_df, searches)
        searches = [
            search.narrow(counts[search_id])
            for search_id, search in enumerate(searches)
        ]

    thresholds = [search.low for search in searches]
    return [
        sample_key
        < F.lit(thresholds[seed_idx * num_strata : (seed_idx + 1) * num_strata])[
            stratum
        ]
        for seed_idx, sample_key in enumerate(sample_keys)
    ]


def _sample_key(id_column: str, seed: int) -> Column:
    """Return the MD5 of ``seed:id``, plus an order-preserving encoding of the ID as a tiebreaker."""
    row_id = F.col(id_column).cast("bigint")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))
    sortable_id = F.lower(F.lpad(F.hex(row_id.bitwiseXOR(-(2**63))), 16, "0"))
    return F.concat(digest, sortable_id)


@dataclass(frozen=True)
class _Search:
    """The search range for a threshold with exactly ``quota`` sample keys below it."""

    quota: int
    low: str = _BELOW_ALL
    high: str = _ABOVE_ALL
    digits: int = _DIGITS_PER_PASS

    @classmethod
    def start(cls, size: int, quota: int) -> "_Search":
        """Start within five standard errors of ``quota / size``, since sample keys are uniform."""
        if quota in (0, size):
            threshold = _ABOVE_ALL if quota else _BELOW_ALL
            return cls(quota, threshold, threshold)
        fraction = quota / size
        margin = 5 * math.sqrt(fraction * (1 - fraction) / size)
        digits = math.floor(math.log(_MAX_PREFIXES / (2 * margin), 16))
        low, high = (
            math.floor(bound * 16**digits)
            for bound in (fraction - margin, fraction + margin)
        )
        return cls(
            quota,
            f"{low:0{digits}x}" if low > 0 else _BELOW_ALL,
            f"{high:0{digits}x}" if high < 16**digits else _ABOVE_ALL,
            digits,
        )

    @property
    def is_over(self) -> bool:
        return self.low == self.high

    def narrow(self, counts: Mapping[str, int]) -> "_Search":
        """Narrow to the prefix where the quota is reached, or restart if it is out of range."""
        if self.is_over:
            return self
        cumulative_count = 0
        for prefix in sorted(counts):
            cumulative_count += counts[prefix]
            if cumulative_count >= self.quota:
                break
        else:
            raise ValueError("a stratum holds fewer rows than were counted for it")
        if prefix in (_BELOW_ALL, _ABOVE_ALL):
            return _Search(self.quota)
        upper_bound = prefix + _ABOVE_ALL
        if cumulative_count == self.quota:
            return _Search(self.quota, upper_bound, upper_bound)
        if self.digits >= _SAMPLE_KEY_DIGITS:
            raise ValueError("cannot draw an exact count from rows that share an id")
        return _Search(self.quota, prefix, upper_bound, self.digits + _DIGITS_PER_PASS)


def _count_prefixes(
    sample_keys_df: DataFrame, searches: Sequence[_Search]
) -> dict[int, dict[str, int]]:
    """For each search, count the sample keys below its range, above it, and per prefix within it."""
    search_id_col = F.col("lottery")
    sample_key = F.col("ticket")
    low = F.lit([search.low for search in searches])[search_id_col]
    high = F.lit([search.high for search in searches])[search_id_col]
    digits = F.lit([search.digits for search in searches])[search_id_col]
    prefix_col = (
        F.when(sample_key >= high, _ABOVE_ALL)
        .when(sample_key < low, _BELOW_ALL)
        .otherwise(F.left(sample_key, digits))
    )
    counts = defaultdict(dict)
    for search_id, prefix, count in (
        sample_keys_df.groupBy(search_id_col, prefix_col).count().collect()
    ):
        counts[search_id][prefix] = count
    return counts
