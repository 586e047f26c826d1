"""Tables with one row per factor level.

Levels are stored as strings so that factors of different types can share a table and one shuffle.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.labels import cast_to_strings, unpivot_columns
from starcast.operators.joins import Lookup, estimate_row_bytes
from starcast.sources.scratch import checkpoint, materialize_with_metrics

LEVEL_KEYS = ("factor", "level_text")


def level_text(factor: str) -> Column:
    """Return a row's level of ``factor`` as a string."""
    return F.col(factor).cast("string")


def explode_levels(factors: Iterable[str]) -> Column:
    """Return a generator column that unpivots ``factors`` into ``(factor, level_text)`` rows."""
    return unpivot_columns(cast_to_strings(factors), *LEVEL_KEYS)


@dataclass(frozen=True)
class LevelTable:
    """Rows keyed by ``(*by, factor, level_text)``, with each factor's estimated size in bytes.

    Sizes are tracked per factor so that a high-cardinality factor does not prevent the others
    from being broadcast.
    """

    rows: DataFrame
    sizes: Mapping[str, int]
    by: Sequence[str] = ()
    totals: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        factors: Sequence[str],
        by: Sequence[str] = (),
        store: Callable[[DataFrame], DataFrame] = checkpoint,
        **totals: Column,
    ) -> "LevelTable":
        """Materialize ``df`` with ``store``, computing sizes and ``totals`` in the same pass."""
        row_bytes = estimate_row_bytes(df)
        sizes = [
            F.zeroifnull(F.sum(F.when(F.col("factor") == name, row_bytes)))
            for name in factors
        ]
        stored_df, metrics = materialize_with_metrics(
            df, store, sizes=F.array(*sizes), **totals
        )
        return cls(stored_df, dict(zip(factors, metrics.pop("sizes"))), by, metrics)

    def lookup(self, factor: str, *columns: Column | str) -> Lookup:
        """Return a lookup of ``columns`` for one factor, keyed by group and level."""
        df = self.rows.where(F.col("factor") == factor).select(
            *self.by, "level_text", *columns
        )
        join_keys = {name: F.col(name) for name in self.by} | {
            "level_text": level_text(factor)
        }
        return Lookup(df, join_keys, self.sizes[factor])
