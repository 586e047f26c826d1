"""A merge-on-read table that deletes rows by ID using tombstones.

Each write appends new rows and tombstones for deleted IDs. Readers filter out deleted rows with a
broadcast ID set, so writes need no shuffle and reads need no sort. Writes are compacted once the
newer ones reach a fraction of an older one's size; only the tombstone of a deleted row then remains.
"""

from pyspark.sql import DataFrame

from starcast.operators.id_sets import IdSet
from starcast.sources.table import Output

RETIRED_ID = "retired_id"


class RowTable:
    """A table of all written rows whose ``row_id`` has no tombstone. Deletes are permanent."""

    def __init__(self, output: Output, name: str) -> None:
        self.journal = output.journal(name)
        self._retired: tuple[int, IdSet] | None = None

    def write(self, changes_df: DataFrame) -> None:
        """Atomically insert the rows that have a ``row_id`` and delete each ``retired_id``."""
        if writes_to_compact := self.journal.outgrown():
            stored_df = self.journal.read(writes_to_compact)
            merged_df = changes_df.unionByName(
                self._current(stored_df), allowMissingColumns=True
            )
            tombstones_df = stored_df.select(RETIRED_ID).dropna()
            self.journal.replace(
                merged_df.unionByName(tombstones_df, True),
                since=writes_to_compact[0].since,
            )
        else:
            self.journal.append(changes_df)

    def read(self) -> DataFrame:
        """Return the rows that have not been deleted."""
        return self._current(self.journal.read())

    def retired(self) -> DataFrame:
        """Return the ``row_id`` of every deleted row."""
        return (
            self.journal.read()
            .select(RETIRED_ID)
            .toDF("row_id")
            .where("row_id IS NOT NULL")
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        version = self.journal.last_number()
        if not self._retired or self._retired[0] != version:
            self._retired = version, IdSet.of(self.retired())
        return self._retired[1].drop(
            stored_df.where("row_id IS NOT NULL").drop(RETIRED_ID)
        )
