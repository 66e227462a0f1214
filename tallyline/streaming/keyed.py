"""A merge-on-read table for streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyline.operators.merging import latest_per_key
from tallyline.sources.tables import Load, Table, WriteResult


class KeyedTable:
    """A table keyed by `keys`, where the current row for each key is the highest by `order`.

    Upserts are append-only, so their cost scales with batch size rather than table size. Versions
    are deduplicated on read, and compaction drops superseded ones after `max_appends` upserts.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        order: Sequence[str],
        max_appends: int = 30,
    ):
        self.versions = table
        self.keys = keys
        self.order = order
        self.max_appends = max_appends

    def upsert(self, df: DataFrame, load: Load) -> WriteResult:
        """Append the highest-ranked row for each key in `df`."""
        return self.versions.append(self._resolve(df), load)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve(self.versions.read())

    def compact_if_due(self) -> None:
        """Drop superseded versions once `max_appends` is exceeded. `read` is unaffected."""
        if self.versions.n_folders() > self.max_appends:
            self.versions.replace(self.read())

    def _resolve(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in self.versions.schema.names if name not in self.keys
        ]
        return latest_per_key(df, self.keys, self.order, value_cols)
