"""Result tables with exactly-once upserts from micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from staylens.scratch import checkpoint
from staylens.sources.keyed_table import KeyedTable
from staylens.sources.store import TableStore
from staylens.streaming.runner import format_batch_label


@dataclass(frozen=True)
class ResultTable:
    """A table with one row per key and last-write-wins semantics, ordered by batch ID."""

    name: str
    keys: tuple[str, ...]
    schema: str

    def read(self, store: TableStore) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        return self._stored(store).read(self.schema).drop("batch_id")

    def replace_rows(self, store: TableStore, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of ``df`` by key."""
        columns = StructType.fromDDL(self.schema).names
        versioned_df = df.select(
            *columns, lit(batch_id).cast("bigint").alias("batch_id")
        )
        self._stored(store).merge(versioned_df, format_batch_label(batch_id))

    def add_amounts(
        self, store: TableStore, deltas_df: DataFrame, batch_id: int
    ) -> None:
        """Add the non-key columns of ``deltas_df`` to the stored totals for each key."""
        table = self._stored(store)
        totals_df = self._summed(deltas_df)
        if table.exists():
            totals_df = checkpoint(totals_df)
            existing_df = table.lookup(totals_df.select(*self.keys)).drop("batch_id")
            totals_df = self._summed(totals_df.unionByName(existing_df))
        self.replace_rows(store, totals_df, batch_id)

    def _summed(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in df.columns if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*sum_exprs)

    def _stored(self, store: TableStore) -> KeyedTable:
        return KeyedTable(store, self.name, self.keys, ["batch_id"])
