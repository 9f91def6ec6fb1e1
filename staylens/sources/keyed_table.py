"""A merge-on-read table with one row per key that supports upserts without a full rewrite."""

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from staylens.distributed.joins import (
    skew_join,
    materialize_lookup_table,
    split_by_bloom_filter,
)
from staylens.sources.store import Part, TableStore

MAX_CHANGE_PARTS = 32
MAX_CHANGED_SHARE = 0.5
# Below this size, shuffling the base table is faster than building a Bloom filter of the changed keys.
MIN_SCREENED_ROWS = 1_000_000

_STARTED = "started"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, treating nulls as oldest.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*rows.columns)
    )


class KeyedTable:
    """A table that keeps the latest row for each key according to ``order_by``.

    It is stored as a base table, ``<name>``, and a change log, ``<name>.changes``; :meth:`read`
    merges the two. Both are hash-partitioned on the first key column. A merge writes only the
    changed keys, and a lookup reads only the matching partitions. Once the change log exceeds half the
    base table's size, the affected partitions are compacted. The partition count is fixed at the
    ``spark.sql.shuffle.partitions`` value of the session that first wrote the table.
    """

    def __init__(
        self, store: TableStore, name: str, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._store = store
        self._full_copy = name
        self._changes = f"{name}.changes"
        self._keys = list(keys)
        self._order = list(order_by)

    def exists(self) -> bool:
        """Return whether the base table or change log has been written."""
        return bool(self._parts())

    def start(self, rows: DataFrame) -> None:
        """Write the initial load, which must have one row per key, unless the table is already initialized.

        Empty input usually means a failed load, so it does not mark the table as initialized. A later
        initial load is still accepted, even if changes were merged in the meantime.
        """
        if self._store.has_label(self._changes, _STARTED):
            return
        existing_df = self._store.read_if_stored(self._full_copy)
        if existing_df is not None:
            if rows.isEmpty():
                return
            rows = self._latest(rows.unionByName(existing_df))
        if self._store.write_table(
            self._full_copy, rows, allow_empty=True, partition=self._partition
        ):
            self._store.add_label(self._changes, _STARTED)

    def merge(self, changes: DataFrame, label: str) -> None:
        """Upsert a batch of changes idempotently, skipping it if ``label`` was already merged."""
        if not self._store.has_label(self._changes, label):
            self._fold_if_due()
            self._store.append(
                self._changes, self._latest(changes), label, self._partition
            )

    def compact(self) -> None:
        """Compact the change log into the affected partitions of the base table.

        If interrupted before the log is truncated, the changes are harmlessly applied again.
        """
        if changed_partitions := self._store.partitions(self._changes):
            current_df = self.read(partitions=changed_partitions)
            self._store.replace_partitions(
                self._full_copy, current_df, self._partition, changed_partitions
            )
            self._store.truncate(self._changes, current_df.schema)

    def read(
        self, schema: str = "", partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current row for each key using a single join of the base table and the change log.

        For a large base table, a Bloom filter limits the shuffle to rows that may have changed. A second
        scan passes the remaining rows through without a shuffle.
        """
        base_df = self._store.read_table(self._full_copy, schema, partitions)
        change_count = self._store.row_count(self._changes)
        base_count = self._store.row_count(self._full_copy)
        if not change_count:
            return base_df
        changes = self._store.read_table(self._changes, schema, partitions)
        if not base_count:
            return self._latest(changes)
        if base_count < MIN_SCREENED_ROWS:
            return self._applied(base_df, changes)
        candidate_df, unchanged_df = split_by_bloom_filter(
            base_df, changes, self._keys, change_count
        )
        return self._applied(candidate_df, changes).union(
            unchanged_df.select(*changes.columns)
        )

    def split_ahead(
        self, pending_df: DataFrame, pending_count: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Split the base table into candidate rows, which logged or pending changes may replace, and unchanged rows.

        As long as only ``pending_df`` is merged, the current state is the unchanged rows plus :meth:`with_changes`
        of the candidates. Return None if there are enough changes that merging them could trigger compaction.
        """
        change_count = self._store.row_count(self._changes)
        if change_count + pending_count >= MAX_CHANGED_SHARE * self._store.row_count(
            self._full_copy
        ):
            return None
        keys = pending_df.select(*self._keys)
        if change_count:
            keys = keys.union(self._store.read_table(self._changes).select(*self._keys))
        return split_by_bloom_filter(
            self._store.read_table(self._full_copy),
            keys,
            self._keys,
            change_count + pending_count,
        )

    def with_changes(self, rows: DataFrame) -> DataFrame:
        """Apply the change log, including new keys, to the candidate rows from :meth:`split_ahead`."""
        if not self._store.row_count(self._changes):
            return rows
        return self._applied(rows, self._store.read_table(self._changes))

    def lookup(self, wanted: DataFrame, schema: str = "") -> DataFrame:
        """Return the current rows matching ``wanted``, whose columns must be a prefix of the key columns."""
        wanted = materialize_lookup_table(wanted.distinct())
        partitions = wanted.agg(collect_set(self._partition)).first()[0]
        stored_df = self._store.read_parts(self._parts(), schema, partitions)
        return self._latest(skew_join(stored_df, wanted, wanted.columns, "left_semi"))

    @cached_property
    def _partition(self) -> Column:
        shuffle_partitions = self._store.spark.conf.get("spark.sql.shuffle.partitions")
        num_partitions = int(
            self._store.setting(self._full_copy, "partitions", shuffle_partitions)
        )
        return pmod(xxhash64(col(self._keys[0]).cast("string")), num_partitions)

    def _parts(self) -> list[Part]:
        return self._store.parts(self._full_copy) + self._store.parts(self._changes)

    def _applied(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        value_struct = struct(
            *[name for name in changes.columns if name not in self._keys]
        )
        old_df = rows.select(*self._keys, value_struct.alias("_old"))
        new_df = self._latest(changes).select(*self._keys, value_struct.alias("_new"))
        old_order, new_order = (
            struct(*[col(side)[name] for name in self._order])
            for side in ("_old", "_new")
        )
        latest = (
            when(old_order > new_order, col("_old"))
            .otherwise(coalesce("_new", "_old"))
            .alias("_row")
        )
        joined_df = old_df.join(new_df.hint("shuffle_hash"), self._keys, "full")
        return (
            joined_df.select(*self._keys, latest)
            .select(*self._keys, "_row.*")
            .select(*changes.columns)
        )

    def _fold_if_due(self) -> None:
        parts = self._store.parts(self._changes)
        change_count = sum(part.row_count for part in parts)
        base_count = self._store.row_count(self._full_copy)
        if len(parts) > 1 and change_count > MAX_CHANGED_SHARE * base_count:
            self.compact()
        elif len(parts) >= MAX_CHANGE_PARTS:
            latest_changes = self._latest(self._store.read_parts(parts))
            self._store.write_table(
                self._changes,
                latest_changes,
                allow_empty=True,
                partition=self._partition,
            )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self._keys, self._order)
