"""Versioned Parquet tables with atomic writes and idempotent appends.

Every write goes to a new directory and is committed by creating a marker file::

    <root>/<table>/00000001-full/                 a full snapshot that supersedes all earlier versions
    <root>/<table>/00000001-more-rows/<label>...  appends to that version; the label is an idempotency key

Nothing is overwritten or deleted, so readers are isolated from running jobs and the layout is
safe on object stores. A write checks only a few paths, even for a table with a long history.
:meth:`TableStore.superseded` lists the directories that a retention policy may remove. Concurrent
writers to the same table are not supported.
"""

import json
import re
import time
import uuid
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from staylens.scratch import new_scratch_path, write_with_metrics
from staylens.sources.files import HadoopFiles
from staylens.sources.tables import create_empty_df, quoted

_PUBLISH_MARKER = "_PUBLISHED"
_PARTITION_COLUMN = "staylens_partition"
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")


@dataclass(frozen=True)
class Part:
    """A committed write: a single Parquet directory, or one directory per partition."""

    folders: list[str]
    row_count: int
    schema: StructType

    def holding(self, partitions: Collection[int] | None) -> list[str]:
        """Return the directories of the given partitions, or all directories if ``partitions`` is None."""
        dir_names = {
            f"{_PARTITION_COLUMN}={partition_id}" for partition_id in partitions or ()
        }
        return [
            folder
            for folder in self.folders
            if partitions is None or folder.rpartition("/")[2] in dir_names
        ]


class TableStore:
    """Reads and writes the tables under a root directory.

    If ``database`` is set, each written table is also registered as the view ``<database>.<table>``
    in the session catalog. With a metastore, the view is visible to other applications too.

    Writes accept an optional integer ``partition`` expression, which reads can use for partition pruning.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._files = HadoopFiles(spark, root)

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, database: str | None = None
    ) -> "TableStore":
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "tables"), database)

    def write_table(
        self,
        name: str,
        df: DataFrame,
        *,
        allow_empty: bool = False,
        partition: Column | None = None,
    ) -> int:
        """Replace the entire table and return the number of rows written.

        An empty input usually indicates a failed load, so it returns 0 and leaves the existing
        table in place unless ``allow_empty`` is set.
        """
        folder = self._next_version(name)
        part = self._write(folder, df, partition)
        if part.row_count or allow_empty:
            self._publish(name, f"{folder}/{_PUBLISH_MARKER}", part)
        return part.row_count

    def write_accepted(
        self, name: str, df: DataFrame, is_valid: Column, audit_column: str
    ) -> tuple[int, DataFrame]:
        """Like :meth:`write_table`, but publish only rows matching ``is_valid``, without ``audit_column``.

        Also return ``audit_column`` for all rows, valid or not, without a second pass over the input.
        """
        folder = self._next_version(name)
        flagged_df = df.withColumn(_PARTITION_COLUMN, is_valid.cast("int"))
        count = write_with_metrics(
            flagged_df, folder, [_PARTITION_COLUMN], rows=count_if(is_valid)
        )["rows"]
        if count:
            part = Part(
                [f"{folder}/{_PARTITION_COLUMN}=1"], count, df.drop(audit_column).schema
            )
            self._publish(name, f"{folder}/{_PUBLISH_MARKER}", part)
        return count, self.spark.read.schema(df.select(audit_column).schema).parquet(
            folder
        ).select(audit_column)

    def replace_partitions(
        self, name: str, df: DataFrame, partition: Column, partitions: Collection[int]
    ) -> None:
        """Replace the given partitions with ``df``, without rewriting the other partitions."""
        folder = self._next_version(name)
        old_parts = self.parts(name)
        new_part = self._write(folder, df, partition)
        retained = [
            path
            for part in old_parts
            for path in sorted(set(part.folders) - set(part.holding(partitions)))
        ]
        row_count = (
            self.row_count(name)
            - self.read_parts(old_parts, partitions=partitions).count()
            + new_part.row_count
        )
        self._publish(
            name,
            f"{folder}/{_PUBLISH_MARKER}",
            Part(retained + new_part.folders, row_count, new_part.schema),
        )

    def append(
        self, name: str, df: DataFrame, label: str, partition: Column | None = None
    ) -> int:
        """Append ``df`` unless ``label`` is already committed, and return the number of rows appended."""
        if self.has_label(name, label):
            return 0
        path_prefix = f"{self._additions(name)}/{label}"
        part = self._write(f"{path_prefix}-{uuid.uuid4().hex}", df, partition)
        self._publish(name, f"{path_prefix}{_PUBLISH_MARKER}", part)
        self.add_label(name, label)
        return part.row_count

    def truncate(self, name: str, schema: StructType) -> None:
        """Replace the table with an empty version."""
        self._publish(
            name, f"{self._next_version(name)}/{_PUBLISH_MARKER}", Part([], 0, schema)
        )

    def row_count(self, name: str) -> int:
        """Return the table's row count from its commit metadata."""
        return sum(part.row_count for part in self.parts(name))

    def read_table(
        self, name: str, schema: str = "", partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read_parts(self.parts(name), schema, partitions)

    def read_if_stored(self, name: str) -> DataFrame | None:
        """Read the current table, or return None if it does not exist."""
        parts = self.parts(name)
        return self.read_parts(parts) if parts else None

    def read_parts(
        self,
        parts: list[Part],
        schema: str = "",
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read ``parts`` using the last part's schema, optionally pruning to ``partitions``."""
        folders = [folder for part in parts for folder in part.holding(partitions)]
        if not folders:
            return create_empty_df(
                self.spark, parts[-1].schema.toNullable().toDDL() if parts else schema
            )
        return self.spark.read.schema(parts[-1].schema).parquet(*folders)

    def parts(self, name: str) -> list[Part]:
        """List the table's current parts, oldest first. Any Parquet reader can open their directories."""
        version = self._current_version(name)
        append_dir = self._folder(name, version, "more-rows")
        marker_paths = [
            f"{append_dir}/{entry}"
            for entry in self._files.names_in(append_dir)
            if entry.endswith(_PUBLISH_MARKER)
        ]
        markers = sorted(
            map(self._read_marker, marker_paths), key=lambda marker: marker["time"]
        )
        if version:
            markers.insert(
                0, self._read_marker(f"{self._folder(name, version)}/{_PUBLISH_MARKER}")
            )
        return [
            Part(
                [f"{self.root}/{path}" for path in marker["folders"]],
                marker["rows"],
                StructType.fromJson(marker["schema"]),
            )
            for marker in markers
        ]

    def partitions(self, name: str) -> set[int]:
        """Return the IDs of a partitioned table's non-empty partitions."""
        return {
            int(folder.rpartition("=")[2])
            for part in self.parts(name)
            for folder in part.folders
        }

    def has_label(self, name: str, label: str) -> bool:
        """Return whether an append with this label has been committed."""
        label_path = self._receipt(name, label)
        return self._files.exists(label_path) or self._files.exists(
            f"{self._additions(name)}/{label}{_PUBLISH_MARKER}"
        )

    def add_label(self, name: str, label: str) -> None:
        """Mark a label as committed without appending rows."""
        self._files.touch(self._receipt(name, label))

    def setting(self, name: str, key: str, value: str) -> str:
        """Return an immutable table property, initialising it to ``value`` on first use."""
        path = f"{self.root}/{_validate_name(name)}/_{_validate_name(key)}"
        if not self._files.exists(path):
            self._files.publish_text(path, value)
        return self._files.read_text(path)

    def superseded(self, name: str) -> list[str]:
        """List the directories of earlier versions that the current version no longer references."""
        table_dir = f"{self.root}/{name}"
        current_version = self._current_version(name)
        active_dirs = {
            folder.removeprefix(table_dir).split("/")[1]
            for part in self.parts(name)
            for folder in part.folders
        }
        old_dirs = [
            entry
            for entry in self._files.names_in(table_dir)
            if entry[:8].isdigit() and int(entry[:8]) < current_version
        ]
        return [
            f"{table_dir}/{entry}" for entry in old_dirs if entry not in active_dirs
        ]

    def sql_name(self, name: str) -> str:
        """Return the table's qualified SQL identifier. Requires the store to have a database."""
        return f"{quoted(self.database)}.{quoted(re.sub('[.-]', '_', name))}"

    def _folder(self, name: str, version: int, suffix: str = "full") -> str:
        return f"{self.root}/{_validate_name(name)}/{version:08d}-{suffix}"

    def _additions(self, name: str) -> str:
        return self._folder(name, self._current_version(name), "more-rows")

    def _receipt(self, name: str, label: str) -> str:
        """Return the path of the marker that records a committed label across table versions."""
        return f"{self.root}/{_validate_name(name)}/_labels/{_validate_name(label)}"

    def _last_begun(self, name: str) -> int:
        """Return the highest allocated version, using exponential search to avoid a directory listing."""

        def is_unallocated(version: int) -> bool:
            return not self._files.exists(
                f"{self.root}/{_validate_name(name)}/_versions/{version}"
            )

        upper_bound = 1
        while not is_unallocated(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_unallocated
            )
            - 1
        )

    def _next_version(self, name: str) -> str:
        version = self._last_begun(name) + 1
        self._files.touch(f"{self.root}/{name}/_versions/{version}")
        return self._folder(name, version)

    def _current_version(self, name: str) -> int:
        versions = range(self._last_begun(name), 0, -1)
        return next(
            (
                version
                for version in versions
                if self._files.exists(
                    f"{self._folder(name, version)}/{_PUBLISH_MARKER}"
                )
            ),
            0,
        )

    def _write(self, folder: str, df: DataFrame, partition: Column | None) -> Part:
        if partition is None:
            return Part(
                [folder],
                write_with_metrics(df, folder, rows=F.count("*"))["rows"],
                df.schema,
            )
        repartitioned_df = _repartition_for_write(
            df.withColumn(_PARTITION_COLUMN, partition)
        )
        count = write_with_metrics(
            repartitioned_df, folder, [_PARTITION_COLUMN], rows=F.count("*")
        )["rows"]
        partition_dirs = [
            entry
            for entry in self._files.names_in(folder)
            if entry.startswith(_PARTITION_COLUMN)
        ]
        return Part([f"{folder}/{entry}" for entry in partition_dirs], count, df.schema)

    def _read_marker(self, path: str) -> dict:
        return json.loads(self._files.read_text(path))

    def _publish(self, name: str, path: str, part: Part) -> None:
        folders = [folder.removeprefix(f"{self.root}/") for folder in part.folders]
        marker = {
            "folders": folders,
            "rows": part.row_count,
            "schema": part.schema.jsonValue(),
            "time": time.time(),
        }
        self._files.publish_text(path, json.dumps(marker))
        if self.database:
            self._point_view_at(name, self.parts(name))

    def _point_view_at(self, name: str, parts: list[Part]) -> None:
        root = self._files.qualified(self.root)
        schema = parts[-1].schema
        folders = ",".join(
            folder.removeprefix(f"{self.root}/")
            for part in parts
            for folder in part.folders
        )
        empty_relation = f"(SELECT inline(CAST(array() AS array<struct<{schema.toNullable().toDDL()}>>)))"
        source = (
            f"parquet.{quoted(f'{root}/{{{folders}}}')}" if folders else empty_relation
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")
        columns = ", ".join(map(quoted, schema.names))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS SELECT {columns} FROM {source}"
        )


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition by the partition column so that tasks do not each write a file to every partition."""
    conf = df.sparkSession.conf
    if conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", _PARTITION_COLUMN)
    # Spark ignores the rebalance hint without AQE, which stateful streams disable for their micro-batches.
    return df.repartitionById(
        int(conf.get("spark.sql.shuffle.partitions")),
        col(_PARTITION_COLUMN).cast("int"),
    )


def _validate_name(name: str) -> str:
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} must consist of letters, digits, '_', '.' and '-'.")
    return name
