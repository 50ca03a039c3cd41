"""Write-audit-publish storage for the Parquet tables of every job.

Each write goes to a new folder, isolated from active readers, and is added to its table only after
its rows pass the unique key checks. A release is a small JSON manifest that lists the folders of
each table; publishing one updates all tables in a layer atomically. Files are never overwritten or
deleted, so a failed job leaves the last release intact.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from carelens.operators.rules import require_new_keys, require_unique
from carelens.schemas import Table
from carelens.session import DENSE_PARQUET
from carelens.sources.files import Folder, Journal

PartitionFolders = dict[str, list[str]]
# Expands narrow rows to the stored schema after the shuffle. Must preserve the partition column.
PostShuffleTransform = Callable[[DataFrame], DataFrame]

# Each append adds a folder. Jobs that append repeatedly compact any partition that exceeds this limit.
MAX_FOLDERS = 32
_UNPARTITIONED = "all"

_log = logging.getLogger(__name__)


class Layer:
    """The tables under one path as of the latest release, plus this instance's unpublished writes.

    Attributes:
        listing: For each table, the relative folders of each partition, such as a month.
        notes: Metadata published together with the tables, such as a stream's last batch ID.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._releases = Journal(spark, f"{path}/_releases")
        self.listing: dict[str, PartitionFolders] = self._releases.latest.get(
            "tables", {}
        )
        self.notes: dict[str, str | int] = self._releases.latest.get("notes", {})

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self.listing

    def folders(self, table: Table, parts: Collection[int] | None = None) -> list[str]:
        """Return the table's folders relative to the layer, optionally pruned to those that may contain `parts`."""
        return _flatten_partition_folders(self._divide(table, parts)[0])

    def read(self, table: Table, parts: Collection[int] | None = None) -> DataFrame:
        """Read the table, pruning partitions outside `parts`. A table that was never written reads as empty."""
        return self._scan(table, self.folders(table, parts))

    def as_sql(self, table: Table) -> str:
        """Return a SQL query over the table's current files that any session can run or store in a view."""
        partitions_by_write = defaultdict(list)
        for folder in self.folders(table):
            write_folder, _, partition = folder.partition(f"/{table.part_column}=")
            partitions_by_write[write_folder].append(partition)
        scans = (
            f"SELECT {', '.join(table.columns)} FROM parquet.`{self.path}/{write_folder}`"
            + (
                f" WHERE {table.part_column} IN ({', '.join(partitions)})"
                if all(partitions)
                else ""
            )
            for write_folder, partitions in partitions_by_write.items()
        )
        return " UNION ALL ".join(scans) or _empty_table_sql(table)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.listing.setdefault(table.name, {})

    def drop_all(self) -> None:
        """Drop all tables from the next release without deleting their files."""
        self.listing = {}

    def replace(
        self, table: Table, df: DataFrame, parts: Collection[int] | None = None
    ) -> None:
        """Replace the table with `df`, or only `parts`, which must cover every partition that stores a key in `df`."""
        self._adopt(
            table,
            self._write(table, table.conform(df)),
            kept=self._divide(table, parts)[1],
        )

    def replace_packed(
        self,
        table: Table,
        df: DataFrame,
        unpack: PostShuffleTransform,
        parts: Collection[int] | None,
    ) -> None:
        """Like `replace`, but for packed rows that `unpack` expands after the shuffle."""
        self._adopt(
            table,
            self._write(table, df, widen=unpack),
            kept=self._divide(table, parts)[1],
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` without modifying existing files. Fails if it duplicates an existing key."""
        new_folders = self._write(table, table.conform(df))
        if new_folders and self.folders(table):
            require_new_keys(
                self._scan(table, new_folders.values()), self.read(table), table
            )
        self._adopt(table, new_folders, kept=self.listing.get(table.name, {}))

    def compact(self, table: Table, most_folders: int = 1) -> None:
        """Compact the partitions that appends have fragmented into more than `most_folders` folders."""
        existing = self.listing.get(table.name, {})
        fragmented = {
            partition: folders
            for partition, folders in existing.items()
            if len(folders) > most_folders
        }
        if fragmented:
            df = self._scan(table, _flatten_partition_folders(fragmented))
            new_folders = self._write(table, df if table.part else df.hint("rebalance"))
            self._adopt(
                table,
                new_folders,
                kept={
                    partition: existing[partition]
                    for partition in existing.keys() - fragmented.keys()
                },
            )

    def replace_pair(
        self,
        table: Table,
        other: Table,
        df: DataFrame,
        other_condition: str,
        widen: PostShuffleTransform,
    ) -> None:
        """Replace a month-partitioned table and an unpartitioned `other` in one pass. `widen` adds the columns of both."""
        new_folders = self._write(
            table, df, f"IF({other_condition}, 0, {table.part})", widen
        )
        other_folder = new_folders.pop("0", None)
        self._adopt(table, new_folders, kept={})
        self._adopt(
            other, {_UNPARTITIONED: other_folder} if other_folder else {}, kept={}
        )

    @property
    def release(self) -> int:
        """The release number that this instance loaded or last published, or 0 if there is no release yet."""
        return self._releases.number

    def publish(self) -> None:
        """Atomically make all pending writes visible to readers."""
        self._releases.add({"tables": self.listing, "notes": self.notes})
        _log.info("Published %s in %s.", ", ".join(sorted(self.listing)), self.path)

    def unused_folders(self, table: Table) -> list[str]:
        """Return the table's superseded or orphaned folders, for a retention job to expire.

        Older queries may still be reading them, and an unfinished job may be about to publish them.
        """
        referenced = {
            folder
            for partitions in self.listing.values()
            for folder in _flatten_partition_folders(partitions)
        }
        all_folders = self._children(table.name, "*")
        if table.part:
            pattern = f"{table.part_column}=*"
            all_folders = [
                folder
                for parent in all_folders
                for folder in self._children(parent, pattern) or [parent]
            ]
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _divide(
        self, table: Table, parts: Collection[int] | None
    ) -> tuple[PartitionFolders, PartitionFolders]:
        """Return the (selected, pruned) partitions for `parts`. Those of another partition scheme are never pruned."""
        existing = self.listing.get(table.name, {})
        marker = f"/{table.part_column}="
        pruned = {
            partition: folders
            for partition, folders in existing.items()
            if parts is not None
            and marker in folders[0]
            and int(partition) not in parts
        }
        return {
            partition: existing[partition]
            for partition in existing.keys() - pruned.keys()
        }, pruned

    def _children(self, folder: str, pattern: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.path}/{folder}").names(pattern)
        ]

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else self.spark.sql(_empty_table_sql(table))
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        partition_expr: str | None = None,
        widen: PostShuffleTransform = lambda df: df,
    ) -> dict[str, str]:
        """Write `df` to a new folder and return the relative folder of each partition."""
        folder = f"{table.name}/{uuid.uuid4().hex[:16]}"
        path = f"{self.path}/{folder}"
        # Higher compression could make Spark broadcast a lookup table that is too large for it.
        options = {} if table.is_lookup else DENSE_PARQUET
        if not table.part:
            widen(df).write.options(**options).parquet(path)
            return {_UNPARTITIONED: folder}
        with_partition_df = df.withColumn(
            table.part_column, expr(partition_expr or table.part)
        )
        _repartition_for_write(table, with_partition_df, widen).write.options(
            **options
        ).partitionBy(table.part_column).parquet(path)
        return {
            child.rpartition("=")[2]: child
            for child in self._children(folder, f"{table.part_column}=*")
        }

    def _adopt(
        self, table: Table, new_folders: dict[str, str], kept: PartitionFolders
    ) -> None:
        """Validate key uniqueness within the new folders, then register them in the table alongside `kept`."""
        if table.unique:
            require_unique(self._scan(table, new_folders.values()), table)
        self.listing[table.name] = kept | {
            partition: [*kept.get(partition, []), folder]
            for partition, folder in new_folders.items()
        }


def get_affected_partitions(table: Table, df: DataFrame) -> list[int] | None:
    """Return the partitions of `table` that `df` affects. If unpartitioned, return None, or [] when `df` is empty."""
    if not table.part:
        return [] if df.isEmpty() else None
    return [row[0] for row in df.selectExpr(table.part).distinct().collect()]


def _repartition_for_write(
    table: Table, df: DataFrame, widen: PostShuffleTransform
) -> DataFrame:
    """Repartition for few, evenly sized files per partition. A large partition or a hot key spans several tasks."""
    if not table.cluster_by:
        sort_key = table.month_of or table.ranges_of
        return widen(df.hint("rebalance", table.part_column)).sortWithinPartitions(
            table.part_column, sort_key
        )
    sort_key = [table.part_column, *table.cluster_by]
    # The input partition ID is the last range key, so that even many identical rows can be split across ranges.
    repartitioned_df = df.withColumn("_split", spark_partition_id()).repartitionByRange(
        *sort_key, "_split"
    )
    return widen(repartitioned_df.drop("_split")).sortWithinPartitions(*sort_key)


def _flatten_partition_folders(parts: PartitionFolders) -> list[str]:
    return [folder for partition in sorted(parts) for folder in parts[partition]]


def _empty_table_sql(table: Table) -> str:
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return f"SELECT {columns} WHERE false"
