"""Catalog-registered Parquet tables that are left unchanged by a failed write.

Spark can't overwrite a Parquet directory while reading from it, and a failed overwrite leaves it empty. Overwrites
and merges therefore write a new snapshot directory, and the catalog is updated once Spark has marked it complete:

    tracker_bronze/snapshot=000001-full/p_ingestdate=2024-02-12/    active
    tracker_bronze/snapshot=000001-full/p_ingestdate=2024-02-13/    superseded
    tracker_bronze/snapshot=000002-part/p_ingestdate=2024-02-13/    active

A `full` snapshot replaces the whole table; a `part` snapshot replaces only the partitions it contains. Table state
is derived entirely from the directory layout, so a new session can recover it without a metastore. Concurrent
writers are not supported.
"""

from collections.abc import Collection
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverscreen.sources import catalog
from silverscreen.sources.folders import (
    Partition,
    find_partitions,
    find_paths,
    resolve_hadoop_path,
    qualify_path,
    rebalance_for_write,
    write_folder,
)

# Empty marker file in a snapshot, indicating that a job has started replacing it.
_REPLACEMENT_MARKER = "_REPLACEMENT_BEGUN"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and partition columns. Partition columns must come last in the schema."""

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()


class Table:
    """A table stored under `path` and registered as `name`. Reads return no rows until the first write."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, database: str = "default"
    ):
        self.spark = spark
        self.name = f"{database}.{spec.name}"
        self.path = qualify_path(spark, path)
        self.partition_by = spec.partition_by
        self.folders: dict[Partition, str] = {}
        self._full_snapshot: str | None = None
        self._last_number = 0
        self._appends = 0
        self._own_snapshots: list[str] = []
        self._find_folders()
        self.schema = StructType.fromDDL(spec.columns)
        if self.exists:
            self.register()

    @property
    def exists(self) -> bool:
        """Whether the table has been written."""
        return self._full_snapshot is not None

    @property
    def awaits_replacement(self) -> bool:
        """Whether the table has never been written, or has not been overwritten since `begin_replacement`."""
        return not self.exists or bool(
            find_paths(self.spark, f"{self._full_snapshot}/{_REPLACEMENT_MARKER}")
        )

    def begin_replacement(self) -> None:
        """Mark an overwrite as pending, so that a restarted job can tell whether it completed."""
        if self.exists:
            file_system, marker_path = resolve_hadoop_path(
                self.spark, f"{self._full_snapshot}/{_REPLACEMENT_MARKER}"
            )
            file_system.createNewFile(marker_path)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name) if self.exists else self._no_rows()

    def read_files(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default) directly by path. Later writes don't affect the result."""
        paths = [
            path
            for partition, path in self.folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return self._no_rows()
        # Spark treats reads of the same path before and after an append as identical unless their options differ.
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, appends=self._appends
        )
        return reader.parquet(*paths).drop("snapshot")

    def partition_of_row(self) -> Column:
        """Return a column with each row's partition values as an array of strings."""
        return F.array(
            *(F.col(name).cast("string") for name in self.partition_by)
        ).cast("array<string>")

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions that the rows belong to."""
        return {
            tuple(values)
            for (values,) in rows.select(self.partition_of_row()).distinct().collect()
        }

    def overwrite(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite the table with a new full snapshot and point the catalog at it."""
        self._full_snapshot, self.folders = self._write_snapshot(rows, "full", regroup)
        self.register()

    def replace_partitions(
        self, rows: DataFrame, regroup: bool = True, also: Collection[Partition] = ()
    ) -> None:
        """Atomically overwrite the partitions present in `rows` or listed in `also`, leaving the rest unchanged."""
        if not (self.partition_by and self.exists):
            self.overwrite(rows, regroup)
            return
        _, new_partition_paths = self._write_snapshot(rows, "part", regroup, also)
        replaced_partitions = new_partition_paths.keys() & self.folders.keys()
        self.folders |= new_partition_paths
        catalog.drop_partitions(
            self.spark, self.name, self.partition_by, replaced_partitions
        )
        catalog.add_partitions(
            self.spark, self.name, self.partition_by, new_partition_paths
        )

    def append(self, rows: DataFrame, regroup: bool = True) -> None:
        """Append rows as new files in the active directories."""
        if not self.exists:
            self.overwrite(rows, regroup)
            return
        self._refuse_if_stale()
        rebalance_for_write(
            self._conform(rows), self.partition_by if regroup else ()
        ).write.insertInto(self.name)
        # A streaming micro-batch has its own session, so this session must refresh the table to see the new files.
        if rows.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name)
        self._appends += 1
        self.folders = (
            find_partitions(self.spark, self._full_snapshot, self.partition_by)
            | self.folders
        )

    def register(self) -> None:
        """Drop and recreate the catalog entry with the current schema and partition locations."""
        catalog.register_table(
            self.spark, self.name, self.schema, self._full_snapshot, self.partition_by
        )
        if self.partition_by:
            catalog.add_partitions(
                self.spark, self.name, self.partition_by, self.folders
            )

    def superseded_folders(self) -> list[str]:
        """Return the directories the table no longer uses. Those from earlier runs are left to a retention job."""
        pattern = "/".join(
            [self.path, "snapshot=*", *(f"{name}=*" for name in self.partition_by)]
        )
        # Snapshots newer than the latest active one may still have a write in progress.
        latest_version = (
            max(map(_snapshot_number, [*self.folders.values(), self._full_snapshot]))
            if self.exists
            else 0
        )
        unused_paths = set(find_paths(self.spark, pattern)) - set(self.folders.values())
        return sorted(
            folder
            for folder in unused_paths
            if _snapshot_number(folder) < latest_version
        )

    def remove_own_superseded(self) -> list[str]:
        """Delete the superseded directories written by this instance, and return the remaining ones."""
        remaining_paths = []
        for folder in self.superseded_folders():
            if any(folder.startswith(snapshot) for snapshot in self._own_snapshots):
                file_system, path = resolve_hadoop_path(self.spark, folder)
                file_system.delete(path, True)
            else:
                remaining_paths.append(folder)
        return remaining_paths

    def _no_rows(self) -> DataFrame:
        """Return an empty DataFrame that the optimizer recognizes as empty, so it can prune joins and unions."""
        return self.spark.sql(
            f"SELECT CAST(NULL AS STRUCT<{self.schema.toDDL()}>) AS row WHERE false"
        ).select("row.*")

    def _conform(self, rows: DataFrame) -> DataFrame:
        selected_df = rows.selectExpr(*self.schema.names)
        if selected_df.schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"{self.name} holds {self.schema.simpleString()}, not {selected_df.schema.simpleString()}"
            )
        return selected_df

    def _find_folders(self) -> None:
        """Resolve each partition's latest location by scanning committed snapshots back to the latest full one."""
        snapshots = sorted(
            find_paths(self.spark, f"{self.path}/snapshot=*"),
            key=_snapshot_number,
            reverse=True,
        )
        if not snapshots:
            return
        self._last_number = _snapshot_number(snapshots[0])
        committed_snapshots = {
            dirname(marker)
            for marker in find_paths(self.spark, f"{self.path}/snapshot=*/_SUCCESS")
        }
        for snapshot in snapshots:
            if snapshot in committed_snapshots:
                self.folders = (
                    find_partitions(self.spark, snapshot, self.partition_by)
                    | self.folders
                )
                if snapshot.endswith("-full"):
                    self._full_snapshot = snapshot
                    return

    def _write_snapshot(
        self,
        rows: DataFrame,
        kind: str,
        regroup: bool,
        required_partitions: Collection[Partition] = (),
    ) -> tuple[str, dict[Partition, str]]:
        self._refuse_if_stale()
        snapshot = self._next_snapshot(kind)
        self._own_snapshots.append(snapshot)
        try:
            for partition in required_partitions:
                path_segments = self.folders[partition].split("/")[-len(partition) :]
                file_system, partition_path = resolve_hadoop_path(
                    self.spark, "/".join([snapshot, *path_segments])
                )
                file_system.mkdirs(partition_path)
            mode = "append" if required_partitions else "errorifexists"
            write_folder(
                self._conform(rows),
                snapshot,
                self.partition_by,
                mode=mode,
                regroup=regroup,
            )
        finally:
            # A failed write still consumes its snapshot number if it created the directory.
            self._last_number += bool(find_paths(self.spark, snapshot))
        return snapshot, find_partitions(self.spark, snapshot, self.partition_by)

    def _next_snapshot(self, kind: str) -> str:
        return f"{self.path}/snapshot={self._last_number + 1:06d}-{kind}"

    def _refuse_if_stale(self) -> None:
        if find_paths(self.spark, self._next_snapshot("*")):
            raise RuntimeError(
                f"another writer has changed {self.name} since it was opened; open it again"
            )


def _snapshot_number(folder: str) -> int:
    return int(folder.rpartition("/snapshot=")[2].partition("-")[0])
