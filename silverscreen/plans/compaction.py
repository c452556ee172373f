"""Compaction of the small files left by frequent appends or streaming micro-batches."""

from silverscreen.sources.tables import Table


def compact(table: Table) -> None:
    """Compact the table into a few large files. Its writer must be stopped first and reopen the table afterwards."""
    if table.folders:
        table.overwrite(
            table.read_files().hint("rebalance", *table.partition_by), regroup=False
        )
