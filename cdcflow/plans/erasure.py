"""Erase user data from stored tables and prevent later changes from reintroducing it."""

from __future__ import annotations

from cdcflow.plans.mirror import TableNames
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.plans.suppression import ErasureRequests
from cdcflow.sources.catalog import publish_table
from cdcflow.sources.tables import StoredTable


class Erasure(ErasureRequests):
    """Applies erasure requests to any stored table with a ``user_id`` column."""

    def erase(
        self,
        table: StoredTable,
        table_name: str | None = None,
        raw_tables: TableNames | None = None,
    ) -> list[str]:
        """Rewrite the affected parts of ``table`` without erased users, and return the old folders left to delete.

        If a refresher maintains the table, its raw tables are also purged so that a refresh cannot restore the rows.

        Old versions still contain the erased rows. Those written by this ``table`` instance are deleted here. The
        library never deletes an earlier run's output, so the caller must delete it to complete the erasure.
        """
        refresher = CuratedRefresher.of(table, table_name, raw_tables)
        stale_folders = refresher.erase(self.requests.read()) if refresher else []
        stored_rows = table.read_folders(table.head.folders)
        rows_to_erase = self.flag(stored_rows).where("is_requested")
        if table.partition_by:
            partitions = [
                value
                for (value,) in rows_to_erase.select(table.partition_of())
                .distinct()
                .collect()
            ]
            if partitions:
                table.replace_partitions(
                    self.admit(table.read_folders(table.folders_of(partitions))),
                    partitions,
                )
        elif not rows_to_erase.isEmpty():
            table.commit(table.head, [], table.stage(self.admit(stored_rows)))
        if table_name:
            publish_table(table, table_name)
        table.discard_own_unused()
        other_table_folders = [
            folder
            for folder in stale_folders
            if not folder.startswith(table.location())
        ]
        return other_table_folders + table.unused_folders(keep_versions=1)
