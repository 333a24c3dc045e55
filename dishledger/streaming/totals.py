"""Incrementally maintain aggregates as their source rows are corrected, moved between groups or retracted.

Groups affected by a batch are recomputed from their source rows, and the aggregates are written
before those rows. This makes retries idempotent: a rerun either finds the same changes and writes
the same aggregates, or finds fewer changes because the rest are already reflected in the aggregates.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from dishledger.operators.lookup import lookup
from dishledger.operators.merge import filter_newer_rows, upsert
from dishledger.storage.scratch import materialize
from dishledger.storage.table import Table


@dataclass(frozen=True)
class PendingChanges:
    """New or updated rows from a batch that have not yet been written to the target table."""

    table: Table
    rows: DataFrame

    @classmethod
    def of(cls, table: Table, batch_df: DataFrame) -> Self:
        """Compute the changes that a batch would make to the table. The batch must have one row per key."""
        spec = table.create().spec
        incoming_df = materialize(batch_df.select(*spec.columns))
        if not table.last_load_no():
            return cls(table, incoming_df)
        stored_df = table.read_candidates(incoming_df, spec.key)
        return cls(
            table,
            materialize(
                filter_newer_rows(stored_df, incoming_df, spec.key, spec.version)
            ),
        )

    def afterwards(self, wanted: DataFrame, columns: list[str]) -> DataFrame:
        """Preview the post-upsert rows that match `wanted` on `columns`, which must be a key of `wanted`."""
        merged_df = upsert(
            self.table.read_candidates(wanted, columns), self.rows, self.table.spec.key
        )
        return lookup(merged_df, wanted.select(*columns), columns, "left_semi")

    def store(self) -> None:
        """Upsert the changes."""
        self.table.upsert(self.rows, check_key=False)


def replace_totals(
    report_table: Table, affected_groups_df: DataFrame, totals_df: DataFrame
) -> None:
    """Upsert totals for the affected groups. Groups that are now empty get null totals, for readers to filter out."""
    report_table.upsert(
        affected_groups_df.join(totals_df, list(report_table.spec.key), "left"),
        check_key=False,
    )
