"""Tables that are updated incrementally by each micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reliefledger.operators.skew import broadcast_if_small, null_safe_join
from reliefledger.schemas import Table
from reliefledger.storage.scratch import staged
from reliefledger.storage.warehouse import Release


@dataclass(frozen=True)
class LiveTable:
    """A table holding all changes so far, aggregated by ``combine`` (e.g. the latest row or the sum per key).

    ``combine`` must return one row per table key and give the same result applied incrementally or all at once.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def apply(self, release: Release, changes: DataFrame) -> None:
        """Upsert the changes, reducing them by key first and then combining them with only the matching rows."""
        columns = self.table.columns
        with staged(
            release.spark,
            self.combine(changes.select(*columns)).select(*columns),
            "changes",
        ) as reduced:
            if count := reduced.count():
                keys = broadcast_if_small(reduced.select(*self.table.key), count)
                matched = null_safe_join(
                    release.read(self.table), keys, self.table.key, "left_semi"
                )
                replace_rows_by_key(
                    release, self.table, keys, self.combine(matched.union(reduced))
                )


def replace_rows_by_key(
    release: Release, table: Table, keys: DataFrame, replacements: DataFrame
) -> None:
    """Replace the rows matching ``keys`` with ``replacements``. Broadcasting ``keys`` avoids shuffling the table."""
    unmatched = null_safe_join(release.read(table), keys, table.key, "left_anti")
    release.replace(table, unmatched.union(replacements.select(*table.columns)))
