"""Track a build's completed tables so that it can resume after a failure."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from tallymart.runtime import run_concurrently
from tallymart.storage.tables import Layer, Table


class BuildLog:
    """Progress log for one run of a named build. Later runs with the same name skip the completed tables.

    Args:
        audit: Callback invoked on each table after it is written and before it is marked complete. If it raises, the
            build fails, and the next run rewrites that table.
    """

    def __init__(
        self,
        layer: Layer,
        build_name: str,
        audit: Callable[[Table], None] | None = None,
    ) -> None:
        self._journal = layer.journal("_builds")
        self._build = build_name
        self._audit = audit
        self.run = (self._journal.get(build_name) or {"runs": 0})["runs"] + 1
        self._journal.put(build_name, runs=self.run)

    def finished_in(self, table: Table) -> int | None:
        """Return the number of the run that completed the table, or None if it is incomplete."""
        entry = self._journal.get(f"{self._build}/{table.full_name}")
        return entry and entry["run"]

    def finish(self, table: Table) -> None:
        """Audit the table and mark it complete."""
        if self._audit:
            self._audit(table)
        self._journal.put(f"{self._build}/{table.full_name}", run=self.run)


def write_tables(
    layer: Layer,
    writers: Mapping[str, Callable[[Table], object]],
    log: BuildLog | None = None,
) -> None:
    """Write independent tables concurrently, skipping those already marked complete in ``log``."""

    def write_table(name: str) -> None:
        table = layer.table(name)
        if log and log.finished_in(table):
            return
        writers[name](table)
        if log:
            log.finish(table)

    run_concurrently(layer.spark, [partial(write_table, name) for name in writers])
