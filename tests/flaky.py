"""Table wrapper that injects write failures."""

from collections.abc import Callable
from functools import partial

from cellmeter.sources import Table


class FlakyTable:
    """Fail the first ``failures`` writes to a table, before writing the data or, with ``after_writing``, afterwards.

    Every write first clears the Spark cache to force recomputation, simulating executor loss.
    """

    def __init__(self, table: Table, failures: int = 1, *, after_writing: bool):
        self._table = table
        self._failures = failures
        self._after_writing = after_writing

    def __getattr__(self, name: str):
        attr = getattr(self._table, name)
        return (
            partial(self._write, attr)
            if name in ("append_batch", "replace_parts", "upsert")
            else attr
        )

    def _write(self, write_fn: Callable, *args) -> None:
        self.spark.catalog.clearCache()
        if self._after_writing or not self._failures:
            write_fn(*args)
        if self._failures:
            self._failures -= 1
            raise OSError("connection lost")
