"""Fault injection for failing a job at a specific table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from tillcast.sources.store import StoredTable


@contextmanager
def fail_on_commit(table_name: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure when the block commits to ``table_name`` and assert that it is raised."""
    original_write = StoredTable._write

    def write_or_fail(table: StoredTable, *args) -> None:
        is_target = table.path.endswith(f"/{table_name}")
        if after_writing or not is_target:
            original_write(table, *args)
        if is_target:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(StoredTable, "_write", write_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
