"""Fault injection that simulates a node failure at a chosen point in a job."""

from contextlib import contextmanager
from unittest import mock

from boletim.warehouse.table import Table


@contextmanager
def crash_on_publish(table_name):
    """Patch Table.publish to raise immediately after publishing a load to the named table."""
    original_publish = Table.publish

    def publish_then_fail(table, *args, **kwargs):
        original_publish(table, *args, **kwargs)
        if table.location.removesuffix(".table").endswith(f"/{table_name}"):
            raise RuntimeError("A crash that is made up for the test.")

    with mock.patch.object(Table, "publish", publish_then_fail):
        yield
