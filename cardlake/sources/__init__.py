"""Readers and writers: raw tables, JSON, CSV, JDBC, HTTP, warehouse tables."""

from cardlake.sources.raw import read_raw

__all__ = ["read_raw"]
