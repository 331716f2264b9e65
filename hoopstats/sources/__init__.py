"""Readers and writers for landed feeds, staged records, warehouse tables and the catalog."""
