"""Readers and writers for text formats, warehouse tables and tables with atomic commits."""
