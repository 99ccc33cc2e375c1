"""Incremental updates of stored tables from the invoice feed."""
