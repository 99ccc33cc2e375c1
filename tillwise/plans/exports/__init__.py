"""Ingestion and validation of CSV exports from branch shops."""
