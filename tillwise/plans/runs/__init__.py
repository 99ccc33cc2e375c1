"""End-to-end analytics pipelines."""
