"""Tests for the corpus operators. All texts, labels and credentials are synthetic."""
