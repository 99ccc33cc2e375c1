"""Popularity-based and hybrid recommendations."""
