"""Ledger cleaning and customer feature engineering."""
