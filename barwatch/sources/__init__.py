"""Readers for landing tables, raw CSV files and quote service responses."""
