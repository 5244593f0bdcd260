"""Readers and writers for tables, raw text lines, numeric and CSV files, and incrementally updated tables."""
