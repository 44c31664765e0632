"""Readers for exports and uploads, and writers for tables and CSV files."""
